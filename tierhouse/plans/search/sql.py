"""Brute-force DuckDB SQL equivalents of the exact searches."""

from tierhouse.plans.metadata.sql import SEARCH_TEXTS, WITH_CATALOG, WITH_LINEAGE

_HITS_CTE = """, queries AS (
    SELECT request_id, generate_subscripts(vectors, 1) AS entity_no, unnest(vectors) AS embedding
    FROM (SELECT request_id, coalesce(list_transform(entities, lambda e: e.embedding), [embedding]) AS vectors
          FROM report_request)
), hits AS MATERIALIZED (
    SELECT DISTINCT request_id, table_name FROM (
        SELECT request_id, table_name FROM queries q, meta_vector v WHERE q.embedding IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY request_id, entity_no
            ORDER BY list_distance(q.embedding::DOUBLE[], v.embedding::DOUBLE[]), id) <= 8
    ) SEMI JOIN catalog USING (table_name)
)"""

NEAREST_TABLES = """
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY distance, id))::INT AS hit_rank,
       id AS vector_id, table_name, distance
FROM (SELECT request_id, id, table_name, list_distance(r.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS distance
      FROM report_request r, meta_vector v WHERE r.embedding IS NOT NULL)
QUALIFY hit_rank <= 5
"""

REQUEST_CONTEXT = f"""{WITH_CATALOG}{_HITS_CTE}, prefixes AS (
    SELECT DISTINCT request_id, array_to_string(string_split(table_name, '_')[:4], '_') || '_' AS prefix
    FROM hits WHERE regexp_matches(table_name, '^(ods|src)_[^_]*_')
), found AS (
    SELECT *, 1 AS step FROM hits
    UNION SELECT request_id, table_name, 2 FROM prefixes JOIN catalog ON starts_with(table_name || '_', prefix)
), widened AS (
    FROM found
    UNION
    SELECT request_id, base.table_name, 3
    FROM found JOIN catalog c USING (table_name) JOIN catalog base ON base.table_name = (c.record ->> 'base_table')
    WHERE c.layer IN ('DWD', 'DWM', 'DWS', 'ADS')
)
SELECT request_id, table_name, ['search', 'sibling', 'lineage'][min(step)] AS reason,
       bool_or(starts_with(path, 'metadata/source_db/')) AS is_source,
       bool_or(starts_with(path, 'metadata/ods/')) AS is_ods, table_name[:4] IN ('dwd_', 'dwm_') AS is_wide
FROM widened JOIN records USING (table_name) GROUP BY request_id, table_name
"""

GROUP_CONTEXT = f"""{WITH_LINEAGE}{_HITS_CTE}, found AS (
    SELECT *, 1 AS step, 0 AS hops FROM hits
    UNION
    SELECT request_id, sibling.table_name, 2, 0
    FROM hits JOIN catalog c USING (table_name) JOIN catalog sibling USING (group_id, layer)
    WHERE layer = 'ODS' AND group_id != 'default'
), widened AS (
    FROM found
    UNION SELECT request_id, upstream, 3, reach.hops FROM found JOIN reach USING (table_name)
)
SELECT request_id, table_name, ['search', 'sibling', 'lineage'][min(step)] AS reason, min(hops) AS hops
FROM widened SEMI JOIN catalog USING (table_name) GROUP BY request_id, table_name
"""

# SQL expression template that tokenizes text into a list of search terms.
_TOKENIZE_TEMPLATE = """list_transform(regexp_extract_all({0}, '[A-Za-z]+'), lambda word: lower(word))
    || flatten(list_transform(regexp_extract_all({0}, '[一-鿿]+'),
        lambda run: list_transform(range(greatest(length(run) - 1, 1)), lambda n: substr(run, n + 1, 2))))"""

_WITH_GLOSSARY = f"""{WITH_CATALOG}, entries AS MATERIALIZED (
    SELECT list_distinct({_TOKENIZE_TEMPLATE.format("name")}) AS keywords, list_distinct({_TOKENIZE_TEMPLATE.format("about")}) AS terms
    FROM (
        SELECT table_name, coalesce(record ->> 'logic_summary', record ->> 'description') FROM catalog
        UNION ALL SELECT field ->> 'name', field ->> 'comment' FROM catalog_fields
    ) AS described(name, about)
), candidates AS (
    SELECT *, 2 * shared_entries / (term_entries + keyword_entries) AS strength
    FROM (SELECT term, keyword, count(*) AS shared_entries
          FROM (SELECT term, unnest(keywords) AS keyword FROM (SELECT unnest(terms) AS term, keywords FROM entries))
          GROUP BY ALL)
    JOIN (SELECT term, count(*) AS term_entries FROM (SELECT unnest(terms) AS term FROM entries) GROUP BY ALL)
        USING (term)
    JOIN (SELECT keyword, count(*) AS keyword_entries
          FROM (SELECT unnest(keywords) AS keyword FROM entries) GROUP BY ALL) USING (keyword)
    WHERE term != keyword AND shared_entries >= 2
), glossary AS (
    SELECT term, keyword, (row_number() OVER (PARTITION BY term ORDER BY strength DESC, keyword))::INT AS rank,
           shared_entries, term_entries, keyword_entries, strength
    FROM candidates QUALIFY rank <= 3
)"""

TERM_GLOSSARY = f"{_WITH_GLOSSARY} FROM glossary"

FUSED_HITS = f"""{_WITH_GLOSSARY}, queries AS MATERIALIZED (
    SELECT request_id, generate_subscripts(listed, 1) AS entity_no, unnest(listed).entity AS text,
           unnest(listed).embedding AS embedding
    FROM (SELECT request_id, coalesce(entities, [{{'entity': request_text, 'embedding': embedding}}]) AS listed
          FROM report_request)
), own_terms AS (
    SELECT request_id, entity_no, unnest({_TOKENIZE_TEMPLATE.format("text")}) AS term FROM queries
), weights AS (
    SELECT request_id, entity_no, term, max(weight) AS weight FROM (
        SELECT *, 1::DOUBLE AS weight FROM own_terms
        UNION ALL SELECT request_id, entity_no, keyword, strength FROM own_terms JOIN glossary USING (term)
    ) GROUP BY ALL
), texts AS MATERIALIZED (
    SELECT *, len(terms) / avg(len(terms)) OVER () AS relative_length, count(*) OVER () AS table_count
    FROM (SELECT table_name, {_TOKENIZE_TEMPLATE.format("search_text")} AS terms FROM ({SEARCH_TEXTS}))
), postings AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS holders FROM (
        SELECT *, count(*) AS f FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM texts) GROUP BY ALL)
), scores AS (
    SELECT request_id, entity_no, table_name, sum(weight * ln(1 + (table_count - holders + 0.5) / (holders + 0.5))
                                                  * 2.2 * f / (f + 0.3 + 0.9 * relative_length)) AS score
    FROM weights JOIN postings USING (term) GROUP BY ALL
), ranked AS (
    SELECT request_id, table_name, score, row_number() OVER (
        PARTITION BY request_id, entity_no ORDER BY round(score, 6) DESC, table_name) AS by_keyword
    FROM scores QUALIFY by_keyword <= 8
    UNION ALL BY NAME
    SELECT request_id, table_name, row_number() OVER (PARTITION BY request_id, entity_no
        ORDER BY list_distance(q.embedding::DOUBLE[], v.embedding::DOUBLE[]), id) AS by_vector
    FROM queries q, meta_vector v WHERE q.embedding IS NOT NULL QUALIFY by_vector <= 8
), best AS (
    SELECT request_id, table_name, max(score) AS keyword_score, min(by_keyword)::INT AS keyword_rank,
           min(by_vector)::INT AS vector_rank
    FROM ranked SEMI JOIN catalog USING (table_name) GROUP BY ALL
)
SELECT *, coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS fused_score,
       (row_number() OVER (PARTITION BY request_id ORDER BY fused_score DESC, table_name))::INT AS fused_rank
FROM best
"""
