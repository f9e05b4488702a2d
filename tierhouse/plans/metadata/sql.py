"""DuckDB SQL equivalents of the metadata jobs."""

# Shared CTEs used by the queries below.
_WITH_DOCUMENTS = """
WITH RECURSIVE json_documents AS MATERIALIZED (
    SELECT path, modified_at, CASE WHEN json_valid(content) THEN content END::JSON AS document
    FROM meta_file WHERE ends_with(path, '.json')
)"""

WITH_CATALOG = f"""{_WITH_DOCUMENTS}, good_files AS MATERIALIZED (
    SELECT * FROM json_documents
    WHERE starts_with(path, 'metadata/') AND json_type(document) = 'OBJECT'
      AND list_has_all(['OBJECT'], json_type(document, '$.*'))
), records AS MATERIALIZED (
    SELECT path, modified_at, unnest(json_keys(document)) AS table_name, unnest(document -> '$.*') AS record
    FROM good_files
), catalog AS MATERIALIZED (
    SELECT *, coalesce(record ->> 'layer', 'UNKNOWN') AS layer,
           coalesce(nullif(string_split(record ->> 'group', '-')[-1], ''), 'default') AS group_id,
           coalesce(record ->> 'source_db', record ->> '$.source.db') AS source_db,
           coalesce(record ->> 'source_table', record ->> '$.source.table') AS source_table,
           record -> '$.columns[*]' AS fields, record -> '$.relations[*]' AS relations,
           record -> '$.joins[*]' AS joins, count(*) OVER (PARTITION BY table_name) AS file_count
    FROM records QUALIFY path = max(path) OVER (PARTITION BY table_name)
), catalog_fields AS (
    SELECT table_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field FROM catalog
), declared_relations AS (
    SELECT table_name, generate_subscripts(relations, 1)::INT AS position, unnest(relations) AS relation
    FROM catalog
), reads AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT table_name, unnest(list_append(record ->> '$.joins[*].table', record ->> 'base_table')) AS upstream
        FROM catalog
    ) WHERE upstream != ''
)"""

# Breadth-first search for the shortest path lengths over a CTE of (table_name, upstream) edges.
_REACHABILITY_CTE = """, reach(table_name, upstream, hops) USING KEY (table_name, upstream) AS (
    SELECT DISTINCT table_name, upstream, 1 FROM {steps}
    UNION ALL
    SELECT DISTINCT r.table_name, s.upstream, r.hops + 1
    FROM reach r JOIN {steps} s ON s.table_name = r.upstream
    ANTI JOIN recurring.reach seen ON seen.table_name = r.table_name AND seen.upstream = s.upstream
)"""

WITH_LINEAGE = WITH_CATALOG + _REACHABILITY_CTE.format(steps="reads")

_SCRIPTS_CTE = r""", scripts AS (
    SELECT path, regexp_replace(content, '--[^\n]*|/\*.*?\*/|''[^'']*''', ' ', 'gs') AS code
    FROM meta_file WHERE starts_with(path, 'output/') AND ends_with(path, '.sql')
), script_tables AS (
    SELECT path,
           coalesce(nullif(regexp_extract(bare, '(?i)\binsert\s+overwrite\s+table\s+(\w+\s*\.\s*)?(\w+)', 2), ''),
                    string_split(path, '/')[-1][:-5]) AS table_name,
           list_filter(regexp_extract_all(bare, '(?i)\b(from|join)\s+(\w+\s*\.\s*)?(\w+)', 3),
                       lambda name: name NOT IN regexp_extract_all(bare, '(?i)(\w+)\s+as\s*\(', 1)) AS upstream
    FROM (SELECT path, replace(code, '`', ' ') AS bare FROM scripts)
)"""

_WITH_EXPORTS = f"""{_WITH_DOCUMENTS}, exports AS (
    SELECT path, document ->> '$.data.dbName' AS db, document -> '$.data.umlContent.tables[*]' AS entries,
           document ->> '$.data.umlContent.tables[*].tableName' AS listed,
           document -> '$.data.umlContent.edges[*]' AS edges
    FROM json_documents WHERE starts_with(path, 'exports/') AND db != '' AND len(entries) > 0
)"""

_FIELD_ROWS = """coalesce(array_to_string(list_transform(fields, lambda f: format('{}| {} | {} | {} |', chr(10),
    coalesce(f ->> 'name', ''), coalesce(f ->> 'type', 'String'), coalesce(f ->> 'comment', ''))), ''), '')"""

CATALOG_OVERVIEW = f"""{WITH_CATALOG}
SELECT table_name, path, layer, source_db, source_table, group_id,
       coalesce(record ->> 'logic_summary', record ->> 'description') AS logic_summary,
       record ->> 'base_table' AS base_table, len(fields)::INT AS column_count,
       len(relations)::INT AS relation_count, len(joins)::INT AS join_count, file_count
FROM catalog
"""

FILE_REPORT = rf"""{WITH_CATALOG}
SELECT path,
       CASE WHEN NOT ends_with(path, '.json') THEN 'ignored' WHEN g.document IS NULL THEN 'bad' ELSE 'loaded' END
           AS status,
       coalesce(list_unique(json_keys(g.document)), 0)::INT AS table_count,
       (SELECT count(*) FROM catalog c WHERE c.path = f.path)::INT AS winning_count,
       CASE WHEN status != 'bad' THEN NULL
            WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'the file is empty'
            WHEN json_type(d.document) = 'OBJECT' THEN 'a table''s record is not a JSON object'
            ELSE 'the file is not one complete JSON object' END AS problem
FROM meta_file f LEFT JOIN good_files g USING (path) LEFT JOIN json_documents d USING (path)
WHERE starts_with(path, 'metadata/')
"""

CATALOG_COLUMNS = f"""{WITH_CATALOG}, typed AS (
    SELECT *, coalesce(field ->> 'type', 'String') AS source_type,
           upper(regexp_extract(source_type, '^[A-Za-z0-9]*')) AS kind
    FROM catalog_fields JOIN catalog USING (table_name)
)
SELECT table_name, position, coalesce(field ->> 'name', '') AS column_name, source_type,
       CASE WHEN kind IN ('INT', 'INT32') THEN 'Int32'
            WHEN kind IN ('BIGINT', 'MEDIUMINT', 'SMALLINT', 'TINYINT', 'INT64') THEN 'Int64'
            WHEN kind IN ('DECIMAL', 'FLOAT', 'DOUBLE') THEN 'Decimal(30,10)'
            WHEN kind IN ('VARCHAR', 'CHAR', 'JSON', 'TEXT', 'MEDIUMTEXT', 'LONGTEXT', 'STRING') THEN 'String'
            WHEN kind IN ('DATETIME', 'TIMESTAMP') THEN 'DateTime' END AS warehouse_type,
       coalesce(field ->> 'comment', '') AS column_comment, field ->> 'default' AS column_default,
       coalesce((field ->> 'nullable')::BOOLEAN, (record ->> 'source') IS NULL) AS nullable,
       coalesce(field ->> 'primary_key', field ->> 'is_primary', 'false')::BOOLEAN AS primary_key
FROM typed
"""

ENUM_CODES = rf"""{WITH_CATALOG}, lists AS (
    SELECT table_name, position, field ->> 'name' AS column_name,
           regexp_split_to_array(regexp_extract(field ->> 'comment', '\{{([^}}]*)\}}', 1), '[,，]') AS pieces
    FROM catalog_fields
), pairs AS (
    SELECT *, generate_subscripts(pieces, 1) AS place,
           regexp_extract(unnest(pieces), '(?s)^ *(.*?) *[:：] *(.*?) *$', ['code', 'label']) AS pair
    FROM lists WHERE column_name != ''
)
SELECT table_name, column_name, pair.code AS code, first(pair.label ORDER BY position, place) AS label
FROM pairs WHERE pair.code != '' AND pair.label != '' GROUP BY ALL
"""

SEARCH_TEXTS = f"""{WITH_CATALOG}
SELECT table_name, concat_ws('. ',
    'Table Name: ' || table_name,
    'Table Business Comment: ' || coalesce(record ->> 'logic_summary', record ->> 'description', '无业务描述'),
    'Data Layer: ' || layer,
    CASE WHEN (record ->> 'columns') IS NOT NULL THEN
        concat_ws(chr(10), 'Fields Detail:', '| Field | Type | Comment |', '|---|---|---|') || {_FIELD_ROWS} END,
    'Source Table: ' || (record ->> 'base_table'),
    CASE WHEN (record ->> 'joins') IS NOT NULL THEN concat('Related Tables: ',
        array_to_string(list_transform(joins, lambda j: coalesce(j ->> 'table', '')), ', ')) END
) AS search_text
FROM catalog
"""

DATA_DICTIONARY = f"""{WITH_CATALOG}
SELECT table_name, concat(
    '### 表名: `', table_name, '` (所在层级: ', layer, ')', chr(10),
    '**业务逻辑**: ', coalesce(record ->> 'logic_summary', 'N/A'),
    CASE WHEN len(fields) > 0 THEN
        concat_ws(chr(10), '', '| 字段名 | 数据类型 | 业务注释 |', '|---|---|---|') || {_FIELD_ROWS} END,
    chr(10), chr(10)
) AS markdown
FROM catalog
"""

TABLE_SUMMARIES = f"""{WITH_CATALOG}
SELECT table_name, concat(
    '- ', table_name, ' [',
    CASE WHEN table_name[:4] NOT IN ('ods_', 'src_')
         THEN 'Layer: ' || coalesce(record ->> 'layer', 'N/A') || ' | ' END,
    'Group: ', array_to_string(tag[:greatest(len(tag) - 1, 1)], '-'), ' | ID: ', tag[-1], ']: ',
    coalesce(record ->> 'logic_summary', 'N/A'), '. Fields: ',
    array_to_string(list_transform(fields[:10], lambda f: concat(f ->> 'name', '(', f ->> 'comment', ')')), ', ')
) AS digest
FROM (SELECT *, string_split(coalesce(record ->> 'group', '默认组-default'), '-') AS tag FROM catalog)
"""

SCHEMA_DRIFT = f"""{WITH_CATALOG}, checked AS (
    SELECT *, EXISTS (FROM info_column i WHERE i.table_schema = source_db AND i.table_name = source_table) AS found
    FROM catalog WHERE source_table IS NOT NULL AND source_db IN (SELECT table_schema FROM info_column)
), described AS (
    SELECT table_name, field ->> 'name' AS column_name, first(field ->> 'type' ORDER BY position) AS catalog_type
    FROM catalog_fields JOIN checked USING (table_name) WHERE found AND column_name != '' GROUP BY ALL
), served AS (
    SELECT c.table_name, column_name, first(data_type ORDER BY ordinal_position) AS server_type
    FROM checked c JOIN info_column i ON i.table_schema = source_db AND i.table_name = source_table
    WHERE column_name != '' GROUP BY ALL
)
SELECT table_name, column_name,
       CASE WHEN d.column_name IS NULL THEN 'column_added' WHEN s.column_name IS NULL THEN 'column_dropped'
            WHEN upper(regexp_extract(catalog_type, '^[A-Za-z]*')) != upper(regexp_extract(server_type, '^[A-Za-z]*'))
            THEN 'type_changed' END AS change,
       catalog_type, server_type
FROM described d FULL JOIN served s USING (table_name, column_name) WHERE change IS NOT NULL
UNION ALL SELECT table_name, '', 'table_dropped', NULL, NULL FROM checked WHERE NOT found
"""

LANDING_PLAN = f"""{WITH_CATALOG}, per_folder AS (
    SELECT *, string_split(path, '/')[2] AS folder,
           list_filter(json_extract(record, '$.columns[*]'), lambda f: (f ->> 'name') != '') AS named,
           list_transform(named, lambda f: f ->> 'name') AS names
    FROM records QUALIFY path = max(path) OVER (PARTITION BY table_name, folder)
)
SELECT s.table_name, CASE WHEN l.path IS NULL THEN 'NEW' ELSE 'EXISTING' END AS status,
       s.record ->> 'source_db' AS source_db, s.record ->> 'source_table' AS source_table,
       coalesce(array_to_string(s.names, ','), '') AS column_list,
       coalesce(nullif(array_to_string(
           [f ->> 'name' FOR f IN s.named IF 'true' IN (f ->> 'primary_key', f ->> 'is_primary')], ','), ''), 'id')
           AS order_key,
       CASE WHEN l.path IS NOT NULL THEN
           coalesce(array_to_string(list_filter(s.names, lambda name: name NOT IN l.names), ','), '') END
           AS missing_columns
FROM per_folder s LEFT JOIN per_folder l ON l.table_name = s.table_name AND l.folder = 'ods'
WHERE s.folder = 'source_db'
"""

ER_TABLE_COLUMNS = f"""{_WITH_EXPORTS}, winners AS (
    SELECT *, entry ->> 'tableName' AS source_table, 'ods_' || db || '_' || source_table AS table_name
    FROM (SELECT path, db, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM exports)
    WHERE source_table IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY path DESC, place DESC) = 1
), fields AS (
    SELECT table_name, position, field ->> 'name' AS column_name, field ->> 'type' AS column_type,
           coalesce(field ->> 'comment', '') AS column_comment,
           coalesce(field ->> 'nullable', 'true')::BOOLEAN AS nullable,
           coalesce(field ->> 'primaryKey', 'false')::BOOLEAN AS primary_key
    FROM (SELECT table_name, generate_subscripts(entry -> '$.fields[*]', 1) AS position,
                 unnest(entry -> '$.fields[*]') AS field FROM winners)
)
SELECT table_name, coalesce(position, 0)::INT AS position, 'ODS' AS layer, db AS source_db, source_table,
       coalesce(entry ->> 'comment', '') AS logic_summary, '订单业务单元-po' AS group_tag,
       column_name, column_type, column_comment, nullable, primary_key
FROM winners LEFT JOIN fields USING (table_name)
"""

ER_RELATIONS = f"""{_WITH_EXPORTS}, ports AS (
    SELECT path, db, listed, edge_no, coalesce(replace(edge ->> '$.label.text', ' ', ''), '1:n') AS stated,
           unnest(['forward', 'reverse']) AS direction,
           string_split(unnest([edge ->> '$.source.port', edge ->> '$.target.port']), '-') AS pieces
    FROM (SELECT *, generate_subscripts(edges, 1)::INT AS edge_no, unnest(edges) AS edge FROM exports)
), ends AS (
    SELECT *, array_to_string(pieces[2:-2], '-') AS bare, list_contains(listed, bare) AS is_listed,
           concat_ws('_', 'ods', if(is_listed, db, pieces[1]), bare) AS name
    FROM ports WHERE len(pieces) >= 3 AND pieces[1] != '' AND bare != '' AND pieces[-1] != ''
)
SELECT path, edge_no, own.direction, own.name AS table_name, other.name AS target_table,
       concat(own.name, '.', own.pieces[-1], ' = ', other.name, '.', other.pieces[-1]) AS join_on,
       if(own.direction = 'forward', own.stated, array_to_string(list_reverse(string_split(own.stated, ':')), ':'))
           AS cardinality
FROM ends own JOIN ends other USING (path, edge_no) WHERE own.direction != other.direction AND own.is_listed
"""

HARVESTED_COLUMNS = f"""{_WITH_DOCUMENTS}, asked AS (
    SELECT entry ->> 'name' AS source_db, entry ->> '$.tables[*]' AS listed
    FROM (SELECT unnest(document -> '$.databases[*]') AS entry FROM json_documents WHERE starts_with(path, 'config/'))
    WHERE source_db IN (SELECT table_schema FROM info_column)
), selected AS (
    SELECT source_db, unnest(listed) AS source_table FROM asked
    UNION SELECT source_db, table_name FROM asked JOIN info_column ON table_schema = source_db WHERE len(listed) = 0
), winners AS (
    SELECT *, 'ods_' || source_db || '_' || source_table AS name FROM selected WHERE source_table IS NOT NULL
    QUALIFY source_db = max(source_db) OVER (PARTITION BY name)
)
SELECT name AS table_name,
       (count(ordinal_position) OVER (PARTITION BY name ORDER BY ordinal_position))::INT AS position,
       source_db, source_table, column_name, data_type AS column_type, column_default,
       nullif(column_comment, '') AS column_comment, column_key = 'PRI' AS is_primary,
       is_nullable = 'YES' AS nullable
FROM winners LEFT JOIN info_column i ON i.table_schema = source_db AND i.table_name = source_table
"""

SCRIPT_LINEAGE = f"""{_WITH_DOCUMENTS}{_SCRIPTS_CTE}
SELECT DISTINCT path, upstream_table, table_name, if(upstream_table = upstream[1], 'base', 'join') AS role
FROM (SELECT *, unnest(upstream) AS upstream_table FROM script_tables)
"""

SCRIPT_LINT_FINDINGS = rf"""{_WITH_DOCUMENTS}{_SCRIPTS_CTE}, outlined AS (
    SELECT *, concat(lower(array_to_string(regexp_extract_all(code, '(?i)\b(join|on|using)\b'), ' ')), ' join')
              AS join_words
    FROM scripts
)
SELECT path, 'select_star' AS violation FROM scripts WHERE regexp_matches(code, '(?i)(\bselect|\bdistinct|,|\.)\s*\*')
UNION ALL SELECT path, 'cartesian_join' FROM outlined
    WHERE regexp_matches(code, '(?i)\bcross\s+join\b') OR contains(join_words, 'join join')
UNION ALL SELECT path, 'no_partition_filter' FROM scripts WHERE NOT regexp_matches(code, '(?is)\bwhere\b.*\b_?pt\s*=')
UNION ALL SELECT path, 'non_ascii_name' FROM scripts WHERE strlen(code) != length(code)
"""

MERGED_CATALOG = f"""{WITH_CATALOG}{_SCRIPTS_CTE}, updates AS (
    SELECT * FROM script_tables WHERE len(upstream) > 0 QUALIFY path = max(path) OVER (PARTITION BY table_name)
), merged AS (
    SELECT table_name, if(table_name IN (SELECT table_name FROM catalog), 'replaced', 'added') AS origin,
           upper(string_split(table_name, '_')[1]) AS layer, upstream[1] AS base_table,
           list_filter(upstream, lambda name: name != upstream[1]) AS joined
    FROM updates
    UNION ALL
    SELECT table_name, 'kept', record ->> 'layer', record ->> 'base_table',
           list_filter(record ->> '$.joins[*].table', lambda name: name != '')
    FROM catalog ANTI JOIN updates USING (table_name)
)
SELECT * EXCLUDE (joined), coalesce(array_to_string(list_sort(list_distinct(joined)), ','), '') AS joined_tables
FROM merged
"""

UPSTREAM_TABLES = f"""{WITH_LINEAGE}
SELECT r.table_name, upstream AS upstream_table, hops, c.path IS NOT NULL AS in_catalog, c.layer AS upstream_layer
FROM reach r LEFT JOIN catalog c ON c.table_name = upstream WHERE upstream != r.table_name
"""

CHANGE_IMPACT = f"""{WITH_LINEAGE}
SELECT c.table_name, count(*) FILTER (hops = 1) AS direct_readers, count(hops) AS dependents,
       count(*) FILTER (d.layer IN ('DWS', 'ADS')) AS report_dependents, coalesce(max(hops), 0) AS max_hops
FROM catalog c
LEFT JOIN reach r ON r.upstream = c.table_name AND r.table_name != c.table_name
LEFT JOIN catalog d ON d.table_name = r.table_name
GROUP BY c.table_name
"""

BUILD_WAVES = f"""{WITH_LINEAGE}, cyclic AS (
    SELECT table_name FROM reach WHERE upstream = table_name
), statuses AS MATERIALIZED (
    SELECT table_name,
           CASE WHEN table_name IN (FROM cyclic) THEN 'cycle'
                WHEN table_name IN (SELECT table_name FROM reach WHERE upstream IN (FROM cyclic)) THEN 'blocked'
                ELSE 'ok' END AS status
    FROM catalog
), depths(table_name, wave) AS (
    SELECT table_name, 0 FROM statuses WHERE status = 'ok'
    UNION
    SELECT s.table_name, wave + 1
    FROM depths d JOIN reads r ON r.upstream = d.table_name JOIN statuses s ON s.table_name = r.table_name
    WHERE status = 'ok'
)
SELECT table_name, status, max(wave) AS wave FROM statuses LEFT JOIN depths USING (table_name) GROUP BY ALL
"""

STRONGLY_CONNECTED_COMPONENTS = f"""{WITH_LINEAGE}, mutual AS (
    SELECT there.table_name, min(there.upstream) AS smallest
    FROM reach there JOIN reach back ON back.table_name = there.upstream AND back.upstream = there.table_name
    GROUP BY ALL
), members AS MATERIALIZED (
    SELECT table_name, coalesce(smallest, table_name) AS unit_name, smallest IS NOT NULL AS on_cycle
    FROM catalog LEFT JOIN mutual USING (table_name)
), links AS MATERIALIZED (
    SELECT DISTINCT own.unit_name, other.unit_name AS upstream
    FROM reads JOIN members own USING (table_name) JOIN members other ON other.table_name = reads.upstream
    WHERE own.unit_name != other.unit_name
), depths(unit_name, wave) AS (
    SELECT unit_name, 0 FROM members
    UNION
    SELECT links.unit_name, wave + 1 FROM depths JOIN links ON links.upstream = depths.unit_name
)
SELECT table_name, unit_name, count(*) OVER (PARTITION BY unit_name) AS unit_size, on_cycle,
       (SELECT count(*) FROM links WHERE links.unit_name = members.unit_name) AS upstream_units,
       (SELECT max(wave) FROM depths WHERE depths.unit_name = members.unit_name) AS unit_wave
FROM members
"""

FIELD_ORIGINS = f"""{WITH_LINEAGE}, origins AS (
    SELECT DISTINCT ON (r.table_name) r.table_name, upstream AS origin_table, c.layer AS origin_layer, hops
    FROM (FROM reach UNION ALL SELECT table_name, table_name, 0 FROM catalog) r
    JOIN catalog c ON c.table_name = upstream
    WHERE list_contains(c.record ->> '$.columns[*].name', 'creator')
    ORDER BY r.table_name, hops, upstream
)
SELECT table_name, origin_table, origin_layer, hops
FROM catalog LEFT JOIN origins USING (table_name) WHERE layer IN ('DWS', 'ADS')
"""

JOIN_REACHABILITY = f"""{WITH_CATALOG}, safe_steps AS MATERIALIZED (
    SELECT own.table_name, other.table_name AS upstream
    FROM declared_relations JOIN catalog own USING (table_name)
    JOIN catalog other ON other.table_name = (relation ->> 'target') AND other.group_id = own.group_id
    WHERE (relation ->> 'cardinality') IN ('1:1', 'n:1')
){_REACHABILITY_CTE.format(steps="safe_steps")}
SELECT table_name AS base_table, upstream AS joined_table, group_id, hops
FROM reach JOIN catalog USING (table_name) WHERE upstream != table_name
"""

RELATED_CLUSTERS = f"""{WITH_CATALOG}, links AS MATERIALIZED (
    SELECT unnest([d.table_name, c.table_name]) AS one, unnest([c.table_name, d.table_name]) AS other
    FROM declared_relations d JOIN catalog c ON c.table_name = (relation ->> 'target')
), smallest(table_name, cluster_name) USING KEY (table_name) AS (
    SELECT table_name, table_name FROM catalog
    UNION ALL
    SELECT other, min(s.cluster_name)
    FROM smallest s JOIN links ON one = s.table_name JOIN recurring.smallest known ON known.table_name = other
    WHERE s.cluster_name < known.cluster_name GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY cluster_name) AS cluster_size FROM smallest
"""

SOURCE_SCOPES = f"""{WITH_CATALOG}
SELECT m.table_name AS model, s.table_name AS source_name, group_id,
       bool_or(r.upstream IS NOT NULL) OVER (PARTITION BY m.table_name) AS narrowed,
       coalesce(array_to_string(list_filter(s.record ->> '$.columns[*].name', lambda name: name != ''), ', '), '')
           AS allowed_columns
FROM catalog m JOIN catalog s USING (group_id)
LEFT JOIN reads r ON r.table_name = m.table_name AND r.upstream = s.table_name
WHERE m.table_name[:4] IN ('dwd_', 'dwm_') AND starts_with(s.path, 'metadata/source_db/')
QUALIFY r.upstream IS NOT NULL OR NOT narrowed
"""

_LAYERING_VIOLATION_CASE = """CASE WHEN u.layer IS NULL THEN 'missing_upstream'
    WHEN t.layer IN ('DWD', 'DWM') AND u.layer != 'ODS' THEN 'wide_not_on_ods'
    WHEN t.layer IN ('DWS', 'ADS') AND u.layer = 'ODS' THEN 'report_on_ods'
    WHEN t.layer IN ('DWS', 'ADS') AND u.layer NOT IN ('DWD', 'DWM', 'DIM') THEN 'report_not_on_wide' END"""

LAYERING_VIOLATIONS = f"""{WITH_CATALOG}
SELECT t.table_name, upstream AS upstream_table, t.layer, u.layer AS upstream_layer, {_LAYERING_VIOLATION_CASE} AS violation
FROM reads JOIN catalog t USING (table_name) LEFT JOIN catalog u ON u.table_name = upstream
WHERE violation IS NOT NULL
"""

SCRIPT_LAYERING_VIOLATIONS = f"""{WITH_CATALOG}{_SCRIPTS_CTE}, script_reads AS (
    SELECT DISTINCT path, table_name, unnest(upstream) AS upstream_table,
           upper(string_split(table_name, '_')[1]) AS layer
    FROM script_tables
), known AS (
    SELECT table_name, layer FROM script_reads
    UNION SELECT table_name, layer FROM catalog ANTI JOIN script_reads USING (table_name)
)
SELECT t.*, u.layer AS upstream_layer, {_LAYERING_VIOLATION_CASE} AS violation
FROM script_reads t LEFT JOIN known u ON u.table_name = upstream_table WHERE violation IS NOT NULL
"""

GROUP_VIOLATIONS = f"""{WITH_CATALOG}, memberships(violation, subject, member) AS (
    SELECT 'mixed_groups', w.table_name, u.group_id
    FROM reads JOIN catalog w USING (table_name) JOIN catalog u ON u.table_name = upstream
    WHERE w.layer IN ('DWD', 'DWM') AND u.layer = 'ODS' AND u.group_id != 'default'
    UNION
    SELECT 'several_wide_tables', group_id, table_name FROM catalog
    WHERE layer IN ('DWD', 'DWM') AND group_id != 'default'
)
SELECT violation, subject, count(*)::INT AS member_count, string_agg(member, ',' ORDER BY member) AS members
FROM memberships GROUP BY ALL HAVING count(*) > 1
"""

CONVENTION_VIOLATIONS = f"""{WITH_CATALOG}, facts AS (
    SELECT *, layer IN ('DWD', 'DWM', 'DIM', 'DWS', 'ADS') AS is_model, table_name[-3:] IN ('_df', '_di') AS suffixed,
           list_transform(fields, lambda f: coalesce(f ->> 'name', '')) AS names
    FROM catalog
), findings(table_name, violation) AS (
    SELECT table_name, 'prefix' FROM facts WHERE starts_with(table_name, lower(record ->> 'layer') || '_') IS NOT TRUE
    UNION ALL SELECT table_name, 'suffix' FROM facts WHERE if(suffixed, layer = 'ODS', is_model)
    UNION ALL SELECT table_name, 'leading_columns' FROM facts WHERE is_model AND names[:2] != ['_pt', 'pur_id']
    UNION ALL SELECT table_name, 'audit_columns' FROM facts
        WHERE is_model AND NOT list_has_all(names, ['create_time', 'modify_time'])
    UNION ALL SELECT table_name, 'column_name' FROM catalog_fields
        WHERE regexp_full_match(field ->> 'name', '_pt|[a-z][a-z0-9_]*') IS NOT TRUE
    UNION ALL SELECT table_name, 'column_type' FROM catalog_fields JOIN facts USING (table_name)
        WHERE is_model AND (field ->> 'name') IS DISTINCT FROM '_pt'
          AND (field ->> 'primary_key') IS DISTINCT FROM 'true'
          AND replace(coalesce(field ->> 'type', ''), ' ', '')
              NOT IN ('Int32', 'Int64', 'Decimal(30,10)', 'String', 'DateTime')
)
SELECT table_name, violation, count(*)::INT AS offences FROM findings GROUP BY ALL
"""

COMMENT_GAPS = rf"""{WITH_CATALOG}
SELECT table_name, layer,
       regexp_matches(concat(record ->> 'logic_summary', record ->> 'description'), '[^ \t\r\n]') AS table_commented,
       len(fields)::INT AS column_count,
       len(list_filter(fields, lambda f: regexp_matches(f ->> 'comment', '[^ \t\r\n]') IS NOT TRUE))::INT
           AS uncommented_columns,
       (column_count - uncommented_columns) / nullif(column_count, 0) AS coverage
FROM catalog WHERE NOT table_commented OR uncommented_columns > 0
"""

BROKEN_COLUMN_REFS = rf"""{WITH_CATALOG}, mentions AS (
    SELECT model, string_split(unnest(regexp_extract_all(condition, '\w+\.\w+')), '.') AS words
    FROM (SELECT table_name AS model, unnest(record ->> '$.joins[*].on') AS condition FROM catalog)
)
SELECT DISTINCT model, words[1] AS ref_table, words[2] AS ref_column,
       if(path IS NULL, 'unknown_table', 'unknown_column') AS violation
FROM mentions LEFT JOIN catalog ON table_name = words[1]
WHERE NOT regexp_matches(words[1], '^\d') AND list_contains(record ->> '$.columns[*].name', words[2]) IS NOT TRUE
"""

BROKEN_RELATIONS = f"""{WITH_CATALOG}, stated AS (
    SELECT table_name, position, relation ->> 'target' AS target_table,
           coalesce(relation ->> 'cardinality', '1:n') AS cardinality
    FROM declared_relations
), checked AS (
    SELECT s.*,
           CASE WHEN count(c.path) = 0 THEN 'missing_target'
                WHEN count(back.position) = 0 THEN 'no_reverse'
                WHEN NOT bool_or(string_split(back.cardinality, ':') = list_reverse(string_split(s.cardinality, ':')))
                THEN 'cardinality_clash' END AS violation
    FROM stated s LEFT JOIN catalog c ON c.table_name = s.target_table
    LEFT JOIN stated back ON back.table_name = s.target_table AND back.target_table = s.table_name
    GROUP BY s.table_name, s.position, s.target_table, s.cardinality
)
SELECT * FROM checked WHERE violation IS NOT NULL
"""
