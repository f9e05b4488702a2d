"""Extract the columns that load scripts select and write, and validate them against the catalog.

Scripts are tokenized into one row per token, and window functions determine which select list
and item each identifier belongs to. Aliases and qualifiers are not resolved.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.catalog.records import list_columns
from tierhouse.catalog.scripts import script_tables
from tierhouse.operators.graph import shortest_paths
from tierhouse.operators.joins import skew_aware_join
from tierhouse.runtime import materialize

# SQL keywords that can appear in a select list and are never column names.
KEYWORDS = """ALL AND ANY AS BETWEEN BY CASE CURRENT_DATE CURRENT_TIMESTAMP CURRENT_USER DISTINCT DIV ELSE END EXCEPT
    EXISTS FALSE FROM HAVING ILIKE IN INTERSECT INTERVAL IS LIKE LIMIT NOT NULL OR OVER REGEXP RLIKE SELECT THEN TRUE
    UNION WHEN WHERE""".split()
# Valid column names that count as keywords only next to an identifier or literal, where a column cannot appear.
SOFT_KEYWORDS = """ASC CURRENT DATE DAY DAYS DESC ESCAPE FIRST FOLLOWING GROUP HOUR HOURS IGNORE LAST MINUTE MINUTES
    MONTH MONTHS NULLS ORDER PARTITION PRECEDING QUARTER RANGE RESPECT ROW ROWS SECOND SECONDS TIME TIMESTAMP
    TIMESTAMP_NTZ TO UNBOUNDED WEEK WEEKS WITHIN YEAR YEARS""".split()


def audit_script_columns(scripts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per script and selected column not found in any of the script's input tables.

    The ``violation`` is ``unknown_column``, or ``unverifiable`` if an input table has no columns in the catalog.
    """
    clause = F.last(
        F.when(F.col("word").isin("SELECT", "FROM"), F.col("word")), ignorenulls=True
    ).over(_token_window())
    is_call_or_qualifier = (
        F.lead("word", default="").over(_token_window()).isin("(", ".")
    )
    is_column = (clause == "SELECT") & _is_column_candidate() & ~is_call_or_qualifier
    selected = (
        _tokenize(scripts)
        .withColumns(
            {
                "is_column": is_column,
                "is_alias": F.lag("word").over(_token_window()).eqNullSafe("AS"),
            }
        )
        .filter("name IS NOT NULL AND (is_column OR is_alias)")
        .groupBy("path", F.col("name").alias("column_name"))
        .agg(F.min_by("is_alias", "place").alias("is_defined_first"))
        .filter("NOT is_defined_first")
    )
    tables = materialize(script_tables(scripts))
    catalog_columns = materialize(_catalog_columns(catalog))
    selected = materialize(selected.join(tables, "path"))
    input_tables = tables.selectExpr("path", "explode(reads) AS described_by")
    unverifiable = skew_aware_join(
        input_tables,
        catalog_columns.select("described_by").distinct(),
        "described_by",
        "left_anti",
        "path",
    )
    return (
        selected.join(
            _resolve_column_tables(selected, "column_name", catalog_columns),
            ["path", "column_name"],
            "left_anti",
        )
        .join(
            unverifiable.selectExpr("path", "'unverifiable' AS doubt").distinct(),
            "path",
            "left",
        )
        .selectExpr(
            "path",
            "column_name",
            "table_name",
            "coalesce(doubt, 'unknown_column') AS violation",
        )
    )


def output_columns(scripts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``position`` and ``column_name`` of each item in each script's last top-level select list.

    For a plain column reference, ``described_by`` is the first input table containing the column, which
    supplies its standard type and comment. An expression without an alias has a null name.
    """
    items = materialize(_output_items(scripts).join(script_tables(scripts), "path"))
    first_match = F.min_by(
        F.struct("described_by", "warehouse_type", "column_comment"), "turn"
    ).alias("first")
    resolved = (
        _resolve_column_tables(items, "plain_column", _catalog_columns(catalog))
        .groupBy("path", "position")
        .agg(first_match)
    )
    return items.join(resolved, ["path", "position"], "left").select(
        "path", "position", "table_name", "column_name", "first.*"
    )


def output_inputs(scripts: DataFrame) -> DataFrame:
    """Return output column lineage as ``(path, column_name, input)``; ``input`` is null if there is none.

    Aliases defined with ``AS`` in any of the script's select lists are traced transitively to their
    inputs. The aliases are listed too, since they could also be columns of an input table.
    """
    named_outputs = _output_items(scripts).filter("column_name IS NOT NULL")
    alias_edges = _alias_definitions(scripts).selectExpr(
        "array(path, name) AS src", "array(path, mention) AS dst"
    )
    upstream_columns = shortest_paths(alias_edges).selectExpr(
        "src[0] AS path", "src[1] AS column_name", "dst[1] AS input"
    )
    outputs = materialize(
        named_outputs.selectExpr("path", "column_name", "plain_column AS input")
    )
    return outputs.union(
        upstream_columns.join(outputs, ["path", "column_name"], "left_semi")
    ).distinct()


def _alias_definitions(scripts: DataFrame) -> DataFrame:
    """Return ``(path, name, mention)`` for each select-list alias and each column its expression references."""
    word = F.col("word")
    depth_window = Window.partitionBy("path", "depth").orderBy("place")
    # AS introduces an alias only in a select list; directly inside parentheses it introduces a type, as in CAST.
    clause = F.last(
        F.when(word.isin("SELECT", "FROM", "("), word), ignorenulls=True
    ).over(depth_window)
    token_attributes = {
        "is_alias": (clause == "SELECT")
        & (F.lag("word").over(_token_window()) == "AS"),
        "item_start": F.max(F.when(word.isin("SELECT", ","), F.col("place"))).over(
            depth_window
        ),
        "is_mention": _is_column_candidate()
        & ~F.lead("word", default="").over(_token_window()).isin("(", ".")
        & (F.lag("word").over(_token_window()) != "AS"),
    }
    depth = F.count_if(word == "(").over(_token_window()) - F.count_if(
        word == ")"
    ).over(_token_window())
    identifiers = materialize(
        _tokenize(scripts)
        .withColumn("depth", depth)
        .withColumns(token_attributes)
        .filter("is_alias OR is_mention")
    )
    alias_spans = identifiers.filter("is_alias").selectExpr(
        "path", "name", "explode(sequence(item_start, place)) AS place"
    )
    column_refs = identifiers.filter("is_mention").selectExpr(
        "path", "place", "name AS mention"
    )
    return (
        alias_spans.dropna()
        .join(column_refs, ["path", "place"])
        .drop("place")
        .distinct()
    )


def _tokenize(scripts: DataFrame) -> DataFrame:
    """Return ``(path, place, word, name, is_keyword)`` per token; ``word`` is uppercased and ``name`` is unquoted."""
    tokens = F.regexp_extract_all("marked_code", F.lit(r"`[^`]*+`|\w++|\S"), 0)
    identifier = F.when(
        F.col("token").rlike(r"\A\w|(?s)\A`."), F.btrim("token", F.lit("`"))
    )
    exploded = scripts.select("path", F.posexplode(tokens).alias("place", "token"))
    word, prev_word, next_word = F.col("word"), *(
        shift("word", default="").over(_token_window()) for shift in (F.lag, F.lead)
    )

    def is_operand(token: Column) -> Column:
        return token.rlike(r"\A[\w`']") & ~token.isin(KEYWORDS)

    starts_window_frame = (
        word.isin("ROWS", "RANGE") & (prev_word == "(") & (next_word == "BETWEEN")
    )
    in_keyword_context = (
        is_operand(prev_word)
        | prev_word.isin(")", "END")
        | is_operand(next_word)
        | (next_word == "BY")
        | starts_window_frame
    )
    words = exploded.select(
        "path", "place", F.upper("token").alias("word"), identifier.alias("name")
    )
    return words.withColumn(
        "is_keyword",
        word.isin(KEYWORDS) | word.isin(SOFT_KEYWORDS) & in_keyword_context,
    )


def _token_window() -> WindowSpec:
    return Window.partitionBy("path").orderBy("place")


def _is_column_candidate() -> Column:
    return F.col("name").rlike(r"\A[^0-9]") & ~F.col("is_keyword")


def _output_items(scripts: DataFrame) -> DataFrame:
    """Return ``(path, position, plain_column, column_name)`` for each item in the last top-level select list."""

    def is_top_level(*words: str) -> Column:
        return (F.col("depth") == 0) & F.col("word").isin(*words)

    def running_count(condition: Column) -> Column:
        return F.count_if(condition).over(_token_window())

    select_start = F.max(F.when(is_top_level("SELECT"), F.col("place"))).over(
        Window.partitionBy("path")
    )
    is_delimiter = is_top_level("SELECT", ",") | is_top_level("DISTINCT") & (
        F.col("place") == F.col("start") + 1
    )
    # Encode each token as one character: c = column candidate, n = other name, a = AS, . = dot, ? = anything else.
    token_type = (
        F.when(F.col("word") == "AS", "a")
        .when(_is_column_candidate(), "c")
        .when(F.col("name").isNotNull(), "n")
    )
    token = F.struct(
        "place",
        token_type.when(F.col("word") == ".", ".").otherwise("?").alias("sign"),
        "name",
    )
    item_signature = F.array_join("item.sign", "")
    return (
        _tokenize(scripts)
        .withColumn(
            "depth",
            running_count(F.col("word") == "(") - running_count(F.col("word") == ")"),
        )
        .withColumn("start", select_start)
        .filter("place >= start")
        .withColumns(
            {
                "ends": running_count(is_top_level("FROM", ";")),
                "position": (running_count(is_top_level(",")) + 1).cast("int"),
            }
        )
        .filter("ends = 0")
        .groupBy("path", "position")
        .agg(F.array_sort(F.collect_list(F.when(~is_delimiter, token))).alias("item"))
        .withColumns(
            {
                "has_alias": item_signature.rlike("a[cn]$"),
                "is_plain": item_signature.rlike("^([cn][.])*c(a[cn])?$"),
            }
        )
        .selectExpr(
            "path",
            "position",
            "if(is_plain, try_element_at(item.name, if(has_alias, -3, -1)), NULL) AS plain_column",
            "if(has_alias, try_element_at(item.name, -1), plain_column) AS column_name",
        )
    )


def _catalog_columns(catalog: DataFrame) -> DataFrame:
    first_definition = F.min_by(
        F.struct("warehouse_type", "column_comment"), "position"
    ).alias("first")
    columns = (
        list_columns(catalog)
        .groupBy(F.col("table_name").alias("described_by"), "column_name")
        .agg(first_definition)
    )
    return columns.select("described_by", "column_name", "first.*")


def _resolve_column_tables(
    column_refs: DataFrame, name_col: str, catalog_columns: DataFrame
) -> DataFrame:
    """Join each column reference to every table in ``reads`` that contains it; ``turn`` is that table's index."""
    candidates = column_refs.select(
        "*", F.posexplode("reads").alias("turn", "described_by")
    ).drop("reads")
    return skew_aware_join(
        candidates,
        catalog_columns,
        {"described_by": "described_by", name_col: "column_name"},
        "inner",
        "path",
    )
