"""DuckDB SQL equivalents of the landing jobs."""

_SYNCED_TABLES = (
    "po_order",
    "po_order_item",
    "po_order_item_detail",
    "shipments",
    "shipments_item",
    "mall_product",
    "platform_user",
)

STANDARD_PRODUCTS = """
SELECT id, product_name, category_name, brand, TRY_CAST(market_price::VARCHAR AS DECIMAL(30,10)) AS market_price,
       pack_size, warranty_period::BIGINT AS warranty_period, is_deleted::BIGINT AS is_deleted
FROM mall_product
"""

_PROFILE_TEMPLATE = """
SELECT 'ods_trade_{table}' AS table_name, column_name, position,
       CASE WHEN column_type = 'INTEGER' THEN 'Int32'
            WHEN column_type LIKE '%INT' THEN 'Int64'
            WHEN column_type = 'VARCHAR' THEN 'String'
            WHEN column_type = 'TIMESTAMP' THEN 'DateTime'
            ELSE 'Decimal(30,10)' END AS warehouse_type,
       CASE '{table}' WHEN 'platform_user' THEN 'EXISTING' ELSE 'NEW' END AS status,
       (SELECT count(*) FROM {table}) AS row_count, (SELECT count(*) FROM {table}) - filled AS null_count
FROM (SELECT column_name, column_type, (row_number() OVER ())::INT AS position FROM (DESCRIBE {table}))
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({rows})) ON COLUMNS(*) INTO NAME column_name VALUE filled)
     USING (column_name)
"""

LANDED_COLUMN_PROFILE = "UNION ALL".join(
    _PROFILE_TEMPLATE.format(
        table=table,
        rows=STANDARD_PRODUCTS if table == "mall_product" else f"FROM {table}",
    )
    for table in _SYNCED_TABLES
)

COPIED_ORDERS = """
SELECT id AS order_id, code AS order_code, purchaser_id AS tenant_id, status AS order_status,
       tax_included_amount::DECIMAL(30,10) AS order_amount, remark, order_time, version AS row_version,
       is_deleted::BIGINT AS is_deleted
FROM po_order
"""

# Diff each nightly full snapshot against the previous night's, row by row.
RANGE_CHANGES = """
WITH nights AS (
    SELECT DATE '2024-06-29' + n::INT AS sync_date FROM range(4) AS numbers(n)
), states AS (
    FROM nights JOIN (FROM po_order UNION ALL BY NAME FROM po_order_extract) ON pt IS NULL OR pt <= sync_date
    QUALIFY row_number() OVER (PARTITION BY sync_date, id ORDER BY version DESC, pt DESC NULLS LAST) = 1
), copies(sync_date, source_table, id, amount, content) AS MATERIALIZED (
    SELECT sync_date, 'po_order', id, tax_included_amount, json_array(*COLUMNS(* EXCLUDE (sync_date, pt)))
    FROM states WHERE is_deleted = 0
    UNION ALL
    SELECT sync_date, 'po_order_item', id, price, to_json(line)
    FROM nights JOIN po_order_item line ON create_time IS NULL OR create_time < sync_date + 1
), earlier AS (
    SELECT sync_date + 1 AS sync_date, source_table, id, content AS old FROM copies WHERE sync_date < DATE '2024-07-02'
)
SELECT sync_date, source_table, id // 10000 - (id % 10000 < 0)::INT AS range_id,
       count(*) FILTER (old IS NULL) AS inserted_rows, count(*) FILTER (old != content) AS updated_rows,
       count(*) FILTER (content IS NULL) AS removed_rows, bool_or(old IS DISTINCT FROM content) AS rewritten,
       count(content) AS row_count, coalesce(sum(amount), 0)::DECIMAL(30,10) AS amount_total
FROM copies FULL JOIN earlier USING (sync_date, source_table, id) GROUP BY ALL
"""
