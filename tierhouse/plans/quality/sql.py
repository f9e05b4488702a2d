"""DuckDB SQL equivalents of the data quality checks."""

from tierhouse.plans.metadata.sql import WITH_CATALOG
from tierhouse.plans.quality.discovery import BUSINESS_TABLES

CARDINALITY_VIOLATIONS = """
WITH keys(join_name, side, key_value) AS (
    SELECT 'order_lines', 'left', id FROM po_order
    UNION ALL SELECT 'order_lines', 'right', order_id FROM po_order_item
    UNION ALL SELECT 'shipment_lines', 'left', id FROM shipments
    UNION ALL SELECT 'shipment_lines', 'right', shipments_id FROM shipments_item
    UNION ALL SELECT 'line_detail', 'left', id FROM po_order_item
    UNION ALL SELECT 'line_detail', 'right', order_item_id FROM po_order_item_detail
    UNION ALL SELECT 'shipped_detail', 'left', order_item_id FROM shipments_item
    UNION ALL SELECT 'shipped_detail', 'right', order_item_id FROM po_order_item_detail
    UNION ALL SELECT 'line_extract', 'left', order_id FROM po_order_item
    UNION ALL SELECT 'line_extract', 'right', id FROM po_order_extract
), counts AS (
    SELECT join_name, key_value, count(*) FILTER (side = 'left') AS left_rows,
           count(*) FILTER (side = 'right') AS right_rows
    FROM keys WHERE key_value IS NOT NULL GROUP BY ALL
)
SELECT *, left_rows * right_rows AS joined_rows FROM counts
WHERE (left_rows > 1 AND join_name IN ('order_lines', 'shipment_lines', 'line_detail'))
   OR (right_rows > 1 AND join_name IN ('line_detail', 'shipped_detail', 'line_extract'))
"""

_FOREIGN_KEY_CHECK_TEMPLATE = """
SELECT '{link}' AS link, c.id AS child_id,
       CASE WHEN c.{column} IS NULL THEN 'null_key'
            WHEN p.id IS NULL THEN 'orphan'
            WHEN c.purchaser_id IS DISTINCT FROM p.purchaser_id THEN 'tenant_mismatch'
            WHEN p.is_deleted IS DISTINCT FROM 0 THEN 'deleted_parent' END AS violation,
       c.{column} AS parent_id, c.purchaser_id AS child_tenant, p.purchaser_id AS parent_tenant
FROM {child} c LEFT JOIN {parent} p ON p.id = c.{column}
WHERE c.is_deleted = 0 AND violation IS NOT NULL
"""

FOREIGN_KEY_VIOLATIONS = "UNION ALL".join(
    _FOREIGN_KEY_CHECK_TEMPLATE.format(
        link=fk_name, child=child, column=column, parent=parent
    )
    for fk_name, child, column, parent in (
        ("line_order", "po_order_item", "order_id", "po_order"),
        ("detail_line", "po_order_item_detail", "order_item_id", "po_order_item"),
        ("shipped_header", "shipments_item", "shipments_id", "shipments"),
        ("shipped_line", "shipments_item", "order_item_id", "po_order_item"),
    )
)

HOT_KEYS = """
WITH cells AS (
    SELECT unnest(['order_id', 'purchaser_id', 'supplier_id', 'product_id']) AS key_column,
           unnest([order_id, purchaser_id, supplier_id, product_id]) AS key_value
    FROM po_order_item
)
SELECT key_column, key_value, count(*) AS row_estimate, (SELECT count(*) FROM po_order_item) AS total_rows
FROM cells GROUP BY key_column, key_value HAVING 100 * count(*) >= (SELECT count(*) FROM po_order_item)
"""

_UNLISTED_CODES_TEMPLATE = """
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS code, count(*) AS row_count
FROM {table} WHERE is_deleted = 0 AND ({column} IN ({listed})) IS NOT TRUE GROUP BY {column}
"""
_STATUSES = "'DRAFT', 'NEW', 'CONFIRMED', 'PROCESSED', 'DONE', 'CANCEL', 'REJECTED'"

UNLISTED_CODES = "UNION ALL".join(
    _UNLISTED_CODES_TEMPLATE.format(table=table, column=column, listed=valid_codes)
    for table, column, valid_codes in (
        ("po_order", "status", _STATUSES),
        ("po_order", "send_status", "0, 1, 2"),
        ("po_order", "receive_status", "0, 1, 2, 3"),
        ("po_order", "audit_status", "0, 1, 2, 3, 4"),
        ("po_order_item", "status", _STATUSES),
        ("shipments", "receive_status", "0, 1, 2"),
        ("shipments_item", "receive_status", "0, 1, 2"),
    )
)

_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table.name}', '{name}', '{dtype}', ({name}{" + 0" * (dtype == "double")})::VARCHAR, count(*)
    FROM {table.name} WHERE {name} IS NOT NULL GROUP BY {name}"""
    for table in BUSINESS_TABLES.values()
    for name, dtype, _ in table.columns
)

INCLUSION_DEPENDENCIES = f"""{WITH_CATALOG.replace("meta_file", "purchasing_meta_file")},
cells(owner, name, kind, value, occurrences) AS MATERIALIZED (
    FROM ({_VALUE_COUNTS})
), row_counts(owner, row_count) AS (
    FROM ({" UNION ALL ".join(f"SELECT '{name}', count(*) FROM {name}" for name in BUSINESS_TABLES)})
), profiles AS (
    SELECT owner, name, count(*) AS distinct_values, sum(occurrences) AS filled FROM cells GROUP BY ALL
), key_cells AS (
    SELECT cells.* FROM cells JOIN profiles USING (owner, name) JOIN row_counts USING (owner)
    WHERE distinct_values = row_count
), matches AS (
    SELECT c.owner, c.name, p.owner AS parent_table, p.name AS parent_column, count(*) AS matched_values,
           sum(c.occurrences) AS matched_rows
    FROM cells c JOIN key_cells p USING (kind, value) WHERE (c.owner, c.name) != (p.owner, p.name) GROUP BY ALL
)
SELECT owner AS child_table, name AS child_column, parent_table, parent_column, distinct_values, matched_values,
       matched_values / distinct_values AS containment, (filled - matched_rows)::BIGINT AS orphan_rows,
       CASE WHEN filled > distinct_values THEN 'n:1' ELSE '1:1' END AS cardinality,
       (SELECT first(relation ->> 'cardinality' ORDER BY position) FROM declared_relations
        WHERE table_name = 'ods_trade_' || owner AND (relation ->> 'on')
            = concat(table_name, '.', name, ' = ods_trade_', parent_table, '.', parent_column)) AS declared_cardinality
FROM matches JOIN profiles USING (owner, name) WHERE 10 * matched_values >= 9 * distinct_values
"""
