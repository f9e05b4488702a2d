"""DuckDB SQL equivalents of the order history jobs."""

_WITH_LOG = """
WITH log AS (
    SELECT pt AS _pt, purchaser_id::VARCHAR AS pur_id, id AS order_id, version, status,
           tax_included_amount::DECIMAL(30,10) AS tax_included_amount, modify_time,
           is_deleted::BIGINT AS is_deleted
    FROM po_order_extract
)"""

WITH_VERSIONS = """
WITH versions AS (
    SELECT * REPLACE (tax_included_amount::DECIMAL(30,10) AS tax_included_amount, is_deleted::BIGINT AS is_deleted),
           purchaser_id::VARCHAR AS pur_id, id AS order_id
    FROM (FROM po_order UNION ALL BY NAME FROM po_order_extract)
)"""

# Each date's snapshot is computed independently here, whereas the jobs derive all dates from validity intervals.
_WITH_SNAPSHOTS = f"""{WITH_VERSIONS}, states AS (
    SELECT _pt, versions.*
    FROM (SELECT DATE '2024-07-01' + n::INT AS _pt FROM range(14) AS days(n))
    JOIN versions ON pt IS NULL OR pt <= _pt
    QUALIFY row_number() OVER (PARTITION BY _pt, id ORDER BY version DESC, pt DESC NULLS LAST) = 1
), snapshots AS (
    SELECT * FROM states WHERE is_deleted = 0
)"""

ONE_DELIVERY = f"{_WITH_LOG} SELECT * FROM log WHERE _pt = DATE '2024-07-08'"

LOG_AFTER_RERUNS = f"""{_WITH_LOG}
SELECT * EXCLUDE (modify_time) FROM log WHERE _pt NOT IN (DATE '2024-07-05', DATE '2024-07-06')
UNION ALL
SELECT DISTINCT * EXCLUDE (modify_time) FROM log WHERE _pt = DATE '2024-07-05' AND is_deleted = 0
"""

ROWS_AROUND_EXPIRY = """
SELECT pt AS _pt, pt + 7 <= DATE '2024-07-14' AS expired, count(*) AS rows_before,
       count(*) FILTER (pt + 7 > DATE '2024-07-14') AS rows_after
FROM po_order_extract GROUP BY pt
"""

ORDER_SNAPSHOTS = f"""{_WITH_SNAPSHOTS}
SELECT _pt, pur_id, order_id, version, status, tax_included_amount, modify_time
FROM snapshots WHERE _pt >= DATE '2024-07-12'
"""

SNAPSHOT_DIFFERENCES = f"""{_WITH_SNAPSHOTS}
SELECT CASE WHEN n.id IS NULL THEN o.pur_id ELSE n.pur_id END AS pur_id, coalesce(n.id, o.id) AS order_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.status AS old_status, n.status AS new_status,
       o.tax_included_amount AS old_amount, n.tax_included_amount AS new_amount
FROM (FROM snapshots WHERE _pt = DATE '2024-07-07') o
FULL JOIN (FROM snapshots WHERE _pt = DATE '2024-07-14') n ON n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL OR o.status IS DISTINCT FROM n.status
   OR o.tax_included_amount IS DISTINCT FROM n.tax_included_amount
"""

DAILY_STATUS_SUMMARY = f"""{_WITH_SNAPSHOTS}
SELECT _pt, pur_id, status, count(*) AS order_count,
       coalesce(sum(tax_included_amount), 0)::DECIMAL(30,10) AS total_amount
FROM snapshots GROUP BY ALL
"""

ORDER_INCREMENTS = f"""{_WITH_LOG}
SELECT log.* REPLACE (modify_time::DATE AS _pt), log._pt AS delivered_on
FROM log WHERE modify_time >= TIMESTAMP '2024-07-01' AND modify_time < TIMESTAMP '2024-07-15'
QUALIFY row_number() OVER (PARTITION BY modify_time::DATE, order_id ORDER BY version DESC, log._pt DESC) = 1
"""

MERGED_ORDERS = f"""{WITH_VERSIONS}
SELECT id, purchaser_id, version, status, tax_included_amount, remark, modify_time, is_deleted, pt AS source_pt,
       CASE WHEN pt IS NULL THEN 'kept' WHEN id IN (SELECT id FROM po_order) THEN 'replaced' ELSE 'inserted' END
           AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pt DESC NULLS LAST, version DESC) = 1
"""

AUDITED_ORDERS = f"""{WITH_VERSIONS}, runs AS (
    SELECT *, coalesce(pt, DATE '2024-06-30') + TIME '23:59:59' AS run_time,
           to_json(struct_pack(pur_id, status, tax_included_amount, remark, is_deleted))::VARCHAR AS tracked
    FROM versions WHERE pt IS NULL OR pt > DATE '2024-06-30'
    QUALIFY row_number() OVER (PARTITION BY id, pt ORDER BY version DESC) = 1
), compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY run_time) AS changed FROM runs
)
SELECT pur_id, order_id, status, tax_included_amount, remark, is_deleted,
       min(run_time) OVER own AS create_time, max(CASE WHEN changed THEN run_time END) OVER own AS modify_time
FROM compared WINDOW own AS (PARTITION BY id)
QUALIFY run_time = max(run_time) OVER own
"""
