"""DuckDB SQL equivalents of the published models."""

STATUS_LABEL = """CASE {} WHEN 'DRAFT' THEN '草稿' WHEN 'NEW' THEN '新建' WHEN 'CONFIRMED' THEN '已确认'
    WHEN 'PROCESSED' THEN '已处理' WHEN 'DONE' THEN '已完成' WHEN 'CANCEL' THEN '已取消'
    WHEN 'REJECTED' THEN '已拒绝' ELSE '未知' END"""

# Common table expressions (CTEs) shared by several queries.
WITH_LINES = """
WITH live_lines AS (
    SELECT *, purchaser_id::VARCHAR AS pur_id,
           coalesce(round(price::DECIMAL(24,4) * quantity, 2), 0)::DECIMAL(18,2) AS amount
    FROM po_order_item WHERE is_deleted = 0
)"""

WITH_SALES = f"""{WITH_LINES}, sales AS (
    SELECT DATE '2024-06-30' AS _pt, l.pur_id, l.id AS order_item_id, l.order_id, o.customer_id, l.product_id,
           p.product_name, p.category_name, {STATUS_LABEL.format("o.status")} AS order_status_desc,
           coalesce(trunc(l.quantity), 0)::BIGINT AS quantity, coalesce(l.price, 0)::DECIMAL(30,10) AS price,
           l.amount::DECIMAL(30,10) AS item_total_amount, o.order_time
    FROM live_lines l JOIN po_order o ON o.id = l.order_id LEFT JOIN mall_product p ON p.id = l.product_id
)"""

_WITH_REPORTS = f"""{WITH_SALES}, detail AS (
    SELECT * EXCLUDE (order_item_id, product_id) FROM sales WHERE category_name IN ('手机', '家电')
), summary AS (
    SELECT _pt, pur_id, customer_id, category_name, sum(item_total_amount)::DECIMAL(30,10) AS total_sales_amount,
           count(DISTINCT order_id) AS total_orders, max(order_time) AS latest_order_time
    FROM sales GROUP BY ALL HAVING sum(item_total_amount) > 1000
)"""

SALES_WIDE = f"{WITH_SALES} SELECT * FROM sales"
SALES_DETAIL = f"{_WITH_REPORTS} SELECT * FROM detail"
SALES_SUMMARY = f"{_WITH_REPORTS} SELECT * FROM summary"

CONTROL_TOTALS = f"""{_WITH_REPORTS}
SELECT 'dwd_mall_sales_detail_df' AS table_name, 'DWD' AS layer, count(*) AS row_count,
       count(DISTINCT pur_id) AS tenant_count, coalesce(sum(item_total_amount), 0)::DECIMAL(30,10) AS total_amount
FROM sales
UNION ALL SELECT 'dws_mall_sales_item_df', 'DWS', count(*), count(DISTINCT pur_id),
                 coalesce(sum(item_total_amount), 0)::DECIMAL(30,10) FROM detail
UNION ALL SELECT 'ads_mall_sales_summary_df', 'ADS', count(*), count(DISTINCT pur_id),
                 coalesce(sum(total_sales_amount), 0)::DECIMAL(30,10) FROM summary
UNION ALL SELECT 'ods_mall_orders', 'ODS', count(*), NULL, NULL FROM po_order
UNION ALL SELECT 'ods_mall_order_items', 'ODS', count(*), NULL, NULL FROM po_order_item
UNION ALL SELECT 'ods_mall_products', 'ODS', count(*), NULL, NULL FROM mall_product
"""

ORDER_FACTS = f"""{WITH_LINES}, details AS (
    SELECT * FROM po_order_item_detail WHERE is_deleted = 0
    QUALIFY id = max(id) OVER (PARTITION BY order_item_id)
)
SELECT DATE '2024-06-30' AS _pt, l.pur_id, l.id AS order_item_id, l.order_id, l.status,
       coalesce(l.quantity, 0)::DECIMAL(30,10) AS quantity, coalesce(l.price, 0)::DECIMAL(30,10) AS price,
       l.create_time, o.code AS order_code, o.status AS order_status, o.create_time AS order_create_time,
       o.customer_id, o.currency, d.id AS detail_id, d.name AS detail_name, d.materiel_category_name, d.brand,
       d.spec, d.unit_name
FROM live_lines l
LEFT JOIN po_order o ON o.id = l.order_id AND o.is_deleted = 0
LEFT JOIN details d ON d.order_item_id = l.id
"""

SHIPPING_FACTS = """
SELECT DATE '2024-06-30' AS _pt, l.purchaser_id::VARCHAR AS pur_id, l.id AS shipment_item_id, l.shipments_id,
       l.order_item_id, coalesce(l.send_count, 0)::DECIMAL(30,10) AS send_count,
       coalesce(round(l.tax_included_price::DECIMAL(24,4) * l.send_count, 2), 0)::DECIMAL(30,10) AS send_amount,
       CASE l.receive_status WHEN 0 THEN '未收货' WHEN 1 THEN '部分收货' WHEN 2 THEN '全部收货' ELSE '未知' END
           AS receive_status_desc,
       s.code AS shipment_code, s.supplier_id, s.express_name, s.send_time, s.arrive_time,
       CASE s.receive_status WHEN 0 THEN '待收货' WHEN 1 THEN '已收货' WHEN 2 THEN '已拒收' ELSE '未知' END
           AS shipment_receive_status_desc
FROM shipments_item l LEFT JOIN shipments s ON s.id = l.shipments_id AND s.is_deleted = 0
WHERE l.is_deleted = 0
"""

USER_DIMENSION = """
SELECT DATE '2024-06-30' AS _pt, tenant_id::VARCHAR AS pur_id, id AS user_id, coalesce(name, '未知') AS user_name,
       coalesce(org_code, '未知') AS org_code, create_time
FROM platform_user WHERE is_deleted = 0
"""

ORDER_DETAIL = f"""
SELECT DATE '2024-06-30' AS _pt, l.purchaser_id::VARCHAR AS pur_id,
       l.id AS line_id, l.order_id AS line_order_id, l.purchaser_id AS line_purchaser_id,
       l.supplier_id AS line_supplier_id, l.product_id AS line_product_id, l.serial_code AS line_serial_code,
       l.quantity::DECIMAL(30,10) AS line_quantity, l.cancel_count::DECIMAL(30,10) AS line_cancel_count,
       l.price::DECIMAL(30,10) AS line_price, l.tax_point::DECIMAL(30,10) AS line_tax_point,
       l.status AS line_status, l.remark AS line_remark, l.estimated_arrive_time AS line_estimated_arrive_time,
       l.create_time AS line_create_time, l.modify_time AS line_modify_time,
       l.is_deleted::BIGINT AS line_is_deleted, {STATUS_LABEL.format("l.status")} AS line_status_desc,
       o.id AS head_id, o.code AS head_code, o.purchaser_id AS head_purchaser_id,
       o.supplier_id AS head_supplier_id, o.customer_id AS head_customer_id, o.status AS head_status,
       o.send_status::BIGINT AS head_send_status, o.receive_status::BIGINT AS head_receive_status,
       o.audit_status::BIGINT AS head_audit_status,
       o.tax_included_amount::DECIMAL(30,10) AS head_tax_included_amount,
       o.freight_price::DECIMAL(30,10) AS head_freight_price, o.currency AS head_currency,
       o.base_exchange_rate::DECIMAL(30,10) AS head_base_exchange_rate, o.account_period AS head_account_period,
       o.remark AS head_remark, o.extend_content AS head_extend_content, o.creator AS head_creator,
       o.modifier AS head_modifier, o.order_time AS head_order_time, o.create_time AS head_create_time,
       o.modify_time AS head_modify_time, o.version AS head_version, o.is_deleted::BIGINT AS head_is_deleted,
       {STATUS_LABEL.format("o.status")} AS head_status_desc
FROM po_order_item l JOIN po_order o ON o.id = l.order_id
WHERE l.is_deleted = 0
"""

CREATOR_REPORT = f"""{WITH_LINES}
SELECT DATE '2024-06-30' AS _pt, l.pur_id, l.id AS order_item_id, l.order_id, o.code AS order_code, o.creator,
       u.name AS creator_name
FROM live_lines l JOIN po_order o ON o.id = l.order_id LEFT JOIN platform_user u ON u.id = o.creator
UNION ALL
SELECT DATE '2024-06-29', l.pur_id, l.id, l.order_id, o.code, o.creator, NULL
FROM live_lines l JOIN po_order o ON o.id = l.order_id
WHERE l.create_time < TIMESTAMP '2024-06-30 00:00:00'
"""

# This query computes all dates at once, whereas the job carries audit timestamps forward between nightly runs.
NIGHTLY_LINE_STATES = f"""{WITH_LINES}, states AS (
    SELECT _pt, versions.*
    FROM (SELECT DATE '2024-07-07' + n::INT AS _pt FROM range(8) AS nights(n))
    JOIN (FROM po_order UNION ALL BY NAME FROM po_order_extract) AS versions ON pt IS NULL OR pt <= _pt
    QUALIFY row_number() OVER (PARTITION BY _pt, id ORDER BY version DESC, pt DESC NULLS LAST) = 1
), held AS (
    SELECT _pt, l.pur_id, l.id AS order_item_id, l.order_id, {STATUS_LABEL.format("o.status")} AS order_status_desc,
           l.amount::DECIMAL(30,10) AS item_total_amount, o.tax_included_amount::DECIMAL(30,10) AS order_amount
    FROM live_lines l JOIN states o ON o.id = l.order_id
), compared AS (
    SELECT *, order_status_desc IS DISTINCT FROM lag(order_status_desc) OVER line
              OR order_amount IS DISTINCT FROM lag(order_amount) OVER line AS is_changed
    FROM held WINDOW line AS (PARTITION BY order_item_id ORDER BY _pt)
)
SELECT * EXCLUDE (is_changed), min(_pt) OVER line + TIME '23:59:59' AS create_time,
       max(_pt) FILTER (is_changed) OVER line + TIME '23:59:59' AS modify_time
FROM compared WINDOW line AS (PARTITION BY order_item_id ORDER BY _pt) QUALIFY _pt > DATE '2024-07-07'
"""

# Fully recompute the summary for each date and compare it with the previous day's.
_STATUS_CHANGES_TEMPLATE = f""", nights AS (
    SELECT DATE '{{first}}' + n::INT AS _pt FROM range({{nights}}) AS numbers(n)
), states AS (
    SELECT _pt, id, {STATUS_LABEL.format("status")} AS order_status_desc
    FROM nights JOIN (FROM po_order UNION ALL BY NAME FROM po_order_extract) ON pt IS NULL OR pt <= _pt
    QUALIFY row_number() OVER (PARTITION BY _pt, id ORDER BY version DESC, pt DESC NULLS LAST) = 1
), rebuilt AS MATERIALIZED (
    SELECT _pt, pur_id, order_status_desc, count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
           sum(amount) AS total_sales_amount
    FROM states JOIN {{lines}} GROUP BY ALL
), every_night AS (
    SELECT _pt, pur_id, order_status_desc, sum(line_count)::BIGINT AS line_count,
           sum(total_orders)::BIGINT AS total_orders, sum(total_sales_amount)::DECIMAL(30,10) AS total_sales_amount
    FROM (FROM rebuilt UNION ALL SELECT nights._pt, pur_id, order_status_desc, 0, 0, 0 FROM nights, rebuilt)
    GROUP BY ALL
)
FROM every_night
QUALIFY [line_count, total_orders, total_sales_amount] != coalesce(lag([line_count, total_orders, total_sales_amount])
    OVER (PARTITION BY pur_id, order_status_desc ORDER BY _pt), [0, 0, 0])
"""

STATUS_SALES_CHANGES = WITH_LINES + _STATUS_CHANGES_TEMPLATE.format(
    first="2024-06-30", nights=15, lines="live_lines ON states.id = order_id"
)

LIVE_SALES_CHANGES = WITH_LINES.replace(
    " WHERE is_deleted = 0", ""
) + _STATUS_CHANGES_TEMPLATE.format(
    first="2024-06-28",
    nights=4,
    lines="""live_lines ON states.id = order_id AND (create_time IS NULL OR create_time::DATE <= _pt)
        AND (is_deleted = 0 OR modify_time::DATE > _pt)""",
)

SALES_BY_PERIOD = f"""{WITH_SALES}
SELECT pur_id, period, date_trunc(nullif(period, 'all'), order_time)::DATE AS period_start, count(*) AS line_count,
       sum(item_total_amount)::DECIMAL(30,10) AS total_sales_amount, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT product_id) AS product_count,
       max(order_time) AS latest_order_time
FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS period FROM sales) GROUP BY ALL
"""

WEEKLY_TURNOVER = f"""{WITH_SALES}, seen AS (
    SELECT DISTINCT pur_id, date_trunc('week', order_time)::DATE AS week_start,
           unnest(['customer_count', 'product_count']) AS metric, unnest([customer_id, product_id]) AS id
    FROM sales
), visits AS (
    SELECT *, week_start - lag(week_start) OVER own AS since, lead(week_start) OVER own - week_start AS until
    FROM seen WHERE id IS NOT NULL AND week_start IS NOT NULL
    WINDOW own AS (PARTITION BY pur_id, metric, id ORDER BY week_start)
), fates AS (
    SELECT pur_id, metric, week_start, if(since IS NULL, 'new', if(since = 7, 'retained', 'returned')) AS fate
    FROM visits
    UNION ALL SELECT pur_id, metric, week_start + 7, 'lost' FROM visits WHERE until IS DISTINCT FROM 7
)
SELECT pur_id, metric, week_start, count(*) FILTER (fate != 'lost') AS active, count(*) FILTER (fate = 'new') AS new,
       count(*) FILTER (fate = 'retained') AS retained, count(*) FILTER (fate = 'returned') AS returned,
       count(*) FILTER (fate = 'lost') AS lost
FROM fates WHERE week_start <= DATE '2024-06-30' GROUP BY ALL
"""
