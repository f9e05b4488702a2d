"""DuckDB SQL equivalents of the reports."""

from tierhouse.plans.models.sql import STATUS_LABEL, WITH_LINES, WITH_SALES

_WITH_ORDERS = """
WITH live_orders AS (
    SELECT *, purchaser_id::VARCHAR AS pur_id,
           CASE WHEN base_exchange_rate > 0
                THEN round(tax_included_amount::DECIMAL(24,2) * base_exchange_rate, 2) END AS in_base_currency
    FROM po_order WHERE is_deleted = 0
)"""

_WITH_FULFILMENT = f"""{WITH_LINES}, shipped AS (
    SELECT i.*, s.send_time FROM shipments_item i JOIN shipments s ON s.id = i.shipments_id
    WHERE i.is_deleted = 0 AND s.is_deleted = 0
), fulfilment AS (
    SELECT l.id, l.pur_id, l.supplier_id, l.order_id, l.amount, coalesce(l.quantity, 0) AS ordered,
           coalesce(sum(s.send_count), 0) AS sent, count(DISTINCT s.shipments_id) AS shipment_count,
           max(s.send_time) AS last_send_time,
           coalesce(sum(round(s.tax_included_price::DECIMAL(24,4) * s.send_count, 2)), 0) AS sent_amount
    FROM live_lines l LEFT JOIN shipped s ON s.order_item_id = l.id AND s.purchaser_id = l.purchaser_id
    GROUP BY ALL
)"""

OPEN_ORDERS = f"""{_WITH_ORDERS}
SELECT DATE '2024-06-30' AS _pt, pur_id, id AS order_id, code AS order_code, status AS order_status,
       tax_included_amount::DECIMAL(30,10) AS order_amount, supplier_id, order_time
FROM live_orders WHERE status IN ('NEW', 'CONFIRMED', 'PROCESSED') AND audit_status = 3 AND send_status IN (0, 1)
"""

STATUS_LABELS = f"""
SELECT id AS order_id, {STATUS_LABEL.format("status")} AS status_desc,
       CASE send_status WHEN 0 THEN '未发货' WHEN 1 THEN '部分发货' WHEN 2 THEN '全部发货' ELSE '未知' END
           AS send_status_desc,
       CASE receive_status WHEN 0 THEN '待收货' WHEN 1 THEN '部分收货' WHEN 2 THEN '全部收货'
            WHEN 3 THEN '全部取消' ELSE '未知' END AS receive_status_desc,
       CASE audit_status WHEN 0 THEN '未审批' WHEN 1 THEN '待审批' WHEN 2 THEN '审批中' WHEN 3 THEN '审批通过'
            WHEN 4 THEN '审批驳回' ELSE '未知' END AS audit_status_desc
FROM po_order
"""

LINE_MEASURES = f"""{WITH_LINES}
SELECT id AS order_item_id, amount AS line_amount, coalesce(trunc(quantity), 0)::BIGINT AS whole_quantity,
       coalesce(cancel_count, 0) / nullif(quantity, 0) AS cancel_ratio,
       amount / nullif(1 + coalesce(tax_point, 0), 0) AS tax_excluded_amount
FROM live_lines
"""

LINES_WITH_DAY_HEADER = f"""{WITH_LINES}, headers AS (
    SELECT DISTINCT ON (id) * FROM po_order_extract WHERE pt = DATE '2024-07-08' ORDER BY id, version DESC
)
SELECT l.pur_id, l.id AS order_item_id, l.order_id, h.id IS NOT NULL AS has_header, h.version AS order_version,
       h.status AS order_status, h.customer_id, h.order_time
FROM live_lines l LEFT JOIN headers h ON h.id = l.order_id
"""

ORDER_USER_NAMES = f"""{_WITH_ORDERS}
SELECT pur_id, o.id AS order_id, creator, c.name AS creator_name, modifier, m.name AS modifier_name
FROM live_orders o LEFT JOIN platform_user c ON c.id = creator LEFT JOIN platform_user m ON m.id = modifier
"""

LINES_WITH_PRODUCTS = """
SELECT l.id AS order_item_id, product_id, p.id IS NOT NULL AS matched, product_name, category_name, brand
FROM po_order_item l LEFT JOIN mall_product p ON p.id = product_id
"""

UNIONED_ORDERS = """
SELECT id, version, pt, purchaser_id, status, tax_included_amount, remark, modify_time
FROM (FROM po_order UNION BY NAME FROM po_order_extract)
"""

MOVEMENT_LEDGER = r"""
SELECT purchaser_id::VARCHAR AS pur_id, 'ordered' AS movement, id AS movement_id, id AS order_item_id,
       NULL::BIGINT AS shipments_id, quantity::DECIMAL(30,10) AS quantity, price::DECIMAL(30,10) AS price,
       tax_point::DECIMAL(30,10) AS tax_rate, create_time
FROM po_order_item WHERE is_deleted = 0
UNION ALL
SELECT purchaser_id::VARCHAR, 'shipped', id, order_item_id, shipments_id, send_count, tax_included_price,
       CASE WHEN regexp_full_match(rate, '[0-9]{1,20}(\.[0-9]{1,8})?%?')
            THEN TRY_CAST(rtrim(rate, '%') AS DECIMAL(28,8)) * if(ends_with(rate, '%'), 0.01, 1.00)
       END::DECIMAL(30,10),
       create_time
FROM (SELECT *, trim(tax_rate, ' ') AS rate FROM shipments_item WHERE is_deleted = 0)
"""

TRACKING_NUMBERS = """
WITH pieces AS (
    SELECT *, trim(unnest(string_split(express_nos, ',')), ' ') AS express_no,
           generate_subscripts(string_split(express_nos, ','), 1) AS place
    FROM shipments WHERE is_deleted = 0
)
SELECT purchaser_id::VARCHAR AS pur_id, id AS shipment_id, express_no,
       (row_number() OVER (PARTITION BY id ORDER BY min(place)))::INT AS position, express_name, send_time
FROM pieces WHERE express_no != '' GROUP BY purchaser_id, id, express_no, express_name, send_time
"""

ORDERED_AND_SHIPPED = f"""{_WITH_FULFILMENT}
SELECT DATE '2024-06-30' AS _pt, pur_id, id AS order_item_id, ordered::DECIMAL(30,10) AS ordered_quantity,
       sent::DECIMAL(30,10) AS shipped_quantity, (ordered - sent)::DECIMAL(30,10) AS open_quantity,
       shipment_count, last_send_time, sent / nullif(ordered, 0) AS fill_rate
FROM fulfilment
"""

SUPPLIER_FULFILMENT = f"""{_WITH_FULFILMENT}
SELECT pur_id, supplier_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(amount)::DECIMAL(30,10) AS ordered_amount, sum(sent_amount)::DECIMAL(30,10) AS shipped_amount,
       count(*) FILTER (ordered > 0 AND sent >= ordered) AS complete_lines,
       sum(sent_amount) / nullif(sum(amount), 0) AS shipped_ratio
FROM fulfilment GROUP BY ALL
"""

DELIVERY_TIMELINESS = """
SELECT purchaser_id::VARCHAR AS pur_id, express_name, count(*) AS shipment_count,
       count(*) FILTER (delivered) AS delivered_count,
       count(*) FILTER (delivered AND arrive_time <= estimated_arrive_time) AS on_time_count,
       count(*) FILTER (delivered AND arrive_time > estimated_arrive_time) AS late_count,
       avg((arrive_time <= estimated_arrive_time)::INT) FILTER (delivered) AS on_time_rate,
       avg((epoch_us(arrive_time) - epoch_us(send_time)) / 3.6e9) FILTER (delivered) AS mean_transit_hours
FROM (SELECT *, arrive_time >= send_time AS delivered FROM shipments WHERE is_deleted = 0) GROUP BY ALL
"""

PRODUCT_TOTALS = f"""{WITH_LINES}
SELECT product_id, count(*) AS line_count, sum(amount)::DECIMAL(30,10) AS total_amount,
       count(DISTINCT order_id) AS order_count, count(DISTINCT purchaser_id) AS tenant_count,
       max(create_time) AS latest_create_time
FROM live_lines GROUP BY ALL
"""

SALES_LEVELS = f"""{WITH_SALES}, levelled AS (
    SELECT 'light' AS summary_level, pur_id, category_name, date_trunc('month', order_time)::DATE AS order_month,
           order_id, item_total_amount
    FROM sales
    UNION ALL SELECT 'heavy', pur_id, NULL, NULL, order_id, item_total_amount FROM sales
)
SELECT summary_level, pur_id, category_name, order_month, count(*) AS line_count,
       sum(item_total_amount)::DECIMAL(30,10) AS total_sales_amount, count(DISTINCT order_id) AS total_orders,
       sum(item_total_amount) / count(DISTINCT order_id) AS amount_per_order
FROM levelled GROUP BY ALL
"""

TENANT_METRICS = f"""{_WITH_ORDERS}, totals AS (
    SELECT pur_id, currency,
           [count(*), count(DISTINCT supplier_id), coalesce(sum(tax_included_amount), 0),
            coalesce(sum(freight_price), 0), max(tax_included_amount)]::DECIMAL(30,10)[] AS figures
    FROM live_orders GROUP BY ALL
)
SELECT DATE '2024-06-30' AS _pt, pur_id, currency,
       unnest(['order_count', 'supplier_count', 'total_amount', 'total_freight', 'max_amount']) AS metric,
       unnest(figures) AS metric_value
FROM totals
"""

TOP_PRODUCTS = f"""{WITH_SALES}
SELECT pur_id,
       (row_number() OVER (PARTITION BY pur_id ORDER BY sum(item_total_amount) DESC, product_id))::INT AS sales_rank,
       product_id, product_name, sum(item_total_amount)::DECIMAL(30,10) AS total_sales_amount,
       count(DISTINCT order_id) AS total_orders
FROM sales WHERE product_id IS NOT NULL GROUP BY pur_id, product_id, product_name QUALIFY sales_rank <= 10
"""

TOP_ORDERS = f"""{_WITH_ORDERS}
SELECT (row_number() OVER (ORDER BY in_base_currency DESC, id))::INT AS amount_rank, pur_id, id AS order_id,
       supplier_id, currency, tax_included_amount::DECIMAL(30,10) AS tax_included_amount,
       in_base_currency::DECIMAL(30,10) AS base_amount
FROM live_orders WHERE in_base_currency IS NOT NULL QUALIFY amount_rank <= 100
"""

MONTHLY_SPEND = f"""{_WITH_ORDERS}
SELECT pur_id, date_trunc('month', order_time)::DATE AS order_month, count(*) AS order_count,
       count(DISTINCT supplier_id) AS supplier_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT creator) AS creator_count, count(*) - count(in_base_currency) AS unconverted_orders,
       coalesce(sum(in_base_currency), 0)::DECIMAL(30,10) AS base_amount
FROM live_orders WHERE order_time IS NOT NULL GROUP BY ALL
"""

AMOUNT_DIFFERENCES = f"""{WITH_LINES}, compared AS (
    SELECT o.purchaser_id::VARCHAR AS pur_id, o.id AS order_id,
           coalesce(o.tax_included_amount, 0)::DECIMAL(30,10) AS header_amount,
           coalesce(sum(l.amount), 0)::DECIMAL(30,10) AS lines_amount, count(l.id) AS line_count
    FROM po_order o LEFT JOIN live_lines l ON l.order_id = o.id WHERE o.is_deleted = 0 GROUP BY ALL
)
SELECT *, (header_amount - lines_amount)::DECIMAL(30,10) AS difference
FROM compared WHERE header_amount != lines_amount
"""

SPEND_BY_CHANNEL = f"""{_WITH_ORDERS}
SELECT pur_id, CASE WHEN json_valid(extend_content) THEN extend_content END ->> '$.channel' AS channel,
       count(*) AS order_count, coalesce(sum(tax_included_amount), 0)::DECIMAL(30,10) AS total_amount
FROM live_orders GROUP BY ALL
"""
