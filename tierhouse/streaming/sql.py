"""DuckDB SQL for the expected contents of each streaming sink after all input is processed."""

from tierhouse.plans.history.sql import WITH_VERSIONS
from tierhouse.plans.metadata.sql import WITH_CATALOG
from tierhouse.plans.models.sql import WITH_SALES

LANDED_EXTRACTS = f"""{WITH_VERSIONS}
SELECT DISTINCT pt AS _pt, pur_id, order_id, version, status, tax_included_amount, modify_time, is_deleted,
       (pt - modify_time::DATE)::INT AS delay_days
FROM versions WHERE pt IS NOT NULL
"""

CURRENT_ORDERS = f"""{WITH_VERSIONS}
SELECT pur_id, order_id, version, status, tax_included_amount, remark, modify_time
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, pt DESC NULLS LAST) = 1 AND is_deleted = 0
"""

DAILY_SALES = f"""{WITH_SALES}
SELECT pur_id, order_time::DATE AS order_date, category_name, count(*) AS line_count,
       sum(item_total_amount)::DECIMAL(30,10) AS total_sales_amount, max(order_time) AS latest_order_time
FROM sales GROUP BY ALL
"""

LIVE_CATALOG = f"""{WITH_CATALOG}
SELECT table_name, path, modified_at, coalesce(record ->> 'layer', 'UNKNOWN') AS layer,
       len(record -> '$.columns[*]')::INT AS column_count
FROM records QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY modified_at DESC, path DESC) = 1
"""
