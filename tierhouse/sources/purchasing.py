"""The purchasing platform's tables: columns, status labels, business groups and relations."""

from datetime import date

from tierhouse.conventions import SOURCE_LAYER, landed_name, source_name
from tierhouse.sources.declared import Relation, SourceTable
from tierhouse.sources.model import Model

# Date of the full orders snapshot and date range of the daily extracts; jobs default to these.
FULL_COPY_DATE = date(2024, 6, 30)
FIRST_EXTRACT_DATE = date(2024, 7, 1)
LAST_EXTRACT_DATE = date(2024, 7, 14)

DATABASE = "trade"

# Business group tags, formatted as label-id.
ORDER_GROUP = "订单业务单元-po"
SHIPPING_GROUP = "发货业务单元-ship"

# Lifecycle status labels shared by orders and order lines.
ORDER_STATUS = {
    "DRAFT": "草稿",
    "NEW": "新建",
    "CONFIRMED": "已确认",
    "PROCESSED": "已处理",
    "DONE": "已完成",
    "CANCEL": "已取消",
    "REJECTED": "已拒绝",
}

ORDERS = SourceTable(
    "po_order",
    "采购订单头",
    [
        ("id", "bigint", "订单ID"),
        ("code", "string", "订单编号"),
        ("purchaser_id", "bigint", "租户ID"),
        ("supplier_id", "bigint", "供应商ID"),
        ("customer_id", "bigint", "客户ID"),
        ("status", "string", "订单状态"),
        ("send_status", "smallint", "发货状态"),
        ("receive_status", "smallint", "收货状态"),
        ("audit_status", "smallint", "审批状态"),
        ("tax_included_amount", "decimal(18,2)", "含税金额"),
        ("freight_price", "decimal(12,2)", "运费"),
        ("currency", "string", "币种"),
        ("base_exchange_rate", "decimal(10,6)", "本位币汇率"),
        ("account_period", "int", "账期天数"),
        ("remark", "string", "订单备注"),
        ("extend_content", "string", "扩展内容"),
        ("creator", "bigint", "创建人"),
        ("modifier", "bigint", "修改人"),
        ("order_time", "timestamp_ntz", "下单时间"),
        ("create_time", "timestamp_ntz", "订单创建时间"),
        ("modify_time", "timestamp_ntz", "订单修改时间"),
        ("version", "int", "版本号"),
        ("is_deleted", "tinyint", "删除标记"),
    ],
    group=ORDER_GROUP,
    labels={
        "status": ORDER_STATUS,
        "send_status": {0: "未发货", 1: "部分发货", 2: "全部发货"},
        "receive_status": {0: "待收货", 1: "部分收货", 2: "全部收货", 3: "全部取消"},
        "audit_status": {
            0: "未审批",
            1: "待审批",
            2: "审批中",
            3: "审批通过",
            4: "审批驳回",
        },
    },
)

ORDER_EXTRACTS = SourceTable(
    "po_order_extract",
    "采购订单每日变更",
    [*ORDERS.columns, ("pt", "date", "送达日期")],
    group=ORDER_GROUP,
    labels=ORDERS.labels,
)

ORDER_LINES = SourceTable(
    "po_order_item",
    "采购订单行",
    [
        ("id", "bigint", "订单行ID"),
        ("order_id", "bigint", "订单ID"),
        ("purchaser_id", "bigint", "租户ID"),
        ("supplier_id", "bigint", "供应商ID"),
        ("product_id", "bigint", "产品ID"),
        ("serial_code", "int", "行号"),
        ("quantity", "decimal(11,3)", "购买数量"),
        ("cancel_count", "decimal(11,3)", "取消数量"),
        ("price", "decimal(12,4)", "含税单价"),
        ("tax_point", "decimal(6,4)", "税率"),
        ("status", "string", "订单行状态"),
        ("remark", "string", "订单行备注"),
        ("estimated_arrive_time", "timestamp_ntz", "预计到货时间"),
        ("create_time", "timestamp_ntz", "订单行创建时间"),
        ("modify_time", "timestamp_ntz", "订单行修改时间"),
        ("is_deleted", "tinyint", "删除标记"),
    ],
    group=ORDER_GROUP,
    labels={"status": ORDER_STATUS},
)

LINE_DETAILS = SourceTable(
    "po_order_item_detail",
    "采购物料说明",
    [
        ("id", "bigint", "物料说明ID"),
        ("order_item_id", "bigint", "订单行ID"),
        ("purchaser_id", "bigint", "租户ID"),
        ("name", "string", "物料名称"),
        ("materiel_category_name", "string", "物料品类"),
        ("brand", "string", "品牌"),
        ("spec", "string", "规格"),
        ("unit_name", "string", "计量单位"),
        ("description", "string", "物料描述"),
        ("create_time", "timestamp_ntz", "物料说明创建时间"),
        ("is_deleted", "tinyint", "删除标记"),
    ],
    group=ORDER_GROUP,
)

SHIPMENTS = SourceTable(
    "shipments",
    "发货单头",
    [
        ("id", "bigint", "发货单ID"),
        ("code", "string", "发货单编号"),
        ("purchaser_id", "bigint", "租户ID"),
        ("supplier_id", "bigint", "供应商ID"),
        ("express_name", "string", "承运商"),
        ("express_nos", "string", "运单号列表"),
        ("status", "string", "发货单状态"),
        ("receive_status", "smallint", "发货单收货状态"),
        ("freight_price", "decimal(12,2)", "运费"),
        ("logistics_info", "string", "物流说明"),
        ("send_time", "timestamp_ntz", "发货时间"),
        ("estimated_arrive_time", "timestamp_ntz", "预计到货时间"),
        ("arrive_time", "timestamp_ntz", "到货时间"),
        ("create_time", "timestamp_ntz", "发货单创建时间"),
        ("is_deleted", "tinyint", "删除标记"),
    ],
    group=SHIPPING_GROUP,
    labels={"receive_status": {0: "待收货", 1: "已收货", 2: "已拒收"}},
)

SHIPMENT_LINES = SourceTable(
    "shipments_item",
    "发货单行",
    [
        ("id", "bigint", "发货行ID"),
        ("shipments_id", "bigint", "发货单ID"),
        ("order_item_id", "bigint", "订单行ID"),
        ("purchaser_id", "bigint", "租户ID"),
        ("send_count", "decimal(11,3)", "发货数量"),
        ("tax_included_price", "decimal(12,4)", "含税单价"),
        ("tax_rate", "string", "税率"),
        ("receive_status", "smallint", "发货行收货状态"),
        ("remark", "string", "发货行备注"),
        ("create_time", "timestamp_ntz", "发货行创建时间"),
        ("is_deleted", "tinyint", "删除标记"),
    ],
    group=SHIPPING_GROUP,
    labels={"receive_status": {0: "未收货", 1: "部分收货", 2: "全部收货"}},
)

PRODUCTS = SourceTable(
    "mall_product",
    "商城产品",
    [
        ("id", "bigint", "产品ID"),
        ("product_name", "string", "产品名称"),
        ("category_name", "string", "品类名称"),
        ("brand", "string", "品牌"),
        ("market_price", "double", "市场价"),
        ("pack_size", "int", "包装数量"),
        ("warranty_period", "smallint", "质保月数"),
        ("is_deleted", "tinyint", "删除标记"),
    ],
)

USERS = SourceTable(
    "platform_user",
    "平台用户",
    [
        ("id", "bigint", "用户ID"),
        ("tenant_id", "bigint", "租户ID"),
        ("name", "string", "姓名"),
        ("org_code", "string", "组织编码"),
        ("create_time", "timestamp_ntz", "注册时间"),
        ("is_deleted", "tinyint", "删除标记"),
    ],
)

# Tables ingested by full load, keyed by name.
TABLES = {
    table.name: table
    for table in (
        ORDERS,
        ORDER_LINES,
        LINE_DETAILS,
        SHIPMENTS,
        SHIPMENT_LINES,
        PRODUCTS,
        USERS,
    )
}

LINE_TO_ORDER = Relation(ORDER_LINES.name, "order_id", "n:1", ORDERS.name, "id")
DETAIL_TO_LINE = Relation(
    LINE_DETAILS.name, "order_item_id", "1:1", ORDER_LINES.name, "id"
)
SHIPPED_TO_SHIPMENT = Relation(
    SHIPMENT_LINES.name, "shipments_id", "n:1", SHIPMENTS.name, "id"
)
SHIPPED_TO_LINE = Relation(
    SHIPMENT_LINES.name, "order_item_id", "n:1", ORDER_LINES.name, "id"
)
ORDER_TO_CREATOR = Relation(ORDERS.name, "creator", "n:1", USERS.name, "id")
LINE_TO_PRODUCT = Relation(ORDER_LINES.name, "product_id", "n:1", PRODUCTS.name, "id")
# Relations between tenant-scoped tables.
RELATIONS = (
    LINE_TO_ORDER,
    DETAIL_TO_LINE,
    SHIPPED_TO_SHIPMENT,
    SHIPPED_TO_LINE,
    ORDER_TO_CREATOR,
)


def get_landed_name(table: SourceTable) -> str:
    """Return the name of the raw landing table for a source table."""
    return landed_name(DATABASE, table.name)


def with_source_tables(model: Model) -> Model:
    """Return a copy of the model that reads the source tables directly instead of their landing tables."""
    table_mapping = {
        get_landed_name(table): source_name(DATABASE, table.name)
        for table in (*TABLES.values(), ORDER_EXTRACTS)
    }
    return model.reading(table_mapping, also_reads=[SOURCE_LAYER])
