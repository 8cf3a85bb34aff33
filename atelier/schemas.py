"""Table layouts of the marketplace warehouse.

Column groups follow the order of the wide source table: an order, its
craftsman (seller), its product and its customer. The report and load-log
layouts are the declared ones; the others are fixed by the sources.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

ORDER_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("order_created_date", T.DateType()),
    T.StructField("order_completion_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
]
CRAFTSMAN_FIELDS = [
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("craftsman_name", T.StringType()),
    T.StructField("craftsman_address", T.StringType()),
    T.StructField("craftsman_birthday", T.DateType()),
    T.StructField("craftsman_email", T.StringType()),
]
PRODUCT_FIELDS = [
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_price", MONEY),
]
CUSTOMER_FIELDS = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("customer_birthday", T.DateType()),
    T.StructField("customer_email", T.StringType()),
]
LOAD_STAMP = T.StructField("load_dttm", T.TimestampNTZType())


def _field(fields, name):
    return next(f for f in fields if f.name == name)


def _struct(*fields) -> T.StructType:
    return T.StructType(list(fields))


# The one order layout every source is conformed to (19 columns).
WIDE = _struct(*ORDER_FIELDS, *CRAFTSMAN_FIELDS, *PRODUCT_FIELDS, *CUSTOMER_FIELDS)
WIDE_COLUMNS = WIDE.fieldNames()

# Source tables, as each source system delivers them.
SOURCE_SCHEMAS = {
    "craft_market_wide": WIDE,
    "craft_market_masters_products": _struct(*CRAFTSMAN_FIELDS, *PRODUCT_FIELDS),
    "craft_market_orders_customers": _struct(
        *ORDER_FIELDS,
        _field(CRAFTSMAN_FIELDS, "craftsman_id"),
        _field(PRODUCT_FIELDS, "product_id"),
        *CUSTOMER_FIELDS,
    ),
    "craft_market_orders": _struct(
        *ORDER_FIELDS,
        *PRODUCT_FIELDS,
        _field(CRAFTSMAN_FIELDS, "craftsman_id"),
        _field(CUSTOMER_FIELDS, "customer_id"),
    ),
    "craft_market_craftsmans": _struct(*CRAFTSMAN_FIELDS),
    "craft_market_customers": _struct(*CUSTOMER_FIELDS),
    "craft_products_orders": _struct(
        *ORDER_FIELDS,
        *CRAFTSMAN_FIELDS,
        *PRODUCT_FIELDS,
        _field(CUSTOMER_FIELDS, "customer_id"),
    ),
    "external_customers": _struct(*CUSTOMER_FIELDS),
}
SOURCE_TABLES = list(SOURCE_SCHEMAS)

# Warehouse star: three type-1 dimensions and the order fact.
WAREHOUSE_SCHEMAS = {
    "d_craftsman": _struct(*CRAFTSMAN_FIELDS, LOAD_STAMP),
    "d_product": _struct(*PRODUCT_FIELDS, LOAD_STAMP),
    "d_customer": _struct(*CUSTOMER_FIELDS, LOAD_STAMP),
    "f_order": _struct(
        _field(ORDER_FIELDS, "order_id"),
        _field(PRODUCT_FIELDS, "product_id"),
        _field(CRAFTSMAN_FIELDS, "craftsman_id"),
        _field(CUSTOMER_FIELDS, "customer_id"),
        *ORDER_FIELDS[1:],
        LOAD_STAMP,
    ),
}
WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)

# Each change of a product's type, with the stamp of the load that brought it.
PRODUCT_TYPE_HISTORY = _struct(
    T.StructField("change_id", T.LongType()),
    _field(PRODUCT_FIELDS, "product_id"),
    _field(PRODUCT_FIELDS, "product_type"),
    LOAD_STAMP,
)

# Natural keys that identify a dimension row across sources.
NATURAL_KEYS = {
    "d_craftsman": ["craftsman_name", "craftsman_email"],
    "d_product": ["product_name", "product_description", "product_price"],
    "d_customer": ["customer_name", "customer_email"],
}
# Attributes a merge overwrites on a matched dimension row.
DIMENSION_ATTRIBUTES = {
    "d_craftsman": ["craftsman_address", "craftsman_birthday"],
    "d_product": ["product_type"],
    "d_customer": ["customer_address", "customer_birthday"],
}
DIMENSION_IDS = {
    "d_craftsman": "craftsman_id",
    "d_product": "product_id",
    "d_customer": "customer_id",
}
FACT_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]

# Monthly customer report: declared columns, types and nullability.
REPORT = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("customer_name", T.StringType(), False),
        T.StructField("customer_address", T.StringType(), False),
        T.StructField("customer_birthday", T.DateType(), False),
        T.StructField("customer_email", T.StringType(), False),
        T.StructField("customer_money", MONEY, False),
        T.StructField("platform_money", T.LongType(), False),
        T.StructField("count_order", T.LongType(), False),
        T.StructField("avg_price_order", T.DecimalType(10, 2), False),
        T.StructField("median_time_order_completed", T.DecimalType(10, 1), True),
        T.StructField("top_product_category", T.StringType(), False),
        T.StructField("top_craftsman_id", T.StringType(), False),
        T.StructField("count_order_created", T.LongType(), False),
        T.StructField("count_order_in_progress", T.LongType(), False),
        T.StructField("count_order_delivery", T.LongType(), False),
        T.StructField("count_order_done", T.LongType(), False),
        T.StructField("count_order_not_done", T.LongType(), False),
        T.StructField("report_period", T.StringType(), False),
    ]
)
REPORT_COLUMNS = REPORT.fieldNames()
REPORT_VALUE_COLUMNS = REPORT_COLUMNS[1:]
REPORT_KEY = ["customer_id", "report_period"]

# Load log of the report refresh: one row per refresh, the mark it reached.
LOAD_LOG = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("load_dttm", T.DateType(), False),
    ]
)
