"""Order lines: the fact joined to its dimensions.

An order line is one fact row that has all three dimension rows. Facts whose
craftsman, customer or product is missing drop out of every report.

Two shapes are offered. ``order_lines`` is the full line with customer
attributes and all four load stamps. ``sale_lines`` is the narrow shape the
aggregates need: it does not join the customer dimension at all, so wide
customer attributes are never shuffled with lines. Aggregates over ``sale_lines`` are joined to ``d_customer`` once
per group, which drops the same orphan facts as a line-level inner join
because ``customer_id`` is unique in ``d_customer``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import completion_days, report_period
from atelier.functions.dates import timestamp_literal
from atelier.sources.tables import Warehouse

CUSTOMER_ATTRIBUTES = [
    "customer_name",
    "customer_address",
    "customer_birthday",
    "customer_email",
]


def sale_lines(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Fact rows that have a craftsman and a product row, with line measures.

    Columns: order_id, customer_id, craftsman_id, product_id, product_price,
    product_type, order_status, order_created_date, completion_days,
    report_period and the fact, craftsman and product stamps. The customer
    dimension is not joined; see the module notes.
    """
    f = (facts if facts is not None else wh.f_order).select(
        "order_id",
        "product_id",
        "craftsman_id",
        "customer_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        F.col("load_dttm").alias("order_load_dttm"),
    )
    craftsmen = wh.d_craftsman.select(
        "craftsman_id", F.col("load_dttm").alias("craftsman_load_dttm")
    )
    products = wh.d_product.select(
        "product_id",
        "product_price",
        "product_type",
        F.col("load_dttm").alias("product_load_dttm"),
    )
    return (
        f.join(craftsmen, "craftsman_id")
        .join(products, "product_id")
        .select(
            "order_id",
            "customer_id",
            "craftsman_id",
            "product_id",
            "product_price",
            "product_type",
            "order_status",
            "order_created_date",
            completion_days("order_completion_date", "order_created_date").alias(
                "completion_days"
            ),
            report_period("order_created_date").alias("report_period"),
            "order_load_dttm",
            "craftsman_load_dttm",
            "product_load_dttm",
        )
    )


def customer_lines(wh: Warehouse) -> DataFrame:
    """Sale lines restricted to customers that exist in d_customer."""
    return sale_lines(wh).join(wh.d_customer.select("customer_id"), "customer_id", "left_semi")


def customers(wh: Warehouse) -> DataFrame:
    """Customer attributes and stamp, keyed by customer_id."""
    return wh.d_customer.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col("load_dttm").alias("customer_load_dttm")
    )


ORDER_LINE_COLUMNS = [
    "customer_id",
    *CUSTOMER_ATTRIBUTES,
    "order_id",
    "product_id",
    "product_price",
    "product_type",
    "craftsman_id",
    "order_status",
    "completion_days",
    "report_period",
    "order_load_dttm",
    "craftsman_load_dttm",
    "customer_load_dttm",
    "product_load_dttm",
]


def order_lines(wh: Warehouse) -> DataFrame:
    """Every fact with its customer, product and craftsman, one row per fact."""
    return sale_lines(wh).join(customers(wh), "customer_id").select(*ORDER_LINE_COLUMNS)


def snapshot(wh: Warehouse, at) -> Warehouse:
    """The warehouse as it stood at ``at``: rows stamped at or before it.

    Nothing is ever deleted from the star and every insert or update stamps
    its row, so this is the state a load finishing at ``at`` left behind
    (with the values of the rows' last loads).
    """
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    ts = timestamp_literal(at)
    return Warehouse(**{n: t.where(F.col("load_dttm") <= ts) for n, t in wh.tables().items()})
