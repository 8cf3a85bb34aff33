"""The monthly customer report: oracle comparison and a hand-computed case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from atelier import schemas
from atelier.plans import report as report_plan
from atelier.sources.tables import Warehouse
import atelier.plans as plans_pkg
from comparing import assert_same_rows, duck

REPORT_SQL = (Path(plans_pkg.__file__).parent / "sql" / "customer_report.sql").read_text()
D = dt.date
STAMP = dt.datetime(2022, 3, 1, 2, 0)


def warehouse_from_rows(spark, orders, products, customers=None, craftsmen=None, stamp=STAMP):
    """A small star built by the test; names and emails are made up."""
    products_df = spark.createDataFrame(
        [(pid, f"product {pid}", f"desc {pid}", ptype, Decimal(price), stamp) for pid, ptype, price in products],
        schemas.WAREHOUSE_SCHEMAS["d_product"],
    )
    cust_ids = sorted({o[1] for o in orders}) if customers is None else customers
    customers_df = spark.createDataFrame(
        [(c, f"customer {c}", f"street {c}", D(1990, 1, c), f"c{c}@example.com", stamp) for c in cust_ids],
        schemas.WAREHOUSE_SCHEMAS["d_customer"],
    )
    craft_ids = sorted({o[2] for o in orders}) if craftsmen is None else craftsmen
    craftsmen_df = spark.createDataFrame(
        [(k, f"craftsman {k}", f"lane {k}", D(1980, 1, 1), f"k{k}@example.com", stamp) for k in craft_ids],
        schemas.WAREHOUSE_SCHEMAS["d_craftsman"],
    )
    facts = spark.createDataFrame(
        [(o[0], o[3], o[2], o[1], o[4], o[5], o[6], o[7] if len(o) > 7 else stamp) for o in orders],
        schemas.WAREHOUSE_SCHEMAS["f_order"],
    )
    return Warehouse(facts, craftsmen_df, customers_df, products_df)


GOLDEN_PRODUCTS = [(1, "clothes", "100.00"), (2, "toys", "25.00"), (3, "toys", "10.01")]
# (order, customer, craftsman, product, created, completed, status)
GOLDEN_ORDERS = [
    (1, 1, 10, 1, D(2022, 1, 5), D(2022, 1, 7), "done"),
    (2, 1, 2, 2, D(2022, 1, 10), D(2022, 1, 15), "done"),
    (3, 1, 10, 2, D(2022, 2, 1), None, "created"),
    (4, 1, 10, 3, D(2022, 2, 28), None, "in progress"),
    (5, 2, 10, 1, D(2022, 1, 31), None, "delivery"),
    (6, 2, 2, 2, D(2022, 1, 31), None, None),
]


def _summary(rows):
    return {
        (r.customer_id, r.report_period): (
            r.customer_money,
            r.platform_money,
            r.count_order,
            r.avg_price_order,
            r.median_time_order_completed,
            r.top_product_category,
            r.top_craftsman_id,
            (
                r.count_order_created,
                r.count_order_in_progress,
                r.count_order_delivery,
                r.count_order_done,
                r.count_order_not_done,
            ),
        )
        for r in rows
    }


def test_golden_case(spark):
    wh = warehouse_from_rows(spark, GOLDEN_ORDERS, GOLDEN_PRODUCTS)
    got = _summary(report_plan.customer_report(wh).collect())
    assert got == {
        (1, "2022-01"): (Decimal("125.00"), 13, 2, Decimal("62.50"), Decimal("3.5"), "clothes", "10", (0, 0, 0, 2, 0)),
        (1, "2022-02"): (Decimal("35.01"), 4, 2, Decimal("17.51"), None, "toys", "10", (1, 1, 0, 0, 2)),
        (2, "2022-01"): (Decimal("125.00"), 13, 2, Decimal("62.50"), None, "clothes", "2", (0, 0, 1, 0, 1)),
    }


def test_report_schema(spark, small_dir):
    from atelier import jobs

    df = jobs.customer_report(spark, small_dir)
    assert [f.name for f in df.schema.fields] == schemas.REPORT_VALUE_COLUMNS
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schemas.REPORT.fields[1:]]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_customer_report_matches_sql(spark, scale):
    from atelier import jobs
    from comparing import data_root

    folder = f"{data_root()}/{scale}"
    assert_same_rows(jobs.customer_report(spark, folder), duck(folder), REPORT_SQL)


def test_mean_is_rounded_once(spark):
    """20,001 orders totalling 100.00 average 0.0049997..., which is 0.00."""
    from atelier.functions import mean_money

    df = spark.createDataFrame([(Decimal("100.00"), 20001)], "total decimal(25,2), n long")
    row = df.select(mean_money("total", "n").cast("decimal(10,2)").alias("m")).first()
    assert row.m == Decimal("0.00")
    half = spark.createDataFrame([(Decimal("35.01"), 2), (Decimal("-35.01"), 2)], "total decimal(25,2), n long")
    got = [r.m for r in half.select(mean_money("total", "n").alias("m")).collect()]
    assert got == [Decimal("17.51"), Decimal("-17.51")]


def test_ties_prefer_smallest_and_null_type_last(spark):
    products = [(1, None, "5.00"), (2, "Toys", "5.00"), (3, "toys", "5.00")]
    orders = [
        (1, 1, 10, 1, D(2022, 1, 1), None, "created"),
        (2, 1, 2, 2, D(2022, 1, 2), None, "created"),
        (3, 1, 10, 3, D(2022, 1, 3), None, "Done"),
    ]
    wh = warehouse_from_rows(spark, orders, products)
    (row,) = report_plan.customer_report(wh).collect()
    # One line each for NULL, 'Toys' and 'toys': 'T' (U+0054) sorts before 't'.
    assert row.top_product_category == "Toys"
    assert row.top_craftsman_id == "10"
    assert (row.count_order_done, row.count_order_not_done) == (0, 3)
