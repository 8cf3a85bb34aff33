"""Marketplace views built on order lines: sellers, months, categories, cohorts.

All of them are aggregates over ``sale_lines`` (narrow, no customer
attributes) with map-side combining, so the hot craftsman and the hot
customers are reduced before any shuffle on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import age_in_years, months_between_periods
from atelier.functions.status import DONE
from atelier.operators.topk import count_by, top_k, top_one
from atelier.plans.report import (
    _money_columns,
    customer_month_money,
    median_days,
)
from atelier.plans.star import customer_lines, customers, sale_lines
from atelier.sources.tables import Warehouse


def craftsman_report(wh: Warehouse) -> DataFrame:
    """Monthly seller report per craftsman_id and reporting month."""
    lines = customer_lines(wh)
    group = ["craftsman_id", "report_period"]
    measures = lines.groupBy(*group).agg(
        F.sum("product_price").alias("_money"),
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("customer_id").alias("count_customers"),
        median_days().alias("median_time_order_completed"),
        F.count_if(F.col("order_status") == DONE).alias("count_order_done"),
        F.count_if(F.col("order_status") != DONE).alias("count_order_not_done"),
    )
    category = top_one(
        count_by(lines, [*group, "product_type"], "n"), group, "product_type", "n",
        out_value="top_product_category",
    ).drop("n")
    names = wh.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email")
    money = _money_columns("_money", "_n", "craftsman_money")
    return (
        measures.join(category, group)
        .join(names, "craftsman_id")
        .select(
            "craftsman_id",
            "report_period",
            "craftsman_name",
            "craftsman_email",
            *money[:3],
            "count_customers",
            money[3],
            "median_time_order_completed",
            "top_product_category",
            "count_order_done",
            "count_order_not_done",
        )
    )


def platform_revenue_by_month(wh: Warehouse) -> DataFrame:
    """Per month: lines, gross spend, commission as stored per customer-month,
    and distinct active customers and craftsmen.

    Both distinct counts come from pre-aggregated customer-month and
    craftsman-month tables, so no line is expanded or shuffled twice.
    """
    lines = customer_lines(wh)
    per_customer = customer_month_money(lines)
    totals = per_customer.groupBy("report_period").agg(
        F.sum("count_order").cast("long").alias("orders"),
        F.sum("customer_money").cast("decimal(18,2)").alias("gross"),
        F.sum("platform_money").cast("long").alias("commission"),
        F.count(F.lit(1)).alias("customers"),
    )
    craftsmen = (
        lines.groupBy("report_period", "craftsman_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("report_period")
        .agg(F.count(F.lit(1)).alias("craftsmen"))
    )
    return totals.join(craftsmen, "report_period").select(
        "report_period", "orders", "gross", "commission", "customers", "craftsmen"
    )


def product_type_monthly(wh: Warehouse) -> DataFrame:
    """Lines and spend per month and exact product type, with the type's share."""
    lines = customer_lines(wh)
    per_type = lines.groupBy("report_period", "product_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_price").cast("decimal(18,2)").alias("money"),
    )
    per_month = per_type.groupBy("report_period").agg(F.sum("orders").alias("_month_orders"))
    return per_type.join(per_month, "report_period").select(
        "report_period",
        "product_type",
        "orders",
        "money",
        (F.col("orders") / F.col("_month_orders")).cast("double").alias("share"),
    )


def report_reconciliation(wh: Warehouse, report: DataFrame) -> DataFrame:
    """Per month, report money and orders against the star join's."""
    lines = customer_lines(wh)
    from_lines = lines.groupBy("report_period").agg(
        F.sum("product_price").cast("decimal(18,2)").alias("lines_money"),
        F.count(F.lit(1)).alias("lines_orders"),
    )
    from_report = report.groupBy("report_period").agg(
        F.sum("customer_money").cast("decimal(18,2)").alias("report_money"),
        F.sum("count_order").cast("long").alias("report_orders"),
    )
    joined = from_lines.join(from_report, "report_period", "left")
    return joined.select(
        "report_period",
        "report_money",
        "lines_money",
        "report_orders",
        "lines_orders",
        (
            F.coalesce(F.col("report_money") == F.col("lines_money"), F.lit(False))
            & F.coalesce(F.col("report_orders") == F.col("lines_orders"), F.lit(False))
        ).alias("matches"),
    )


def customer_cohorts(wh: Warehouse) -> DataFrame:
    """Retention by first-order month: members active in each later month."""
    lines = customer_lines(wh)
    per_month = lines.groupBy("customer_id", "report_period").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("product_price").alias("_money")
    )
    first = per_month.groupBy("customer_id").agg(F.min("report_period").alias("cohort"))
    return (
        per_month.join(first, "customer_id")
        .groupBy("cohort", "report_period")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_n").cast("long").alias("orders"),
            F.sum("_money").cast("decimal(18,2)").alias("money"),
        )
        .select(
            "cohort",
            "report_period",
            months_between_periods("cohort", "report_period").alias("months_since"),
            "customers",
            "orders",
            "money",
        )
    )


def top_craftsmen_overall(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` craftsmen with most lines, ties to the smaller id."""
    lines = customer_lines(wh)
    per = lines.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_price").cast("decimal(18,2)").alias("money"),
        F.count_distinct("customer_id").alias("customers"),
    )
    ranked = top_k(per, [], [F.desc("orders"), F.asc("craftsman_id")], k)
    names = wh.d_craftsman.select("craftsman_id", "craftsman_name")
    return ranked.join(names, "craftsman_id").select(
        F.col("rank").cast("int"), "craftsman_id", "craftsman_name", "orders", "money", "customers"
    )


def _done_lines(lines: DataFrame) -> DataFrame:
    return lines.where(
        (F.col("order_status") == DONE)
        & F.col("completion_days").isNotNull()
        & (F.col("completion_days") >= 0)
    )


def completion_time_by_craftsman(wh: Warehouse) -> DataFrame:
    """Count, mean, exact median and maximum completion days of done lines."""
    done = _done_lines(customer_lines(wh))
    return done.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("done_orders"),
        F.avg("completion_days").cast("double").alias("mean_days"),
        F.median("completion_days").cast("double").alias("median_days"),
        F.max("completion_days").cast("int").alias("max_days"),
    )


def completion_sla_by_month(wh: Warehouse, limits=(7, 14, 30)) -> DataFrame:
    """Share of done lines completed within each limit, per creation month."""
    done = _done_lines(customer_lines(wh))
    within = [
        F.count_if(F.col("completion_days") <= F.lit(d)).alias(f"within_{d}") for d in limits
    ]
    out = done.groupBy("report_period").agg(F.count(F.lit(1)).alias("done_orders"), *within)
    return out.withColumn(
        f"share_within_{limits[0]}", (F.col(f"within_{limits[0]}") / F.col("done_orders")).cast("double")
    )


def customer_lifetime_value(wh: Warehouse) -> DataFrame:
    """Lifetime spend, orders, active months and first and last month."""
    lines = customer_lines(wh)
    per_month = lines.groupBy("customer_id", "report_period").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("product_price").alias("_money")
    )
    out = per_month.groupBy("customer_id").agg(
        F.sum("_money").alias("_total"),
        F.sum("_n").alias("_orders"),
        F.count(F.lit(1)).alias("months"),
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
    )
    money = _money_columns("_total", "_orders", "money", "decimal(18,2)")
    return out.select(
        "customer_id",
        money[0],
        F.col("_orders").cast("long").alias("orders"),
        "months",
        "first_period",
        "last_period",
        money[3],
    )


def top_products_by_type_month(wh: Warehouse, k: int = 3) -> DataFrame:
    """The ``k`` most ordered products per month and exact product type."""
    lines = customer_lines(wh)
    counts = count_by(lines, ["report_period", "product_type", "product_id"], "orders")
    ranked = top_k(
        counts, ["report_period", "product_type"], [F.desc("orders"), F.asc("product_id")], k
    )
    return ranked.select(
        "report_period", "product_type", F.col("rank").cast("int"), "product_id", "orders"
    )


def customer_age(wh: Warehouse, as_of) -> DataFrame:
    """Each customer's age in completed years on ``as_of``."""
    return wh.d_customer.select(
        "customer_id", age_in_years("customer_birthday", as_of).alias("age_years")
    )


def avg_customer_age(wh: Warehouse, as_of) -> DataFrame:
    """Mean buyer age per month over lines (each line counts once)."""
    lines = sale_lines(wh)
    per = lines.groupBy("customer_id", "report_period").agg(F.count(F.lit(1)).alias("_n"))
    ages = customers(wh).select(
        "customer_id", age_in_years("customer_birthday", as_of).alias("_age")
    )
    weighted = per.join(ages, "customer_id")
    return weighted.groupBy("report_period").agg(
        (
            F.sum(F.when(F.col("_age").isNotNull(), F.col("_age") * F.col("_n")))
            / F.sum(F.when(F.col("_age").isNotNull(), F.col("_n")))
        )
        .cast("double")
        .alias("avg_age"),
        F.coalesce(F.sum(F.when(F.col("_age").isNotNull(), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("lines"),
    )


def stale_open_orders(wh: Warehouse, as_of, older_than_days: int = 30) -> DataFrame:
    """Open lines (not 'done', no completion date) older than the limit."""
    facts = wh.f_order.where(
        ~F.coalesce(F.col("order_status") == DONE, F.lit(False))
        & F.col("order_completion_date").isNull()
    )
    lines = sale_lines(wh, facts).join(wh.d_customer.select("customer_id"), "customer_id", "left_semi")
    as_of_col = F.lit(as_of).cast("date")
    days = F.datediff(as_of_col, F.col("order_created_date"))
    return lines.where(days > older_than_days).select(
        "order_id",
        "craftsman_id",
        "customer_id",
        "order_status",
        "order_created_date",
        days.cast("int").alias("days_open"),
    )


def category_month_over_month(wh: Warehouse) -> DataFrame:
    """Per product type and month: orders, spend and change on its previous month.

    The previous month is the type's latest earlier month with lines. The
    window runs over per-month totals, so each type's partition holds one
    row per month, never the order lines.
    """
    lines = customer_lines(wh)
    monthly = lines.groupBy("product_type", "report_period").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_price").cast("decimal(18,2)").alias("money"),
    )
    w = Window.partitionBy("product_type").orderBy("report_period")
    prev = F.lag("money").over(w)
    return monthly.select(
        "product_type",
        "report_period",
        "orders",
        "money",
        F.lag("report_period").over(w).alias("previous_period"),
        prev.alias("previous_money"),
        F.when(prev > 0, ((F.col("money") - prev) / prev).cast("double")).alias("growth"),
    )
