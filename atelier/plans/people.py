"""Who to write to, who is overloaded, and what craftsmen are paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import KNOWN_STATUSES, commission
from atelier.functions.status import DONE
from atelier.operators.components import Keep
from atelier.operators.ordered import smallest
from atelier.plans.star import customer_lines
from atelier.sources.tables import Warehouse

SCORES = 5


def customer_segments(wh: Warehouse, keep: Keep) -> DataFrame:
    """Each customer's last order, orders and money, scored from 1 to 5 by how many customers have less.

    A score is 1 plus the whole part of five times the share of customers with
    a smaller value. It only changes at four values of each measure, which are
    looked up first; nothing is ranked over all customers.
    """
    spent = F.sum(F.coalesce("product_price", F.lit(0)))
    customers = keep(
        customer_lines(wh).groupBy("customer_id").agg(
            F.max("order_created_date").alias("last_order"), F.count("order_id").alias("orders"), spent.cast("decimal(18,2)").alias("money")
        )
    )
    measures = {"recency": F.unix_date("last_order").cast("long"), "frequency": F.col("orders"), "monetary": (F.col("money") * 100).cast("long")}
    total, valued = customers.count(), customers.select(*[value.alias(name) for name, value in measures.items()])
    ranks = [-(-total * k // SCORES) for k in range(1, SCORES)] if total else []

    def score(name: str, value: Column) -> Column:
        steps = smallest(valued, name, ranks) if ranks else []
        return sum(((value > step).cast("int") for step in steps), F.lit(1)).alias(name)

    return customers.select("*", *[score(name, value) for name, value in measures.items()])


def craftsman_workload(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Per craftsman and month: orders in work at once at most, and summed and averaged over its days.

    An order is in work from its creation to the day before its completion;
    without one, up to ``as_of`` if it is still open. Only days on which a
    craftsman's number changes are ordered, one row for each.
    """
    facts = wh.f_order.join(wh.d_customer.select("customer_id"), "customer_id", "left_semi").join(
        wh.d_product.select("product_id"), "product_id", "left_semi"
    ).join(wh.d_craftsman.select("craftsman_id"), "craftsman_id", "left_semi")
    still_open = F.col("order_status").isin([s for s in KNOWN_STATUSES if s != DONE])
    done = F.coalesce("order_completion_date", F.when(still_open, F.lit(as_of)))
    spans = facts.select("craftsman_id", F.col("order_created_date").alias("start"), done.alias("end")).dropna()
    spans = spans.withColumn("end", F.least("end", F.lit(as_of))).where(F.col("end") > F.col("start"))
    turns = F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("by")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("by"))))
    days = spans.select("craftsman_id", turns).groupBy("craftsman_id", "day").agg(F.sum("by").alias("by"))
    order = Window.partitionBy("craftsman_id").orderBy("day")
    level = days.select("craftsman_id", "day", F.sum("by").over(order).alias("level"), F.lead("day").over(order).alias("next"))
    month = F.explode(F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("next", 1), "month"), F.expr("INTERVAL 1 MONTH")))
    pieces = level.where("level > 0").select("*", month.alias("month"))
    first, behind = F.greatest("day", "month"), F.least("next", F.add_months("month", 1))
    grouped = pieces.withColumns({"first": first, "length": F.datediff(behind, first)}).groupBy("craftsman_id", "month").agg(
        F.max(F.struct("level", (-F.unix_date("first")).alias("back"))).alias("peak"), F.sum(F.col("level") * F.col("length")).alias("order_days")
    )
    return grouped.select(
        "craftsman_id",
        F.date_format("month", "yyyy-MM").alias("month"),
        F.col("peak.level").alias("peak_orders"),
        F.date_from_unix_date((-F.col("peak.back")).cast("int")).alias("peak_day"),
        "order_days",
        (F.col("order_days") / F.dayofmonth(F.last_day("month"))).alias("mean_orders"),
    )


def settle_craftsmen(wh: Warehouse) -> DataFrame:
    """What each monthly run settles with each craftsman, per month of the orders.

    Every order is settled once, by the first run, on the first of a month at
    midnight, after it was loaded. Commission is rounded on all that was settled
    for a craftsman and month so far, less what earlier runs took, so that late
    orders don't reopen a settled month and the sum is that of the seller report.
    """
    loaded = F.col("order_load_dttm")
    start = F.date_trunc("month", loaded).cast("timestamp_ntz")
    run = F.when(loaded == start, start.cast("date")).otherwise(F.add_months(start.cast("date"), 1))
    group = ["craftsman_id", "report_period"]
    settled = customer_lines(wh).groupBy(*group, run.alias("run_date")).agg(
        F.count("order_id").alias("orders"), F.sum(F.coalesce("product_price", F.lit(0))).cast("decimal(18,2)").alias("money")
    )
    runs = Window.partitionBy(*group).orderBy("run_date")
    so_far = commission(F.sum("money").over(runs))
    before = F.coalesce(commission(F.sum("money").over(runs.rowsBetween(Window.unboundedPreceding, -1))), F.lit(0))
    return settled.withColumn("platform_money", so_far - before).select(
        "craftsman_id",
        "run_date",
        "report_period",
        "orders",
        "money",
        "platform_money",
        (F.col("money") - F.col("platform_money")).cast("decimal(18,2)").alias("payout"),
        (F.col("report_period") < F.date_format(F.add_months("run_date", -1), "yyyy-MM")).alias("late"),
    )
