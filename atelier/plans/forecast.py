"""Forecast of monthly gross spend and commission per product type.

For each product type the monthly gross of all months of the history is
fitted with a least-squares line (closed form from sums, so the fit is one
aggregate per type), and the line is extended ``horizon`` months
past the last month. Forecasts are floored at zero; the commission is the
platform's rate applied to the forecast gross, rounded once.

Types are compared exactly, as everywhere in the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import commission
from atelier.plans.star import sale_lines
from atelier.sources.tables import Warehouse


def _month_index(period: F.Column) -> F.Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1


def _period(index: F.Column) -> F.Column:
    year = F.floor(index / 12).cast("int")
    month = (index % 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def monthly_gross(wh: Warehouse, last_period: str | None = None) -> DataFrame:
    """Gross spend per product type and month (up to ``last_period``)."""
    lines = sale_lines(wh).join(wh.d_customer.select("customer_id"), "customer_id", "left_semi")
    if last_period:
        lines = lines.where(F.col("report_period") <= last_period)
    return lines.groupBy("product_type", "report_period").agg(
        F.sum("product_price").alias("gross"), F.count(F.lit(1)).alias("orders")
    )


def forecast_monthly_money(
    wh: Warehouse, horizon: int = 3, last_period: str | None = None
) -> DataFrame:
    """Forecast gross and commission per product type for the next months."""
    monthly = monthly_gross(wh, last_period).withColumn("_t", _month_index(F.col("report_period")))
    first, last = monthly.agg(F.min("_t"), F.max("_t")).first()
    months = last - first + 1 if last is not None else 1
    history = monthly.withColumn(
        "_x", (F.col("_t") - F.lit(last)).cast("double")
    ).withColumn("_y", F.col("gross").cast("double"))
    # Months without orders count as zero gross: the fit runs over the full
    # history, so sums over x use all its months, not only present ones.
    xs = [float(i) for i in range(-months + 1, 1)]
    n, sx, sxx = float(months), sum(xs), sum(x * x for x in xs)
    fit = history.groupBy("product_type").agg(
        F.sum("_y").alias("sy"), F.sum(F.col("_x") * F.col("_y")).alias("sxy")
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx or 1.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = fit.select("product_type", slope.alias("slope"), intercept.alias("intercept"), steps)
    gross = F.greatest(F.col("intercept") + F.col("slope") * F.col("step"), F.lit(0.0))
    gross_dec = F.round(gross.cast("decimal(18,4)"), 2).cast("decimal(18,2)")
    return ahead.select(
        "product_type",
        _period(F.lit(last) + F.col("step")).alias("report_period"),
        F.col("step").cast("int").alias("months_ahead"),
        gross_dec.alias("gross_forecast"),
        commission(gross_dec).alias("commission_forecast"),
    )
