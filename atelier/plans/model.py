"""Completion-time model: predict days to completion for finished orders.

Training data are done order lines with non-negative completion days,
created before the split date; predictions are for done lines created on
or after it. The model is a censoring-aware craftsman median: a done order
created ``h`` days before the data's snapshot day was completed within
``h`` days, so the prediction is the median of the craftsman's training
days that are at most ``h`` (all craftsmen's days when the craftsman has no
training row). For old orders this is the plain craftsman median; for
recent ones it corrects the bias a plain median has.

Training data are reduced to distinct day values with their counts, and the
questions to distinct pairs of craftsman and ``h``. Both are bounded by the
range of days, not by the number of orders. One running window finds the median
of each craftsman's days up to every value, and another answers the questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions.status import DONE
from atelier.plans.star import sale_lines
from atelier.sources.tables import Warehouse


def done_lines(wh: Warehouse) -> DataFrame:
    """Done lines with non-negative completion days and their features."""
    lines = sale_lines(wh).join(wh.d_customer.select("customer_id"), "customer_id", "left_semi")
    return lines.where(
        (F.col("order_status") == DONE)
        & F.col("completion_days").isNotNull()
        & (F.col("completion_days") >= 0)
    ).select(
        "order_id", "craftsman_id", "customer_id", "product_type", "product_price",
        "order_created_date", "completion_days",
    )


def _running_medians(train: DataFrame, group: list[str]) -> DataFrame:
    """Per group and distinct day value: the lower median of the days not above it."""
    days = train.groupBy(*group, "completion_days").agg(F.count(F.lit(1)).alias("n"))
    counted = days.withColumn("upto", F.sum("n").over(Window.partitionBy(*group).orderBy("completion_days")))
    # The median up to a day is the first day whose running count reaches half of that day's.
    none = F.lit(None).cast("int")
    reached = counted.select(*group, F.col("upto").alias("at"), F.col("completion_days").alias("day"), none.alias("asked"))
    halves = counted.select(*group, F.ceil(F.col("upto") / 2).alias("at"), none.alias("day"), F.col("completion_days").alias("asked"))
    first = F.min("day").over(Window.partitionBy(*group).orderBy(F.desc("at")))
    return reached.unionByName(halves).withColumn("median", first).where("asked IS NOT NULL").select(
        *group, F.col("asked").alias("day"), "median"
    )


def _conditional_medians(train: DataFrame, asked: DataFrame, group: list[str], name: str) -> DataFrame:
    """For each distinct group and ``_h`` of ``asked``: the median of its days up to ``_h``, and of all its days.

    The columns are ``name`` and ``name``_all; they are NULL without such a day.
    """
    questions = asked.select(*group, F.col("_h").alias("day"), F.lit(None).cast("int").alias("median")).distinct()
    both = _running_medians(train, group).withColumn("_asked", F.lit(False)).unionByName(questions.withColumn("_asked", F.lit(True)))
    # A running median never falls, so the latest one is the largest.
    upto = F.max("median").over(Window.partitionBy(*group).orderBy("day"))
    total = F.max("median").over(Window.partitionBy(*group))
    answered = both.select(*group, F.col("day").alias("_h"), "_asked", upto.alias(name), total.alias(f"{name}_all"))
    return answered.where("_asked").drop("_asked")


def predict_completion_days(wh: Warehouse, split_date: str = "2024-07-01") -> DataFrame:
    """Predicted completion days for done lines created on or after ``split_date``."""
    lines = done_lines(wh)
    snapshot_day = wh.f_order.agg(F.max("load_dttm").cast("date")).first()[0]
    split = F.lit(split_date).cast("date")
    train = lines.where(F.col("order_created_date") < split)
    test = lines.where(F.col("order_created_date") >= split)

    test = test.withColumn("_h", F.datediff(F.lit(snapshot_day), F.col("order_created_date")))
    asked = test.select("craftsman_id", "_h").distinct()
    own = _conditional_medians(train, asked, ["craftsman_id"], "_own")
    everyone = _conditional_medians(train, asked, [], "_everyone")
    scored = test.join(own, ["craftsman_id", "_h"], "left").join(everyone, "_h", "left")
    prediction = F.coalesce("_own", F.least("_own_all", "_h"), "_everyone", "_h")
    return scored.select("order_id", prediction.cast("double").alias("predicted_days"))


def baseline_predictions(wh: Warehouse, split_date: str = "2024-07-01") -> DataFrame:
    """Baseline predictor: each craftsman's training median (global if none)."""
    lines = done_lines(wh)
    split = F.lit(split_date).cast("date")
    train = lines.where(F.col("order_created_date") < split)
    test = lines.where(F.col("order_created_date") >= split)
    per = train.groupBy("craftsman_id").agg(F.median("completion_days").alias("_m"))
    overall = train.agg(F.median("completion_days")).first()[0]
    return test.join(per, "craftsman_id", "left").select(
        "order_id", F.coalesce(F.col("_m"), F.lit(overall)).cast("double").alias("predicted_days")
    )


def mean_absolute_error(wh: Warehouse, predictions: DataFrame) -> float:
    """MAE of ``predictions`` (order_id, predicted_days) on the test lines."""
    actual = done_lines(wh).select("order_id", "completion_days")
    row = predictions.join(actual, "order_id").agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("completion_days"))).alias("mae")
    ).first()
    return float(row["mae"])
