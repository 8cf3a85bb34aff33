"""Which customers will order again soon, learnt from their own past.

A customer's history is cut at a date: what lies before gives the features,
whether an order follows within three months gives the outcome. Cutting at
several past dates teaches the model from more than one season. It is then
asked about customers as they stand at a later cut, whose future it never saw.

Histories are summed per customer and month before they are cut, so a customer
with very many orders is one row per month from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An order this many months after a cut or earlier is a repeat purchase.
AHEAD = 3
WINDOWS = [1, 3, 12]
FEATURES = ["orders", *[f"orders_{m}" for m in WINDOWS], "days_since_last", "days_since_first", "pace"]


def customer_months(lines: DataFrame) -> DataFrame:
    """Orders and first and last day per customer and month."""
    created = F.col("order_created_date")
    return lines.groupBy("customer_id", F.trunc(created, "month").alias("month")).agg(
        F.count(created).alias("n"), F.min(created).alias("first"), F.max(created).alias("last")
    )


def cut_histories(months: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """Features of every customer with an order before each of ``cuts``, first days of months.

    ``again`` is 1 if an order follows within ``AHEAD`` months of the cut.
    """
    cut = F.explode(F.array(*[F.lit(c) for c in cuts])).alias("cut")
    both = months.select("*", cut)
    before, ahead = F.col("month") < F.col("cut"), F.col("month") < F.add_months("cut", AHEAD)

    def count(condition: Column) -> Column:
        return F.log1p(F.coalesce(F.sum(F.when(before & condition, F.col("n"))), F.lit(0)))

    last, first = F.max(F.when(before, F.col("last"))), F.min(F.when(before, F.col("first")))
    orders = F.sum(F.when(before, F.col("n")))
    grouped = both.where(ahead).groupBy("customer_id", "cut").agg(
        count(F.lit(True)).alias("orders"),
        *[count(F.col("month") >= F.add_months("cut", -m)).alias(f"orders_{m}") for m in WINDOWS],
        F.log1p(F.datediff("cut", last)).alias("days_since_last"),
        F.log1p(F.datediff("cut", first)).alias("days_since_first"),
        (orders / (F.datediff("cut", first) + 30)).alias("pace"),
        F.max((~before).cast("double")).alias("again"),
    )
    return grouped.where(F.col("days_since_first").isNotNull())


def train(histories: DataFrame) -> tuple:
    """(assembler, model) fitted on ``cut_histories``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="again", regParam=1e-4, probabilityCol="found")
    return assembler, model.fit(assembler.transform(histories))


def repeat_probability(lines: DataFrame, at: dt.date, cuts: list[dt.date]) -> DataFrame:
    """(customer_id, probability) of an order within three months of ``at``.

    There is one row per customer with an order before ``at``. ``cuts`` are the
    dates to learn from; none may lie less than three months before ``at``.
    Without any earlier customers to learn from, every probability is a half.
    """
    learnt_by = {(c.year * 12 + c.month + AHEAD) for c in cuts}
    if max(learnt_by) > at.year * 12 + at.month:
        raise ValueError(f"outcomes of {max(cuts)} aren't known on {at}")
    months = customer_months(lines.where(F.col("order_created_date") < F.lit(at)))
    asked, past = cut_histories(months, [at]), cut_histories(months, cuts)
    if not past.limit(1).count():
        return asked.select("customer_id", F.lit(0.5).alias("probability"))
    assembler, model = train(past)
    found = model.transform(assembler.transform(asked))
    return found.select("customer_id", vector_to_array("found")[1].alias("probability"))
