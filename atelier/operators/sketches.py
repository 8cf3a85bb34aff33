"""Approximate aggregates with stated error bounds.

* ``distinct_estimate``: HyperLogLog sketches (``hll_sketch_agg``), mergeable
  across partitions. With ``lg_k = 16`` the relative standard error is about
  0.4%; below a few hundred values the sketch is still in its exact list
  mode, so small counts come out exact after rounding.
* ``median_estimate``: ``percentile_approx`` returns an actual value whose
  rank is within ``n / accuracy`` of the median's.
* ``heavy_hitters``: a mergeable frequent-items summary (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str, lg_k: int = 16) -> Column:
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def median_estimate(col: str, accuracy: int = 10_000) -> Column:
    """An actual value of ``col`` whose rank is within n/accuracy of n/2."""
    return F.percentile_approx(F.col(col), 0.5, accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with estimated counts.

    Every key at or above the share is returned. The summary keeps
    ``counters`` counts, and its error is a few ``N / counters``.
    """
    most = min(int(1 / min_share) + 1, counters)
    found = df.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{key}`, {most}, {counters})").alias("top"))
    return (
        found.select("total", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(min_share) * F.col("total")))
        .select(F.col("item").alias(key), F.col("count").cast("double").alias("estimate"), "total")
    )
