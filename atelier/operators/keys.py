"""Stable surrogate keys.

New rows get ids ``start + 1, start + 2, ...`` in the order of a 64-bit hash
of their ordering columns, ties broken by the columns themselves. The ids
therefore depend only on the rows, never on partitioning or task order.

Work is spread by hash prefix: rows are bucketed by the top bits of the
hash (a prefix of the sort order), bucket sizes give each bucket its offset,
and rows are numbered inside their bucket. Copies of one row are counted
first and numbered as one weighted row, so a row repeated a million times
is one row in the sort. The number of buckets grows with the input; it does
not change the ids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions.keys import stable_hash

ROWS_PER_BUCKET = 100_000
MAX_BUCKET_BITS = 20


def bucket_bits(rows: int) -> int:
    """Hash-prefix bits so that a bucket holds about ``ROWS_PER_BUCKET`` rows."""
    if rows <= ROWS_PER_BUCKET:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(rows / ROWS_PER_BUCKET)))


def assign_ids(
    rows: DataFrame,
    id_col: str,
    order_cols: list[str],
    start: int,
    copies_col: str | None = None,
    total: int | None = None,
) -> DataFrame:
    """Number ``rows`` from ``start + 1`` by (hash(order_cols), order_cols).

    ``rows`` must hold each distinct row once; ``copies_col``, if given, says
    how many copies of that row to emit, each with its own id. Returns the
    row columns (without ``copies_col``) plus ``id_col``. ``total``, the
    number of ids to give, saves a counting job when the caller knows it.
    """
    cols = [c for c in rows.columns if c != copies_col]
    weight = F.col(copies_col).cast("long") if copies_col else F.lit(1).cast("long")
    hashed = rows.select(*cols, stable_hash(*order_cols).alias("_h"), weight.alias("_w"))
    if total is None:
        total = hashed.agg(F.sum("_w").alias("n")).first()["n"] or 0
    bits = bucket_bits(total)
    bucket = F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long")
    hashed = hashed.withColumn("_b", bucket)

    in_bucket = Window.partitionBy("_b").orderBy("_h", *order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    numbered = hashed.withColumn("_before", F.coalesce(F.sum("_w").over(in_bucket), F.lit(0)))
    if bits:
        numbered = numbered.join(F.broadcast(_bucket_offsets(hashed)), "_b")
    else:
        numbered = numbered.withColumn("_off", F.lit(0))
    first_id = (F.lit(start) + F.col("_off") + F.col("_before") + F.lit(1)).cast("long")
    if copies_col:
        last_id = (first_id + F.col("_w") - F.lit(1)).cast("long")
        return numbered.select(*cols, F.explode(F.sequence(first_id, last_id)).alias(id_col))
    return numbered.select(*cols, first_id.alias(id_col))


def _bucket_offsets(hashed: DataFrame) -> DataFrame:
    """How many ids go to the buckets before each one.

    At most 2**MAX_BUCKET_BITS rows, so numbering them in one ordered window
    and broadcasting them is bounded.
    """
    sizes = hashed.groupBy("_b").agg(F.sum("_w").alias("_size"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_b", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in ``df``, 0 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
