"""Warehouse load: counts against DuckDB, id stability, repeat loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from atelier.operators.keys import assign_ids

T1 = dt.datetime(2025, 2, 1, 2, 0)
T2 = dt.datetime(2025, 2, 2, 2, 0)
CLEAN = """
SELECT * FROM staged WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
  AND product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
  AND customer_name IS NOT NULL AND customer_email IS NOT NULL
"""


def _summary(out):
    return {r.table_name: r.asDict() for r in out.summary.collect()}


def test_ids_do_not_depend_on_partitioning(spark):
    rows = spark.range(5000).select(
        (F.col("id") % 997).alias("a"), F.concat(F.lit("k"), (F.col("id") % 13).cast("string")).alias("b")
    ).distinct()
    one = assign_ids(rows.repartition(1), "new_id", ["a", "b"], 100).collect()
    many = assign_ids(rows.repartition(7), "new_id", ["a", "b"], 100).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    ids = sorted(r.new_id for r in one)
    assert ids == list(range(101, 101 + len(ids)))


def test_copies_get_one_id_each(spark):
    rows = spark.createDataFrame([("x", 3), ("y", 1), ("z", 2)], "k string, copies long")
    out = assign_ids(rows, "id", ["k"], 10, copies_col="copies").collect()
    assert sorted(r.id for r in out) == [11, 12, 13, 14, 15, 16]
    assert sorted(r.k for r in out) == ["x", "x", "x", "y", "z", "z"]


def _recent(sources):
    """A small batch made up for the test: only orders created in 2025."""
    return {
        name: df.where("order_created_date >= '2025-01-01'") if "order_created_date" in df.columns else df
        for name, df in sources.items()
    }
