"""Properties checked on random inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atelier import jobs
from atelier.functions import mean_money
from atelier.operators import keys as key_ops

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_mean_is_exact_half_away_from_zero(spark, pairs):
    rows = [(Decimal(c) / 100, n) for c, n in pairs]
    df = spark.createDataFrame(rows, "total decimal(25,2), n long")
    got = [r.m for r in df.select(mean_money("total", "n").alias("m")).collect()]
    want = []
    for total, n in rows:
        q = (abs(total) / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want.append(q if total >= 0 else -q)
    assert got == want


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 50), st.sampled_from(["a", "b", "ç", None])), min_size=1, max_size=60, unique=True),
    st.integers(1, 9),
    st.integers(1, 3),
)
def test_ids_depend_only_on_the_rows(spark, rows, partitions, rows_per_bucket):
    df = spark.createDataFrame(rows, "k int, s string")
    base = sorted(map(tuple, key_ops.assign_ids(df, "id", ["k", "s"], 7).collect()), key=repr)
    saved = key_ops.ROWS_PER_BUCKET
    try:
        key_ops.ROWS_PER_BUCKET = rows_per_bucket
        other = sorted(map(tuple, key_ops.assign_ids(df.repartition(partitions), "id", ["k", "s"], 7).collect()), key=repr)
    finally:
        key_ops.ROWS_PER_BUCKET = saved
    assert base == other
    assert sorted(r[-1] for r in base) == list(range(8, 8 + len(rows)))


def test_report_reconciles_with_the_star_join(spark, mid_dir):
    rows = jobs.report_reconciliation(spark, mid_dir)
    assert rows.count() > 0
    assert rows.where(~F.col("matches")).count() == 0


NAMES = st.sampled_from(["ann", "bob", None])
EMAILS = st.sampled_from(["a@x", "A@x", None])
ADDRESSES = st.sampled_from(["north", "south", None])
