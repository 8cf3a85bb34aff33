"""Streams over the fact and the wide source: restart and compare with batch.

Each test lays the table out as a folder of files, streams the first files,
stops, adds the rest and restarts from the same checkpoint. The final
result must equal the batch job over the whole table: no row lost to
arrival order and none counted twice across the restart.
"""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from atelier import jobs
from atelier import schemas
from atelier.sources.tables import read_table
from atelier.streaming import jobs as stream_jobs
from comparing import normalized

CHUNKS = 4


def _landing(spark, src_dir, table, schema):
    """A stream folder plus the chunks of ``table`` in a shuffled arrival order."""
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    rows = read_table(spark, src_dir, table, schema).withColumn("_chunk", (F.rand(7) * CHUNKS).cast("int"))
    for name in ("d_craftsman", "d_customer", "d_product"):
        read_table(spark, src_dir, name).write.parquet(f"{root}/{name}.parquet")
    parts = [rows.where(F.col("_chunk") == i).drop("_chunk") for i in (3, 1, 0, 2)]
    return root, parts


def _arrive(parts, root, table, which):
    for i in which:
        parts[i].coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def _run_in_two_steps(spark, src_dir, table, schema, run):
    root, parts = _landing(spark, src_dir, table, schema)
    state = f"{root}/state"
    _arrive(parts, root, table, [0, 1])
    run(spark, root, state, files_per_batch=1)
    # A late second step: earlier files are never counted twice.
    _arrive(parts, root, table, [2, 3])
    return run(spark, root, state, files_per_batch=1)


def test_status_counts_survive_a_restart(spark, small_dir):
    got = _run_in_two_steps(spark, small_dir, "f_order", schemas.WAREHOUSE_SCHEMAS["f_order"], stream_jobs.status_counts)
    f = read_table(spark, small_dir, "f_order")
    want = f.groupBy(F.date_format("order_created_date", "yyyy-MM").alias("p"), "order_status").count()
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect()))


def test_load_monitor_survives_a_restart(spark, small_dir):
    got = _run_in_two_steps(spark, small_dir, "f_order", schemas.WAREHOUSE_SCHEMAS["f_order"], stream_jobs.load_monitor)
    f = read_table(spark, small_dir, "f_order")
    day = F.col("load_dttm").cast("date")
    want = f.groupBy(day.alias("d")).agg(
        F.count(F.lit(1)),
        F.count_if(F.datediff(day, "order_created_date") > 30),
        F.count_if(F.col("order_status") == "done"),
        F.count_if(F.col("load_dttm") == day.cast("timestamp_ntz")),
    )
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect()))


@pytest.mark.parametrize("scale_fixture", ["small_dir", "odd_dir"])
def test_dedup_keeps_each_distinct_row_once(spark, scale_fixture, request):
    folder = request.getfixturevalue(scale_fixture)
    got = _run_in_two_steps(spark, folder, "craft_market_wide", schemas.WIDE, stream_jobs.dedup_rows)
    want = read_table(spark, folder, "craft_market_wide", schemas.WIDE).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streamed_report_equals_batch_report(spark, small_dir):
    got = _run_in_two_steps(spark, small_dir, "f_order", schemas.WAREHOUSE_SCHEMAS["f_order"], stream_jobs.customer_report)
    want = jobs.customer_report(spark, small_dir)
    assert normalized(map(tuple, got.select(*want.columns).collect())) == normalized(map(tuple, want.collect()))


def test_streamed_report_resumes_after_a_stop_while_buckets_are_written(spark, small_dir):
    root, parts = _landing(spark, small_dir, "f_order", schemas.WAREHOUSE_SCHEMAS["f_order"])
    _arrive(parts, root, "f_order", range(CHUNKS))
    stream_jobs.customer_report(spark, root, f"{root}/state", files_per_batch=1, buckets=4)
    # The state of a stop: the last batch has written some buckets and isn't committed.
    last = CHUNKS - 1
    for name in (f"{last}", f".{last}.crc"):
        Path(f"{root}/state/checkpoint/commits/{name}").unlink(missing_ok=True)
    shutil.rmtree(f"{root}/state/customer_report/customer_bucket=1/batch_id={last}")
    shutil.rmtree(f"{root}/state/customer_report/customer_bucket=2/batch_id={last}")
    got = stream_jobs.customer_report(spark, root, f"{root}/state", files_per_batch=1, buckets=4)
    want = jobs.customer_report(spark, small_dir)
    assert normalized(map(tuple, got.select(*want.columns).collect())) == normalized(map(tuple, want.collect()))
