"""The versioned table store and the work area."""

from __future__ import annotations

import os

import pytest

from atelier.session import scratch_path
from atelier.sources.tables import VersionedTable, WorkArea

SCHEMA = "k long, v string"


def _table(spark, name):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    return VersionedTable(spark, scratch_path(spark, name), schema)


def test_versions_are_read_newest_first(spark):
    table = _table(spark, "versions")
    assert not table.exists()
    table.write(spark.createDataFrame([(1, "a")], SCHEMA))
    table.write(spark.createDataFrame([(2, "b"), (3, "c")], SCHEMA))
    assert table.committed_versions() == [1, 2]
    assert sorted(r.k for r in table.read().collect()) == [2, 3]
    assert [r.k for r in table.read(1).collect()] == [1]


def test_refused_write_keeps_the_previous_version(spark):
    table = _table(spark, "refused")
    table.write(spark.createDataFrame([(1, "a")], SCHEMA))

    def refuse(df):
        raise ValueError("refused for the test")

    with pytest.raises(ValueError):
        table.write(spark.createDataFrame([(9, "z")], SCHEMA), validate=refuse)
    assert table.current_version() == 1
    assert [r.k for r in table.read().collect()] == [1]


def test_uncommitted_folder_is_invisible(spark):
    table = _table(spark, "uncommitted")
    table.write(spark.createDataFrame([(1, "a")], SCHEMA))
    # A version folder without its commit marker, as a crash would leave it.
    spark.createDataFrame([(5, "x")], SCHEMA).write.parquet(f"{table.root}/v00000002")
    assert table.current_version() == 1
    assert table.write(spark.createDataFrame([(7, "y")], SCHEMA)) == 3
    assert [r.k for r in table.read().collect()] == [7]


def test_work_area_removes_only_its_own_folder(spark):
    parent = scratch_path(spark, "work-parent")
    neighbour = f"{parent}/keep-me"
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(neighbour)
    work = WorkArea(spark, parent)
    kept = work.keep(spark.createDataFrame([(2, "b")], SCHEMA), "part")
    assert [r.k for r in kept.collect()] == [2]
    work.clear()
    assert not os.path.exists(work.root.replace("file:", ""))
    assert os.path.exists(neighbour.replace("file:", ""))
