"""Incremental refresh: laws of the report and its load log."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from atelier import schemas
from atelier.plans import refresh as R
from atelier.plans.report import customer_report
from atelier.plans.star import snapshot
from atelier.session import scratch_path
from atelier.sources.tables import Warehouse, read_warehouse
from test_report import GOLDEN_ORDERS, GOLDEN_PRODUCTS, warehouse_from_rows

D = dt.date
NOW = dt.datetime(2025, 2, 1, 3, 0)
MARK = dt.datetime(2024, 12, 1)


def _values(df):
    return sorted((tuple(r) for r in df.select(*schemas.REPORT_VALUE_COLUMNS).collect()), key=repr)


def _state(spark, name="test-report"):
    return R.ReportState.at(spark, scratch_path(spark, name))


def test_full_build_equals_report_and_logs_one_mark(spark, small_dir):
    wh = read_warehouse(spark, small_dir)
    state = _state(spark)
    result = R.build_report_full(spark, wh, state, NOW)
    assert _values(result.report) == _values(customer_report(wh))
    assert result.report.select("id").distinct().count() == result.report.count()
    log = result.log.collect()
    assert len(log) == 1
    latest = max(
        t.agg(F.max("load_dttm")).first()[0] for t in (wh.d_craftsman, wh.d_customer, wh.d_product)
    )
    assert log[0].load_dttm <= latest.date()


def test_incremental_refresh_equals_full_build_and_keeps_ids(spark, small_dir):
    wh = read_warehouse(spark, small_dir)
    state = _state(spark)
    state.reset()
    R.refresh_report(spark, snapshot(wh, MARK), state, MARK)
    state.log.write(spark.createDataFrame([(1, MARK.date())], schemas.LOAD_LOG))
    prior = {(r.customer_id, r.report_period): r.id for r in state.report.read().collect()}
    result = R.refresh_report(spark, wh, state, NOW)
    assert _values(result.report) == _values(customer_report(wh))
    after = {(r.customer_id, r.report_period): r.id for r in result.report.collect()}
    assert all(after[k] == v for k, v in prior.items() if k in after)
    assert len(set(after.values())) == len(after)
    assert [r.load_dttm for r in result.log.orderBy("id").collect()][0] == MARK.date()
    assert result.log.count() == 2


def test_emptied_report_is_built_in_full_whatever_the_log_says(spark, small_dir):
    wh = read_warehouse(spark, small_dir)
    state = _state(spark)
    state.reset()
    state.log.write(spark.createDataFrame([(1, MARK.date())], schemas.LOAD_LOG))
    result = R.refresh_report(spark, wh, state, NOW)
    assert _values(result.report) == _values(customer_report(wh))


def test_repeat_refresh_changes_nothing(spark, small_dir):
    wh = read_warehouse(spark, small_dir)
    state = _state(spark)
    first = R.build_report_full(spark, wh, state, NOW)
    rows = sorted((tuple(r) for r in first.report.collect()), key=repr)
    again = R.refresh_report(spark, wh, state, NOW + dt.timedelta(days=1))
    assert sorted((tuple(r) for r in again.report.collect()), key=repr) == rows
    assert again.log.count() == 2


def test_rerun_after_stop_converges(spark, small_dir):
    wh = read_warehouse(spark, small_dir)
    plain, stopped = _state(spark, "plain"), _state(spark, "stopped")
    for state in (plain, stopped):
        state.reset()
        R.refresh_report(spark, snapshot(wh, MARK), state, MARK)
    expected = R.refresh_report(spark, wh, plain, NOW)
    R.refresh_report(spark, wh, stopped, NOW, log_after_report=False)
    assert stopped.log.read().count() == 1
    rerun = R.refresh_report(spark, wh, stopped, NOW + dt.timedelta(hours=1))
    assert sorted(map(tuple, rerun.report.collect()), key=repr) == sorted(
        map(tuple, expected.report.collect()), key=repr
    )
    assert [r.load_dttm for r in rerun.log.orderBy("id").collect()] == [
        r.load_dttm for r in expected.log.orderBy("id").collect()
    ]


def _files(state, skip=()):
    root = Path(state.report.root.removeprefix("file:"))
    return {
        str(f.relative_to(root)): f.stat().st_mtime_ns
        for part, folder in state.report.folders().items()
        if part not in skip
        for f in (root / folder).glob("*.parquet")
    }


def test_refresh_replaces_only_buckets_of_affected_customers(spark, small_dir):
    before, after = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    wh = read_warehouse(spark, small_dir)
    state = R.ReportState.at(spark, scratch_path(spark, "buckets"), buckets=200)
    R.build_report_full(spark, snapshot(wh, before), state, before)
    state.log.write(spark.createDataFrame([(1, before.date())], schemas.LOAD_LOG))
    old_version, stored = state.report.current_version(), _files(state)
    old = _values(state.report.read())
    now = snapshot(wh, after)
    result = R.refresh_report(spark, now, state, after)

    changes = R.customer_changes(R.history_lines(now, None), now, before).where("changed_lines > 0")
    assert result.rewritten == state.report.parts_of(changes)
    assert 0 < len(result.rewritten) < len(state.report.folders())
    untouched = _files(state, skip=result.rewritten)
    assert untouched and untouched.items() <= stored.items()
    assert not (_files(state).keys() - untouched.keys()) & stored.keys()
    assert _values(result.report) == _values(customer_report(now))
    # The version before the refresh is still whole.
    assert _values(state.report.read(old_version)) == old


def test_stop_while_buckets_are_written_keeps_the_old_report(spark, small_dir, monkeypatch):
    wh = read_warehouse(spark, small_dir)
    state = _state(spark, "stopped-midway")
    R.build_report_full(spark, snapshot(wh, MARK), state, MARK)
    old = sorted(map(tuple, state.report.read().collect()), key=repr)

    def stop(*_):
        raise RuntimeError("stopped before the manifest was committed")

    with monkeypatch.context() as patch:
        patch.setattr(state.report.manifest, "write", stop)
        with pytest.raises(RuntimeError):
            R.refresh_report(spark, wh, state, NOW)
    assert sorted(map(tuple, state.report.read().collect()), key=repr) == old
    assert state.log.read().count() == 1
    assert not list(Path(state.report.root.removeprefix("file:")).glob("_work-*"))
    assert _values(R.refresh_report(spark, wh, state, NOW).report) == _values(customer_report(wh))


def test_other_number_of_buckets_is_refused(spark):
    wh = warehouse_from_rows(spark, GOLDEN_ORDERS, GOLDEN_PRODUCTS, stamp=dt.datetime(2022, 3, 1))
    root = scratch_path(spark, "bucket-number")
    R.build_report_full(spark, wh, R.ReportState.at(spark, root, buckets=4), NOW)
    with pytest.raises(ValueError, match="4 buckets"):
        R.ReportState.at(spark, root, buckets=8).report.read()


def test_golden_increment(spark):
    stamp0 = dt.datetime(2022, 3, 1, 2, 0)
    wh0 = warehouse_from_rows(spark, GOLDEN_ORDERS, GOLDEN_PRODUCTS, customers=[1, 2, 3], stamp=stamp0)
    state = _state(spark, "golden")
    first = R.build_report_full(spark, wh0, state, dt.datetime(2022, 3, 2))
    ids = {(r.customer_id, r.report_period): r.id for r in first.report.collect()}

    stamp1 = dt.datetime(2022, 3, 5, 2, 0)
    orders = [o if o[0] != 3 else (3, 1, 10, 2, D(2022, 2, 1), D(2022, 2, 4), "done", stamp1) for o in GOLDEN_ORDERS]
    orders.append((7, 3, 2, 3, D(2022, 3, 1), None, "created", stamp1))
    wh1 = warehouse_from_rows(spark, orders, GOLDEN_PRODUCTS, customers=[1, 2, 3], stamp=stamp0)
    result = R.refresh_report(spark, wh1, state, dt.datetime(2022, 3, 6))
    rows = {(r.customer_id, r.report_period): r for r in result.report.collect()}
    assert {k: rows[k].id for k in ids} == ids
    feb = rows[(1, "2022-02")]
    assert (feb.customer_money, feb.platform_money, feb.avg_price_order, feb.median_time_order_completed) == (
        Decimal("35.01"), 4, Decimal("17.51"), Decimal("3.0"),
    )
    assert (feb.count_order_created, feb.count_order_in_progress, feb.count_order_done, feb.count_order_not_done) == (
        0, 1, 1, 1,
    )
    new = rows[(3, "2022-03")]
    assert (new.customer_money, new.platform_money, new.top_product_category, new.top_craftsman_id) == (
        Decimal("10.01"), 1, "toys", "2",
    )
    assert new.id not in ids.values()
    assert rows[(1, "2022-01")].customer_money == Decimal("125.00")


def test_empty_delta_logs_the_day_of_now(spark):
    # Stamped exactly at midnight, so the logged mark (a date) covers every row.
    stamp = dt.datetime(2022, 3, 1, 0, 0)
    wh = warehouse_from_rows(spark, GOLDEN_ORDERS, GOLDEN_PRODUCTS, stamp=stamp)
    state = _state(spark, "empty-delta")
    R.build_report_full(spark, wh, state, dt.datetime(2022, 3, 2))
    now = dt.datetime(2022, 4, 9, 5, 0)
    result = R.refresh_report(spark, wh, state, now)
    assert max(r.load_dttm for r in result.log.collect()) == now.date()


def test_refreshes_over_a_growing_warehouse_converge(spark, small_dir):
    wh = read_warehouse(spark, small_dir)
    state = _state(spark, "growing")
    state.reset()
    first_ids = {}
    for at in [dt.datetime(2022, 1, 1), dt.datetime(2023, 7, 1), dt.datetime(2024, 12, 1), dt.datetime(2025, 2, 1)]:
        result = R.refresh_report(spark, snapshot(wh, at), state, at)
        for r in result.report.select("customer_id", "report_period", "id").collect():
            first_ids.setdefault((r.customer_id, r.report_period), r.id)
    final = state.report.read()
    assert _values(final) == _values(customer_report(wh))
    assert {(r.customer_id, r.report_period): r.id for r in final.collect()} == first_ids
    assert state.log.read().count() == 4


def test_numbering_moves_keys_and_gives_repeated_months_their_own_ids(spark):
    rows = [(c, f"2024-{m:02d}", f"name {c}") for c in range(20) for m in (1, 2)] + [(3, "2024-01", "name 3")]
    table = spark.createDataFrame(rows, "customer_id long, report_period string, customer_name string")
    numbered = R.number_report_rows(table, 100).collect()
    assert sorted(r.id for r in numbered) == list(range(101, 142))
    assert sorted((r.customer_id, r.report_period, r.customer_name) for r in numbered) == sorted(rows)
