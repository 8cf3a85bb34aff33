"""Plan checks: the main jobs stay inside the JVM and push filters to scans."""

from __future__ import annotations

import pytest

from atelier import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["customer_report", "order_lines", "craftsman_report", "affected_customers", "customer_cohorts",
     "top_products_by_type_month", "stage_sources", "check_merge_keys", "completion_days_model"],
)
def test_no_pairs_and_no_python(spark, mid_dir, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, mid_dir), capsys)
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_change_filter_reaches_the_scans(spark, mid_dir, capsys):
    plan = _plan(jobs.affected_customers(spark, mid_dir), capsys)
    assert plan.count("GreaterThan(load_dttm,2024-12-01T00:00)") >= 4


def test_report_scan_reads_only_needed_columns(spark, mid_dir, capsys):
    plan = _plan(jobs.customer_report(spark, mid_dir), capsys)
    for line in plan.splitlines():
        if line.startswith("ReadSchema") and "product_price" in line:
            assert "product_description" not in line and "product_name" not in line


def test_report_moves_its_lines_by_customer_only(spark, mid_dir, capsys):
    plan = _plan(jobs.customer_report(spark, mid_dir), capsys)
    moves = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert moves
    for line in moves:
        assert line.startswith("Arguments: hashpartitioning(customer_id#") and "report_period" not in line
