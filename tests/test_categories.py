"""Categories as ordered, commission by category, products bought together."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

import atelier.plans as plans_pkg
from atelier import jobs
from comparing import data_root, duck

D = dt.date


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_commissions_match_sql_and_add_up_to_the_platform_total(spark, scale):
    folder = f"{data_root()}/{scale}"
    found = {(r.report_period, r.product_type): r for r in jobs.commission_by_category(spark, folder).collect()}
    sql = (Path(plans_pkg.__file__).parent / "sql" / "commission_by_category.sql").read_text()
    wanted = {(month, kind): (money, part) for month, kind, money, part in duck(folder).sql(sql).fetchall()}
    assert {k: (r.money, pytest.approx(r.commission, rel=1e-12)) for k, r in found.items()} == wanted
    totals = Counter()
    for (month, _), row in found.items():
        totals[month] += row.commission
    platform = {r.report_period: r.commission or 0 for r in jobs.platform_revenue_by_month(spark, folder).collect()}
    assert {m: pytest.approx(t, abs=1e-6) for m, t in totals.items()} == platform


def test_report_is_read_in_order_of_its_months(spark, mid_dir):
    found = jobs.sort_by_period(spark, mid_dir)
    months = [r.report_period for r in found.select("report_period").collect()]
    assert months == sorted(months) and len(set(months)) > 12
    assert sorted(map(repr, found.collect())) == sorted(map(repr, jobs.customer_report(spark, mid_dir).collect()))


def test_one_row_per_customer_is_the_latest_month(spark, mid_dir):
    latest = {}
    for row in jobs.customer_report(spark, mid_dir).collect():
        if row.customer_id not in latest or latest[row.customer_id].report_period < row.report_period:
            latest[row.customer_id] = row
    assert {r.customer_id: r for r in jobs.report_one_row_per_customer(spark, mid_dir).collect()} == latest
