"""Sketches, identity clusters, the completion model, the forecast and checks.

Each is compared with an exact or brute-force computation.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from atelier import jobs
from atelier.operators.sketches import heavy_hitters
from atelier.plans import forecast as forecast_plan
from atelier.plans import model as model_plan
from atelier.sources.tables import read_warehouse
from comparing import data_root, duck
from test_report import warehouse_from_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimate_within_two_percent(spark, scale):
    folder = f"{data_root()}/{scale}"
    got = {r.report_period: r for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT strftime(order_created_date, '%Y-%m'), COUNT(*), COUNT(DISTINCT customer_id) FROM f_order GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for period, orders, distinct in exact:
        row = got[period]
        assert row.orders == orders
        if distinct < 100:
            assert row.customers_estimate == distinct
        else:
            assert abs(row.customers_estimate - distinct) <= 0.02 * distinct


def test_median_estimate_rank_error(spark, mid_dir):
    got = {r.report_period: r for r in jobs.approx_median_completion_days(spark, mid_dir).collect()}
    days = duck(mid_dir).execute(
        "SELECT strftime(order_created_date, '%Y-%m') p, CAST(order_completion_date - order_created_date AS INT) d "
        "FROM f_order WHERE order_completion_date IS NOT NULL"
    ).df()
    for period, group in days.groupby("p"):
        values = sorted(group["d"])
        n = len(values)
        row = got[period]
        assert row.completed == n
        tol = max(1, 0.01 * n)
        below = sum(v < row.median_estimate for v in values)
        at_or_below = sum(v <= row.median_estimate for v in values)
        assert below <= n / 2 + tol and at_or_below >= n / 2 - tol, period


def test_heavy_hitters_on_the_fact(spark, mid_dir):
    got = {r.craftsman_id: r.orders_estimate for r in jobs.approx_top_craftsmen(spark, mid_dir).collect()}
    counts = duck(mid_dir).execute("SELECT craftsman_id, COUNT(*) FROM f_order GROUP BY 1").fetchall()
    total = sum(n for _, n in counts)
    for key, n in counts:
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - n) <= 0.001 * total


def test_heavy_hitters_with_few_counters_and_a_hot_key(spark):
    # Made-up keys: key 0 holds a third of the rows, the rest are spread thin.
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000 + 1).alias("k")
    ).repartition(6)
    counters = 50
    got = {r.k: r.estimate for r in heavy_hitters(df, "k", 0.02, counters).collect()}
    exact = Counter(r.k for r in df.collect())
    bound = n / (counters + 1)
    assert set(got) == {0}
    assert abs(got[0] - exact[0]) <= bound


def _components_brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, email, name, birthday in rows:
        keys = []
        if email is not None:
            keys.append(("e", email.strip().lower()))
        if name is not None and birthday is not None:
            keys.append(("n", name, birthday))
        for k in keys:
            if k in by_key:
                union(cid, by_key[k])
            else:
                by_key[k] = cid
    labels = {cid: find(cid) for cid in parent}
    sizes = Counter(labels.values())
    return {cid: (lab, sizes[lab]) for cid, lab in labels.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    folder = f"{data_root()}/{scale}"
    wh = read_warehouse(spark, folder)
    rows = [tuple(r) for r in wh.d_customer.select(
        "customer_id", "customer_email", "customer_name", "customer_birthday").collect()]
    want = _components_brute_force(rows)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_completion_model_beats_craftsman_median(spark, mid_dir):
    wh = read_warehouse(spark, mid_dir)
    model = model_plan.predict_completion_days(wh)
    baseline = model_plan.baseline_predictions(wh)
    assert model.count() == baseline.count() > 0
    assert model_plan.mean_absolute_error(wh, model) <= model_plan.mean_absolute_error(wh, baseline)


def test_forecast_continues_a_straight_line(spark):
    # Made-up history: 'toys' spend grows by 10.00 a month from 100.00.
    months = [dt.date(2023, m, 15) for m in range(1, 13)]
    products = [(i + 1, "toys", f"{100 + 10 * i}.00") for i in range(12)]
    orders = [(i + 1, 1, 1, i + 1, d, None, "created") for i, d in enumerate(months)]
    wh = warehouse_from_rows(spark, orders, products)
    got = {r.report_period: r for r in forecast_plan.forecast_monthly_money(wh, horizon=2).collect()}
    assert set(got) == {"2024-01", "2024-02"}
    assert got["2024-01"].gross_forecast == Decimal("220.00")
    assert got["2024-02"].gross_forecast == Decimal("230.00")
    assert got["2024-02"].commission_forecast == 23


def test_forecast_has_types_with_old_sales_only(spark):
    # Made-up history: 'toys' last sold three years before 'bowls'.
    products = [(1, "toys", "10.00"), (2, "bowls", "10.00")]
    orders = [(1, 1, 1, 1, dt.date(2021, 1, 5), None, "created"), (2, 1, 1, 2, dt.date(2024, 1, 5), None, "created")]
    got = forecast_plan.forecast_monthly_money(warehouse_from_rows(spark, orders, products), horizon=1).collect()
    assert {r.product_type for r in got} == {"toys", "bowls"}


def test_forecast_covers_every_type(spark, mid_dir):
    out = jobs.monthly_money_forecast(spark, mid_dir)
    sold = {r.product_type for r in jobs.product_type_monthly(spark, mid_dir).select("product_type").distinct().collect()}
    got = [r.product_type for r in out.select("product_type").collect()]
    assert set(got) == sold and len(got) == 3 * len(sold)
    assert out.where(F.col("gross_forecast") < 0).count() == 0


def test_source_checks_match_brute_force(spark, odd_dir):
    from atelier.schemas import SOURCE_SCHEMAS

    got = {(r.table_name, r.check): r.bad_rows for r in jobs.validate_sources(spark, odd_dir).collect()}
    con = duck(odd_dir)
    frames = {t: con.execute(f"SELECT * FROM {t}").df() for t in SOURCE_SCHEMAS}
    keys = ["craftsman_name", "craftsman_email", "product_name", "product_description", "product_price",
            "customer_name", "customer_email"]
    statuses = {"created", "in progress", "delivery", "done"}
    for table, df in frames.items():
        present = [k for k in keys if k in df.columns]
        assert got[(table, "null_key")] == int(df[present].isna().any(axis=1).sum())
        assert got[(table, "repeated_row")] == len(df) - len(df.astype(str).drop_duplicates())
        if "order_status" in df.columns:
            bad = df["order_status"].isna() | ~df["order_status"].isin(statuses)
            assert got[(table, "bad_status")] == int(bad.sum())
            early = pd.to_datetime(df["order_completion_date"]) < pd.to_datetime(df["order_created_date"])
            assert got[(table, "early_completion")] == int(early.sum())
    oc, mp = frames["craft_market_orders_customers"], frames["craft_market_masters_products"]
    # An inner join never matches a NULL id, so NULL pairs find no partner.
    pairs = {(int(p), int(c)) for p, c in zip(mp["product_id"], mp["craftsman_id"]) if not (pd.isna(p) or pd.isna(c))}
    lacking = sum(
        pd.isna(p) or pd.isna(c) or (int(p), int(c)) not in pairs for p, c in zip(oc["product_id"], oc["craftsman_id"])
    )
    assert got[("craft_market_orders_customers", "no_partner")] == lacking


def test_completion_model_without_earlier_orders(spark):
    orders = [(1, 1, 10, 1, dt.date(2024, 8, 1), dt.date(2024, 8, 4), "done")]
    wh = warehouse_from_rows(spark, orders, [(1, "toys", "5.00")], stamp=dt.datetime(2024, 9, 1))
    assert [tuple(r) for r in model_plan.predict_completion_days(wh).collect()] == [(1, 31.0)]


def test_completion_model_with_very_many_day_values(spark):
    # Made-up history: orders that took 1, 2, ... 4000 days, so those of at most h days have the median ceil(h / 2).
    first, split = dt.date(2013, 1, 1), dt.date(2024, 7, 1)
    old = [(k, 1, 10, 1, first, first + dt.timedelta(k), "done") for k in range(1, 4001)]
    days = [split + dt.timedelta(k % 150) for k in range(3000)]
    new = [(5000 + k, 1, 10, 1, d, d + dt.timedelta(1), "done") for k, d in enumerate(days)]
    wh = warehouse_from_rows(spark, old + new, [(1, "toys", "5.00")], stamp=dt.datetime(2025, 1, 1))
    got = dict(model_plan.predict_completion_days(wh).collect())
    assert got == {5000 + k: float(-((d - dt.date(2025, 1, 1)).days // 2)) for k, d in enumerate(days)}


def test_forecast_beats_repeating_the_last_month(spark, mid_dir):
    wh = read_warehouse(spark, mid_dir)
    actual = {(r.product_type, r.report_period): float(r.gross) for r in forecast_plan.monthly_gross(wh).collect()}
    errors = Counter()
    for last in ("2024-03", "2024-06", "2024-09"):
        for row in forecast_plan.forecast_monthly_money(wh, horizon=3, last_period=last).collect():
            real = actual.get((row.product_type, row.report_period), 0.0)
            errors["forecast"] += abs(float(row.gross_forecast) - real)
            errors["repeated"] += abs(actual.get((row.product_type, last), 0.0) - real)
    assert errors["forecast"] < errors["repeated"]
