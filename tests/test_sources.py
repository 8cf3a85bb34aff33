"""Staging and its quality views over a few hand-made source rows.

All names, emails and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from atelier import schemas
from atelier.functions.keys import normalized_email
from atelier.functions.money import mean_money
from atelier.operators.components import components_of_links
from atelier.session import scratch_path
from atelier.sources import staging
from atelier.sources.tables import WorkArea

DAY = dt.date(2025, 1, 5)
ROW = {
    "order_id": 1, "order_created_date": DAY, "order_completion_date": None, "order_status": "created",
    "craftsman_id": 10, "craftsman_name": "Ada", "craftsman_address": "A 1", "craftsman_birthday": None, "craftsman_email": "ada@example.org",
    "product_id": 20, "product_name": "Bowl", "product_description": "Clay", "product_type": "pottery", "product_price": Decimal("5.00"),
    "customer_id": 30, "customer_name": "Bo", "customer_address": "B 1", "customer_birthday": None, "customer_email": "bo@example.org",
}


def _tables(spark, rows: dict[str, list[dict]]):
    return {
        name: spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows.get(name, [])], schema)
        for name, schema in schemas.SOURCE_SCHEMAS.items()
    }


@pytest.fixture(scope="module")
def sources(spark):
    return _tables(spark, {
        "craft_market_wide": [ROW, ROW, ROW | {"order_id": 2, "customer_email": None}],
        # The same order through the second source, and one whose product has no row.
        "craft_market_masters_products": [ROW],
        "craft_market_orders_customers": [ROW, ROW | {"order_id": 3, "product_id": 99}],
        "craft_market_orders": [ROW | {"order_id": 4}],
        "craft_market_craftsmans": [ROW],
        "craft_market_customers": [ROW | {"customer_address": "B 2"}],
        "craft_products_orders": [ROW | {"order_id": 5, "customer_id": 7, "product_price": Decimal("6.00")}],
        "external_customers": [ROW | {"customer_id": 7}],
    })


@pytest.fixture(scope="module")
def staged(sources):
    return staging.stage_sources(sources)


def test_staging_joins_each_source_and_drops_repeats(staged):
    got = sorted((r.order_id, r.customer_address, r.product_price) for r in staged.collect())
    five, six = Decimal("5.00"), Decimal("6.00")
    assert got == [(1, "B 1", five), (2, "B 1", five), (4, "B 2", five), (5, "B 1", six)]


def test_rejects_name_the_missing_key_part(staged):
    assert [(r.order_id, r.reason) for r in staging.null_key_rejects(staged).collect()] == [(2, "customer_email")]


def test_a_new_customer_has_one_id_everywhere(spark, small_dir):
    from atelier import jobs

    key = schemas.NATURAL_KEYS["d_customer"]
    keys = jobs.assign_surrogate_keys(spark, small_dir).where("is_new")
    merged = jobs.upsert_customer(spark, small_dir).select(*key, "customer_id")
    assert keys.count() > 0
    assert keys.select(*key, "customer_id").exceptAll(merged).count() == 0


def test_chain_longer_than_any_limit_is_one_component(spark):
    work = WorkArea(spark, scratch_path(spark, "test-chain"))
    # Links in an order that lets no label run along the chain.
    ids = [(k * 379) % 1009 for k in range(1009)]
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = components_of_links(links, work.keep).collect()
    assert len(got) == 1009 and {r.component for r in got} == {0}


def test_letters_that_differ_only_in_case_folding_are_equal(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ@example.org", "οδος@example.org "), ("ſam@example.org", "SAM@example.org")], "a string, b string")
    assert all(r.a == r.b for r in rows.select(normalized_email("a").alias("a"), normalized_email("b").alias("b")).collect())


def test_mean_of_totals_beyond_64_bits(spark):
    row = spark.sql("SELECT 900000000000000000000.05BD AS total, 2L AS n").select(mean_money("total", "n").alias("mean")).first()
    assert row.mean == Decimal("450000000000000000000.03")
