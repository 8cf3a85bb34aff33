"""The history of customer addresses across loads."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from atelier import jobs, schemas
from atelier.plans import address_history
from atelier.session import scratch_path
from atelier.sources.tables import read_warehouse

FIRST, SECOND = dt.datetime(2025, 2, 1, 2), dt.datetime(2025, 2, 2, 2)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_history_matches_sql_and_the_same_batch_adds_nothing(spark, small_dir):
    root = scratch_path(spark, "addresses")
    found = jobs.load_dimension_history(spark, small_dir, run_ts=FIRST, out_dir=root)
    con = duckdb.connect()
    con.register("found", found.toPandas())
    con.register("staged", jobs.stage_sources(spark, small_dir).toPandas())
    con.execute(f"CREATE VIEW d_customer AS FROM '{small_dir}/d_customer.parquet'")
    key = "customer_name IS NOT NULL AND customer_email IS NOT NULL"
    con.execute(f"""CREATE TABLE brought AS SELECT DISTINCT customer_name, customer_email, customer_address FROM staged
        WHERE {key} AND craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND product_name IS NOT NULL
        AND product_description IS NOT NULL AND product_price IS NOT NULL""")
    moved = """SELECT c.customer_id, MIN(b.customer_address) AS address FROM d_customer c JOIN brought b
        USING (customer_name, customer_email) GROUP BY c.customer_id, c.customer_address
        HAVING NOT BOOL_OR(b.customer_address IS NOT DISTINCT FROM c.customer_address)"""
    wanted = con.sql(moved).fetchall()
    got = con.sql("SELECT customer_id, customer_address FROM found WHERE valid_from IS NOT NULL").fetchall()
    assert sorted(got) == sorted(wanted) and wanted
    ended = con.sql("SELECT customer_id FROM found WHERE valid_to IS NOT NULL").fetchall()
    assert sorted(ended) == sorted((c,) for c, _ in wanted)
    repeated = "SELECT customer_id FROM found WHERE valid_to IS NULL GROUP BY 1 HAVING COUNT(*) <> 1"
    assert con.sql(repeated).fetchall() == []

    table = address_history.history_table(spark, root)
    past = {day: folder for day, folder in table.folders().items() if day != address_history.CURRENT}
    again = jobs.load_dimension_history(spark, small_dir, run_ts=SECOND, out_dir=root)
    assert _rows(again) == _rows(found)
    assert past.items() <= table.folders().items()


def test_new_customers_have_the_ids_of_the_dimension(spark, small_dir):
    history = jobs.load_dimension_history(spark, small_dir, run_ts=FIRST)
    stored = jobs.upsert_customer(spark, small_dir, run_ts=FIRST)
    ids = ["customer_id", "customer_name", "customer_email"]
    assert _rows(history.where("valid_to IS NULL").select(ids)) == _rows(stored.select(ids))


@pytest.mark.parametrize(
    ("offered", "versions"),
    [
        (["a"], [("a", None, None)]),
        (["b", "a"], [("a", None, None)]),
        (["c", "b", None], [("a", None, FIRST), ("b", FIRST, None)]),
        ([None], [("a", None, FIRST), (None, FIRST, None)]),
        ([], [("a", None, None)]),
    ],
)
def test_which_address_counts(spark, small_dir, offered, versions):
    # Customers and addresses made up for the test.
    table = address_history.history_table(spark, scratch_path(spark, "which-address"))
    person = ("n", "n@example.com")
    rows = [(1, person[0], "a", None, person[1], FIRST), (2, person[0], "a", None, None, FIRST)]
    address_history.start_history(table, spark.createDataFrame(rows, schemas.WAREHOUSE_SCHEMAS["d_customer"]))
    clean = spark.createDataFrame([(*person, a, None) for a in offered], "customer_name string, customer_email string, customer_address string, customer_birthday date")
    found = address_history.extend_history(spark, table, clean, FIRST)
    by_id = {k: [(r.customer_address, r.valid_from, r.valid_to) for r in found.where(f"customer_id = {k}").collect()] for k in (1, 2)}
    assert sorted(by_id[1], key=repr) == sorted(versions, key=repr)
    assert by_id[2] == [("a", None, None)]
