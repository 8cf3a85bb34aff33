"""Table folders, DuckDB views over them, and comparing rows of both engines.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "f_order",
    "d_craftsman",
    "d_customer",
    "d_product",
    "craft_market_wide",
    "craft_market_masters_products",
    "craft_market_orders_customers",
    "craft_market_orders",
    "craft_market_craftsmans",
    "craft_market_customers",
    "craft_products_orders",
    "external_customers",
    "product_type_history",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("null", None)
        return ("float", round(v, 9))
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", None)
    if isinstance(v, (dt.date, dt.datetime, str)):
        return (type(v).__name__, v)
    return ("other", repr(v))


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, columns=None):
    """The Spark result equals the DuckDB query result as a multiset of rows."""
    columns = columns or spark_df.columns
    got = normalized(tuple(r) for r in spark_df.select(*columns).collect())
    rel = con.sql(sql)
    want = normalized(rel.select(*[f'"{c}"' for c in columns]).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
