"""Load checks on the source tables, with a quarantine of failing rows.

Checks (a row may fail several):

* ``null_key``: a NULL in a natural-key column the table has;
* ``repeated_row``: copies beyond the first of identical rows;
* ``bad_status``: status NULL or not exactly one of the four known ones;
* ``early_completion``: completion date before creation date;
* ``no_partner``: an order row that its source's inner join(s) would drop.

Failing rows are written once to a quarantine table, tagged with table and
check and carrying the row as JSON; the counts are then read from that
table, so the sources are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.status import KNOWN_STATUSES
from atelier.sources.staging import NATURAL_KEY_PARTS
from atelier.sources.tables import VersionedTable

ORDER_TABLES = [
    "craft_market_wide",
    "craft_market_orders_customers",
    "craft_market_orders",
    "craft_products_orders",
]
# Side tables each order table must find its partners in, and on which ids.
PARTNERS = {
    "craft_market_orders_customers": [("craft_market_masters_products", ["product_id", "craftsman_id"])],
    "craft_market_orders": [
        ("craft_market_craftsmans", ["craftsman_id"]),
        ("craft_market_customers", ["customer_id"]),
    ],
    "craft_products_orders": [("external_customers", ["customer_id"])],
}
CHECK_ORDER = ["null_key", "repeated_row", "bad_status", "early_completion", "no_partner"]

QUARANTINE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("row", T.StringType()),
    ]
)
COUNTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("bad_rows", T.LongType()),
    ]
)


def checks_for(table: str, columns: list[str]) -> list[str]:
    """The checks that apply to a table."""
    out = ["null_key", "repeated_row"]
    if table in ORDER_TABLES:
        out += ["bad_status", "early_completion"]
    if table in PARTNERS:
        out.append("no_partner")
    return out


def _tagged(df: DataFrame, table: str, check: F.Column, columns: list[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), check.alias("check"), F.to_json(F.struct(*columns)).alias("row"))


def _any_null(columns: list[str]) -> F.Column:
    found = F.lit(False)
    for c in columns:
        found = found | F.col(c).isNull()
    return found


def row_checks(table: str, columns: list[str]) -> dict[str, F.Column]:
    """The checks that a row fails by its own values."""
    out = {"null_key": _any_null([c for c in NATURAL_KEY_PARTS if c in columns])}
    if table in ORDER_TABLES:
        out["bad_status"] = F.col("order_status").isNull() | ~F.col("order_status").isin(*KNOWN_STATUSES)
        out["early_completion"] = F.col("order_completion_date") < F.col("order_created_date")
    if table in PARTNERS:
        # A row without the partner's id has no partner; it isn't looked up.
        out["no_partner"] = _any_null([c for _, on in PARTNERS[table] for c in on])
    return out


def failing_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """All failing rows of all tables, tagged with table and check.

    A table is read once for all checks of single rows, once for repeated rows
    and once to look up partners.
    """
    parts = []
    for table, df in sources.items():
        cols = df.columns
        failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_checks(table, cols).items()]))
        rows = df.select(*cols, F.explode(failed).alias("_check"))
        parts.append(_tagged(rows, table, F.col("_check"), cols))
        copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        extra = copies.withColumn("_extra", F.explode(F.sequence(F.lit(2), F.col("_copies"))))
        parts.append(_tagged(extra, table, F.lit("repeated_row"), cols))
        if table in PARTNERS:
            # Flag partner presence per side, so a row lacking both counts once.
            flagged, missing = df.where(~_any_null([c for _, on in PARTNERS[table] for c in on])), F.lit(False)
            for side, on in PARTNERS[table]:
                present = sources[side].select(*on).distinct().withColumn(f"_has_{side}", F.lit(True))
                flagged = flagged.join(present, on, "left")
                missing = missing | F.col(f"_has_{side}").isNull()
            parts.append(_tagged(flagged.where(missing), table, F.lit("no_partner"), cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_sources(spark: SparkSession, sources: dict[str, DataFrame], quarantine_root: str) -> DataFrame:
    """Write the quarantine under ``quarantine_root``; return counts per check."""
    table = VersionedTable(spark, f"{quarantine_root.rstrip('/')}/quarantine", QUARANTINE)
    table.write(failing_rows(sources))
    counted = table.read().groupBy("table_name", "check").agg(F.count(F.lit(1)).alias("bad_rows"))
    expected = spark.createDataFrame(
        [(t, c) for t, df in sources.items() for c in checks_for(t, df.columns)],
        "table_name string, check string",
    )
    return expected.join(counted, ["table_name", "check"], "left").select(
        "table_name", "check", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows")
    )
