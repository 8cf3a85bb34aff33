"""Jobs on stored customers: merging rows of one person, erasing personal data.

Both work on the warehouse and the report stored under one root and leave money
and order counts as they are. They write what must not be lost first, so that a
run that stopped is completed by the next one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.dates import timestamp_literal
from atelier.plans.load import warehouse_tables
from atelier.plans.quality import customer_identity_clusters
from atelier.plans.refresh import REPORT_BUCKETS, ReportState
from atelier.plans.star import CUSTOMER_ATTRIBUTES
from atelier.sources.tables import PartedTable, VersionedTable, WorkArea

MERGED_CUSTOMERS = T.StructType(
    [
        T.StructField("merged_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("load_dttm", T.TimestampNTZType()),
    ]
)
#: What personal data is replaced by.
ERASED = {
    "customer_name": "erased",
    "customer_address": "erased",
    "customer_birthday": dt.date(1900, 1, 1),
    "customer_email": "erased",
}


def merged_customers(spark: SparkSession, root: str) -> VersionedTable:
    """Which customer each merged id went to, over all consolidations under ``root``."""
    return VersionedTable(spark, f"{root.rstrip('/')}/merged_customers", MERGED_CUSTOMERS)


def _survivors(d_customer: DataFrame, clusters: DataFrame, now: F.Column) -> DataFrame:
    """One row per cluster; each attribute is that of the smallest id that has one."""
    first = {c: F.min(F.when(F.col(c).isNotNull(), F.struct("customer_id", c))) for c in CUSTOMER_ATTRIBUTES}
    grouped = d_customer.join(clusters, "customer_id").groupBy("cluster_id").agg(
        *[value.alias(c) for c, value in first.items()],
        F.max("load_dttm").alias("latest"),
        F.count("customer_id").alias("rows"),
    )
    return grouped.select(
        F.col("cluster_id").alias("customer_id"),
        *[F.col(f"{c}.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES],
        F.when(F.col("rows") > 1, now).otherwise(F.col("latest")).alias("load_dttm"),
    )


def _all_merged(before: DataFrame, clusters: DataFrame, now: F.Column) -> DataFrame:
    """The id map after merging ``clusters``: earlier entries follow their customer to its new id."""
    moved = clusters.where("customer_id != cluster_id").select(F.col("customer_id").alias("from_id"), "cluster_id")
    followed = before.join(moved, F.col("customer_id") == F.col("from_id"), "left").select(
        "merged_id", F.coalesce("cluster_id", "customer_id").alias("customer_id"), "load_dttm"
    )
    return followed.unionByName(
        moved.select(F.col("from_id").alias("merged_id"), F.col("cluster_id").alias("customer_id"), now.alias("load_dttm"))
    )


def consolidate_customers(
    spark: SparkSession, root: str, run_ts: dt.datetime, buckets: int = REPORT_BUCKETS
) -> DataFrame:
    """Merge stored customers that denote one person; returns the customers then.

    Each has its attributes, merged_rows, the rows merged into it so far and
    itself, and orders, the orders that point to it.
    A person keeps the smallest of their ids. Orders of the others are
    repointed, in the months that have any, and leave the stored report. Merged
    customers and repointed orders are stamped ``run_ts``, by which the next
    refresh recomputes them. Erased customers are never taken for one person.
    """
    root, now = root.rstrip("/"), timestamp_literal(run_ts)
    tables, merged = warehouse_tables(spark, root), merged_customers(spark, root)
    orders, d_customer = tables["f_order"], tables["d_customer"].read()
    with WorkArea(spark, root) as work:
        known = d_customer.where(~F.col("customer_email").eqNullSafe(F.lit(ERASED["customer_email"])))
        found = customer_identity_clusters(known, work).select("customer_id", "cluster_id")
        clusters = work.keep(
            d_customer.select("customer_id").join(found, "customer_id", "left").select(
                "customer_id", F.coalesce("cluster_id", "customer_id").alias("cluster_id")
            )
        )
        before = merged.read() if merged.exists() else spark.createDataFrame([], MERGED_CUSTOMERS)
        merged.write(_all_merged(before, clusters, now))
        new_ids = merged.read().select(F.col("merged_id").alias("customer_id"), F.col("customer_id").alias("new_id"))

        months = orders.parts_of(orders.read().join(new_ids, "customer_id", "left_semi"))
        if months:
            moved = orders.read(parts=months).join(new_ids, "customer_id", "left").withColumns(
                {
                    "load_dttm": F.when(F.col("new_id").isNotNull(), now).otherwise(F.col("load_dttm")),
                    "customer_id": F.coalesce("new_id", "customer_id"),
                }
            )
            orders.replace(moved, months)
        tables["d_customer"].write(_survivors(d_customer, clusters, now))

        report = ReportState.at(spark, root, buckets).report
        if report.exists():
            stale = report.parts_of(report.read().join(new_ids, "customer_id", "left_semi"))
            if stale:
                report.replace(report.read(parts=stale).join(new_ids, "customer_id", "left_anti"), stale)

    others = merged.read().groupBy("customer_id").agg(F.count("merged_id").alias("others"))
    counts = orders.read().groupBy("customer_id").agg(F.count("order_id").alias("orders"))
    return tables["d_customer"].read().join(others, "customer_id", "left").join(counts, "customer_id", "left").select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        (F.coalesce("others", F.lit(0)) + 1).alias("merged_rows"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
    )


@dataclass
class Erasure:
    """The report after an erasure, and folders of earlier runs that still hold the data."""

    report: DataFrame
    left_to_remove: list[str]


def _with_data(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of the given customers that still hold personal data."""
    empty = F.lit(True)
    for column, value in ERASED.items():
        empty = empty & F.col(column).eqNullSafe(F.lit(value))
    return rows.where(~empty).join(ids, "customer_id", "left_semi")


def _erased(rows: DataFrame, ids: DataFrame) -> DataFrame:
    marked = rows.join(ids.withColumn("_gone", F.lit(True)), "customer_id", "left")
    replaced = {c: F.when(F.col("_gone"), F.lit(value)).otherwise(F.col(c)) for c, value in ERASED.items()}
    return marked.withColumns(replaced).drop("_gone")


def _erase_parts(table: PartedTable, ids: DataFrame) -> None:
    parts = table.parts_of(_with_data(table.read(), ids))
    if parts:
        table.replace(_erased(table.read(parts=parts), ids), parts)


def erase_inactive_customers(
    spark: SparkSession, root: str, active_since: dt.date, buckets: int = REPORT_BUCKETS
) -> Erasure:
    """Erase the personal data of stored customers without an order since ``active_since``.

    Name, address, birthday and email are replaced in the customer dimension
    and the report; ids, stamps, money and counts stay. Older versions of both
    tables are removed if this process wrote them. Folders that an earlier run
    wrote are returned: the data is gone only when these are deleted too.
    Staged batches, rejects and address histories are kept apart from these
    tables and need their own retention.
    """
    tables, report = warehouse_tables(spark, root.rstrip("/")), ReportState.at(spark, root, buckets).report
    customers, orders = tables["d_customer"], tables["f_order"].read()
    active = orders.where(F.col("order_created_date") >= F.lit(active_since)).select("customer_id")
    with WorkArea(spark, root) as work:
        inactive = work.keep(customers.read().select("customer_id").join(active, "customer_id", "left_anti").distinct())
        _erase_parts(report, inactive)
        if _with_data(customers.read(), inactive).limit(1).count():
            customers.write(_erased(customers.read(), inactive))
    return Erasure(report.read(), report.forget_older() + customers.forget_older())
