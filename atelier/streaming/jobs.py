"""Structured Streaming jobs over the order fact and the wide source.

Every job reads its table as a file stream (new files are new rows), keeps
its progress in a checkpoint under the shared checkpoint folder and can be
stopped and restarted: a restart resumes after the last committed batch and
no row is counted twice. Each job drains what is present with an
available-now trigger and stops, which is how a scheduled run works off its
backlog; a long-running deployment uses a processing-time trigger instead.

* ``status_counts`` and ``load_monitor`` are streaming aggregations whose
  state lives in the state store; each batch rewrites their (small) result
  table.
* ``dedup_rows`` drops rows already seen, however far apart copies arrive:
  the state holds a SHA-256 digest of each distinct row, not the row.
* ``customer_report`` keeps the monthly customer report current: each batch
  adds its facts to an arrived-facts table partitioned by customer bucket
  and batch (a replayed batch overwrites its own partitions), recomputes
  the customers it touched from their full arrived history, reading only
  their buckets, and writes a new version of only those report buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas
from atelier.functions import report_period
from atelier.functions.status import DONE
from atelier.plans.report import assemble_report, cast_to_report_schema
from atelier.plans.star import customers, sale_lines
from atelier.sources.tables import VersionedTable, Warehouse, WorkArea, table_path

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Streamable location of a table: its folder, or a pattern naming its one file."""
    path = table_path(folder, name)
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        # A file stream needs a folder or a pattern; a one-character class
        # turns the file name into a pattern that matches only itself.
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, folder, name))


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, spark, name: str, schema: T.StructType) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/{name}", schema)


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _drain(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _complete_to_table(spark, agg: DataFrame, run: StreamRun, name: str):
    table = run.table(spark, name, agg.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch)

    _drain(agg.writeStream.outputMode("complete").foreachBatch(write_batch), run.checkpoint)
    return table


STATUS_COUNTS = T.StructType(
    [
        T.StructField("report_period", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("orders", T.LongType()),
    ]
)


def status_counts(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Running order counts per creation month and exact status."""
    _use_rocksdb(spark)
    facts = read_stream(spark, folder, "f_order", schemas.WAREHOUSE_SCHEMAS["f_order"], files_per_batch)
    agg = facts.groupBy(
        report_period("order_created_date").alias("report_period"), "order_status"
    ).agg(F.count(F.lit(1)).alias("orders"))
    run = StreamRun(root)
    table = _complete_to_table(spark, agg, run, "status_counts")
    return table.read() if table.exists() else spark.createDataFrame([], STATUS_COUNTS)


LOAD_MONITOR = T.StructType(
    [
        T.StructField("load_day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("done_rows", T.LongType()),
        T.StructField("midnight_rows", T.LongType()),
    ]
)


def load_monitor(
    spark: SparkSession, folder: str, root: str, late_after_days: int = 30, files_per_batch: int | None = None
) -> DataFrame:
    """Per load day: rows, late rows, done rows and rows stamped at midnight."""
    _use_rocksdb(spark)
    facts = read_stream(spark, folder, "f_order", schemas.WAREHOUSE_SCHEMAS["f_order"], files_per_batch)
    day = F.col("load_dttm").cast("date")
    agg = facts.groupBy(day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.datediff(day, F.col("order_created_date")) > late_after_days).alias("late_rows"),
        F.count_if(F.col("order_status") == DONE).alias("done_rows"),
        F.count_if(F.col("load_dttm") == day.cast("timestamp_ntz")).alias("midnight_rows"),
    )
    table = _complete_to_table(spark, agg, StreamRun(root), "load_monitor")
    return table.read() if table.exists() else spark.createDataFrame([], LOAD_MONITOR)


def dedup_rows(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct rows of the wide source, appended as they first arrive."""
    _use_rocksdb(spark)
    rows = read_stream(spark, folder, "craft_market_wide", schemas.WIDE, files_per_batch)
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in schemas.WIDE_COLUMNS])), 256)
    distinct = rows.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
    out = f"{root}/distinct_rows"
    _drain(distinct.writeStream.outputMode("append").format("parquet").option("path", out), f"{root}/checkpoint")
    return spark.read.schema(schemas.WIDE).parquet(out)


def customer_report(
    spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None, buckets: int = 64
) -> DataFrame:
    """The monthly customer report, kept current as fact rows arrive.

    Arrived facts are stored partitioned by a hash bucket of customer_id
    and by batch; a replayed batch overwrites exactly its own partitions,
    so it is never counted twice. The report is partitioned in the same way.
    A batch writes the buckets of the customers it touched under its own id:
    their rows are recomputed from all arrived facts, and the other customers'
    rows come from the bucket's latest earlier batch. Nothing that a replay
    needs is replaced, so the job can stop at any point, also while buckets
    are written. Versions that this run wrote and replaced go once the batch
    that replaced them is committed.

    ``buckets`` should grow with the data; a ``root`` keeps the number it
    was started with.
    """
    dims = {
        name: spark.read.schema(schemas.WAREHOUSE_SCHEMAS[name]).parquet(table_path(folder, name))
        for name in ("d_craftsman", "d_customer", "d_product")
    }
    facts_schema = schemas.WAREHOUSE_SCHEMAS["f_order"]
    arrived_root = f"{root}/arrived_facts"
    report_root = f"{root}/customer_report"
    report_schema = T.StructType(schemas.REPORT.fields[1:] + [T.StructField("customer_bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    written: dict[int, int] = {}
    replaced: list[str] = []

    def stored_report(before: int | None = None) -> DataFrame:
        """Each bucket as its latest batch left it, or the latest one before ``before``."""
        fs, p = _fs(spark, report_root)
        if not fs.exists(p):
            return spark.createDataFrame([], report_schema).drop("batch_id")
        rows = spark.read.schema(report_schema).parquet(report_root)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        latest = rows.groupBy("customer_bucket").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["customer_bucket", "batch_id"]).drop("batch_id")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        while replaced:  # by the batch before this one, which is committed now
            fs, p = _fs(spark, replaced.pop())
            fs.delete(p, True)
        tagged = batch.withColumn("customer_bucket", bucket).withColumn("batch_id", F.lit(batch_id))
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("customer_bucket", "batch_id")
            .parquet(arrived_root)
        )
        touched = batch.select("customer_id").distinct()
        changed = [r[0] for r in batch.select(bucket).distinct().collect()]
        arrived = (
            spark.read.parquet(arrived_root)
            .where(F.col("customer_bucket").isin(changed))
            .select(*facts_schema.fieldNames())
        )
        wh = Warehouse(arrived, dims["d_craftsman"], dims["d_customer"], dims["d_product"])
        lines = sale_lines(wh, arrived.join(touched, "customer_id", "left_semi"))
        rows = cast_to_report_schema(assemble_report(lines, customers(wh)), with_id=False)
        kept = (
            stored_report(before=batch_id)
            .where(F.col("customer_bucket").isin(changed))
            .drop("customer_bucket")
            .join(touched, "customer_id", "left_anti")
        )
        work = WorkArea(spark, root)
        staged = work.keep(kept.unionByName(rows).withColumn("customer_bucket", bucket), "report-buckets")
        # Report rows are aggregates (a customer has one row per month), so
        # one writer per bucket is safe even for the busiest customer.
        (
            staged.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .repartition("customer_bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("customer_bucket", "batch_id")
            .parquet(report_root)
        )
        work.clear()
        for b in changed:
            if b in written:
                replaced.append(f"{report_root}/customer_bucket={b}/batch_id={written[b]}")
            written[b] = batch_id

    facts = read_stream(spark, folder, "f_order", facts_schema, files_per_batch)
    _drain(facts.writeStream.foreachBatch(apply_batch), f"{root}/checkpoint")
    return stored_report().drop("customer_bucket")
