"""Spark session settings and the shared scratch folder.

Every job in this package runs on an ordinary SparkSession. `configure`
applies the settings the jobs rely on (UTC session clock, ANSI arithmetic so
that decimal overflow fails loudly, adaptive execution for join selection and
skew splitting) to a session the caller already owns.

Jobs that must cut lineage or keep state between runs write under the folder
the cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors; a machine-local temporary folder would be lost with its executor.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "atelier",
) -> SparkSession:
    """Build a single-machine session for development and tests.

    ``checkpoint_dir`` is only applied when the session has none yet, so a
    cluster setting is never overridden.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return configure(spark)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints and job state."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir returns a per-application subfolder; its
            # parent is the configured shared folder.
            root = root.rsplit("/", 1)[0]
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # One machine: use a folder beside the catalog's managed tables.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, for jobs whose tasks import it.

    Done once per Spark application; executors need no installed copy.
    """
    context = spark.sparkContext
    if getattr(context, "_atelier_shipped", False):
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="atelier-")) / "atelier_package"
    context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
    context._atelier_shipped = True
