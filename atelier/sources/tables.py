"""Reading the marketplace tables and writing job outputs.

Input tables are Parquet, one folder or file per table, read with their
declared layouts so that a drifting source fails at the scan instead of deep
inside a join.

Tables the jobs write (dimensions after a load, the report, the load log)
are stored as immutable versions: every write goes to a new folder
``<root>/<table>/v<NNNNNNNN>`` and becomes visible only when a commit marker
is written after the data and its checks succeeded. A job never overwrites a
path its own plan reads, and a crash mid-write leaves the previous version
current.

Tables of which a job changes only a part are stored in parts. A write adds the
files of the parts it replaces and then commits a manifest that names every
part's current folder, so other parts are neither read nor written.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from atelier import schemas

COMMIT_MARKER = "_COMMITTED"
VERSION_PREFIX = "v"
# Written files are read few times, so their size counts for more than the time to unpack them.
COMPRESSION = "zstd"


def table_path(folder: str, name: str) -> str:
    """Location of a table in a folder of one-file-per-table Parquet."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``folder``; with ``schema``, enforce that layout."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table with its declared columns and types."""
    return read_table(spark, folder, name, schemas.SOURCE_SCHEMAS[name])


@dataclass(frozen=True)
class Warehouse:
    """The star: order fact and its three dimensions."""

    f_order: DataFrame
    d_craftsman: DataFrame
    d_customer: DataFrame
    d_product: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "f_order": self.f_order,
            "d_craftsman": self.d_craftsman,
            "d_customer": self.d_customer,
            "d_product": self.d_product,
        }


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The four warehouse tables of ``folder``, with their declared layouts."""
    return Warehouse(
        **{
            name: read_table(spark, folder, name, schemas.WAREHOUSE_SCHEMAS[name])
            for name in schemas.WAREHOUSE_TABLES
        }
    )


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All eight source tables of a load batch."""
    return {name: read_source(spark, folder, name) for name in schemas.SOURCE_TABLES}


# --------------------------------------------------------------------------
# Versioned tables written by the jobs.


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as a table; handed over by Arrow, which needs no Python task."""
    layout = to_arrow_schema(schema)
    columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(layout)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=layout), schema)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            found.append(int(name[1:]))
    return sorted(found)


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


# Table folders written by this process. Only these may be removed by it.
_made: set[str] = set()


def _remove_made(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process wrote; False if another run wrote it."""
    if path not in _made:
        return False
    fs, p = _fs(spark, path)
    fs.delete(p, True)
    _made.discard(path)
    return True


def release(kept: DataFrame) -> None:
    """Remove the files of a table that ``WorkArea.keep`` returned, before its area is cleared.

    Nothing computed from it may be left to compute. Other tables stay.
    """
    for folder in {file.rsplit("/", 1)[0] for file in kept.inputFiles()}:
        for path in {path for path in _made if folder.endswith(path.removeprefix("file:"))}:
            _remove_made(kept.sparkSession, path)


class VersionedTable:
    """A table whose every write is a new, atomically committed version."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def committed_versions(self) -> list[int]:
        return [
            v
            for v in _versions(self.spark, self.root)
            if _exists(self.spark, f"{_version_path(self.root, v)}/{COMMIT_MARKER}")
        ]

    def current_version(self) -> int | None:
        committed = self.committed_versions()
        return committed[-1] if committed else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The current committed version (or ``version``)."""
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version of {self.root}")
        return self.spark.read.schema(self.schema).parquet(_version_path(self.root, v))

    def write(self, df: DataFrame, validate=None) -> int:
        """Write ``df`` as the next version and commit it.

        ``validate`` receives the written data and may raise to refuse the
        commit; the refused version is then removed and the previous version
        stays current.
        """
        existing = _versions(self.spark, self.root)
        version = (existing[-1] + 1) if existing else 1
        path = _version_path(self.root, version)
        df.select(*self.schema.fieldNames()).write.option("compression", COMPRESSION).mode("errorifexists").parquet(path)
        _made.add(path)
        if validate is not None:
            try:
                validate(self.spark.read.schema(self.schema).parquet(path))
            except Exception:
                _remove_made(self.spark, path)
                raise
        fs, marker = _fs(self.spark, f"{path}/{COMMIT_MARKER}")
        fs.create(marker, False).close()
        return version

    def reset(self) -> int:
        """Commit an empty version: the table exists and holds no rows."""
        return self.write(small_table(self.spark, [], self.schema))

    def forget_older(self) -> list[str]:
        """Remove all but the current version; returns the folders left to remove.

        Only versions written by this process are removed. Those of earlier
        runs are returned, for whoever keeps the storage to delete.
        """
        current = self.current_version()
        older = [_version_path(self.root, v) for v in _versions(self.spark, self.root) if v != current]
        return [path for path in older if not _remove_made(self.spark, path)]


class PartedTable:
    """A table stored in parts, of which a write replaces only some.

    ``part`` is a whole number computed from a row's columns; rows of one
    part lie in one folder. ``scheme`` says in words how it is computed and
    is stored, so that a table can't be continued with other parts. The
    manifest, a versioned table with one row per part, is read by the driver:
    choose parts so that there are thousands at most. Files are sorted by
    ``order``, if given: equal values that lie together take little space.
    """

    MANIFEST = T.StructType(
        [
            T.StructField("part", T.LongType()),
            T.StructField("folder", T.StringType()),
            T.StructField("scheme", T.StringType()),
        ]
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        part: Column,
        scheme: str,
        order: list[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part = part.cast("long")
        self.scheme = scheme
        self.order = order or []
        self._read_folders: dict[int, dict[int, str]] = {}
        self.manifest = VersionedTable(spark, f"{self.root}/manifest", self.MANIFEST)

    def committed_versions(self) -> list[int]:
        return self.manifest.committed_versions()

    def current_version(self) -> int | None:
        return self.manifest.current_version()

    def exists(self) -> bool:
        return self.manifest.exists()

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of each part that has rows, relative to the table's."""
        version = self.current_version() if version is None else version
        if version not in self._read_folders:
            rows = self.manifest.read(version).collect()
            for row in rows:
                if row["scheme"] != self.scheme:
                    raise ValueError(f"{self.root} is stored by {row['scheme']}, not by {self.scheme}")
            # A committed version never changes, so it is read once.
            self._read_folders = {version: {row["part"]: row["folder"] for row in rows}}
        return dict(self._read_folders[version])

    def parts_of(self, df: DataFrame) -> list[int]:
        """The parts that rows of ``df`` belong to."""
        return sorted(row[0] for row in df.select(self.part).distinct().collect())

    def read(self, version: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The current committed version (or ``version``), of ``parts`` only if given."""
        folders = self.folders(version)
        wanted = folders if parts is None else [p for p in parts if p in folders]
        paths = [f"{self.root}/{folders[p]}" for p in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame) -> int:
        """Replace all parts by the rows of ``df``."""
        return self._commit(df, {})

    def replace(self, df: DataFrame, parts: list[int]) -> int:
        """Replace ``parts``, to which all rows of ``df`` belong; other parts keep their files."""
        replaced = set(parts)
        return self._commit(df, {p: f for p, f in self.folders().items() if p not in replaced})

    def reset(self) -> int:
        """Commit a version without rows."""
        return self.manifest.reset()

    def _commit(self, df: DataFrame, others: dict[int, str]) -> int:
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        rows = df.select(*self.schema.fieldNames(), self.part.alias("_part"))
        # Tasks write whole parts where these are small and share one that is large.
        rows = rows.hint("rebalance", "_part").sortWithinPartitions("_part", *self.order)
        rows.write.option("compression", COMPRESSION).mode("errorifexists").partitionBy("_part").parquet(path)
        _made.add(path)
        fs, p = _fs(self.spark, path)
        written = {}
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("_part="):
                written[int(name.removeprefix("_part="))] = f"{folder}/{name}"
        if both := others.keys() & written.keys():
            raise ValueError(f"rows of parts that are not replaced: {sorted(both)[:5]}")
        entries = [(part, f, self.scheme) for part, f in sorted((others | written).items())]
        return self.manifest.write(small_table(self.spark, entries, self.MANIFEST).coalesce(1))

    def forget_older(self) -> list[str]:
        """Remove files that the current version doesn't use; returns those left to remove.

        As with ``VersionedTable.forget_older``, only what this process wrote
        is removed.
        """
        left = self.manifest.forget_older()
        current = set(self.folders().values())
        fs, p = _fs(self.spark, self.root)
        for run in fs.listStatus(p):
            name = run.getPath().getName()
            if not name.startswith("rows-"):
                continue
            for part in fs.listStatus(run.getPath()):
                path = f"{name}/{part.getPath().getName()}"
                if path in current or not part.isDirectory():
                    continue
                if f"{self.root}/{name}" in _made:
                    fs.delete(part.getPath(), True)
                else:
                    left.append(f"{self.root}/{path}")
        return left


class WorkArea:
    """Intermediate results of one job run, written once and read back.

    Writing an intermediate as Parquet in the shared folder cuts its lineage
    (a lost executor does not recompute it) and, unlike an unpersisted
    checkpoint, computes it only once. The area is a fresh folder made by
    this run; ``clear`` removes that folder and nothing else. As a context
    manager it is cleared at the end, also after an error.

    ``collect_garbage=False`` suits short runs: what was shuffled for a kept
    table then stays on disk until Spark next clears it.
    """

    def __init__(self, spark: SparkSession, parent: str, collect_garbage: bool = True):
        self.spark = spark
        self.collect_garbage = collect_garbage
        self.root = f"{parent.rstrip('/')}/_work-{uuid.uuid4().hex[:12]}"
        self._count = 0
        self._lock = threading.Lock()

    def keep(self, df: DataFrame, name: str = "part") -> DataFrame:
        with self._lock:
            self._count += 1
            path = f"{self.root}/{self._count:03d}-{name}"
        df.write.option("compression", COMPRESSION).mode("errorifexists").parquet(path)
        _made.add(path)
        # What was shuffled for this table isn't read again. Spark deletes such
        # files once the JVM notices, which a long job's small heap use delays.
        if self.collect_garbage:
            self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> WorkArea:
        return self

    def __exit__(self, *error) -> None:
        self.clear()

    def clear(self) -> None:
        fs, p = _fs(self.spark, self.root)
        if fs.exists(p):
            fs.delete(p, True)
