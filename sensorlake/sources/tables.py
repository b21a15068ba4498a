"""Parquet tables: the reading archive, the state table and versioned outputs.

Tables of readings are partitioned by environment name.  A name that no folder
can carry (too long for a file system, empty, with a NUL character) is kept in
the files instead, see :func:`with_folder_names`.

Writers never overwrite in place.  A rewrite (compaction, retention, rebuild)
goes to a fresh version directory under the table root; Spark's committer marks
it complete with ``_SUCCESS`` and readers always pick the newest complete
version, so a reader never sees a half-written table and a failed job leaves the
previous version in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ARCHIVE_ROW, READING, READING_COLUMNS, SERIES, STATE_ROW
from .storage import exists, file_system, made_here

_VERSION_PREFIX = "v-"

# Folder names that stand for a name kept in the column KEPT_NAME of the files.
KEPT_NAME = "keptEnvironmentName"
_KEPT_PREFIX = "~kept-"
# File systems allow 255 bytes, and every byte of a name may be written as three.
_FOLDER_NAME_BYTES = 75


def with_folder_names(df: DataFrame) -> DataFrame:
    """``df`` to be partitioned by environmentName: names that no folder can carry move to the files.

    Their rows get a short, hashed folder name.  :func:`read_partitioned` restores them.
    """
    name = F.col("environmentName")
    carried = name.isNull() | (F.octet_length(name).between(1, _FOLDER_NAME_BYTES) & ~name.startswith(_KEPT_PREFIX)
                               & ~name.contains("\0") & (name != "__HIVE_DEFAULT_PARTITION__"))
    return df.withColumns({
        KEPT_NAME: F.when(~carried, name),
        "environmentName": F.when(carried, name).otherwise(F.concat(F.lit(_KEPT_PREFIX), F.hex(F.xxhash64(name)))),
    })


def _read_folders(spark: SparkSession, schema: T.StructType, base: str, *folders: str) -> DataFrame:
    """Table folders under ``base`` with the environment names that were written."""
    names = schema.fieldNames()
    if "environmentName" not in names:
        return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*names)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(KEPT_NAME, T.StringType())]))
    rows = rows.option("basePath", base).parquet(*folders)
    kept = F.coalesce(F.col("environmentName").startswith(_KEPT_PREFIX), F.lit(False)) & F.col(KEPT_NAME).isNotNull()
    # Two branches, so that a filter on environmentName still selects folders.
    return rows.where(~kept).select(*names).unionByName(
        rows.where(kept).drop("environmentName").withColumnRenamed(KEPT_NAME, "environmentName").select(*names))


def read_readings(spark: SparkSession, location: str) -> DataFrame:
    """A table of readings (the archive or a state table) with the fixed reading schema."""
    return spark.read.schema(READING).parquet(location).select(*READING_COLUMNS)


def read_state_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The windowed state table with its fixed schema."""
    return spark.read.schema(STATE_ROW).parquet(location)


def read_partitioned(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A table partitioned by environmentName (and maybe more), read with a fixed schema.

    Partition values come back as strings, exactly as written.  A missing or
    empty location is an empty table.
    """
    if not exists(spark, location):
        return spark.createDataFrame([], schema)
    return _read_folders(spark, schema, location, location)


def read_partition_folders(
    spark: SparkSession, location: str, schema: T.StructType, column: str, after: int
) -> DataFrame:
    """Like :func:`read_partitioned`, but only the top-level ``column=N`` folders with N > ``after``.

    The root is listed once, without descending into folders that are skipped,
    so a table with a long history of small folders costs one listing of its
    root rather than a walk through every folder.
    """
    path, fs = file_system(spark, location)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    prefix = f"{column}="
    wanted = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                if int(name[len(prefix):]) > after:
                    wanted.append(f"{location.rstrip('/')}/{name}")
            except ValueError:
                continue
    if not wanted:
        return spark.createDataFrame([], schema)
    return _read_folders(spark, schema, location, *wanted)


def read_archive_table(spark: SparkSession, location: str) -> DataFrame:
    """An archive written by the archive job (partitioned by environmentName, event_date)."""
    return read_partitioned(spark, location, ARCHIVE_ROW)


def new_version_path(root: str, label: str = "") -> str:
    """A fresh, time-ordered version directory under ``root`` (``label`` names what it holds)."""
    suffix = f"-{label}" if label else ""
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{suffix}"


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), label: str = "") -> str:
    """Write ``df`` as a new complete version of the table at ``root``; returns its path."""
    path = new_version_path(root, label)
    if partition_by:
        # By range, a task writes few folders and a large folder is written by several tasks.
        series = [c for c in SERIES if c in df.columns and c not in partition_by]
        if "environmentName" in partition_by:
            df = with_folder_names(df)
        df = df.repartitionByRange(*partition_by, *series)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(made_here(path))
    return path


def bucketed_state(latest: DataFrame, name: str, path: str, buckets: int = 200) -> DataFrame:
    """Latest readings as the new catalog table ``name`` with its files in ``path``, in buckets by environment.

    Reports group and join by environment, so large sets of requests are answered
    from it without a shuffle of the state; only the requests move.
    """
    rows = latest.select(*READING_COLUMNS).repartition(buckets, "environmentName")
    rows.write.bucketBy(buckets, "environmentName").sortBy("environmentName").option("path", path).saveAsTable(name)
    return latest.sparkSession.table(name)


def complete_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Complete version directories of the table at ``root``, newest first."""
    path, fs = file_system(spark, root)
    if not fs.exists(path):
        return
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith(_VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/_SUCCESS")
            if fs.exists(marker):
                yield f"{root.rstrip('/')}/{name}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version directory of the table at ``root``, or None."""
    return next(complete_versions(spark, root), None)


def settled_versions(spark: SparkSession, root: str, grace_seconds: float) -> list[str]:
    """Complete versions that are at least ``grace_seconds`` old, newest first.

    Whoever began to read within that time reads the first of these or a newer one.
    """
    latest = time.time_ns() - int(grace_seconds * 1e9)
    return [v for v in complete_versions(spark, root) if int(v.rsplit("/", 1)[1].split("-")[1]) <= latest]


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a versioned table (empty when there is none)."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return read_partitioned(spark, version, schema)
