"""Where jobs keep checkpoints, state tables and intermediate tables.

Everything lives under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared, durable folder (HDFS, object store), so a lost executor
or a restarted driver finds its state again.  A local session without that
setting gets a private temporary folder; a cluster session without it is an
error, because machine-local folders do not survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# How long a reader may take: folders that are no longer read stay for this time.
GRACE_SECONDS = 3600
# Table folders that this process has made: the only ones that it may remove.
_MADE: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session."""
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF, None) or context_dir
    if root:
        if not context_dir:
            # Set on the session only: point reliable checkpoints at it as well.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on {master}")
    root = tempfile.mkdtemp(prefix="sensorlake-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the working folder, for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def file_system(spark: SparkSession, location: str):
    """Hadoop path and file system of ``location``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = file_system(spark, location)
    return bool(fs.exists(path))


def made_here(folder: str) -> str:
    """Note that this process makes ``folder``; returns it."""
    _MADE.add(folder)
    return folder


def remove_made(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Remove those of ``folders`` that lie in a folder noted by :func:`made_here`; returns the others.

    The others come from earlier runs.  They are left to whoever looks after the
    storage, for instance a lifecycle rule.
    """
    left = []
    for folder in folders:
        ancestors = {folder[:i] for i, c in enumerate(folder) if c == "/"} | {folder}
        if ancestors & _MADE:
            path, fs = file_system(spark, folder)
            fs.delete(path, True)
            _MADE.discard(folder)
        else:
            left.append(folder)
    return left
