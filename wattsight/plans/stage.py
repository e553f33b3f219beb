"""Stage tables: where jobs write intermediate and final tables.

Stage tables cut lineage (a lost executor recomputes from the last written
stage, not from the raw input) and let later runs reload a stage instead of
recomputing it.  They lie in the shared folder that ``spark.checkpoint.dir``
names.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a new folder on this machine; on a
    cluster no executor could read that, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/wattsight/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str, marker: bool = True) -> bool:
    """Whether a written table exists at ``path``.

    With ``marker`` the folder must hold the ``_SUCCESS`` file of a finished
    write.  A table written by dynamic partition overwrite has no marker at
    its root, so for it the folder itself is the test.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS") if marker else p
    return bool(fs.exists(target))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` unless it is there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (overwrite) and return the table read back.

    The table is read with the schema of ``df``: one without rows has no file
    to take it from.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new stage table of this run and read back."""
    return write_stage(df, new_work_dir(df.sparkSession, name))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Writes inside give back the disk of their shuffles when they end, not when Spark's driver next collects its garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Scratch:
    """Stage tables of one operation in a new folder of their own, removed when nothing reads them any more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, new_work_dir(spark, name)

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to a new table of this operation and read back."""
        path = f"{self.path}/{name}"
        if exists(self.spark, path, marker=False):
            raise ValueError(f"{name} is there already")
        return write_stage(df, path)

    def remove(self, *names: str) -> None:
        """Remove the named tables, or all of them."""
        for path in [f"{self.path}/{name}" for name in names] or [self.path]:
            p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stage_or_reload(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the stage at ``path`` when present, else build it, write it and read it back."""
    if exists(spark, path):
        return spark.read.parquet(path)
    return write_stage(build(), path)
