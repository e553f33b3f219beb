"""Access to the raw line tables of the recording folders.

Each file line of a day folder ``<house>/Tagged_Training_<day>/`` is one row
``(house, day, [phase,] line_no, line)``.  Readers only name columns; Spark
prunes the Parquet scan to them and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SIGNAL_FILES = {"voltage": "voltage_lines", "current": "current_lines", "ticks": "tick_lines"}
TAG_TABLE = "tag_lines"
RECORDINGS = "recordings"
SUBMISSION = "submission_slots"
HOUSES = "houses"

SIGNAL_KEY = ["house", "day", "phase", "line_no"]
FOLDER = ["house", "day"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    Large inputs arrive in many file splits and are left alone; a small input
    stored as one row group would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def signal_lines(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """Lines of one signal file kind: ``voltage``, ``current`` or ``ticks``."""
    return spread(read_table(spark, base, SIGNAL_FILES[kind]).select(*SIGNAL_KEY, "line"))


def tag_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TAG_TABLE).select("house", "day", "line_no", "line")
