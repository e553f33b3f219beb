"""Read recording folders as they arrive from the houses into the raw line tables.

A folder ``<house>/Tagged_Training_<day>/`` holds ``LF<phase>V.csv``,
``LF<phase>I.csv``, ``TimeTicks<phase>.csv`` and ``TaggingInfo.csv``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.plans.stage import staged, write_stage
from wattsight.sources.tables import SIGNAL_FILES, TAG_TABLE, table_path

#: Names of the files of each kind in a folder, and what the path of such a file tells.
FILE_NAMES = {"voltage": "LF[0-9]*V.csv", "current": "LF[0-9]*I.csv", "ticks": "TimeTicks[0-9]*.csv", "tags": "TaggingInfo.csv"}
FILE_PATH = r"([^/]+)/Tagged_Training_([^/]+)/(?:LF([0-9]+)[VI]|TimeTicks([0-9]+)|TaggingInfo)\.csv$"


def numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of the recording files that match ``pattern``: house, day, phase (tags: 0), line_no (from 0) and line.

    A large file is read in several splits by several tasks.  The ids that a task
    gives its rows rise by one, so a line's number is its place in its split plus
    the lines of the file's earlier splits.  The lines are stored first, since
    another scan could give other ids.  What a path tells is worked out once for
    each split, and the stored table of splits is small: unless there are very
    many files, the lines take it in without being moved.
    """
    lines = staged(
        spark.read.text(pattern).select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        ),
        "text-lines",
    )
    splits = lines.groupBy("_path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # Spark gives paths in URI form, where blanks and some signs are escaped but a plus is a plus.
    path = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))

    def part(n: int):
        return F.regexp_extract("_file", FILE_PATH, n)

    splits = splits.select("_path", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), path.alias("_file"))
    phase = F.coalesce(F.concat(part(3), part(4)).try_cast("int"), F.lit(0))
    named = splits.filter(F.col("_file").rlike(FILE_PATH)).select(
        "_path", "_split", "_shift", part(1).alias("house"), part(2).alias("day"), phase.alias("phase")
    )
    return lines.join(staged(named, "splits"), on=["_path", "_split"]).select(
        "house", "day", "phase", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"
    )


def read_folders(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Lines of all files of one kind (voltage, current, ticks or tags) under ``root``, as ``numbered_lines`` gives them."""
    return numbered_lines(spark, f"{root.rstrip('/')}/*/Tagged_Training_*/{FILE_NAMES[kind]}")


def import_folders(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Write the folders under ``root`` as the four line tables at ``base``.

    Returns one row per file line: house, day, file (voltage, current, ticks or tags), phase (tags: 0), line_no, line.
    """
    tables = []
    for kind, name in {**SIGNAL_FILES, "tags": TAG_TABLE}.items():
        lines = read_folders(spark, root, kind)
        table = write_stage(lines.drop("phase") if kind == "tags" else lines, table_path(base, name))
        phase = F.lit(0) if kind == "tags" else F.col("phase")
        tables.append(table.select("house", "day", F.lit(kind).alias("file"), phase.alias("phase"), "line_no", "line"))
    return reduce(DataFrame.unionByName, tables)
