"""Ingestion jobs: raw line tables -> typed feature and tag tables.

The feature table is written partitioned by (house, day) with dynamic
partition overwrite, so writing a folder replaces exactly that folder's rows
and leaves the others untouched.  A small manifest table records the folders
written (and the upload they came from); a restarted run skips those folders,
and a merge re-ingests only folders uploaded again since.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattsight.functions.parsing import day_start_seconds
from wattsight.operators.power import FEATURE_COLS, add_power
from wattsight.plans.blocks import dense_positions
from wattsight.plans.stage import exists, make_folder, new_work_dir, staged, write_stage
from wattsight.sources.signal import (
    DEFAULT_CHUNK_ROWS,
    I_COLS,
    V_COLS,
    assemble_samples,
    parsed_files,
    parsed_signal,
    samples_and_rejects,
)
from wattsight.sources.tables import FOLDER, SIGNAL_FILES, read_table, signal_lines, tag_lines
from wattsight.sources.tags import TAG_COLS, tag_quarantine, tags_from_lines

SAMPLE_COLS = ["house", "day", "phase", "id_time", "ticks", *V_COLS, *I_COLS]


def features_from_lines(
    spark: SparkSession,
    base: str,
    phases: list[int] | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    folders: DataFrame | None = None,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Typed samples with power features, one row per valid sample (lazy plan); of ``folders`` only, if given.

    ``arrange`` gets the samples before their power is added, so what it shuffles is narrower.
    """
    parsed = parsed_signal(spark, base, phases)
    if folders is not None:
        parsed = _restrict_to_folders(parsed, folders)
    samples = assemble_samples(parsed, chunk_rows)
    return add_power(arrange(samples) if arrange else samples)


def samples_from_lines(spark: SparkSession, base: str, phases: list[int] | None = None) -> DataFrame:
    """Typed samples without power features."""
    return assemble_samples(parsed_signal(spark, base, phases)).select(*SAMPLE_COLS)


def _without_folders(df: DataFrame, folders: DataFrame | None) -> DataFrame:
    if folders is None:
        return df
    return df.join(folders.select(*FOLDER).distinct(), on=FOLDER, how="left_anti")


def _restrict_to_folders(df: DataFrame, folders: DataFrame) -> DataFrame:
    return df.join(folders.select(*FOLDER).distinct(), on=FOLDER, how="left_semi")


def ingest_features(
    spark: SparkSession,
    base: str,
    out_dir: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Parse all folders into ``<out_dir>/lines`` and return the feature table read back.

    The text is parsed once and written once, divided into ``valid=true``, the
    feature table, and ``valid=false``, the quarantine (see ``read_quarantine``),
    and each by house and day.  Folders listed in ``<out_dir>/folders`` (written by
    an earlier run) are not recomputed.  A run that stopped before it listed its
    folders writes the same parts again in place of the old ones.
    """
    manifest_path = f"{out_dir}/folders"
    done = spark.read.parquet(manifest_path) if exists(spark, manifest_path) else None
    parsed = _without_folders(parsed_signal(spark, base), done)
    write_lines(add_power(samples_and_rejects(parsed, chunk_rows)), out_dir, ["valid", *FOLDER])
    folders = parsed.select(*FOLDER).distinct().withColumn("ingested_at", F.current_timestamp())
    folders.withColumns({"uploaded_at": F.lit(None).cast("timestamp"), "n_samples": F.lit(None).cast("long")}).write.mode("append").parquet(
        manifest_path
    )
    return read_features(spark, f"{out_dir}/lines/valid=true")


def write_lines(rows: DataFrame, out_dir: str, parts: list[str]) -> None:
    """Write samples and rejected lines to ``<out_dir>/lines``, replacing the parts that ``rows`` has."""
    path = f"{out_dir}/lines"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    for valid in ("true", "false"):  # a part without rows can still be read
        make_folder(rows.sparkSession, f"{path}/valid={valid}")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid lines of the runs into ``out_dir``: house, day, phase, line_no, file and reason."""
    rows = spark.read.schema("house string, day string, phase int, id_time bigint, file string, reason string").parquet(f"{out_dir}/lines/valid=false")
    return rows.select(*FOLDER, "phase", F.col("id_time").alias("line_no"), "file", "reason")


def feature_schema(spark: SparkSession) -> StructType:
    """Columns of the feature table, which a table without rows can't tell."""
    lines = spark.createDataFrame([], "house string, day string, phase int, line_no bigint, line string")
    return add_power(assemble_samples(parsed_files({kind: lines for kind in SIGNAL_FILES}))).schema


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(feature_schema(spark)).parquet(path).select(*SAMPLE_COLS, *FEATURE_COLS)


def ingest_tags(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Parse all tagging files into ``<out_dir>/tags`` (by house) and quarantine bad lines."""
    lines = tag_lines(spark, base)
    tags = tags_from_lines(lines)
    write_stage(tag_quarantine(lines), f"{out_dir}/tag_quarantine")
    return write_stage(tags, f"{out_dir}/tags", partition_by=["house"]).select(*TAG_COLS)


def renumber_over_days(features: DataFrame) -> DataFrame:
    """One continuous, dense id_time per (house, phase) over all day folders.

    The id is the position of the sample in order of (folder start second,
    line_no).  Folder sizes get a running sum per (house, phase) — a table
    of one row per folder — and each folder numbers its own rows, so no
    task holds more than one folder.
    """
    return dense_positions(
        features.withColumn("_start", day_start_seconds("day")),
        series=["house", "phase"],
        blocks=["_start", "day"],
        order=["id_time"],
        out="_pos",
    ).withColumn("id_time", F.col("_pos")).drop("_pos", "_start")


def multi_day_features(features: DataFrame) -> DataFrame:
    return renumber_over_days(features).select(*features.columns)


def latest_uploads(recordings: DataFrame) -> DataFrame:
    """Latest upload per folder, number of uploads and lateness (> 24 h after start)."""
    latest = F.max_by(
        F.struct("recording_id", "uploaded_at", "phases", "started_at", "operator_note"),
        F.struct("uploaded_at", "recording_id"),
    )
    g = recordings.groupBy(*FOLDER).agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_uploads"))
    note = F.regexp_replace(F.col("_l.operator_note"), r"^\s+|\s+$", "")
    return g.select(
        *FOLDER,
        F.col("_l.recording_id").alias("recording_id"),
        F.col("_l.uploaded_at").cast("timestamp").alias("uploaded_at"),
        F.col("_l.phases").alias("phases"),
        F.col("n_uploads"),
        (
            F.unix_micros(F.col("_l.uploaded_at").cast("timestamp"))
            - F.unix_micros(F.col("_l.started_at").cast("timestamp"))
            > 24 * 3600 * 1_000_000
        ).alias("late"),
        F.when(note != "", note).alias("operator_note"),
    )


def upload_cutoff(recordings: DataFrame, cutoff: str | None = None) -> Column:
    """The given time, or the middle of the upload log's time span (a one-row subquery of the plan)."""
    if cutoff is not None:
        return F.lit(cutoff).cast("timestamp")
    up = F.unix_micros(F.col("uploaded_at").cast("timestamp"))
    return recordings.agg(F.timestamp_micros(F.floor((F.min(up) + F.max(up)) / 2)).alias("_cutoff")).scalar()


def folders_uploaded_since(recordings: DataFrame, cutoff) -> DataFrame:
    """Folders with an upload after ``cutoff``: reason new (no earlier upload) or resent.

    ``cutoff`` is a timestamp column (a literal, or a column joined in).
    """
    c = cutoff
    up = F.col("uploaded_at").cast("timestamp")
    g = recordings.groupBy(*FOLDER).agg(
        F.max(F.when(up > c, 1).otherwise(0)).alias("_after"),
        F.max(F.when(up <= c, 1).otherwise(0)).alias("_before"),
        F.max(up).alias("latest_upload"),
    )
    return g.filter(F.col("_after") == 1).select(
        *FOLDER,
        F.when(F.col("_before") == 1, F.lit("resent")).otherwise(F.lit("new")).alias("reason"),
        "latest_upload",
    )


def upsert_features(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Merge newly delivered or re-delivered folders into ``<out_dir>/features``.

    A folder is (re)ingested when its latest upload in the upload log is newer
    than the upload recorded in the manifest; its rows are replaced wholesale
    by dynamic partition overwrite.  Running again with the same input changes
    nothing.

    The list of folders to merge is stored first: it is worked out once from all
    lines, and as a small table it meets the lines without moving them.
    """
    features_path, manifest_path = f"{out_dir}/features", f"{out_dir}/folders"
    # Every folder with signal lines, with its latest upload time when the log has one.
    delivered = reduce(
        lambda a, b: a.unionByName(b),
        [signal_lines(spark, base, k).select(*FOLDER) for k in ("voltage", "current", "ticks")],
    ).distinct()
    log = latest_uploads(read_table(spark, base, "recordings")).select(*FOLDER, "uploaded_at")
    uploads = delivered.join(log, on=FOLDER, how="left")
    if exists(spark, manifest_path):
        merged = (
            spark.read.parquet(manifest_path)
            .groupBy(*FOLDER)
            .agg(F.max(F.coalesce("uploaded_at", F.lit(0).cast("timestamp"))).alias("_merged_upload"))
        )
        todo = uploads.join(merged, on=FOLDER, how="left").filter(
            F.col("_merged_upload").isNull() | (F.col("uploaded_at") > F.col("_merged_upload"))
        )
    else:
        todo = uploads
    folders = staged(todo.select(*FOLDER, "uploaded_at"), "folders-to-merge")
    if not folders.isEmpty():
        parsed = _restrict_to_folders(parsed_signal(spark, base), folders)
        feats = write_stage(add_power(assemble_samples(parsed)), new_work_dir(spark, "merge") + "/features")
        (
            feats.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*FOLDER)
            .parquet(features_path)
        )
        # A folder without a valid sample has nothing to replace its earlier rows with; the manifest hides them.
        samples = feats.groupBy(*FOLDER).agg(F.count(F.lit(1)).alias("n_samples"))
        folders.join(samples, on=FOLDER, how="left").select(
            *FOLDER, F.current_timestamp().alias("ingested_at"), "uploaded_at", F.coalesce("n_samples", F.lit(0).cast("long")).alias("n_samples")
        ).write.mode("append").parquet(manifest_path)
    if not exists(spark, features_path, marker=False):
        return features_from_lines(spark, base).limit(0)
    latest = spark.read.parquet(manifest_path).groupBy(*FOLDER).agg(F.max_by("n_samples", "ingested_at").alias("n"))
    return _without_folders(read_features(spark, features_path), latest.filter("n = 0"))
