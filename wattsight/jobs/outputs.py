"""Jobs that store results as files and read them back, and whole train/test runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattsight.functions.parsing import TICKS_PER_SECOND, day_start_seconds
from wattsight.jobs.detection import SCORE_KEYS, appliance_names, scored, trained
from wattsight.jobs.tables import split_tags
from wattsight.operators import labels, metrics, peaks, similarity, thresholds
from wattsight.plans import pipeline as pl
from wattsight.plans.pipeline import Params
from wattsight.plans.stage import new_work_dir, stage_or_reload, staged, write_stage
from wattsight.sinks.files import read_csv_table, write_csv_table
from wattsight.sources.tables import FOLDER, read_table
from wattsight.sources.tags import read_tags

PRE_COLS = "house string, day string, phase int, id_time bigint, ticks bigint, " \
    "real_power_fund_original double, real_power_fund double, real_power_fund_first_diff double"
BEST_COLS = "house string, day string, appliance_id int, appliance_name string, thr_on double, " \
    "thr_off double, hl double, sensitivity double, precision double, hl0 double, hl_ratio double"


def preprocessed_csv(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """The pre-processed projection written as header CSV (overwrite) and read back typed."""
    pre = pl.series_from_lines(spark, base, p).select(
        "house", "day", "phase", "id_time", "ticks",
        f"{p.feature}_original", p.feature, f"{p.feature}_first_diff",
    )
    path = new_work_dir(spark, "csv") + "/preprocessed"
    write_csv_table(pre, path)
    return read_csv_table(spark, path, PRE_COLS)


def interval_files(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Predicted intervals written as one output per (house, day, appliance, idx), read back."""
    sc, _ = scored(spark, base, p)
    grid = thresholds.uniform_thresholds(sc, p.n_thresholds)
    iv = peaks.intervals_for_thresholds(sc, grid)
    path = new_work_dir(spark, "intervals") + "/intervals"
    return write_stage(iv, path, partition_by=["house", "day", "appliance_id", "idx"]).select(
        "house", "day", F.col("appliance_id").cast("int"), F.col("idx").cast("int"), "on_ticks", "off_ticks"
    )


def best_csv(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Best result of every appliance with its name, as a header CSV report read back."""
    sc, tags = scored(spark, base, p)
    best = metrics.best(staged(pl.sweep_scores(sc, tags, p), "sweep"))
    rows = best.join(appliance_names(tags), on=SCORE_KEYS, how="left").select(
        "house", "day", "appliance_id", "appliance_name", "thr_on", "thr_off",
        "hl", "sensitivity", "precision", "hl0", "hl_ratio",
    )
    path = new_work_dir(spark, "report") + "/best"
    write_csv_table(rows, path)
    return read_csv_table(spark, path, BEST_COLS)


def score_tables(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Full-rate and binned score tables stored by appliance and read back as one table."""
    series, _, sigs = trained(spark, base, p)
    full = pl.full_scores(series, sigs, p)
    out = new_work_dir(spark, "scores")
    full_t = write_stage(full, out + "/full", partition_by=["appliance_id"])
    binned = write_stage(similarity.downsample_scores(full_t, p.prediction_bin), out + "/binned", partition_by=["appliance_id"])
    a = full_t.select(
        F.lit("full").alias("kind"), "house", "day", F.col("appliance_id").cast("int"),
        F.col("id_time").alias("bin"), "ticks", "msd_on", "msd_off",
        F.lit(None).cast("double").alias("score_on"), F.lit(None).cast("double").alias("score_off"),
    )
    b = binned.select(
        F.lit("downsampled").alias("kind"), "house", "day", F.col("appliance_id").cast("int"),
        "bin", "ticks", "msd_on", "msd_off", "score_on", "score_off",
    )
    return a.unionByName(b)


def signature_stage(spark: SparkSession, base: str, p: Params = Params(), path: str | None = None) -> DataFrame:
    """Signatures in a typed columnar stage table; reloaded when present instead of retrained."""
    path = path or new_work_dir(spark, "stage") + "/signatures"

    return stage_or_reload(spark, path, lambda: trained(spark, base, p)[2])


def folder_roles(folders: DataFrame, p: Params) -> DataFrame:
    """Which folders to train on and which to test on; one row per (house, day).

    ``p.train_folders`` and ``p.test_folders`` decide if either is given, and the one
    left out means all other folders.  Otherwise each house's latest folder tests
    what its earlier ones taught.  A house with one folder does both on it.
    """
    if p.train_folders or p.test_folders:
        train, test = (
            pl.restrict(folders, given).withColumn(role, F.lit(True)) if given else None
            for given, role in ((p.train_folders, "is_train"), (p.test_folders, "is_test"))
        )
        if train is None:
            test = folders.join(test, on=FOLDER, how="left").fillna(False)
            return test.withColumn("is_train", ~F.col("is_test"))
        train = folders.join(train, on=FOLDER, how="left").fillna(False)
        if test is None:
            return train.withColumn("is_test", ~F.col("is_train"))
        return train.join(test, on=FOLDER, how="left").fillna(False)
    latest = Window.partitionBy("house").orderBy(day_start_seconds("day").desc(), F.col("day").desc())
    ranked = folders.withColumns({"_r": F.row_number().over(latest), "_n": F.count(F.lit(1)).over(Window.partitionBy("house"))})
    return ranked.select(
        *FOLDER, ((F.col("_r") > 1) | (F.col("_n") == 1)).alias("is_train"), (F.col("_r") == 1).alias("is_test")
    )


def train_test(spark: SparkSession, base: str, p: Params = Params(), out_dir: str | None = None) -> DataFrame:
    """Whole run: ingest, pre-process, train on training folders, score and evaluate the test folders.

    Returns the best result of every appliance, with its name, whether the
    submission asks for it, and ``seen_in_training``: true where the test folder was
    a training folder too, so that the figures say nothing about new days.  Series,
    signatures, scores, results and macro averages are written to ``out_dir``.
    """
    out = out_dir or new_work_dir(spark, "run")
    series = write_stage(pl.series_from_lines(spark, base, p), out + "/series")
    tags = read_tags(spark, base)
    roles = write_stage(folder_roles(series.select(*FOLDER).distinct(), p), out + "/folders")
    p = replace(p, train_folders=(), test_folders=())
    train_folders, test_folders = roles.filter("is_train").select(*FOLDER), roles.filter("is_test").select(*FOLDER)
    train_series, train_tags = (df.join(train_folders, on=FOLDER, how="left_semi") for df in (series, tags))
    sigs = write_stage(pl.edge_signatures_from(train_tags, train_series, p), out + "/signatures")
    scores = write_stage(pl.score(series.join(test_folders, on=FOLDER, how="left_semi"), sigs, p), out + "/scores")
    asked = read_table(spark, base, "submission_slots").select("house", "appliance_id").distinct()
    best = write_stage(
        metrics.best(pl.sweep_scores(scores, tags, p))
        .join(appliance_names(tags), on=SCORE_KEYS, how="left")
        .join(asked.withColumn("in_submission", F.lit(True)), on=["house", "appliance_id"], how="left")
        .join(roles.select(*FOLDER, F.col("is_train").alias("seen_in_training")), on=FOLDER)
        .fillna(False, ["in_submission"])
        .select(*SCORE_KEYS, "appliance_name", "idx", *metrics.METRIC_COLS, "hl_ratio", "in_submission", "seen_in_training"),
        out + "/best",
    )
    write_stage(metrics.macro(best), out + "/macro")
    return best


def cross_validate(spark: SparkSession, base: str, p: Params = Params(), share: float = 0.8) -> DataFrame:
    """Train on the first 80% of each appliance's tags, evaluate detection on the held-out 20%.

    Minutes that a training tag covers are left out: finding the appliance on there
    is no error, and no proof either.
    """
    series = staged(pl.series_from_lines(spark, base, p), "series")
    tags = staged(split_tags(read_tags(spark, base), share), "split-tags")
    train_tags, held_out = tags.filter("split = 'train'"), tags.filter("split = 'validation'")
    sigs = staged(pl.edge_signatures_from(train_tags, series, p), "signatures")
    tested = held_out.select(*SCORE_KEYS).distinct()
    scores = pl.score(series.join(tested.select(*FOLDER).distinct(), on=FOLDER, how="left_semi"), sigs, p)
    scores = staged(scores.join(tested, on=SCORE_KEYS, how="left_semi"), "scores")
    w_ticks = p.label_w_sec * TICKS_PER_SECOND
    truth = pl.ground_truth(scores, held_out, p)
    learned = labels.label_steps(truth, train_tags, SCORE_KEYS, "learned", on="on_time", off="off_time", w_ticks=w_ticks)
    truth = staged(learned.filter("learned = 0").drop("learned"), "held-out-truth")
    grid = thresholds.uniform_thresholds(scores, p.n_thresholds)
    best = metrics.best(metrics.sweep(pl.evaluate_grid(scores, truth, grid, p)))
    return best.join(appliance_names(tags), on=SCORE_KEYS, how="left")
