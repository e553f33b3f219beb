"""The train / score / evaluate pipeline, one lazily composed DataFrame per step.

Every function takes DataFrames (or a base path of line tables) and returns
a DataFrame, so a caller can stop at any step, write it as a stage table, or
keep composing.  Keys travel everywhere: (house, day) for series, plus
appliance and threshold index downstream, so all folders, appliances and
thresholds run in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.parsing import TICKS_PER_SECOND
from wattsight.operators import edges, labels, metrics, peaks, signatures, similarity, thresholds
from wattsight.operators.power import FEATURE_COLS, POWER_COLS
from wattsight.operators.resample import preprocess
from wattsight.plans.blocks import DEFAULT_BLOCK_ROWS
from wattsight.plans.ingest import features_from_lines
from wattsight.plans.stage import new_work_dir, write_stage

SCORE_KEYS = ["house", "day", "appliance_id"]
# Features that signatures can be learned from; the others are complex numbers.
REAL_FEATURES = [c for c in FEATURE_COLS if c not in (*POWER_COLS, "net_power")]


@dataclass(frozen=True)
class Params:
    """Configuration of a run (defaults: 6-sample smoothing and downsampling, 10-step windows)."""

    feature: str = "real_power_fund"
    smooth_n: int = 6
    downsample_bin: int = 6
    max_appliance_id: int = 38
    pre_sec: float = 5.0
    post_sec: float = 5.0
    window_len: int = 10
    label_at: int = 5
    prediction_bin: int = 60
    label_w_sec: int = 60
    n_thresholds: int = 19
    phase: int = 1
    block_rows: int = DEFAULT_BLOCK_ROWS
    train_folders: tuple = field(default=())
    test_folders: tuple = field(default=())

    def __post_init__(self):
        if self.feature not in REAL_FEATURES:
            raise ValueError(f"unknown feature {self.feature!r}; choose one of {', '.join(REAL_FEATURES)}")
        if self.n_thresholds < 2:
            raise ValueError("a threshold grid needs at least two thresholds")

    @property
    def selected(self) -> str:
        return f"{self.feature}_first_diff"


def restrict(df: DataFrame, folders: tuple) -> DataFrame:
    """Rows of the given (house, day) folders; all rows when none are given."""
    if not folders:
        return df
    spark = df.sparkSession
    f = spark.createDataFrame([tuple(x) for x in folders], "house string, day string")
    return df.join(f, on=["house", "day"], how="left_semi")


def preprocessed(features: DataFrame, p: Params) -> DataFrame:
    """Pre-processed series of the chosen phase: smoothed, downsampled, differenced.

    The smoothed, downsampled rows are written once as a stage table; the
    difference reads them there (see ``preprocess``).
    """
    spark = features.sparkSession
    return preprocess(
        features.filter(F.col("phase") == p.phase),
        feature=p.feature,
        n=p.smooth_n,
        bin_size=p.downsample_bin,
        block_rows=p.block_rows,
        materialize=lambda df: write_stage(df, new_work_dir(spark, "smoothed")),
    )


def series_from_lines(spark: SparkSession, base: str, p: Params) -> DataFrame:
    return preprocessed(features_from_lines(spark, base, phases=[p.phase]), p)


def train_tags(tags: DataFrame, series: DataFrame, p: Params) -> DataFrame:
    return edges.training_tags(tags, series, p.max_appliance_id, p.pre_sec, p.post_sec)


def edge_windows(tags: DataFrame, series: DataFrame, p: Params) -> DataFrame:
    t = train_tags(tags, series, p)
    return edges.edge_windows(series, t, p.selected, p.pre_sec, p.post_sec, p.window_len)


def edge_signatures_from(tags: DataFrame, series: DataFrame, p: Params) -> DataFrame:
    """Signatures with variance learned from the given tags and series."""
    return signatures.edge_signatures(edge_windows(tags, series, p), length=p.window_len, with_variance=True)


def train(tags: DataFrame, series: DataFrame, p: Params) -> tuple[DataFrame, DataFrame]:
    """(signatures with variance, edge windows) from the training folders."""
    s = restrict(series, p.train_folders)
    t = restrict(tags, p.train_folders)
    w = edge_windows(t, s, p)
    return signatures.edge_signatures(w, length=p.window_len, with_variance=True), w


def full_scores(series: DataFrame, sigs: DataFrame, p: Params) -> DataFrame:
    s = restrict(series, p.test_folders)
    return similarity.full_rate_scores(s, sigs, p.selected, p.window_len, p.label_at, p.block_rows)


def score(series: DataFrame, sigs: DataFrame, p: Params) -> DataFrame:
    """Downsampled scores per (house, day, appliance, bin)."""
    return similarity.downsample_scores(full_scores(series, sigs, p), p.prediction_bin)


def ground_truth(scores: DataFrame, tags: DataFrame, p: Params) -> DataFrame:
    """Scores with gt = 1 where a tag of the same appliance covers the step."""
    t = tags.filter(
        (F.col("appliance_id") <= p.max_appliance_id) & (F.col("on_time") != F.col("off_time"))
    ).select(*SCORE_KEYS, "on_time", "off_time")
    steps = scores.select(*SCORE_KEYS, "bin", "ticks", "score_on", "score_off")
    gt = labels.label_steps(
        steps, t, SCORE_KEYS, "gt", on="on_time", off="off_time", w_ticks=p.label_w_sec * TICKS_PER_SECOND
    )
    # The labelled steps are written once: every threshold pair reads them.
    return write_stage(gt, new_work_dir(scores.sparkSession, "truth"))


def label_predictions(gt: DataFrame, intervals: DataFrame, p: Params, pairs: Sequence[int] | None = None) -> DataFrame:
    """Every step of every threshold pair (default: the whole grid) with gt and the predicted label."""
    pairs = range(p.n_thresholds + 1) if pairs is None else pairs
    return labels.label_steps_by_pair(gt, intervals, SCORE_KEYS, pairs, "pred", p.label_w_sec * TICKS_PER_SECOND)


def evaluate_grid(scores: DataFrame, gt: DataFrame, grid: DataFrame, p: Params, pairs: Sequence[int] | None = None) -> DataFrame:
    """Confusion metrics for every (house, day, appliance, idx) of ``grid``; ``pairs`` has the values of idx there."""
    iv = peaks.intervals_for_thresholds(scores, grid)
    return metrics.confusion(label_predictions(gt, iv, p, pairs), grid)


def sweep_scores(scores: DataFrame, tags: DataFrame, p: Params) -> DataFrame:
    """Metrics of every threshold pair of the uniform grid, up to the early stop."""
    grid = thresholds.uniform_thresholds(scores, p.n_thresholds)
    return metrics.sweep(evaluate_grid(scores, ground_truth(scores, tags, p), grid, p))


def two_threshold_run(scores: DataFrame, gt: DataFrame, p: Params) -> DataFrame:
    """Metrics at (0, 0), then at the pair read off that run's true positives."""
    base = scores.select(*SCORE_KEYS).distinct()
    g0 = base.select(*SCORE_KEYS, F.lit(0).alias("idx"), F.lit(0.0).alias("thr_on"), F.lit(0.0).alias("thr_off"))
    # The second run starts from the first one's table instead of computing it again.
    r0 = write_stage(evaluate_grid(scores, gt, g0, p, [0]), new_work_dir(scores.sparkSession, "first-run"))
    g1 = r0.select(*SCORE_KEYS, F.lit(1).alias("idx"), F.col("tp_thr_on").alias("thr_on"), F.col("tp_thr_off").alias("thr_off"))
    r1 = evaluate_grid(scores, gt, g1, p, [1])
    return r0.unionByName(r1)
