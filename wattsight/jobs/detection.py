"""Jobs of the detection pipeline: training windows and signatures, scores, peaks,
intervals, labels, metrics and whole runs.

Every job recomposes the pipeline from the raw tables at ``base`` with the
default parameters (``Params``), so it can run alone; the plan stays one
DataFrame and Spark reuses shared shuffles inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.operators import edges, metrics, peaks, signatures, similarity, thresholds
from wattsight.operators.joins import asof_nearest
from wattsight.plans import pipeline as pl
from wattsight.plans.ingest import features_from_lines
from wattsight.plans.pipeline import Params
from wattsight.plans.stage import new_work_dir, write_stage
from wattsight.sources.tables import read_table
from wattsight.sources.tags import read_tags

TAG_OUT = ["house", "day", "id_edge", "appliance_id", "on_time", "off_time"]
SIG_COLS = ["house", "appliance_id", "n_edges", "on_signature", "off_signature"]
SCORE_KEYS = ["house", "day", "appliance_id"]
# Sample-count windows: ids strictly between n - 5 and n + 4 around the nearest sample n.
COUNT_WINDOW_BEFORE = 5
COUNT_WINDOW_AFTER = 4


def _staged(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write a step's result as a stage table and continue from the table.

    Later steps read a step's result several times (bounds, windows, both
    signature sides, peaks of both scores); reading it back from a written
    table computes it once and cuts the lineage, so a lost executor recomputes
    from the table, not from the raw lines.
    """
    return write_stage(df, new_work_dir(spark, name), partition_by=partition_by)


def _series_and_tags(spark: SparkSession, base: str, p: Params):
    """The pre-processed series (stage table) and the parsed tags."""
    return _staged(spark, "series", pl.series_from_lines(spark, base, p)), read_tags(spark, base)


def train_tags(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Tags usable for learning: known appliance, non-zero length, full window inside the signal."""
    series, tags = _series_and_tags(spark, base, p)
    return pl.train_tags(tags, series, p).select(*tags.columns)


def allowed_interval(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Tags whose windows fit inside their folder's pre-processed signal by time."""
    series, tags = _series_and_tags(spark, base, p)
    return edges.allowed_by_interval(tags, series, p.pre_sec, p.post_sec).select(*TAG_OUT)


def allowed_count(spark: SparkSession, base: str, p: Params = Params(), pre: int = 5, post: int = 4) -> DataFrame:
    """Tags with enough pre-processed rows before the ON time and after the OFF time."""
    series, tags = _series_and_tags(spark, base, p)
    return edges.allowed_by_count(tags, series, pre, post).select(*TAG_OUT)


def edge_windows(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """ON and OFF windows of the selected feature around every training tag, stored."""
    series, tags = _series_and_tags(spark, base, p)
    w = pl.edge_windows(tags, series, p)
    return write_stage(w, new_work_dir(spark, "windows") + "/windows")


def train(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Edge signatures with positional variance per (house, appliance); signatures and windows stored."""
    series, tags = _series_and_tags(spark, base, p)
    train_series = pl.restrict(series, p.train_folders)
    train_tags = pl.restrict(tags, p.train_folders)
    out = new_work_dir(spark, "train")
    wins = write_stage(pl.edge_windows(train_tags, train_series, p), out + "/windows")
    sigs = signatures.edge_signatures(wins, length=p.window_len, with_variance=True)
    return write_stage(sigs, out + "/signatures")


def submission_signatures(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Mean signatures (no variance) of the appliances the submission asks to predict."""
    series, tags = _series_and_tags(spark, base, p)
    wins = pl.edge_windows(tags, series, p)
    wanted = read_table(spark, base, "submission_slots").select("house", "appliance_id").distinct()
    wins = wins.join(wanted, on=["house", "appliance_id"], how="left_semi")
    return signatures.edge_signatures(wins, length=p.window_len, with_variance=False).select(*SIG_COLS)


def signatures_to_predict(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Learned signatures restricted to the appliances of the submission."""
    series, tags = _series_and_tags(spark, base, p)
    sigs, _ = pl.train(tags, series, p)
    sub = read_table(spark, base, "submission_slots")
    return signatures.restrict_to_submission(sigs, sub).select(*SIG_COLS)


def trained(spark: SparkSession, base: str, p: Params):
    """(series, tags, signatures) of a run; series and signatures as stage tables."""
    series, tags = _series_and_tags(spark, base, p)
    sigs, _ = pl.train(tags, series, p)
    return series, tags, _staged(spark, "signatures", sigs)


def similarity_full(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Full-rate squared distances of every step to each appliance's signatures."""
    series, _, sigs = trained(spark, base, p)
    return pl.full_scores(series, sigs, p)


def similarity_normalized(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Full-rate scores normalised to [0, 1] per folder and appliance, and their difference."""
    return similarity.normalize_scores(_staged(spark, "distances", similarity_full(spark, base, p)))


def normalized_downsampled(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Normalised scores downsampled to prediction bins."""
    return similarity.downsample_normalized(similarity_normalized(spark, base, p), p.prediction_bin)


def score(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Downsampled scores per prediction bin; full-rate and binned tables stored by appliance."""
    series, _, sigs = trained(spark, base, p)
    out = new_work_dir(spark, "score")
    full = write_stage(pl.full_scores(series, sigs, p), out + "/full", partition_by=["appliance_id"])
    binned = similarity.downsample_scores(full, p.prediction_bin)
    return write_stage(binned, out + "/binned", partition_by=["appliance_id"]).select(
        "house", "day", "appliance_id", "bin", "ticks", "msd_on", "msd_off", "score_on", "score_off"
    )


def scored(spark: SparkSession, base: str, p: Params):
    """(binned scores as a stage table, tags) of a run."""
    series, tags, sigs = trained(spark, base, p)
    return _staged(spark, "scores", pl.score(series, sigs, p)), tags


def positive_peaks(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Positive peaks of each appliance's ON score at threshold zero."""
    sc, _ = scored(spark, base, p)
    return peaks.peaks(sc, "score_on", True, 0.0).select(*SCORE_KEYS, "bin", "ticks", "score_on")


def negative_peaks(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Negative peaks of each appliance's OFF score at threshold zero."""
    sc, _ = scored(spark, base, p)
    return peaks.peaks(sc, "score_off", False, 0.0).select(*SCORE_KEYS, "bin", "ticks", "score_off")


def uniform_grid(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Uniform ON/OFF threshold grid of each scored appliance."""
    sc, _ = scored(spark, base, p)
    return thresholds.uniform_thresholds(sc, p.n_thresholds)


def random_grid(spark: SparkSession, base: str, p: Params = Params(), n: int = 20) -> DataFrame:
    """Random thresholds: sorted absolute ON scores of a uniform sample of bins."""
    sc, _ = scored(spark, base, p)
    return thresholds.random_thresholds(sc, n)


def paired_intervals(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Predicted ON/OFF intervals for every appliance and threshold pair."""
    sc, _ = scored(spark, base, p)
    grid = thresholds.uniform_thresholds(sc, p.n_thresholds)
    return peaks.intervals_for_thresholds(sc, grid).select(*SCORE_KEYS, "idx", "on_ticks", "off_ticks")


def ground_truth(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Downsampled steps labelled with whether the appliance was truly on; intervals stored."""
    sc, tags = scored(spark, base, p)
    gt = pl.ground_truth(sc, tags, p)
    truth = tags.filter(
        (F.col("appliance_id") <= p.max_appliance_id) & (F.col("on_time") != F.col("off_time"))
    ).select(*SCORE_KEYS, "id_edge", "on_time", "off_time")
    write_stage(truth, new_work_dir(spark, "truth") + "/intervals", partition_by=["appliance_id"])
    return gt.select(*SCORE_KEYS, "bin", "ticks", "score_on", "score_off", "gt")


def _evaluated(spark: SparkSession, base: str, p: Params):
    sc, tags = scored(spark, base, p)
    gt = pl.ground_truth(sc, tags, p)
    grid = thresholds.uniform_thresholds(sc, p.n_thresholds)
    return sc, tags, gt, grid


def predicted_labels(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Every step of every threshold pair labelled predicted on or off."""
    sc, _, gt, grid = _evaluated(spark, base, p)
    iv = peaks.intervals_for_thresholds(sc, grid)
    lab = pl.label_predictions(gt, iv, p)
    return lab.select(*SCORE_KEYS, "idx", "bin", "ticks", "gt", "pred")


def confusion(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Hamming loss, sensitivity and precision per appliance and threshold pair."""
    sc, _, gt, grid = _evaluated(spark, base, p)
    return pl.evaluate_grid(sc, gt, grid, p).select(*SCORE_KEYS, "idx", *metrics.METRIC_COLS)


def tp_thresholds(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Thresholds read off the true positives of every threshold pair, with its metrics."""
    sc, _, gt, grid = _evaluated(spark, base, p)
    c = pl.evaluate_grid(sc, gt, grid, p)
    return c.select(*SCORE_KEYS, "idx", "tp_thr_on", "tp_thr_off", "hl", "sensitivity", "precision")


def _swept(spark: SparkSession, base: str, p: Params):
    sc, tags, gt, grid = _evaluated(spark, base, p)
    return _staged(spark, "sweep", metrics.sweep(pl.evaluate_grid(sc, gt, grid, p))), tags


def threshold_sweep(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Threshold sweep with early stop; one result file per appliance."""
    swept, _ = _swept(spark, base, p)
    out = swept.select(*SCORE_KEYS, "idx", *metrics.METRIC_COLS)
    return write_stage(out, new_work_dir(spark, "sweep") + "/results", partition_by=["appliance_id"]).select(
        *SCORE_KEYS, "idx", *metrics.METRIC_COLS
    )


def two_thresholds(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Metrics at (0, 0) and at the pair derived from that run's true positives."""
    sc, tags = scored(spark, base, p)
    gt = pl.ground_truth(sc, tags, p)
    return pl.two_threshold_run(sc, gt, p).select(*SCORE_KEYS, "idx", *metrics.METRIC_COLS)


def best_thresholds(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Best useful threshold pair per appliance with its loss ratio; written as a header CSV."""
    swept, _ = _swept(spark, base, p)
    b = _staged(spark, "best", metrics.best(swept))
    b.write.mode("overwrite").option("header", True).csv(new_work_dir(spark, "best") + "/best_csv")
    return b


def macro_averages(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Macro averages over appliances of the best results of each folder."""
    swept, _ = _swept(spark, base, p)
    return metrics.macro(metrics.best(swept))


def appliance_names(tags: DataFrame) -> DataFrame:
    """Name of each appliance in a folder: that of its lowest-id tag."""
    return tags.groupBy(*SCORE_KEYS).agg(F.min_by("appliance_name", "id_edge").alias("appliance_name"))


def evaluate(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Best threshold pair, loss, sensitivity and precision of every appliance, with its name."""
    swept, tags = _swept(spark, base, p)
    return metrics.best(swept).join(appliance_names(tags), on=SCORE_KEYS, how="left")


def asof_on_time(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Every tag with the phase-1 sample nearest in time to its ON time."""
    tags = read_tags(spark, base)
    samples = features_from_lines(spark, base, phases=[p.phase]).select("house", "day", "id_time", "ticks")
    return asof_nearest(tags, samples, ["house", "day"], ["id_edge"], "on_time").select(
        "house", "day", "id_edge", "on_time", "id_time", "ticks"
    )


def _count_windows(
    spark: SparkSession, base: str, p: Params, before: int = COUNT_WINDOW_BEFORE, after: int = COUNT_WINDOW_AFTER
):
    tags = read_tags(spark, base)
    feats = features_from_lines(spark, base, phases=[p.phase]).select("house", "day", "phase", "id_time", "ticks", "power_fund")
    feats = write_stage(feats, new_work_dir(spark, "count_windows") + "/samples")
    ok = edges.allowed_by_count(tags, feats, before, after)
    samples = feats.drop("phase")
    keys = ["house", "day"]
    n_on = asof_nearest(ok, samples, keys, ["id_edge"], "on_time").select(*keys, "id_edge", F.col("id_time").alias("n_on"))
    n_off = asof_nearest(ok, samples, keys, ["id_edge"], "off_time").select(*keys, "id_edge", F.col("id_time").alias("n_off"))
    nearest = ok.select(*keys, "id_edge", "appliance_id").join(n_on, on=[*keys, "id_edge"]).join(
        n_off, on=[*keys, "id_edge"]
    )
    return edges.windows_by_count(samples, nearest, "power_fund", before, after)


def count_windows(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Complex power windows of fixed size around each allowed tag's nearest ON and OFF sample."""
    complete, incomplete = _count_windows(spark, base, p)
    incomplete.write.mode("overwrite").parquet(new_work_dir(spark, "windows_by_count") + "/incomplete")
    return complete


def complex_signatures(spark: SparkSession, base: str, p: Params = Params()) -> DataFrame:
    """Positional mean of the complex power windows: complex ON and OFF signatures."""
    complete, _ = _count_windows(spark, base, p)
    return signatures.edge_signatures(
        complete, length=COUNT_WINDOW_BEFORE + COUNT_WINDOW_AFTER - 1, with_variance=False,
        complex_values=True, drop_equal=False,
    ).select(*SIG_COLS)
