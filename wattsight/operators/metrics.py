"""Detection quality per appliance and threshold pair: Hamming loss, sensitivity, precision.

All metrics come from one conditional aggregation over labelled steps.
Equalities the early stop depends on (hl = hl0) are decided on integer
counts, which is the same test without floating-point doubt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SCORE_KEYS = ["house", "day", "appliance_id"]
METRIC_COLS = ["thr_on", "thr_off", "hl", "sensitivity", "precision", "hl0"]


def confusion(labelled: DataFrame, thresholds: DataFrame, keys: list[str] = SCORE_KEYS) -> DataFrame:
    """One row per (keys, idx) with thresholds, metrics and the counts behind them.

    ``labelled`` has keys, idx, gt, pred, score_on, score_off.  Sensitivity
    and precision are 0 when there is no true positive.
    """
    tp_row = (F.col("pred") == 1) & (F.col("gt") == 1)
    g = labelled.groupBy(*keys, "idx").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.sum(F.when(F.col("pred") != F.col("gt"), 1).otherwise(0)).alias("n_err"),
        F.sum(F.when(tp_row, 1).otherwise(0)).alias("n_tp"),
        F.sum("gt").alias("n_gt"),
        F.sum("pred").alias("n_pred"),
        F.min(F.when(tp_row, F.col("score_on"))).alias("_tp_on"),
        F.max(F.when(tp_row, F.col("score_off"))).alias("_tp_off"),
    )
    tp = F.col("n_tp")
    g = g.select(
        *keys,
        "idx",
        "n_steps",
        "n_err",
        "n_tp",
        "n_gt",
        "n_pred",
        (F.col("n_err") / F.col("n_steps")).alias("hl"),
        F.when(tp > 0, tp / F.col("n_gt")).otherwise(F.lit(0.0)).alias("sensitivity"),
        F.when(tp > 0, tp / F.col("n_pred")).otherwise(F.lit(0.0)).alias("precision"),
        (F.col("n_gt") / F.col("n_steps")).alias("hl0"),
        F.coalesce(F.col("_tp_on"), F.lit(0.0)).alias("tp_thr_on"),
        F.coalesce(F.col("_tp_off"), F.lit(0.0)).alias("tp_thr_off"),
    )
    t = thresholds.select(*keys, "idx", "thr_on", "thr_off")
    return g.join(t, on=[*keys, "idx"], how="inner")


def useless(df: DataFrame):
    """A threshold pair that predicts nothing useful: loss equals the all-off loss, or no true positive."""
    return (F.col("n_err") == F.col("n_gt")) | (F.col("n_tp") == 0)


def sweep(conf: DataFrame, keys: list[str] = SCORE_KEYS) -> DataFrame:
    """Rows up to and including the first useless threshold pair, in idx order."""
    w = Window.partitionBy(*keys).orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    stops_before = F.coalesce(F.sum(F.when(useless(conf), 1).otherwise(0)).over(w), F.lit(0))
    return conf.withColumn("_stops", stops_before).filter(F.col("_stops") == 0).drop("_stops")


def best(swept: DataFrame, keys: list[str] = SCORE_KEYS) -> DataFrame:
    """Least-loss useful pair per appliance (least idx on ties), with hl / hl0.

    An appliance without a useful pair keeps one row with null idx and metrics.
    """
    cand = swept.filter(~useless(swept))
    pick = F.min_by(F.struct("idx", *METRIC_COLS), F.struct("hl", "idx"))
    chosen = cand.groupBy(*keys).agg(pick.alias("_b"))
    everyone = swept.select(*keys).distinct()
    j = everyone.join(chosen, on=keys, how="left")
    return j.select(
        *keys,
        F.col("_b.idx").alias("idx"),
        *[F.col(f"_b.{c}").alias(c) for c in METRIC_COLS],
        F.try_divide(F.col("_b.hl"), F.col("_b.hl0")).alias("hl_ratio"),
    )


def on_minutes(swept: DataFrame, keys: list[str] = SCORE_KEYS) -> DataFrame:
    """Per appliance: best idx, one-minute steps predicted on there, and all its steps.

    The choice is that of ``best``; without a useful pair idx and on_minutes are null.
    """
    useful = ~useless(swept)
    pick = F.min_by(F.when(useful, F.struct("idx", "n_pred")), F.when(useful, F.struct("hl", "idx")))
    g = swept.groupBy(*keys).agg(pick.alias("_b"), F.max("n_steps").alias("scored_minutes"))
    return g.select(*keys, "_b.idx", F.col("_b.n_pred").alias("on_minutes"), "scored_minutes")


def macro(best_rows: DataFrame) -> DataFrame:
    """Plain means over appliances of each folder, and the ratio of the mean losses."""
    b = best_rows.filter(F.col("hl").isNotNull())
    g = b.groupBy("house", "day").agg(
        F.count(F.lit(1)).alias("n_appliances"),
        F.avg("hl").alias("mean_hl"),
        F.avg("hl0").alias("mean_hl0"),
        F.avg("sensitivity").alias("mean_sensitivity"),
        F.avg("precision").alias("mean_precision"),
    )
    return g.withColumn(
        "ratio", F.when(F.col("mean_hl0") != 0, F.col("mean_hl") / F.col("mean_hl0"))
    )
