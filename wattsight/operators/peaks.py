"""Score peaks and their pairing into predicted ON/OFF intervals.

Windows here run over prediction bins of one appliance in one folder (one
row per minute of recording), keyed by (house, day, appliance[, threshold]).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SCORE_KEYS = ["house", "day", "appliance_id"]


def peaks(scores: DataFrame, col: str, positive: bool, threshold: float = 0.0, keys: list[str] = SCORE_KEYS):
    """Rows whose ``col`` is the extreme of bins bin-1..bin+1 (those present), not flat, past ``threshold``.

    Positive peaks: equal to the greatest, greatest above least, value >= threshold.
    Negative peaks: the mirror with the least and value <= threshold.
    """
    if threshold < 0 if positive else threshold > 0:
        raise ValueError("an ON threshold can't be negative, nor an OFF threshold positive")
    w = Window.partitionBy(*keys).orderBy("bin").rangeBetween(-1, 1)
    hi, lo = F.max(col).over(w), F.min(col).over(w)
    df = scores.withColumn("_hi", hi).withColumn("_lo", lo)
    extreme = F.col("_hi") if positive else F.col("_lo")
    past = F.col(col) >= threshold if positive else F.col(col) <= threshold
    return df.filter((F.col(col) == extreme) & (F.col("_lo") < F.col("_hi")) & past).drop("_hi", "_lo")


def pair_intervals(pos: DataFrame, neg: DataFrame, keys: list[str]) -> DataFrame:
    """Pair positive and negative peaks into (on_ticks, off_ticks) intervals per ``keys``.

    ``pos`` has keys, ticks, bin, score (ON score); ``neg`` likewise with the
    OFF score.  Both lists are merged by (ticks, positives first); negatives
    before the first positive are dropped; each run of consecutive positives
    with the negatives that follow is one group; on = ticks of the highest
    positive, off = ticks of the lowest negative (earliest on ties); groups
    without negatives give nothing.
    """
    # The union is shuffled on the keys explicitly: its inputs may each be
    # partitioned on a prefix of the keys, but not alike, so the window must
    # not take the union as already clustered.
    events = (
        pos.select(*keys, "ticks", "bin", "score", F.lit(0).alias("_neg"))
        .unionByName(neg.select(*keys, "ticks", "bin", "score", F.lit(1).alias("_neg")))
        .repartition(*keys)
    )
    order = Window.partitionBy(*keys).orderBy("ticks", "_neg", "bin")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    prev_neg = F.lag("_neg", 1).over(order)
    start = F.when((F.col("_neg") == 0) & (prev_neg.isNull() | (prev_neg == 1)), 1).otherwise(0)
    g = events.withColumn("_start", start).withColumn("_gid", F.sum("_start").over(running))
    g = g.filter(F.col("_gid") > 0)
    on_pick = F.min_by(
        F.when(F.col("_neg") == 0, F.col("ticks")),
        F.when(F.col("_neg") == 0, F.struct((-F.col("score")).alias("s"), F.col("ticks"))),
    )
    off_pick = F.min_by(
        F.when(F.col("_neg") == 1, F.col("ticks")),
        F.when(F.col("_neg") == 1, F.struct(F.col("score").alias("s"), F.col("ticks"))),
    )
    res = g.groupBy(*keys, "_gid").agg(on_pick.alias("on_ticks"), off_pick.alias("off_ticks"))
    return res.filter(F.col("off_ticks").isNotNull()).select(*keys, "on_ticks", "off_ticks")


def checked_thresholds(thresholds: DataFrame) -> DataFrame:
    """``thresholds``, whose reading fails if an ON threshold is negative or an OFF threshold positive."""
    wrong = (F.col("thr_on") < 0) | (F.col("thr_off") > 0)
    shown = F.format_string("an ON threshold can't be negative, nor an OFF threshold positive: %s, %s", "thr_on", "thr_off")
    return thresholds.withColumn("thr_on", F.when(wrong, F.raise_error(shown)).otherwise(F.col("thr_on")))


def peaks_at_thresholds(scores: DataFrame, thresholds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Positive and negative peaks for every threshold pair (house, day, appliance, idx).

    Peaks at a threshold are the threshold-zero peaks past that threshold, so
    the windows run once and the threshold grid is joined to their result.  A
    grid with thresholds of the wrong sign is refused when the plan runs.
    """
    pos0 = peaks(scores, "score_on", True, 0.0).select(*SCORE_KEYS, "bin", "ticks", F.col("score_on").alias("score"))
    neg0 = peaks(scores, "score_off", False, 0.0).select(
        *SCORE_KEYS, "bin", "ticks", F.col("score_off").alias("score")
    )
    t = checked_thresholds(thresholds.select(*SCORE_KEYS, "idx", "thr_on", "thr_off"))
    pos = pos0.join(t, on=SCORE_KEYS, how="inner").filter(F.col("score") >= F.col("thr_on"))
    neg = neg0.join(t, on=SCORE_KEYS, how="inner").filter(F.col("score") <= F.col("thr_off"))
    return pos, neg


def intervals_for_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Predicted intervals (house, day, appliance_id, idx, on_ticks, off_ticks)."""
    pos, neg = peaks_at_thresholds(scores, thresholds)
    return pair_intervals(pos, neg, [*SCORE_KEYS, "idx"])
