"""Score threshold grids per scored appliance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SCORE_KEYS = ["house", "day", "appliance_id"]


def uniform_thresholds(scores: DataFrame, n: int = 19, keys: list[str] = SCORE_KEYS) -> DataFrame:
    """idx = 0..n: thr_on = idx*max(score_on)/n, thr_off = idx*min(score_off)/n; the last pair is exact."""
    ext = scores.groupBy(*keys).agg(F.max("score_on").alias("_mx"), F.min("score_off").alias("_mn"))
    g = ext.withColumn("idx", F.explode(F.sequence(F.lit(0), F.lit(n))))
    last = F.col("idx") == n
    return g.select(
        *keys,
        "idx",
        F.when(last, F.col("_mx")).otherwise(F.col("idx") * F.col("_mx") / F.lit(n)).alias("thr_on"),
        F.when(last, F.col("_mn")).otherwise(F.col("idx") * F.col("_mn") / F.lit(n)).alias("thr_off"),
    )


def random_thresholds(
    scores: DataFrame, n: int = 20, seed: int = 7, keys: list[str] = SCORE_KEYS
) -> DataFrame:
    """A uniform sample without replacement of min(n, rows) rows per key; thr = |score_on|, ranked ascending.

    Each row draws a random key once; the n smallest draws form the sample
    (a row-limited window that Spark also applies before the shuffle).
    """
    drawn = scores.withColumn("_u", F.rand(seed))
    w = Window.partitionBy(*keys).orderBy("_u", "bin")
    sample = drawn.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    ranked = Window.partitionBy(*keys).orderBy(F.abs("score_on"), "bin")
    return sample.select(
        *keys, F.row_number().over(ranked).alias("rank"), F.abs("score_on").alias("thr")
    )
