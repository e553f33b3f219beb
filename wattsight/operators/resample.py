"""Smoothing, downsampling and differencing of series.

A series is keyed by ``series`` columns (house, day, phase) and ordered by
``id_time``.  Windows are partitioned by (series, block) with a halo, never by
the series alone, so a long recording is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattsight.plans.blocks import DEFAULT_BLOCK_ROWS, block_of, carry_previous, with_halo

SERIES = ["house", "day", "phase"]


def moving_average(
    df: DataFrame,
    x: str,
    n: int,
    out: str,
    series: list[str] = SERIES,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep_block: bool = False,
) -> DataFrame:
    """Forward moving average: mean of ``x`` over rows with id_time in [k, k+n-1].

    The frame is by id value, so it shrinks at the end of a series and over
    missing ids.  With ``keep_block`` the block column ``_blk`` stays, so a
    following window on the same blocks needs no new shuffle.
    """
    h = with_halo(df, "id_time", block_rows, before=0, after=n - 1)
    w = Window.partitionBy(*series, "_blk").orderBy("id_time").rangeBetween(0, n - 1)
    out_df = h.withColumn(out, F.avg(x).over(w)).filter(F.col("_home")).drop("_home")
    return out_df if keep_block else out_df.drop("_blk")


def first_difference(
    df: DataFrame,
    x: str,
    out: str,
    series: list[str] = SERIES,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    blk: str | None = None,
) -> DataFrame:
    """``x`` minus ``x`` of the previous row by id_time; the first row keeps its own value.

    Rows are differenced inside blocks; the first row of a block takes the last
    value of the preceding non-empty block.  ``blk`` names an existing block
    column to reuse (no new shuffle), otherwise blocks of ``block_rows`` ids.
    """
    tmp = df if blk else df.withColumn("_blk", block_of("id_time", block_rows))
    b = blk or "_blk"
    w = Window.partitionBy(*series, b).orderBy("id_time")
    tmp = tmp.withColumn("_lag", F.lag(x, 1).over(w))
    tmp = carry_previous(tmp, series, b, "id_time", x, "_carry")
    res = tmp.withColumn(out, F.col(x) - F.coalesce(F.col("_lag"), F.col("_carry"), F.lit(0.0)))
    res = res.drop("_lag", "_carry")
    return res if blk else res.drop("_blk")


def downsample(df: DataFrame, bin_size: int) -> DataFrame:
    """Keep rows with id_time divisible by ``bin_size`` and renumber id_time / bin_size."""
    return df.filter(F.col("id_time") % bin_size == 0).withColumn(
        "id_time", (F.col("id_time") / F.lit(bin_size)).cast("bigint")
    )


def preprocess(
    features: DataFrame,
    feature: str = "real_power_fund",
    n: int = 6,
    bin_size: int = 6,
    series: list[str] = SERIES,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    materialize=None,
) -> DataFrame:
    """Smooth (forward mean of n), downsample (every bin-th id) and difference one feature.

    Output: series keys, id_time (downsampled), ticks, ``<f>_original``,
    ``<f>`` (smoothed), ``<f>_first_diff``.  The three steps share one
    shuffle: the block size is a multiple of ``bin_size``, so downsampled rows
    stay in the blocks the moving average used.

    The difference of a block's first row needs the last kept row of an
    earlier block, a second pass over the smoothed rows.  ``materialize``
    (a function DataFrame -> DataFrame, e.g. writing a stage table) is applied
    to the smoothed, downsampled rows first, so that pass reads them instead
    of recomputing the parse and the average.
    """
    block_rows = max(bin_size, (block_rows // bin_size) * bin_size)
    base = features.select(*series, "id_time", "ticks", F.col(feature).alias(f"{feature}_original"))
    sm = moving_average(
        base, f"{feature}_original", n, feature, series=series, block_rows=block_rows, keep_block=True
    )
    kept = downsample(sm, bin_size)
    if materialize is not None:
        kept = materialize(kept)
    diffed = first_difference(kept, feature, f"{feature}_first_diff", series=series, blk="_blk")
    return diffed.select(
        *series,
        "id_time",
        "ticks",
        f"{feature}_original",
        feature,
        f"{feature}_first_diff",
    )
