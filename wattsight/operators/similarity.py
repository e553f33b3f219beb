"""Similarity of every step of a series to each appliance's edge signatures.

A step is scored from the run of ``length`` consecutive rows around it (the
row at 0-based position ``label_at`` labels the run).  Rows get dense
positions within their folder series and are cut into halo blocks; within a
block every row reads its neighbours' values into columns of its own and is
compared with the signatures of its house.  The squared distances are written
out as plain arithmetic on these columns, inside generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattsight.functions.complex import reciprocal
from wattsight.plans.blocks import DEFAULT_BLOCK_ROWS, block_of, dense_positions, with_halo

FOLDER = ["house", "day"]


def sliding_windows(
    series: DataFrame,
    feature: str,
    length: int = 10,
    label_at: int = 5,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Every full run of ``length`` consecutive rows: (house, day, block, id_time, ticks, w0, w1, ...).

    id_time and ticks are those of the labelling row, ``w`` the values of the
    run in order.  Runs never cross a folder, and one with a null value or a
    series shorter than ``length`` gives nothing.  A block has ``block_rows`` labelling rows.
    """
    before, after = label_at, length - 1 - label_at
    pos = dense_positions(
        series.select(*FOLDER, "id_time", "ticks", F.col(feature).alias("_f")),
        series=FOLDER,
        blocks=[block_of("id_time", block_rows)],
        order=["id_time"],
        out="_pos",
    )
    w = Window.partitionBy(*FOLDER, "block").orderBy("_pos")
    values = {f"w{k}": F.lead("_f", k - before).over(w) for k in range(length)}
    return (
        with_halo(pos, "_pos", block_rows, before=before, after=after, blk="block")
        .withColumns(values)
        .filter(F.col("_home") & reduce(Column.__and__, [F.col(v).isNotNull() for v in values]))
        .select(*FOLDER, "block", "id_time", "ticks", *values)
    )


def squared_distance(sig: str, length: int):
    """sum over p of (w_p - sig[p])^2, written out over the fixed window length."""
    total = None
    for p in range(length):
        d = F.col(f"w{p}") - F.col(sig)[p]
        total = d * d if total is None else total + d * d
    return total


def full_rate_scores(
    series: DataFrame,
    signatures: DataFrame,
    feature: str,
    length: int = 10,
    label_at: int = 5,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """msd_on / msd_off of every labelled step against every usable signature of its house.

    Only signatures with both arrays of ``length`` values score.  Each block of
    each folder gets its own copy of the house's signatures.  The join then has
    the keys that the windows are already divided by: however many signatures
    there are, no window moves for it, and a house with very many recordings
    stays spread over its blocks.
    """
    sigs = signatures.filter(
        (F.size("on_signature") == length) & (F.size("off_signature") == length)
    ).select("house", "appliance_id", "on_signature", "off_signature")
    rows = series.groupBy(*FOLDER).agg(F.count(F.lit(1)).alias("_n"))
    blocks = rows.select(*FOLDER, F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_n - 1) div {block_rows}"))).alias("block"))
    j = sliding_windows(series, feature, length, label_at, block_rows).join(blocks.join(sigs, "house"), on=[*FOLDER, "block"])
    return j.select(
        *FOLDER,
        "appliance_id",
        "id_time",
        "ticks",
        squared_distance("on_signature", length).alias("msd_on"),
        squared_distance("off_signature", length).alias("msd_off"),
    )


def normalize_scores(full: DataFrame) -> DataFrame:
    """Min-max normalised distances turned into scores in [0, 1] and their difference."""
    keys = [*FOLDER, "appliance_id"]
    ext = full.groupBy(*keys).agg(
        F.min("msd_on").alias("_on_min"),
        F.max("msd_on").alias("_on_max"),
        F.min("msd_off").alias("_off_min"),
        F.max("msd_off").alias("_off_max"),
    )
    j = full.join(ext, on=keys, how="inner")
    n_on = F.when(
        F.col("_on_max") != F.col("_on_min"),
        (F.col("msd_on") - F.col("_on_min")) / (F.col("_on_max") - F.col("_on_min")),
    )
    n_off = F.when(
        F.col("_off_max") != F.col("_off_min"),
        (F.col("msd_off") - F.col("_off_min")) / (F.col("_off_max") - F.col("_off_min")),
    )
    return j.select(
        *keys,
        "id_time",
        "ticks",
        "msd_on",
        "msd_off",
        (F.lit(1.0) - n_on).alias("score_on"),
        (F.lit(1.0) - n_off).alias("score_off"),
    ).withColumn("delta_score", F.col("score_on") - F.col("score_off"))


def downsample_scores(full: DataFrame, bin_size: int = 60) -> DataFrame:
    """One row per prediction bin: least ticks and distances, reciprocal scores."""
    keys = [*FOLDER, "appliance_id"]
    g = full.groupBy(*keys, F.floor(F.col("id_time") / F.lit(bin_size)).cast("bigint").alias("bin")).agg(
        F.min("ticks").alias("ticks"), F.min("msd_on").alias("msd_on"), F.min("msd_off").alias("msd_off")
    )
    return g.select(
        *keys,
        "bin",
        "ticks",
        "msd_on",
        "msd_off",
        reciprocal("msd_on").alias("score_on"),
        (-reciprocal("msd_off")).alias("score_off"),
    )


def downsample_normalized(norm: DataFrame, bin_size: int = 60) -> DataFrame:
    """Bins of normalised scores: greatest scores, least distances, delta and reciprocal scores."""
    keys = [*FOLDER, "appliance_id"]
    g = norm.groupBy(*keys, F.floor(F.col("id_time") / F.lit(bin_size)).cast("bigint").alias("bin")).agg(
        F.min("ticks").alias("ticks"),
        F.max("score_on").alias("score_on"),
        F.max("score_off").alias("score_off"),
        F.min("msd_on").alias("msd_on"),
        F.min("msd_off").alias("msd_off"),
    )
    return g.select(
        *keys,
        "bin",
        "ticks",
        "score_on",
        "score_off",
        "msd_on",
        "msd_off",
        (F.col("score_on") - F.col("score_off")).alias("delta_score"),
        reciprocal("msd_on").alias("recip_on"),
        (-reciprocal("msd_off")).alias("recip_neg_off"),
    )
