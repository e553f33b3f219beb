"""Edge windows around appliance ON/OFF events and the tags allowed to have them.

Cutting a window is a range join (signal rows with ticks inside an interval
around each tag).  It is planned as an equi-join on (house, day, time bin)
with a residual strict range filter: each tag interval is exploded to the
two or three bins it touches, each signal row sits in exactly one bin, so no
row pairs are formed beyond the neighbourhood of a tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.functions.parsing import TICKS_PER_SECOND
from wattsight.plans.blocks import kth_in_series

FOLDER = ["house", "day"]


def series_bounds(series: DataFrame) -> DataFrame:
    """Least and greatest ticks of every folder series (one row per folder)."""
    return series.groupBy(*FOLDER).agg(F.min("ticks").alias("_t_min"), F.max("ticks").alias("_t_max"))


def allowed_by_interval(tags: DataFrame, series: DataFrame, pre_sec: float, post_sec: float) -> DataFrame:
    """Tags with on_time >= min ticks + pre and off_time <= max ticks - post of their folder."""
    pre, post = int(pre_sec * TICKS_PER_SECOND), int(post_sec * TICKS_PER_SECOND)
    b = series_bounds(series)
    return (
        tags.join(b, on=FOLDER, how="inner")
        .filter((F.col("on_time") >= F.col("_t_min") + pre) & (F.col("off_time") <= F.col("_t_max") - post))
        .drop("_t_min", "_t_max")
    )


def allowed_by_count(tags: DataFrame, series: DataFrame, pre: int, post: int) -> DataFrame:
    """Tags with on_time after the (pre+1)-th row and off_time before the (post+1)-th row from the end.

    Both ranks are by ticks within the folder series; a series with too few
    rows keeps no tags.  Ranks are found per block first, so no task holds a
    whole series.
    """
    lo = kth_in_series(series, FOLDER, "ticks", pre + 1, ascending=True).withColumnRenamed("_kth", "_lo")
    hi = kth_in_series(series, FOLDER, "ticks", post + 1, ascending=False).withColumnRenamed("_kth", "_hi")
    return (
        tags.join(lo, on=FOLDER, how="inner")
        .join(hi, on=FOLDER, how="inner")
        .filter((F.col("on_time") > F.col("_lo")) & (F.col("off_time") < F.col("_hi")))
        .drop("_lo", "_hi")
    )


def training_tags(
    tags: DataFrame, series: DataFrame, max_appliance_id: int = 38, pre_sec: float = 5, post_sec: float = 5
) -> DataFrame:
    """Tags usable to learn signatures: known appliance, non-zero length, full window inside the signal."""
    t = tags.filter((F.col("appliance_id") <= max_appliance_id) & (F.col("on_time") != F.col("off_time")))
    return allowed_by_interval(t, series, pre_sec, post_sec)


def edge_windows(
    series: DataFrame,
    tags: DataFrame,
    feature: str,
    pre_sec: float = 5,
    post_sec: float = 5,
    length: int = 10,
) -> DataFrame:
    """ON and OFF windows of ``feature`` around every tag.

    A window holds the values of the folder's rows with ticks strictly
    between t - pre and t + post, in ticks order (id_time breaks ties), first
    ``length`` of them.  Every tag gets a row; windows may be short or empty.
    """
    pre, post = int(pre_sec * TICKS_PER_SECOND), int(post_sec * TICKS_PER_SECOND)
    width = max(1, pre + post)
    edges = tags.select(
        *FOLDER,
        "id_edge",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_on"), F.col("on_time").alias("t")),
                F.struct(F.lit(False).alias("is_on"), F.col("off_time").alias("t")),
            )
        ).alias("_e"),
    ).select(*FOLDER, "id_edge", "_e.is_on", "_e.t")
    edges = edges.withColumn(
        "_bin",
        F.explode(
            F.sequence(
                F.floor((F.col("t") - pre) / F.lit(width)).cast("bigint"),
                F.floor((F.col("t") + post) / F.lit(width)).cast("bigint"),
            )
        ),
    )
    points = series.select(
        *FOLDER,
        F.col("ticks").alias("_pt"),
        F.col("id_time").alias("_pid"),
        F.col(feature).alias("_pv"),
        F.floor(F.col("ticks") / F.lit(width)).cast("bigint").alias("_bin"),
    )
    cond = [
        edges["house"] == points["house"],
        edges["day"] == points["day"],
        edges["_bin"] == points["_bin"],
        points["_pt"] > edges["t"] - pre,
        points["_pt"] < edges["t"] + post,
    ]
    joined = edges.join(points, on=cond, how="left").select(
        edges["house"], edges["day"], "id_edge", "is_on", "_pt", "_pid", "_pv"
    )
    item = F.when(F.col("_pt").isNotNull(), F.struct("_pt", "_pid", "_pv"))
    grouped = joined.groupBy(*FOLDER, "id_edge").agg(
        F.collect_list(F.when(F.col("is_on"), item)).alias("_on"),
        F.collect_list(F.when(~F.col("is_on"), item)).alias("_off"),
    )

    def first_values(c):
        return F.transform(F.slice(F.array_sort(F.col(c)), 1, length), lambda s: s["_pv"])

    windows = grouped.select(
        *FOLDER, "id_edge", first_values("_on").alias("on_window"), first_values("_off").alias("off_window")
    )
    return tags.join(windows, on=[*FOLDER, "id_edge"], how="inner").select(
        *FOLDER, "id_edge", "appliance_id", "on_time", "off_time", "on_window", "off_window"
    )


def windows_by_count(
    samples: DataFrame, nearest: DataFrame, value: str, before: int = 5, after: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Windows of samples with id_time strictly between n - before and n + after.

    ``nearest`` has (house, day, id_edge, appliance_id, n_on, n_off): the
    nearest sample id of the ON and OFF time.  The windows are an equi-join
    on exploded ids, never a range join.  Returns (complete windows,
    tags with an incomplete window).
    """
    size = before + after - 1
    ids = nearest.select(
        *FOLDER,
        "id_edge",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_on"), F.col("n_on").alias("n")),
                F.struct(F.lit(False).alias("is_on"), F.col("n_off").alias("n")),
            )
        ).alias("_e"),
    ).select(*FOLDER, "id_edge", "_e.is_on", "_e.n")
    ids = ids.withColumn("id_time", F.explode(F.sequence(F.col("n") - before + 1, F.col("n") + after - 1)))
    s = samples.select(*FOLDER, "id_time", F.col(value).alias("_v"))
    j = ids.join(s, on=[*FOLDER, "id_time"], how="inner")
    item = F.struct("id_time", "_v")
    g = j.groupBy(*FOLDER, "id_edge").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_on"), item))).alias("_on"),
        F.array_sort(F.collect_list(F.when(~F.col("is_on"), item))).alias("_off"),
    )
    full = nearest.join(g, on=[*FOLDER, "id_edge"], how="left")
    ok = (F.coalesce(F.size("_on"), F.lit(0)) == size) & (F.coalesce(F.size("_off"), F.lit(0)) == size)
    complete = full.filter(ok).select(
        *FOLDER,
        "id_edge",
        "appliance_id",
        F.transform("_on", lambda x: x["_v"]).alias("on_window"),
        F.transform("_off", lambda x: x["_v"]).alias("off_window"),
    )
    incomplete = full.filter(~ok).select(
        *FOLDER,
        "id_edge",
        "appliance_id",
        F.coalesce(F.size("_on"), F.lit(0)).alias("on_size"),
        F.coalesce(F.size("_off"), F.lit(0)).alias("off_size"),
    )
    return complete, incomplete

