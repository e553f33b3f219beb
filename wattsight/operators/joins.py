"""Joins Spark has no operator for: nearest as-of join and line-position zip.

``asof_nearest`` attaches to every event the sample nearest in time.  Samples
are cut into time buckets; an event looks at the samples of its own bucket
(equi-join) and at the last sample before and the first sample after its
bucket, which come from a per-bucket summary (one row per non-empty bucket)
ordered within the folder.  The result is exact for any gap in the signal,
and no task ever holds more than one bucket of samples or one folder's
bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattsight.functions.parsing import TICKS_PER_SECOND

DEFAULT_BUCKET_TICKS = 60 * TICKS_PER_SECOND


def asof_nearest(
    events: DataFrame,
    samples: DataFrame,
    keys: list[str],
    event_id: list[str],
    event_time: str,
    bucket_ticks: int = DEFAULT_BUCKET_TICKS,
) -> DataFrame:
    """For every event: ``id_time`` and ``ticks`` of the sample minimising |ticks - t|.

    Ties go to the earlier sample (smaller ticks, then smaller id_time).
    Events of folders without samples get nulls.  ``samples`` has ``keys``,
    ``id_time`` and ``ticks``; the output has ``keys``, ``event_id`` columns,
    ``event_time``, ``id_time`` and ``ticks``.
    """
    s = samples.select(
        *keys,
        "id_time",
        "ticks",
        F.floor(F.col("ticks") / F.lit(bucket_ticks)).cast("bigint").alias("_bk"),
    )
    e = events.select(
        *keys,
        *event_id,
        F.col(event_time).alias("_t"),
        F.floor(F.col(event_time) / F.lit(bucket_ticks)).cast("bigint").alias("_bk"),
    )
    point = F.struct("ticks", "id_time")
    summary = s.groupBy(*keys, "_bk").agg(F.min(point).alias("_first"), F.max(point).alias("_last"))

    # Neighbour samples outside the event's own bucket: a per-folder sweep over
    # the bucket summaries and the events' buckets, ordered by bucket.
    marks = (
        summary.select(*keys, "_bk", F.lit(0).alias("_kind"), "_first", "_last")
        .unionByName(e.select(*keys, "_bk", F.lit(1).alias("_kind")).distinct(), allowMissingColumns=True)
        .repartition(*keys)
    )
    # Last sample of strictly earlier buckets and first of strictly later ones.
    strict = (
        marks.withColumn(
            "_prev",
            F.last(F.when(F.col("_kind") == 0, F.col("_last")), True).over(
                Window.partitionBy(*keys).orderBy("_bk").rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "_next",
            F.first(F.when(F.col("_kind") == 0, F.col("_first")), True).over(
                Window.partitionBy(*keys).orderBy("_bk").rangeBetween(1, Window.unboundedFollowing)
            ),
        )
        .filter(F.col("_kind") == 1)
        .select(*keys, "_bk", "_prev", "_next")
    )
    own = e.join(s, on=[*keys, "_bk"], how="left").select(
        *keys, *event_id, "_t", F.when(F.col("ticks").isNotNull(), point).alias("_c")
    )
    near = e.join(strict, on=[*keys, "_bk"], how="left").select(
        *keys, *event_id, "_t", F.explode(F.array("_prev", "_next")).alias("_c")
    )
    cands = own.unionByName(near)
    dist = F.abs(F.col("_c.ticks") - F.col("_t"))
    best = cands.groupBy(*keys, *event_id, "_t").agg(
        F.min_by(F.col("_c"), F.when(F.col("_c").isNotNull(), F.struct(dist, F.col("_c")))).alias("_b")
    )
    return best.select(
        *keys,
        *event_id,
        F.col("_t").alias(event_time),
        F.col("_b.id_time").alias("id_time"),
        F.col("_b.ticks").alias("ticks"),
    )


def zip_lines(left: DataFrame, right: DataFrame, key: list[str], sep: str = ", ") -> DataFrame:
    """One text line per position present in both files: ``left + sep + right``."""
    a = left.dropDuplicates(key).select(*key, F.col("line").alias("_a"))
    b = right.dropDuplicates(key).select(*key, F.col("line").alias("_b"))
    return a.join(b, on=key, how="inner").select(*key, F.concat(F.col("_a"), F.lit(sep), F.col("_b")).alias("text"))
