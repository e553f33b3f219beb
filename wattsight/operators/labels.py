"""Label time steps as covered by ON/OFF intervals (sweep line).

A step at ticks t is covered by an interval (on, off) when on <= t <= off, or
when both |t - on| < w and |t - off| < w.  On integer ticks this is the single
closed range [least(on, off-w+1), greatest(off, on+w-1)] when on <= off, and
[on-w+1, off+w-1] (often empty) when on > off.  Ranges and steps are merged
in one ordered pass per key: a step is covered when more ranges have started
than ended before it.  No step is paired with any interval.

Labels for many threshold pairs come from one pass too.  Each pair is a bit;
its ranges, joined where they overlap, switch the bit on and off again, and
every step reads all bits at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattsight.functions.parsing import TICKS_PER_SECOND

# Threshold pairs that share one mask; the sign bit stays free.
MASK_BITS = 63


def interval_range(on: str = "on_ticks", off: str = "off_ticks", w_ticks: int = 60 * TICKS_PER_SECOND):
    """(lo, hi) of the closed tick range an interval covers, in 64-bit arithmetic."""
    on_c, off_c, w = F.col(on).cast("bigint"), F.col(off).cast("bigint"), F.lit(int(w_ticks)).cast("bigint")
    lo = F.when(on_c <= off_c, F.least(on_c, off_c - w + 1)).otherwise(on_c - w + 1)
    hi = F.when(on_c <= off_c, F.greatest(off_c, on_c + w - 1)).otherwise(off_c + w - 1)
    return lo, hi


def label_steps(
    steps: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    out: str,
    on: str = "on_ticks",
    off: str = "off_ticks",
    w_ticks: int = 60 * TICKS_PER_SECOND,
) -> DataFrame:
    """``steps`` (keys, ticks, ...) with ``out`` = 1 when some interval of the same keys covers it."""
    lo, hi = interval_range(on, off, w_ticks)
    # Helper columns are named after the output so that labelling twice in one
    # plan (truth, then predictions) never reuses a helper name.
    at, kind, d, open_ = (f"_{out}_{x}" for x in ("at", "kind", "d", "open"))
    ranges = intervals.select(*keys, lo.alias("_lo"), hi.alias("_hi")).filter(F.col("_lo") <= F.col("_hi"))
    marks = ranges.select(*keys, F.col("_lo").alias(at), F.lit(0).alias(kind), F.lit(1).alias(d)).unionByName(
        ranges.select(*keys, F.col("_hi").alias(at), F.lit(2).alias(kind), F.lit(-1).alias(d))
    )
    tagged = steps.withColumn(at, F.col("ticks")).withColumn(kind, F.lit(1)).withColumn(d, F.lit(0))
    cols = steps.columns
    # Shuffled on the keys explicitly: the two inputs may be partitioned on a
    # prefix of the keys but not alike, so the union is not clustered.
    allrows = tagged.unionByName(marks, allowMissingColumns=True).repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(at, kind).rowsBetween(Window.unboundedPreceding, 0)
    swept = allrows.withColumn(open_, F.sum(d).over(w)).filter(F.col(kind) == 1)
    return swept.select(*cols, F.when(F.col(open_) > 0, 1).otherwise(0).alias(out))


def merged_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Intervals (on_time, off_time) of the same keys joined where they overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("on_time", "off_time")
    reach = F.max("off_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach >= F.col("on_time"), 0).otherwise(1)
    return (
        intervals.withColumn("_starts", starts)
        .withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_run")
        .agg(F.min("on_time").alias("on_time"), F.max("off_time").alias("off_time"))
        .drop("_run")
    )


def label_steps_by_pair(
    steps: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    pairs: Sequence[int],
    out: str,
    w_ticks: int = 60 * TICKS_PER_SECOND,
) -> DataFrame:
    """``steps`` once for each threshold pair ``idx`` of ``pairs``, with ``out`` = 1 when one of its intervals covers the step.

    ``intervals`` has keys, idx, on_ticks and off_ticks.  A step is shuffled
    once, with one bit for each pair, and repeated only after that, so grouping
    the result by keys and idx needs no shuffle either.
    """
    lo, hi = interval_range(w_ticks=w_ticks)
    ranges = intervals.select(*keys, "idx", lo.alias("on_time"), (hi + 1).alias("off_time")).filter("on_time < off_time")
    masks = [f"_mask{k}" for k in range(max(pairs) // MASK_BITS + 1)]
    bit = F.expr(f"shiftleft(1L, idx % {MASK_BITS})")
    switches = merged_intervals(ranges, [*keys, "idx"]).select(
        *keys, F.explode(F.array("on_time", "off_time")).alias("_at"), F.lit(0).alias("_step"),
        *[F.when(F.floor(F.col("idx") / MASK_BITS) == k, bit).otherwise(0).alias(m) for k, m in enumerate(masks)],
    )
    marked = steps.withColumns({"_at": F.col("ticks").cast("bigint"), "_step": F.lit(1), **{m: F.lit(0).cast("bigint") for m in masks}})
    swept = Window.partitionBy(*keys).orderBy("_at", "_step").rowsBetween(Window.unboundedPreceding, 0)
    open_now = (
        marked.unionByName(switches, allowMissingColumns=True).repartition(*keys)
        .withColumns({m: F.bit_xor(m).over(swept) for m in masks}).filter("_step = 1")
    )
    mask = F.element_at(F.array(*masks), F.floor(F.col("idx") / MASK_BITS).cast("int") + 1)
    return (
        open_now.withColumn("idx", F.explode(F.array(*map(F.lit, pairs))))
        .select(*keys, "idx", *[c for c in steps.columns if c not in keys], F.getbit(mask, F.col("idx") % MASK_BITS).cast("int").alias(out))
    )
