"""Plan patterns for order-dependent work on long series without one big task.

Spark evaluates a window function one partition key at a time, inside one
task.  A series (one folder, one house) can be arbitrarily long, so series
windows here are never keyed by the series alone:

* ``dense_positions`` numbers rows 0..n-1 within a series from per-block
  counts: a tiny table of block sizes gets a running sum per series, and each
  block numbers its own rows.  Blocks are bounded, so are the tasks.
* ``with_halo`` assigns every row to a block of ``block_rows`` consecutive
  positions and copies the few rows a neighbour block's frames reach into
  that block, so row- or range-framed windows partitioned by (series, block)
  are exact at block borders.
* ``carry_previous`` gives the first row of each block the last value of the
  preceding non-empty block (a lag that crosses block borders) through a tiny
  per-block table instead of a second shuffle of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_BLOCK_ROWS = 1_000_000


def block_of(order_col: str, block_rows: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_rows)).cast("bigint")


def dense_positions(
    df: DataFrame,
    series: list[str],
    blocks: list,
    order: list,
    out: str = "pos",
) -> DataFrame:
    """Add ``out`` = 0-based row position within ``series`` in order (blocks, order).

    ``blocks`` are columns (or expressions with aliases) that cut a series
    into ordered, bounded pieces: the block id of a position, or the folder
    start of a multi-day series.  Only the per-block counts are ordered per
    series; the rows are numbered inside their own block.
    """
    block_cols = []
    tmp = df
    for k, b in enumerate(blocks):
        name = f"_b{k}"
        tmp = tmp.withColumn(name, F.col(b) if isinstance(b, str) else b)
        block_cols.append(name)
    counts = tmp.groupBy(*series, *block_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*series).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *series, *block_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_off")
    )
    within = Window.partitionBy(*series, *block_cols).orderBy(*order)
    numbered = tmp.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets, on=[*series, *block_cols], how="inner")
        .withColumn(out, F.col("_off") + F.col("_rn") - 1)
        .drop("_off", "_rn", *block_cols)
    )


def with_halo(
    df: DataFrame,
    order_col: str,
    block_rows: int,
    before: int,
    after: int,
    blk: str = "_blk",
    home: str = "_home",
) -> DataFrame:
    """Copy rows into neighbour blocks so frames of ``before``/``after`` positions are exact.

    Every row gets its home block ``floor(order / block_rows)``; a row within
    ``after`` positions of its block start also goes to the previous block,
    and a row within ``before`` positions of its block end also goes to the
    next block.  Partition windows by (series, ``blk``) and keep ``home`` rows.
    """
    if before >= block_rows or after >= block_rows:
        raise ValueError("window reach must be smaller than the block")
    b = block_of(order_col, block_rows)
    off = F.col(order_col) - b * F.lit(block_rows)
    targets = F.array(
        b,
        F.when(off < F.lit(after), b - 1),
        F.when(off >= F.lit(block_rows - before), b + 1),
    )
    return (
        df.withColumn("_targets", F.filter(targets, lambda x: x.isNotNull()))
        .withColumn(blk, F.explode("_targets"))
        .withColumn(home, F.col(blk) == b)
        .drop("_targets")
    )


def carry_previous(
    df: DataFrame,
    series: list[str],
    blk: str,
    order_col: str,
    value_col: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``value_col`` of the last row of the previous non-empty block.

    Use it to complete a ``lag`` taken within blocks: for the first row of a
    block, the previous row of the series is the carried value.
    """
    last = df.groupBy(*series, blk).agg(F.max_by(F.col(value_col), F.col(order_col)).alias("_last"))
    w = Window.partitionBy(*series).orderBy(blk)
    carried = last.select(*series, blk, F.lag("_last", 1).over(w).alias(out))
    return df.join(carried, on=[*series, blk], how="left")


def kth_in_series(
    df: DataFrame,
    series: list[str],
    col: str,
    k: int,
    ascending: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    block_col: str = "id_time",
) -> DataFrame:
    """The k-th smallest (or largest) ``col`` of every series, as column ``_kth``.

    Every block keeps its own k best candidates (a window limited to k rows,
    which Spark also applies before the shuffle), and the series picks the
    k-th among at most k per block.  Series with fewer than k rows give no row.
    """
    order = F.col(col).asc() if ascending else F.col(col).desc()
    blk = block_of(block_col, block_rows)
    within = Window.partitionBy(*series, "_kb").orderBy(order)
    cand = (
        df.select(*series, col, blk.alias("_kb"))
        .withColumn("_r", F.row_number().over(within))
        .filter(F.col("_r") <= k)
    )
    overall = Window.partitionBy(*series).orderBy(order)
    return (
        cand.withColumn("_r2", F.row_number().over(overall))
        .filter(F.col("_r2") == k)
        .select(*series, F.col(col).alias("_kth"))
    )
