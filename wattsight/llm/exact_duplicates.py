"""Exact duplicates with frequent texts taken out before the shuffle.

A text that makes up a large share of a corpus would send all its rows to one
task.  A Misra-Gries summary of every partition finds each digest that could be
so frequent; their groups are then counted exactly, and the few winners are
broadcast, so that copies are settled where they lie.  All other digests are
grouped by an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsight.plans.stage import staged

#: Counters of one summary, and the most digests that are ever broadcast.
#: A digest with more than 1 / (COUNTERS + 1) of all rows is always among them.
COUNTERS = 1000


def frequent(counts: Counter, size: int) -> Counter:
    """``counts`` cut to ``size`` counters the Misra-Gries way: the largest one left out is taken off each."""
    if len(counts) <= size:
        return counts
    off = counts.most_common(size + 1)[-1][1]
    return Counter({k: n - off for k, n in counts.items() if n > off})


def _summary(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        seen = pc.value_counts(batch["digest"])
        counts.update(dict(zip(seen.field("values").to_pylist(), seen.field("counts").to_pylist())))
        counts = frequent(counts, size)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["digest", "n"])


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the group of rows with the same text.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept
    and text_sha256.  Null counts as the empty text.  Rows that repeat a doc_id
    and its text are kept or dropped together.  Other columns are ignored.
    """
    rows = staged(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), "digests")
    found = (
        rows.select("digest")
        .mapInArrow(lambda batches: _summary(batches, counters), "digest string, n long")
        .groupBy("digest").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "digest").limit(counters)
    )
    per_digest = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = staged(rows.join(F.broadcast(found), "digest", "left_semi").groupBy("digest").agg(*per_digest), "frequent-digests")
    settled = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "doc_id", F.max("doc_id").over(group).alias("keep_id"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` without the rows whose text a row with a larger doc_id has too.

    Of rows that repeat both doc_id and text, one stays.
    """
    key = ["doc_id", "__sha256"]
    found = exact_duplicates(docs, counters).withColumnRenamed("text_sha256", "__sha256")
    repeated = staged(found.filter("kept").groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*key), "repeated-rows")
    gone = found.filter(~F.col("kept")).select(*key).unionByName(repeated)
    marked = docs.withColumn("__sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    kept = marked.join(gone.distinct(), key, "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(marked.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.select(*docs.columns)
