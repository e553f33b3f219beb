"""Long passages that repeat anywhere in a corpus, found through run-length indexes.

Every stretch of ``length`` bytes has one anchor: the 32 bytes in it with the
smallest hash.  Equal stretches have equal anchors, so a corpus falls apart into
groups of segments by anchor, and no repeat crosses groups.  Most segments of a
repeated passage are equal as a whole and settled by their hash.  Where a
passage begins or ends, segments differ in part; these are indexed together: a
Burrows-Wheeler transform is cut into runs, the common prefix with the
neighbouring suffix is measured at the ends of runs only, and all other matching
lengths follow from them in one pass over the text, each one less than the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.plans.stage import Scratch, staged

LENGTH = 200
#: Bytes of an anchor; a power of two.
ANCHOR = 32
#: Bytes that are indexed together, besides the last group.
INDEX_BYTES = 1 << 20
#: Different segments of one anchor up to which they are indexed in one task.  Those of a
#: more common anchor are compared by the hashes of their stretches, which any number of tasks can count.
GROUP_SEGMENTS = 2000
SEGMENTS = "doc_id long, first int, last int, anchor long, whole long"

_RNG = np.random.default_rng(4)
_BYTE = _RNG.integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full((1 << bits) - 1, b, np.uint64))), dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def range_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes ``data[first[i] : end[i]]``, equal for equal bytes."""
    up, down = _powers(max(18, len(data).bit_length()))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)))
    return _mix((sums[end] - sums[first]) * down[first] + (end - first).astype(np.uint64))


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of stretch starts that share an anchor: first and last start, hash of the anchor, hash of all their bytes."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams, size = _BYTE[data], 1
    while size < ANCHOR:
        grams = grams[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + grams[size:]
        size *= 2
    grams = _mix(grams)
    bits = np.uint64(len(data).bit_length())
    low = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first
    window, size = length - ANCHOR + 1, 1
    while 2 * size <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < window:
        low = np.minimum(low[: size - window], low[window - size :])
    at = (low & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.concatenate((first[1:] - 1, [len(at) - 1]))
    return first, last, grams[at[first]].view(np.int64), range_hashes(data, first, last + length).view(np.int64)


def _segment_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held, size = [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            if text.is_valid:
                parts = segments(np.frombuffer(text.as_buffer(), np.uint8), length)
                held.append((np.full(len(parts[0]), doc_id.as_py()), *parts))
                size += len(parts[0])
            if size > 50_000:
                yield _segment_rows(held)
                held, size = [], 0
        yield _segment_rows(held)


def _segment_rows(held: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
    columns = [np.concatenate(c) for c in zip(*held)] if held else [np.zeros(0, np.int64)] * 5
    return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=["doc_id", "first", "last", "anchor", "whole"])


class RunLengthIndex:
    """A Burrows-Wheeler transform in runs, with the positions at both ends of each run."""

    def __init__(self, symbols: np.ndarray):
        """``symbols``: the text as numbers from 1 to 256, with 0 after each of its parts."""
        n = self.n = len(symbols)
        self.symbols = np.concatenate((symbols, np.zeros(8, symbols.dtype))).astype(np.int64)
        packed = np.zeros(n, np.int64)
        for i in range(7):
            packed = packed << 9 | self.symbols[i : i + n]
        self.ranks = [(7, np.unique(packed, return_inverse=True)[1].astype(np.int64))]
        parts = 3 if (n + 1) ** 3 < 1 << 63 else 2
        while True:
            size, rank = self.ranks[-1]
            if rank.max(initial=0) == n - 1 or size >= n:
                break
            # Ranks of two or three neighbouring stretches are one number, and so make the rank of a longer one.
            longer = rank
            for i in range(1, parts):
                after = np.zeros(n, np.int64)
                after[: max(n - i * size, 0)] = rank[i * size :] + 1
                longer = longer * (n + 1) + after
            self.ranks.append((parts * size, np.unique(longer, return_inverse=True)[1].astype(np.int64)))
        order = np.argsort(self.ranks[-1][1], kind="stable")
        before = self.symbols[order - 1]
        before[order == 0] = -1
        change = np.flatnonzero(before[1:] != before[:-1]) + 1
        self.heads, self.ends = np.concatenate(([0], change)), np.concatenate((change - 1, [n - 1]))
        self.run_symbols = before[self.heads]
        self.head_at, self.end_at = order[self.heads], order[self.ends]
        self.before_head, self.after_end = order[self.heads - 1], order[(self.ends + 1) % n]

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for size, rank in (level for level in reversed(self.ranks) for _ in range(2)):
            inside = (a < self.n) & (b < self.n)
            same = inside & (rank[np.minimum(a, self.n - 1)] == rank[np.minimum(b, self.n - 1)])
            total, a, b = total + size * same, a + size * same, b + size * same
        for _ in range(6):
            same = (a < self.n) & (b < self.n) & (self.symbols[np.minimum(a, self.n)] == self.symbols[np.minimum(b, self.n)])
            total, a, b = total + same, a + same, b + same
        return total

    def matching_lengths(self, least: int = 1) -> np.ndarray:
        """For each position the length of the longest match of what follows that begins at another position; 0 if under ``least``."""
        size, rank = max((level for level in self.ranks if level[0] <= least), default=(0, np.zeros(self.n, np.int64)), key=lambda level: level[0])
        longest = np.zeros(self.n, np.int64)
        for at, beside, none in ((self.head_at, self.before_head, 0), (self.end_at, self.after_end, -1)):
            likely = np.flatnonzero(rank[at] == rank[beside])
            common = np.zeros(len(at), np.int64)
            common[likely] = self._common(at[likely], beside[likely])
            common[none] = 0  # the first and the last suffix have no neighbour on that side
            sampled = np.zeros(self.n, np.int64)
            sampled[at] = np.arange(len(at)) + 1
            # Inside a run the match of the position before goes on, one symbol shorter.
            source = np.maximum.accumulate(np.where(sampled > 0, np.arange(self.n), 0))
            length = np.where(sampled[source] > 0, common[sampled[source] - 1] - (np.arange(self.n) - source), 0)
            longest = np.maximum(longest, length)
        return np.where(longest >= least, longest, 0)


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(starts) != 1) + 1
    return starts[np.concatenate(([0], cut))], starts[np.concatenate((cut - 1, [len(starts) - 1]))]


def _indexed(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of segments that come sorted by anchor."""
    held: list[tuple] = []

    def search() -> pa.RecordBatch:
        sizes = np.array([len(r[3]) for r in held]) + 1
        text = np.concatenate([np.append(np.frombuffer(r[3], np.uint8).astype(np.int64) + 1, 0) for r in held])
        long = RunLengthIndex(text).matching_lengths(length) > 0
        found = []
        for (_, doc_id, first, data, alone), end, n in zip(held, np.cumsum(sizes), sizes):
            starts = np.flatnonzero(long[end - n : end - length]) if alone else []
            if len(starts):
                a, b = _runs(starts)
                found += [(doc_id, first + x, first + y) for x, y in zip(a.tolist(), b.tolist())]
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "first", "last"])

    total = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "first", "data", "alone"))):
            if total >= size and row[0] != held[-1][0]:
                yield search()
                held, total = [], 0
            held.append(row)
            total += len(row[3])
    if held:
        yield search()


def repeated_stretches(docs: DataFrame, length: int = LENGTH, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """Starts of all strings of ``length`` bytes in ``docs`` (doc_id, text) that start elsewhere too.

    Returns, for each document that has any, doc_id and ``runs`` of such starts
    (first, last), which may touch.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    texts = docs.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    every = scratch.staged(texts.filter(F.length("text") >= length).mapInArrow(lambda b: _segment_batches(b, length), SEGMENTS), "segments")
    common = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    shared = scratch.staged(every.join(common, "anchor", "left_semi"), "shared-segments")
    scratch.remove("segments")

    kinds = scratch.staged(shared.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("at")), "segment-kinds")
    settled = shared.join(kinds.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi").select("doc_id", "first", "last")

    # Of anchors with different segments, one of each kind is compared with the others.
    per_anchor = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    wanted = kinds.join(per_anchor, "anchor").select("at.doc_id", F.struct("anchor", "at.first", "at.last", (F.col("n") == 1).alias("alone"), (F.col("kinds") > group_segments).alias("crowded")).alias("part"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("part").alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, parts in zip(batch["doc_id"], batch["text"], batch["parts"]):
                text, parts = text.as_buffer(), parts.values.flatten()
                first, last = parts[1].to_pylist(), parts[2].to_pylist()
                data = [text[a : b + length].to_pybytes() for a, b in zip(first, last)]
                same = pa.array(np.full(len(first), doc_id.as_py()), pa.int64())
                yield pa.RecordBatch.from_arrays([same, parts[0], parts[1], parts[3], parts[4], pa.array(data, pa.binary())], names=["doc_id", "anchor", "first", "alone", "crowded", "data"])

    parts = scratch.staged(texts.join(wanted, "doc_id").mapInArrow(cut, "doc_id long, anchor long, first int, alone boolean, crowded boolean, data binary"), "segment-texts")
    grouped = parts.filter("not crowded").select("anchor", "doc_id", "first", "data", "alone").repartition("anchor").sortWithinPartitions("anchor")
    indexed = grouped.mapInArrow(lambda b: _indexed(b, length, INDEX_BYTES), "doc_id long, first int, last int")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, first, alone, data in zip(*(batch[c].to_pylist() for c in ("doc_id", "first", "alone", "data"))):
                at = np.arange(len(data) - length + 1)
                found = range_hashes(np.frombuffer(data, np.uint8), at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc_id), pa.int64()), pa.array((at + first).astype(np.int32)), pa.array(np.full(len(at), alone)), pa.array(found)], names=["doc_id", "first", "alone", "stretch"]
                )

    stretches = parts.filter("crowded").mapInArrow(hashed, "doc_id long, first int, alone boolean, stretch long")
    twice = stretches.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("stretch")
    crowded = stretches.filter("alone").join(twice, "stretch", "left_semi").select("doc_id", "first", F.col("first").alias("last"))
    runs = settled.unionByName(indexed).unionByName(crowded).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    runs = staged(runs, "repeated-stretches")
    scratch.remove()
    return runs


def cut_out(data: np.ndarray, runs: pa.StructArray, length: int) -> tuple[bytes, int, int]:
    """What is left of ``data`` without the strings of ``length`` bytes that start in ``runs``, how many bytes went and in how many gaps."""
    first, last = (c.to_numpy() for c in runs.flatten())
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, np.minimum(last + length, len(data)), -1)
    gone = np.cumsum(depth[:-1]) > 0
    return data[~gone].tobytes(), int(np.count_nonzero(gone)), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])


def cut_repeats(docs: DataFrame, length: int = LENGTH, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) that repeated passages are cut from: doc_id, n_removed, n_spans, kept.

    Each byte goes that some string of ``length`` bytes covers which also starts
    anywhere else in the corpus, in the same document too; ``n_spans`` counts
    the gaps and ``kept`` has the other bytes, one after the other.  Documents
    that lose nothing, null and short ones among them, are left out.  Rows that
    repeat a doc_id must repeat its text; each is then a repeat of the other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_out(np.frombuffer(t.as_buffer(), np.uint8), r.values, length) for t, r in zip(batch["text"], batch["runs"])]
            kept, removed, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).filter(F.length("text") >= length)
    return texts.join(repeated_stretches(docs, length, group_segments), "doc_id").mapInArrow(cut, "doc_id long, n_removed long, n_spans long, kept binary")


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from their texts; a character that a cut leaves in part goes too.

    A text that is repeated as a whole becomes empty.  A column n_chars, if there is one, follows the text.
    """

    def readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = batch["__runs"].is_valid()
            changed = batch.filter(cut)
            found = [cut_out(np.frombuffer(t.as_buffer(), np.uint8), r.values, length)[0].decode("utf-8", "ignore") for t, r in zip(changed["text"], changed["__runs"])]
            text = pc.replace_with_mask(batch["text"], cut, pa.array(found, batch["text"].type))
            columns = {**dict(zip(batch.schema.names, batch.columns)), "text": text, "__cut": cut}
            del columns["__runs"]
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    runs = repeated_stretches(docs, length).select("doc_id", F.col("runs").alias("__runs"))
    joined = docs.join(runs, "doc_id", "left").select(*docs.columns, "__runs")
    out = joined.mapInArrow(readable, docs.withColumn("__cut", F.lit(True)).schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__cut"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
