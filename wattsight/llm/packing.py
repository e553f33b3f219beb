"""Packing of tokenised documents into training sequences of one length.

Only the histogram of piece lengths is packed: from the longest length down,
pieces go to the shortest sequences that have room, many equal sequences at a
time.  That takes a bounded table however many documents there are.  Each piece
then finds its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsight.llm.encoding import word_ids
from wattsight.llm.word_exchange import encode_by_words
from wattsight.plans.stage import staged

SEQUENCE_TOKENS = 2048
#: The rest of a document after its full sequences is cut at a multiple of this: the
#: larger part then fills sequences without gaps, and short parts fill what is left.
GRAIN = 256
PIECES = "doc_id long, start long, length int, doc_tokens long, chunk int, nth long, ids binary"


class Slots(NamedTuple):
    """Runs of places: ranks from ``rank`` on of pieces of ``length`` go to as many sequences from ``sequence`` on, at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def pack_histogram(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Slots:
    """Places for ``counts[length]`` pieces of each length, shortest sequence first, longest pieces first."""
    slots: list[tuple[int, int, int, int]] = []
    open_runs: list[tuple[int, int, int]] = []  # tokens so far, first sequence, number of sequences
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if open_runs and open_runs[0][0] + length <= size:
                used, first, n = heapq.heappop(open_runs)
            else:
                used, first, n = 0, sequences, -(-left // (size // length))
                sequences += n
            taken = min(n, left)
            slots.append((length, rank, first, used))
            rank, left = rank + taken, left - taken
            if used + length < size:
                heapq.heappush(open_runs, (used + length, first, taken))
            if taken < n:
                heapq.heappush(open_runs, (used, first + taken, n - taken))
    columns = np.array(slots, np.int64).reshape(-1, 4).T
    return Slots(*columns[:, np.lexsort((columns[1], columns[0]))])


class _PieceCutter:
    """Cuts encoded texts (doc_id, n_tokens, ids) into pieces.

    Every task unpickles a cutter of its own, which numbers the pieces of each length through all chunks of the task.
    """

    def __init__(self, end_id: int, size: int, grain: int):
        self.end_id, self.size, self.grain = end_id, size, grain
        self.seen = np.zeros(size + 1, np.int64)

    def __call__(self, chunk: int, texts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([self._pieces(rows) for rows in texts.to_batches(max_chunksize=500)])

    def _pieces(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        size, grain = self.size, self.grain
        ids, n = np.frombuffer(b"".join(rows["ids"].to_pylist()), "<u4"), rows["n_tokens"].to_numpy()
        ids, n = np.insert(ids, np.cumsum(n), self.end_id), n + 1
        whole, rest = n // size, n % size
        large, small = rest // grain * grain, rest % grain
        pieces = whole + (large > 0) + (small > 0)
        doc = np.repeat(np.arange(len(n)), pieces)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.where(nth < whole[doc], size, np.where((nth == whole[doc]) & (large[doc] > 0), large[doc], small[doc]))
        ends = np.cumsum(length)
        start = ends - length - np.repeat(np.cumsum(n) - n, pieces)
        order = np.argsort(length, kind="stable")
        same = length[order]
        place = np.empty(len(doc), np.int64)
        place[order] = np.arange(len(doc)) - np.searchsorted(same, same) + self.seen[same]
        self.seen += np.bincount(length, minlength=size + 1)
        raw = pa.py_buffer(ids.astype("<u4"))
        offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                rows["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(length.astype(np.int32)), pa.array(n[doc]),
                pa.array(np.full(len(doc), TaskContext.get().partitionId(), np.int32)), pa.array(place), pa.Array.from_buffers(pa.binary(), len(doc), [None, offsets, raw]),
            ],
            names=["doc_id", "start", "length", "doc_tokens", "chunk", "nth", "ids"],
        )


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS, grain: int = GRAIN) -> DataFrame:
    """Pieces of the encoded texts of ``docs`` (doc_id, text), each text followed by ``end_id``; null is empty.

    ``ids`` are little-endian unsigned 32-bit integers.  ``chunk`` and ``nth``
    number the pieces of each length, so the pieces must be stored before they
    are packed.
    """
    return encode_by_words(docs, partial(word_ids, tokenizer), finish=_PieceCutter(end_id, size, grain), schema=PIECES)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (length, chunk, nth and any other columns), stored, with their sequence_id and offset."""
    counts = staged(pieces.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # One row per length, so at most ``size`` rows.
    slots = pack_histogram({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "chunk"]).withColumn("__rank", F.col("nth") + F.col("earlier")).drop("chunk", "nth", "earlier")
    order = [c for c in ranked.columns if c != "__rank"]
    key = slots.length << 48 | slots.rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["__rank"].to_numpy()
            at = np.searchsorted(key, batch["length"].to_numpy().astype(np.int64) << 48 | rank, side="right") - 1
            placed = [pa.array(slots.sequence[at] + rank - slots.rank[at]), pa.array(slots.offset[at])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in order), *placed], names=[*order, "sequence_id", "offset"])

    schema = ranked.select(*order, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)
