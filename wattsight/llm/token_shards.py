"""Token ids of a corpus as succinct shard files.

A shard holds the ids of consecutive documents as a wavelet matrix with 256
branches: one plane per byte of an id, from the highest down, each plane in the
order that the planes above it leave (sorted by their bytes, equal ones in their
old order).  With running counts of every byte beside each plane the file
answers, without being unpacked, what id stands at a position (``access``), how
often an id occurs before a position (``rank``) and where its k-th occurrence is
(``select``).  Planes of bytes take one sort where planes of bits take eight.

A shard is one row, so Spark's own writer commits it, a task that runs again
leaves no second copy, and any store that Spark writes to can hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.llm.encoding import word_ids
from wattsight.llm.word_exchange import encode_by_words
from wattsight.plans.stage import shuffles_released

#: Ids after which a shard is closed.  A document is never cut, so a longer one has a shard of its own.
SHARD_TOKENS = 1 << 20
#: Positions between two stored counts of bytes.
RANK_STEP = 1 << 14
SHARD_SCHEMA = (
    "part int, shard long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " planes array<binary>, before array<binary>"
)
SHARD_ARROW = pa.schema({
    "part": pa.int32(), "shard": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
    "planes": pa.list_(pa.binary()), "before": pa.list_(pa.binary()),
})


class WaveletMatrix:
    """Byte planes of a sequence of ids, and how often each byte stands before every ``RANK_STEP``-th position of a plane."""

    def __init__(self, planes: list[np.ndarray], before: list[np.ndarray]):
        self.planes, self.before = planes, before
        # Where the ids with each byte begin in the order below a plane.
        self.starts = [np.cumsum(b[-1]) - b[-1] for b in before]

    @classmethod
    def stored(cls, planes: list[bytes], before: list[bytes]) -> WaveletMatrix:
        return cls([np.frombuffer(p, np.uint8) for p in planes], [np.frombuffer(b, "<i8").reshape(-1, 256) for b in before])

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, before = [], []
        width = max(1, -(-int(ids.max(initial=0)).bit_length() // 8))
        ids = ids.astype(np.uint32)
        for digit in reversed(range(width)):
            plane = (ids >> 8 * digit & 255).astype(np.uint8)
            per_step = [np.bincount(plane[i : i + RANK_STEP], minlength=256) for i in range(0, len(plane), RANK_STEP)]
            planes.append(plane)
            before.append(np.cumsum([np.zeros(256, np.int64), *per_step], axis=0).astype("<i8"))
            if digit:
                ids = ids[np.argsort(plane, kind="stable")]
        return cls(planes, before)

    def _below(self, level: int, byte: int, at: int) -> int:
        """Where the next id with ``byte`` from position ``at`` on lies in the order below a plane."""
        step = at // RANK_STEP
        inside = np.count_nonzero(self.planes[level][step * RANK_STEP : at] == byte)
        return int(self.starts[level][byte] + self.before[level][step, byte]) + inside

    def _bytes(self, token: int) -> list[int]:
        return [token >> 8 * digit & 255 for digit in reversed(range(len(self.planes)))]

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            byte = int(plane[at])
            at = self._below(level, byte, at)
            value = value * 256 + byte
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        if token >> 8 * len(self.planes):
            return 0, 0
        low = 0
        for level, byte in enumerate(self._bytes(token)):
            low, end = self._below(level, byte, low), self._below(level, byte, end)
        return low, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        low, high = self._range(token, end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, counted from 0; -1 if there are fewer."""
        low, high = self._range(token, len(self.planes[0]))
        if not 0 <= k < high - low:
            return -1
        at = low + k
        for level, byte in reversed(list(enumerate(self._bytes(token)))):
            nth, before = at - self.starts[level][byte], self.before[level][:, byte]
            step = int(np.searchsorted(before, nth, side="right")) - 1
            block = self.planes[level][step * RANK_STEP : (step + 1) * RANK_STEP]
            at = step * RANK_STEP + int(np.flatnonzero(block == byte)[nth - before[step]])
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        ids = self.planes[-1].astype(np.uint32)
        for digit, plane in enumerate(reversed(self.planes[:-1]), 1):
            above = np.empty_like(ids)
            above[np.argsort(plane, kind="stable")] = ids
            ids = above | plane.astype(np.uint32) << 8 * digit
        return ids


def _shards(chunk: int, texts: pa.Table, end_id: int, size: int) -> pa.Table:
    """Shards of the encoded texts (doc_id, n_tokens, ids) of a chunk."""
    docs: list[np.ndarray] = []
    counts: list[np.ndarray] = []
    parts: list[np.ndarray] = []
    closed: list[dict] = []

    def close() -> None:
        ids = np.concatenate(parts)
        wavelet = WaveletMatrix.build(ids)
        # The upper half of a chunk's number is its part, the lower half its place there.
        closed.append({
            "part": chunk >> 32, "shard": (chunk & 0xFFFFFFFF) << 32 | len(closed), "n_tokens": len(ids), "doc_ids": np.concatenate(docs), "lengths": np.concatenate(counts),
            "planes": [p.tobytes() for p in wavelet.planes], "before": [b.tobytes() for b in wavelet.before],
        })

    held = 0
    for rows in texts.to_batches(max_chunksize=500):
        ids, n = np.frombuffer(b"".join(rows["ids"].to_pylist()), "<u4"), rows["n_tokens"].to_numpy()
        ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
        docs.append(rows["doc_id"].to_numpy(zero_copy_only=False))
        counts.append(n)
        parts.append(ids)
        held += len(ids)
        if held >= size:
            close()
            docs, counts, parts, held = [], [], [], 0
    if docs:
        close()
    return pa.Table.from_pylist(closed, SHARD_ARROW)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id long, text) and write their ids to ``path`` in ascending doc_id order.

    Each text is followed by ``end_id``; a null text is empty.  Every shard is a
    file of its own.  Rows that share a doc_id stay side by side.
    """
    spark = docs.sparkSession
    # Texts are put in order before they are encoded: their ids take more room and then stay where they are.
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with shuffles_released(spark):
        shards = encode_by_words(in_order, partial(word_ids, tokenizer), finish=partial(_shards, end_id=end_id, size=shard_tokens), schema=SHARD_SCHEMA)
        shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """Number of ids in all earlier shards, for each (part, shard).

    Parts are summed first, so that no task holds all shards.
    """
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (
        shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("in_part"))
        .join(parts, "part")
        .select("part", "shard", (F.col("part_start") + F.col("in_part")).alias("shard_start"))
    )


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            ids = WaveletMatrix.stored(row["planes"].as_py(), row["before"].as_py()).ids().astype("<u4")
            n = row["lengths"].values.to_numpy()
            ends = np.cumsum(n)
            view = memoryview(ids.tobytes())
            for at in range(0, len(n), 256):
                stop = min(at + 256, len(n))
                chunk = [view[4 * (e - k) : 4 * e] for e, k in zip(ends[at:stop].tolist(), n[at:stop].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(stop - at, row["part"].as_py(), np.int32)),
                        pa.array(np.full(stop - at, row["shard"].as_py(), np.int64)),
                        row["doc_ids"].values.slice(at, stop - at),
                        pa.array((ends - n)[at:stop]),
                        pa.array(n[at:stop]),
                        pa.array([zlib.crc32(c) for c in chunk], pa.int64()),
                        pa.array(chunk, pa.binary()),
                    ],
                    names=["part", "shard", "doc_id", "in_shard", "n_tokens", "ids_crc32", "ids"],
                )


def read_token_shards(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of the shards at ``path``: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers and ``ids_crc32`` their unsigned CRC-32.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    schema = "part int, shard long, doc_id long, in_shard long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _read_batches(batches):
            yield b if with_ids else b.select(b.schema.names[:-1])

    docs = shards.mapInArrow(read, schema + (", ids binary" if with_ids else ""))
    starts = shard_starts(shards.select("part", "shard", "n_tokens"))
    return docs.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
