"""Encoding of a corpus with every distinct word encoded once.

Texts are taken apart into words with their positions.  A chunk of texts keeps
the positions and sends only its distinct words on, packed in one piece for each
slice of all possible words.  The pieces are shuffled by slice, so that equal
words of all chunks meet and are encoded once.  Their ids go back to the chunks,
where the positions put the texts together again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.llm.encoding import distinct_words, ragged_take
from wattsight.plans.stage import new_work_dir

#: Gives the ids of each of some words as little-endian 32-bit integers.
WordIds = Callable[[list[str]], list[bytes]]
#: Bytes of text after which a chunk is closed; a longer text is a chunk of its own.
CHUNK_BYTES = 9 << 20
#: Ends a packed word; no UTF-8 text holds this byte.
END = b"\xff"
#: A fixed random number for each value of a byte; their sum over a word names its slice, so all workers need the same ones.
BYTE_NUMBERS = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:8], "little") for b in range(256)], np.uint64)
#: ``slices`` has the slice of each distinct word, ``words`` the words of each slice in the same order.
CHUNKS = "chunk long, doc_ids array<long>, counts array<long>, places binary, n_words long, slices binary, words array<binary>"
ENCODED = "chunk long, slice int, n_words long, n_ids long, sizes binary, ids binary"
TEXTS = "doc_id long, n_tokens long, ids binary"
#: Makes rows of encoded texts (columns of TEXTS) that follow each other in the chunk of the given number.
Finish = Callable[[int, pa.Table], pa.Table]


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers of 32 bits with their first bytes together, then their second ones, and so on, which compresses well."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _slices(words: pa.Array, n_slices: int) -> np.ndarray:
    """The slice of each word, from the sum of a random number for each of its bytes."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_NUMBERS[data])))[offsets - offsets[0]]
    return ((np.diff(sums) >> np.uint64(32)) % np.uint64(n_slices)).astype(np.int64)


def _packed_words(words: pa.Array, slices: np.ndarray, n_slices: int) -> list[bytes]:
    """The words of each slice in their order, each with ``END`` after it."""
    order = np.argsort(slices, kind="stable")
    ended = pc.binary_join_element_wise(words.take(pa.array(order)).cast(pa.large_binary()), *(pa.scalar(b, pa.large_binary()) for b in (b"", END)))
    offsets, data = np.frombuffer(ended.buffers()[1], np.int64), ended.buffers()[2]
    bounds = offsets[np.searchsorted(slices[order], np.arange(n_slices + 1))].tolist()
    return [pa.compress(data[a:b], codec="zstd", asbytes=True) for a, b in pairwise(bounds)]


def _chunk_batches(batches: Iterator[pa.RecordBatch], size: int, n_slices: int) -> Iterator[pa.RecordBatch]:
    part, made, held = TaskContext.get().partitionId(), 0, 0
    # Of the texts so far only their words and the places of these are kept.
    known: list[pa.Array] = []
    docs: list[pa.Array] = []
    counts: list[np.ndarray] = []
    which: list[np.ndarray] = []

    def close() -> pa.RecordBatch:
        coded = pa.concat_arrays(known).dictionary_encode()
        at = np.asarray(coded.indices)[np.concatenate(which)]
        # Frequent words first: their places are small numbers.
        uses = np.bincount(at, minlength=len(coded.dictionary))
        order = np.argsort(-uses, kind="stable")[: np.count_nonzero(uses)]
        place = np.zeros(len(uses), np.uint32)
        place[order] = np.arange(len(order))
        words = coded.dictionary.take(pa.array(order))
        slices = _slices(words, n_slices)
        values = ((part << 32) + made, pa.chunked_array(docs).combine_chunks(), np.concatenate(counts), _pack(place[at]), len(order), _pack(slices), _packed_words(words, slices, n_slices))
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.binary()))
        names = ["chunk", "doc_ids", "counts", "places", "n_words", "slices", "words"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=names)

    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            rows = batch.slice(i, 500)
            words, at, n = distinct_words(rows["text"])
            which.append((at + sum(map(len, known))).astype(np.uint32))
            known.append(words)
            docs.append(rows["doc_id"])
            counts.append(n)
            held += rows["text"].nbytes
            if held >= size:
                yield close()
                known, docs, counts, which, held, made = [], [], [], [], 0, made + 1
    if docs:
        yield close()


def _encode_words(batches: Iterator[pa.RecordBatch], word_ids: WordIds) -> Iterator[pa.RecordBatch]:
    """Ids of packed words; rows come slice by slice, and only the words of one slice are remembered."""
    known, current = {}, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["slice"] != current:
                known, current = {}, row["slice"]
            words = pa.CompressedInputStream(pa.BufferReader(row["words"]), "zstd").read().split(END)[:-1]
            found = list(map(known.get, words))
            new = [i for i, ids in enumerate(found) if ids is None]
            for i, ids in zip(new, word_ids([words[i].decode() for i in new])):
                found[i] = known[words[i]] = ids
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            ids = np.frombuffer(b"".join(found), "<u4")
            yield pa.RecordBatch.from_pylist(
                [{"chunk": row["chunk"], "slice": current, "n_words": len(found), "n_ids": len(ids), "sizes": _pack(sizes), "ids": _pack(ids)}],
                pa.schema({"chunk": pa.int64(), "slice": pa.int32(), "n_words": pa.int64(), "n_ids": pa.int64(), "sizes": pa.binary(), "ids": pa.binary()}),
            )


def _as_they_are(chunk: int, texts: pa.Table) -> pa.Table:
    return texts


def _together(chunks: pa.Table, encoded: pa.Table, finish: Finish = _as_they_are) -> pa.Table:
    """The ids of each text of a chunk, from the places of its words and the ids of each word, as ``finish`` returns them."""
    encoded = encoded.sort_by("slice").to_pylist()
    sizes = np.concatenate([_unpack(e["sizes"], e["n_words"]) for e in encoded])
    ids = np.concatenate([_unpack(e["ids"], e["n_ids"]).astype("<u4") for e in encoded])
    (row,) = chunks.to_pylist()
    # Words lie slice by slice, and by place inside a slice.
    order = np.argsort(_unpack(row["slices"], row["n_words"]), kind="stable")
    size, start = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    size[order], start[order] = sizes, np.cumsum(sizes) - sizes
    bounds = np.concatenate(([0], np.cumsum(np.array(row["counts"], np.int64))))
    places, out = _unpack(row["places"], int(bounds[-1])), []
    # A part of the texts at a time: ids take more room than places.
    for i in range(0, len(bounds) - 1, 250):
        part = bounds[i : i + 251]
        which = places[part[0] : part[-1]]
        ends = np.concatenate(([0], np.cumsum(size[which])))[part - part[0]]
        flat = ragged_take(ids, start[which], size[which])
        packed = pa.Array.from_buffers(pa.large_binary(), len(part) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(flat)])
        out.append(pa.table({"doc_id": pa.array(row["doc_ids"][i : i + 250], pa.int64()), "n_tokens": np.diff(ends), "ids": packed.cast(pa.binary())}))
    return finish(row["chunk"], pa.concat_tables(out))


def _stored_by_chunk(chunks: DataFrame, n_buckets: int) -> DataFrame:
    """``chunks`` written in buckets, so that ids come to the chunks and their places, the larger part, stay where they are."""
    spark, name = chunks.sparkSession, f"word_chunks_{uuid.uuid4().hex}"
    chunks.write.option("path", new_work_dir(spark, "word-chunks")).bucketBy(n_buckets, "chunk").saveAsTable(name, format="parquet")
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its name only: the files of a table with a path of its own stay
    return stored


def encode_by_words(docs: DataFrame, word_ids: WordIds, chunk_bytes: int = CHUNK_BYTES, finish: Finish = _as_they_are, schema: str = TEXTS) -> DataFrame:
    """Ids of each whole text of ``docs`` (doc_id long, text): doc_id, n_tokens, and ids as little-endian 32-bit integers.

    ``word_ids`` gives the ids of words, each with the white space before it.  A null text is empty; rows
    that repeat a doc_id stay apart.  Words are divided into as many slices as the session has shuffle
    partitions, and a task remembers the words of one slice.

    ``finish`` makes rows of ``schema`` from the encoded texts of a chunk where they are put together, so
    that ids need no second Python worker.  Chunks hold texts in the order of ``docs``, and their numbers rise with it.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = _stored_by_chunk(docs.select("doc_id", "text").mapInArrow(lambda b: _chunk_batches(b, chunk_bytes, n), CHUNKS), n)
    words = chunks.select("chunk", F.posexplode("words").alias("slice", "words")).repartition("slice").sortWithinPartitions("slice")
    encoded = words.mapInArrow(lambda b: _encode_words(b, word_ids), ENCODED)

    def together(chunks: pa.Table, encoded: pa.Table) -> pa.Table:
        return _together(chunks, encoded, finish)

    return chunks.drop("words").groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(together, schema)
