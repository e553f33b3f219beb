"""Byte-level BPE encoding and decoding, with every distinct word of the corpus encoded once.

The words of all texts meet in a shuffle and come back as ids (``word_exchange``).
Decoding looks each id up in the table of token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.llm.encoding import ragged_take
from wattsight.llm.word_exchange import CHUNK_BYTES, encode_by_words

#: Each match of this is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


class TokenBytes:
    """The table of token bytes, for decoding many ids at once."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return ragged_take(self.data, self.starts[ids], self.lengths[ids]).tobytes()


def _word_ids(path: str, words: list[str]) -> list[bytes]:
    encode = _encoding(path).encode_ordinary
    return [np.array(encode(w), "<u4").tobytes() for w in words]


def encode_documents(docs: DataFrame, ranks: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Ids of each whole text of ``docs`` (doc_id long, text): doc_id, n_tokens, and ids as little-endian 32-bit integers.

    ``ranks`` is the path of a rank file.  A null text is empty; rows that repeat a doc_id stay apart.
    """
    return encode_by_words(docs, partial(_word_ids, ranks), chunk_bytes)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (ids and any other columns) with ``decoded``, the bytes that the ids stand for, in place of a column of that name."""
    encoded = encoded.drop("decoded")
    columns = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenBytes(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                rows = batch.slice(i, 200)
                texts = [table.decode(np.frombuffer(ids.as_buffer(), "<u4")) if ids.is_valid else None for ids in rows["ids"]]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names=[*columns, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(b"")).schema)
