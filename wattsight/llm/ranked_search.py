"""Ranked lexical search: the best documents for every item of a query set.

The corpus becomes an index of blocks, each with the postings of some thousand
documents for the terms that are asked for.  Within a block an item's short
lists are summed into accumulators at once.  The accumulators then count as one
more list, with a bound of its own, beside the long lists, and stretches of
documents are scored in order: lists whose bounds together cannot reach the
score of the k-th best document so far bring in no candidates, and a candidate
that cannot reach it any more is not looked up in the lists that are left.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsight.plans.stage import staged

#: Bytes of items that are searched for in one pass; more items take more passes.
ITEM_BYTES = 16 << 20
#: Documents and postings of an index block at most, but for one document more.
BLOCK_DOCS, BLOCK_POSTINGS = 1 << 16, 1 << 20
#: A list with this share of a block's documents or more is a long one.
LONG_LIST = 1 / 64
#: Documents that are scored together.
STRETCH = 1 << 13
#: Groups in which each item's hits are ranked before they meet.
PARTS = 64

#: A byte is part of a term (letters in lower case) or becomes a blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
INDEX = "docs array<long>, lengths array<long>, terms array<int>, ends array<long>, at binary, times binary"


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z."""
    return text.translate(_TERM_BYTES).split()


def _index(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    docs: list[int] = []
    lengths: list[int] = []
    terms: list[int] = []
    times: list[int] = []
    sizes: list[int] = []

    def block() -> pa.RecordBatch:
        order = np.argsort(np.array(docs), kind="stable")
        place = np.empty(len(docs), np.int32)
        place[order] = np.arange(len(docs), dtype=np.int32)
        term, at = np.array(terms, np.int32), np.repeat(place, sizes)
        by_term = np.lexsort((at, term))
        used, first = np.unique(term[by_term], return_index=True)
        row = [np.array(docs)[order], np.array(lengths)[order], used, np.append(first, len(term))[1:], at[by_term].tobytes(), np.array(times, np.int32)[by_term].tobytes()]
        kinds = [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=["docs", "lengths", "terms", "ends", "at", "times"])

    for batch in batches:
        for doc, text in zip(batch["doc_id"], pc.fill_null(batch["text"].cast(pa.large_binary()), b"")):
            words = terms_of(text.as_py())
            if not words:
                continue
            found = Counter(filter(number.__contains__, words))
            docs.append(doc.as_py())
            lengths.append(len(words))
            sizes.append(len(found))
            terms += map(number.__getitem__, found)
            times += found.values()
            if len(docs) >= BLOCK_DOCS or len(terms) >= BLOCK_POSTINGS:
                yield block()
                for held in (docs, lengths, terms, times, sizes):
                    held.clear()
    if docs:
        yield block()


class Best:
    """The k best documents so far, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one cannot be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate((self.scores, scores)), np.concatenate((self.docs, docs))
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[order], docs[order]


def search_block(docs: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], best: Best) -> None:
    """Add to ``best`` the documents of one block; each list has places in ``docs``, ascending, and what they score."""
    long = [x for x in lists if len(x[0]) >= LONG_LIST * len(docs)]
    sums = np.zeros(len(docs), np.int64)
    for at, score in (x for x in lists if len(x[0]) < LONG_LIST * len(docs)):
        sums[at] += score
    summed = np.flatnonzero(sums)
    long.append((summed, sums[summed]))
    bounded = sorted(((int(score.max()), at, score) for at, score in long if len(at)), key=lambda x: -x[0])
    rest = np.cumsum([0] + [b for b, _, _ in bounded[::-1]])[::-1]  # what lists i and later can add
    if not bounded or rest[0] < best.least:
        return
    borders = np.arange(0, len(docs) + STRETCH, STRETCH)
    cuts = [np.searchsorted(at, borders) for _, at, _ in bounded]
    for i, low in enumerate(borders[:-1]):
        leading = int(np.count_nonzero(rest[:-1] >= best.least))  # the others together are too weak
        total = np.zeros(STRETCH, np.int64)
        for (_, at, score), cut in zip(bounded[:leading], cuts):
            part = slice(cut[i], cut[i + 1])
            total[at[part] - low] += score[part]
        near = np.flatnonzero(total)
        total = total[near]
        for k in range(leading, len(bounded)):
            able = total + rest[k] >= best.least
            near, total = near[able], total[able]
            if not len(near):
                break
            at, score = bounded[k][1][cuts[k][i] : cuts[k][i + 1]], bounded[k][2][cuts[k][i] : cuts[k][i + 1]]
            if len(at):
                place = np.minimum(np.searchsorted(at, near + low), len(at) - 1)
                total = total + np.where(at[place] == near + low, score[place], 0)
        able = total >= best.least
        if able.any():
            best.add(total[able], docs[near[able] + low])


def _search(batches: Iterator[pa.RecordBatch], items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    best = [Best(k) for _ in items]
    for batch in batches:
        for i in range(batch.num_rows):
            docs, lengths, terms, ends = (batch[c][i].values.to_numpy() for c in ("docs", "lengths", "terms", "ends"))
            at, times = (np.frombuffer(batch[c][i].as_buffer(), np.int32) for c in ("at", "times"))
            size = 50 + 50 * lengths * n_docs // n_terms
            tf = times.astype(np.int64)
            score = np.repeat(weights[terms], np.diff(ends, prepend=0)) * (1_000_000_000 * tf // (1000 * tf + 20 * size[at]))
            lists = {t: (at[a:b], score[a:b]) for t, a, b in zip(terms.tolist(), np.append(0, ends), ends) if weights[t]}
            for wanted, found in zip(items, best):
                search_block(docs, [lists[t] for t in wanted if t in lists], found)
    n = [len(b.docs) for b in best]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(items), dtype=np.int32), n)), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in ([b.docs for b in best], [b.scores for b in best]))],
        names=["item", "doc_id", "score"],
    )


def _search_items(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Best documents for a bounded set of items (item_id, text)."""
    asked: dict = {}
    for row in items.collect():
        asked.setdefault(row["item_id"], set()).update(terms_of((row["text"] or "").encode()))
    number = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    index = staged(docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(lambda b: _index(b, number), INDEX), "search-index")

    n_docs, n_terms = index.agg(F.sum(F.size("docs")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    size = F.col("x.ends") - F.coalesce(F.get("ends", F.col("n") - 1), F.lit(0))
    sizes = index.select("ends", F.posexplode(F.arrays_zip("terms", "ends")).alias("n", "x")).groupBy("x.terms").agg(F.sum(size).alias("df"))
    weights = np.zeros(len(number), np.int64)
    for term, df in sizes.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    wanted = [np.array(sorted(number[t] for t in ts), np.int64).tolist() for ts in asked.values()]
    hits = index.mapInArrow(lambda b: _search(b, wanted, weights, n_docs or 0, n_terms or 1, k), "item int, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    first = hits.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(asked)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id long, text) for each item of ``items`` (item_id, text).

    Returns item_id, rank from 1, doc_id and score; only documents with a score
    above 0 are ranked, ties go to the smaller doc_id.  A term that the documents
    have often, but few of them have, counts most, and long documents count less;
    all scores are whole numbers, so that every run gives the same order:
    the sum over the item's terms of ``w * (10**9 * tf // (1000 * tf + 20 * m))``
    with ``w = floor(1000 * ln((2 N + 2) / (2 df + 1)))`` and
    ``m = 50 + 50 * n * N // L``, for N documents that have terms, L terms in all
    of them, n in this one.

    A null text has no terms.  Rows of one item_id are one item with the terms of
    all its texts.  Documents that share a doc_id are ranked one by one; those
    without a doc_id are left out.
    """
    items = items.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // ITEM_BYTES) or 1
    found = [_search_items(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k) for i in range(passes)]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]
