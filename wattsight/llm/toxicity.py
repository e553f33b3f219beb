"""Toxicity scores from two Kneser-Ney language models.

One model is learned from texts labelled toxic, one from ordinary texts, both
over the bytes of lower-cased text.  A text is compared under both, passage by
passage: what counts is the highest difference of log-likelihoods that a passage
of it has, so an insult weighs as much in a long ordinary text as in a short
one.  An expression that is rare or new in one class backs off to shorter
contexts that all expressions share, so one rare word does not decide by itself,
while word stems count whatever their endings are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattsight.plans.stage import staged

#: Bytes of the longest expression that is counted.
ORDER = 4
#: Labelled rows that the models learn from, at most, chosen by a hash of their doc_id.
#: One in four of them is not counted but sets how differences turn into scores.
#: This also bounds the expressions that are sent to every executor; all of them are kept.
LABELLED_ROWS = 100_000
#: Slots of the lookup tables, as a power of two.
SLOT_BITS = 20
#: Taken off every count, for the shorter contexts.
DISCOUNT = 0.75
#: Bytes of a passage, about three words.  What a shorter text lacks counts as neutral, so that a few odd letters decide nothing.
PASSAGE = 16
#: Score from which a text counts as toxic.
THRESHOLD = 0.7


def text_bytes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the lower-cased texts with ``order`` line ends before each one, and where these begin; null is empty.

    No expression of ``order`` bytes that ends in a text then reaches into the one before it.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    joined = pc.binary_join_element_wise(pa.scalar("\n" * order, pa.large_string()), texts, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def expressions(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that end at each position as one number; positions before the first are zeros."""
    keys = data.astype(np.int64)
    for back in range(1, size):
        keys[back:] |= data[:-back].astype(np.int64) << 8 * back
    return keys


class ClassModels:
    """Differences of log-probability between the classes, for lookup by expression."""

    def __init__(self, keys: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, order: int = ORDER):
        """``keys``: expressions of ``order`` bytes; ``toxic`` and ``ordinary``: how often each occurs per class."""
        self.order = order
        levels = [(keys, [toxic.astype(float), ordinary.astype(float)])]
        for size in range(order - 1, 0, -1):
            # A shorter expression counts once for every different byte that comes before it, in whichever class.
            above, counts = levels[-1]
            short, at = np.unique(above & ((1 << 8 * size) - 1), return_inverse=True)
            levels.append((short, [np.bincount(at, (sum(counts) > 0).astype(float), len(short))] * 2))
        lower = [np.full(1, 1 / 256), np.full(1, 1 / 256)]
        lower_keys = np.zeros(1, np.int64)
        self.known, self.left = [], []  # by size: the difference for known expressions; that of the backed-off share, by context
        for size, (keys, counts) in enumerate(reversed(levels), 1):
            contexts, at = np.unique(keys >> 8, return_inverse=True)
            below = np.searchsorted(lower_keys, keys & ((1 << 8 * (size - 1)) - 1))
            chances, shares = [], []
            for c, p in zip(counts, lower):
                total = np.bincount(at, c, len(contexts))
                kinds = np.bincount(at, (c > 0).astype(float), len(contexts))
                share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
                chances.append(np.maximum(c - DISCOUNT, 0) / np.maximum(total, 1)[at] + share[at] * p[below])
                shares.append(share)
            self.known.append((keys, np.log(chances[0] / chances[1])))
            self.left.append((contexts, np.log(shares[0] / shares[1])))
            lower, lower_keys = chances, keys
        self.table = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.int64(-7046029254386353131) >> np.int64(64 - SLOT_BITS)) & np.int64((1 << SLOT_BITS) - 1)

    def differences(self, data: np.ndarray) -> np.ndarray:
        """For each byte, its log-probability given those before it under the toxic model less that under the other."""
        keys, values = self.known[-1]
        if self.table is None:
            # Each slot holds the place of one expression; those that share a slot are found by search.
            self.table = np.zeros(1 << SLOT_BITS, np.int32)
            self.table[self._slots(keys)] = np.arange(len(keys))
        wanted = expressions(data, self.order)
        if not len(keys):
            return np.zeros(len(data))
        at = self.table[self._slots(wanted)]
        found = keys[at] == wanted
        out = np.where(found, values[at], 0.0)
        open_at = np.flatnonzero(~found)
        for size in range(self.order, 0, -1):
            if not len(open_at):
                break
            part = wanted[open_at] & ((1 << 8 * size) - 1)
            keys, values = self.known[size - 1]
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            found = keys[at] == part
            out[open_at[found]] += values[at[found]]
            open_at, part = open_at[~found], part[~found]
            contexts, shares = self.left[size - 1]
            at = np.minimum(np.searchsorted(contexts, part >> 8), len(contexts) - 1)
            out[open_at] += np.where(contexts[at] == part >> 8, shares[at], 0.0)
        return out

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Summed difference of the passage of each text where it is highest, and the passage's length in bytes."""
        sums, lengths = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for i in range(0, len(texts), 200):
            data, starts = text_bytes(texts.slice(i, 200), self.order)
            n = np.diff(starts) - self.order
            size = np.minimum(n, PASSAGE)
            summed = np.concatenate(([0.0], np.cumsum(self.differences(data))))
            # Passages by their last byte; those that would begin before their text do not count.
            ends, width = np.arange(1, len(data) + 1), np.repeat(size, np.diff(starts))
            inside = ends - width >= np.repeat(starts[:-1] + self.order, np.diff(starts))
            passages = np.where(inside, summed[ends] - summed[ends - np.minimum(width, ends)], -np.inf)
            lengths[i : i + len(n)] = size
            sums[i : i + len(n)] = np.where(n > 0, np.maximum.reduceat(passages, starts[:-1]), 0.0)
        return sums, lengths


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = {0: [], 1: []}
    size = 0

    def merged(toxic: int) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in held[toxic]] or [np.zeros(0, np.int64)])
        counts = np.concatenate([n for _, n in held[toxic]] or [np.zeros(0, np.int64)])
        found, at = np.unique(keys, return_inverse=True)
        return found, np.bincount(at, counts, len(found)).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        for toxic in (0, 1):
            keys, n = merged(toxic)
            none = np.zeros(len(n), np.int64)
            for i in range(0, len(keys), 100_000):
                at = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array((n if toxic else none)[at]), pa.array((none if toxic else n)[at])], names=["key", "toxic", "ordinary"])

    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            for toxic in (0, 1):
                texts = part["text"].filter(pc.equal(part["toxic"], toxic))
                if len(texts):
                    held[toxic].append(np.unique(expressions(text_bytes(texts, order)[0], order), return_counts=True))
                    size += len(held[toxic][-1][0])
            if size > 4_000_000:
                yield from rows()
                held, size = {0: [], 1: []}, 0
    yield from rows()


class ToxicityScorer:
    """Scores from 0 to 1 for whole texts, from the highest difference of two models in a passage of each."""

    def __init__(self, models: ClassModels):
        self.models, self.centre, self.spread, self.slope, self.intercept = models, 0.0, 1.0, 0.0, 0.0

    def _normalised(self, sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (sums - self.centre * lengths) / PASSAGE / self.spread

    def scale(self, sums: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, steps: int = 60) -> ToxicityScorer:
        """Set how differences turn into scores: a logistic regression over labelled texts that the models have not seen."""
        if len(sums):
            self.centre = float(np.median(sums / np.maximum(lengths, 1)))
            self.spread = float(self._normalised(sums, lengths).std()) or 1.0
            rows = np.column_stack((self._normalised(sums, lengths), np.ones(len(sums))))
            w = np.zeros(2)
            for _ in range(steps):
                p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
                slope = rows.T @ (p - toxic) + 1e-2 * w
                w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
            self.slope, self.intercept = map(float, w)
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._normalised(*self.models.compare(texts)) * self.slope + self.intercept, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, order: int = ORDER) -> ToxicityScorer:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers.

    Rows with another label, or none, teach nothing.  Without labels every text scores one half.
    """
    number = F.xxhash64("doc_id")
    chosen = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    chosen = staged(chosen.orderBy(number, "doc_id").limit(rows).withColumn("counts", F.pmod(number, F.lit(4)) > 0), "toxicity-labels")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = texts.filter("counts").select("text", "toxic").mapInArrow(lambda b: _count(b, order), "key long, toxic long, ordinary long")
    found = counted.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow()
    by_key = np.argsort(found["key"].to_numpy())
    models = ClassModels(*(found[c].to_numpy()[by_key] for c in ("key", "toxic", "ordinary")), order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums, lengths = models.compare(b["text"])
            yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array(lengths), b["toxic"]], names=["total", "length", "toxic"])

    tried = texts.filter("not counts").select("text", "toxic").mapInArrow(compare, "total double, length long, toxic int").toArrow()
    return ToxicityScorer(models).scale(*(tried[c].to_numpy() for c in ("total", "length", "toxic")))


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer) -> DataFrame:
    """``docs`` (text and any other columns) with score, 0 to 1, higher for toxic texts.  A null text is empty.

    The new column takes the place of one of that name.
    """
    docs = docs.drop("score")
    model = docs.sparkSession.sparkContext.broadcast(scorer)
    columns = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(model.value.score(b["text"]))], names=[*columns, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for tests: a third of all, by a checksum of the doc_id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
