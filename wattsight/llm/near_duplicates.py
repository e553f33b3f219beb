"""Near duplicates by MinHash bands, odd sketches and an exact check.

A text is the set of its word shingles.  MinHash samples of the set are used
twice: bands of them bring similar texts together, and folded into a bitmap of
parities they form an odd sketch.  The bits in which two sketches differ tell
high similarities apart precisely, so few pairs reach the exact check on full
sets.  Texts with equal sets are one class from the start, and a class that is
already connected to another is not compared with it again, so a large group of
copies costs about one comparison per text, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.llm.components import connected_components
from wattsight.plans.stage import Scratch, staged

#: MinHash samples of a text.  The first BANDS * ROWS of them also form bands: two texts
#: with a similarity of 0.8 share none of them with a chance of 3 in a million.
SAMPLES, BANDS, ROWS = 1024, 32, 5
#: Bits of an odd sketch.
SKETCH_BITS = 4096
#: Standard errors by which a sketch may understate a similarity before a pair is left out.
MARGIN = 4.5
#: Turns in which classes look for a link to a hub of their bands, and the hubs whose sketches they compare in each.
#: All other classes of their bands are looked at afterwards.
HUB_TURNS, LIKELY = 3, 4

_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 1 << 63, 256, np.uint64)
_BYTE[np.arange(65, 91)] = _BYTE[np.arange(97, 123)]  # A-Z are read as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RNG.integers(1, 1 << 63, 16, np.uint64) | np.uint64(1)
_TIMES = _RNG.integers(1, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
_PLUS = _RNG.integers(0, 1 << 32, SAMPLES, np.uint32)
_FOLD = _RNG.integers(1, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(n - 1, 0), _STEP))), dtype=np.uint64)[:n]


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of ``words`` words.

    Words are separated by ASCII white space and A-Z count as a-z.  A text with
    fewer words has one shingle, all of it; one without words, or null, has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[:-1][np.diff(offsets) > 0]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    seen = np.flatnonzero(inside)
    word_of = np.cumsum(first)[seen] - 1
    in_word = seen - starts[word_of]
    terms = _BYTE[data[seen]] * _powers(int(in_word.max()) + 1)[in_word]
    hashes = _mix(np.add.reduceat(terms, np.searchsorted(seen, starts)))
    bounds = np.searchsorted(starts, offsets)
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        runs += hashes[i : i + len(runs)] * _PLACE[i]
    runs = _mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        else:
            out.append(_mix(np.array([(hashes[a:b] * _PLACE[-(b - a) :]).sum(dtype=np.uint64)], np.uint64)) if b > a else hashes[:0])
    return out


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches, one row of 64-bit integers for each set; sets must not be empty."""
    samples = np.empty((len(sets), SAMPLES), np.uint32)
    for i, s in enumerate(sets):
        x = (s >> np.uint64(32)).astype(np.uint32)
        low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
        for j in range(0, len(x), 4096):
            low = np.minimum(low, (_TIMES[:, None] * x[j : j + 4096] + _PLUS[:, None]).min(axis=1))
        samples[i] = low
    wide = _mix((samples.astype(np.uint64) + np.uint64(1)) * _FOLD)
    bands = _mix(wide[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _STEP)
    bit = (wide % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(sets))[:, None] * SKETCH_BITS
    odd = (np.bincount(bit.ravel(), minlength=len(sets) * SKETCH_BITS) & 1).astype(np.uint8)
    return bands.view(np.int64), np.packbits(odd).view(np.int64).reshape(len(sets), -1)


def most_different_bits(similarity: float) -> int:
    """Differing sketch bits up to which a pair may have ``similarity``, with a margin for chance."""
    lowest = similarity - MARGIN * (similarity * (1 - similarity) / SAMPLES) ** 0.5
    flips = 2 * SAMPLES * (1 - lowest)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)))


def _rows(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 250):
            rows = batch.slice(i, 250)
            sets = shingle_sets(rows["text"], words)
            size = np.array([len(s) for s in sets])
            whole = np.array([_mix(s * _PLACE[0]).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            bands, sketches = signatures([s if len(s) else np.zeros(1, np.uint64) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(size), pa.array(whole), _rows(bands), _rows(sketches)], names=["doc_id", "n_shingles", "whole", "bands", "sketch"]
            )


def _different_bits(a: str, b: str) -> Column:
    return reduce(Column.__add__, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda node, name: sets.select(F.col("doc_id").alias(node), F.col("shingles").alias(name))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """For each row of ``docs`` (doc_id long, text): doc_id, n_shingles, component_id and kept.

    Two texts are linked if their shingle sets have at least ``similarity``
    (Jaccard, in whole percent).  ``component_id`` is the smallest doc_id that
    links lead to; ``kept`` marks the row that has it.  A text without words is
    linked with nothing.  Rows that share a doc_id count as one document.
    """
    percent = round(100 * similarity)
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", "text")
    described = scratch.staged(
        texts.mapInArrow(lambda b: _describe(b, words), "doc_id long, n_shingles long, whole long, bands array<long>, sketch array<long>"), "signatures"
    )
    classes = scratch.staged(described.filter("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("class")), "classes")
    firsts = described.join(classes.withColumnRenamed("class", "doc_id"), ["whole", "n_shingles", "doc_id"], "left_semi")

    # Bands that several classes share.
    entries = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("band")
    entries = scratch.staged(entries.join(shared, "band"), "shared-bands")
    active = entries.select("doc_id").distinct()
    sketches = scratch.staged(firsts.select("doc_id", "n_shingles", "sketch").join(active, "doc_id", "left_semi"), "sketches")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 250):
                rows = batch.slice(i, 250)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array([s.tobytes() for s in shingle_sets(rows["text"], words)], pa.binary())], names=["doc_id", "shingles"])

    sets = scratch.staged(texts.join(active, "doc_id", "left_semi").mapInArrow(with_sets, "doc_id long, shingles binary"), "shingle-sets")

    of = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    bits = _different_bits("sketch_a", "sketch_b")
    alike = (bits <= most_different_bits(similarity)) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    # In each band one class is the hub, another one each turn.  A class outside the hub's group is compared with one hub:
    # those that it shares most bands with are likely links, and their sketches tell the most similar one.
    apart, links = entries.withColumn("group", F.col("doc_id")), None
    for turn in range(HUB_TURNS):
        hubs = apart.groupBy("band").agg(F.min_by(F.struct("doc_id", "group"), F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id")).alias("hub"))
        to_hubs = apart.join(hubs, "band").filter("group != hub.group").groupBy(F.col("doc_id").alias("b"), F.col("hub.doc_id").alias("a")).agg(F.count(F.lit(1)).alias("n"))
        likely = to_hubs.withColumn("nth", F.row_number().over(Window.partitionBy("b").orderBy(F.desc("n"), "a"))).filter(F.col("nth") <= LIKELY).select("a", "b")
        nearest = likely.join(of("a"), "a").join(of("b"), "b").filter(alike).groupBy("b").agg(F.min_by("a", F.struct(bits, "a")).alias("a"))
        found = scratch.staged(_confirmed(nearest.select("a", "b"), sets, percent), f"links-{turn}")
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links).withColumnRenamed("node", "doc_id")
        grouped = entries.join(groups, "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("group"))
        several = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("band")
        apart = scratch.staged(grouped.join(several, "band", "left_semi"), f"bands-apart-{turn}")

    # Then all classes that share a band and are not connected yet.
    bands = apart.groupBy("doc_id").agg(F.collect_set("band").alias("bands"))  # BANDS at most
    apart = apart.join(sketches.join(bands, "doc_id"), "doc_id")
    side = lambda x: apart.select("band", *[F.col(c).alias(f"{n}_{x}" if n else x) for c, n in (("doc_id", ""), ("group", "group"), ("bands", "bands"), ("n_shingles", "n"), ("sketch", "sketch"))])
    once = F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band")  # a pair counts in one of its bands only
    across = side("a").join(side("b"), "band").filter((F.col("group_a") < F.col("group_b")) & alike & once).select("a", "b")
    more = scratch.staged(_confirmed(scratch.staged(across, "pairs-apart"), sets, percent), "more-links")
    groups = connected_components(links.unionByName(more))
    scratch.remove("shingle-sets", "sketches", "shared-bands", "pairs-apart")

    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select("whole", "n_shingles", F.coalesce("component", "class").alias("component_id"))
    out = described.select("doc_id", "n_shingles", "whole").join(named, ["whole", "n_shingles"], "left")
    out = staged(out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "near-duplicates")
    scratch.remove()
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id."""
    dropped = near_duplicates(docs, words, similarity).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
