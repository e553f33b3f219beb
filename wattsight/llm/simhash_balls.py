"""Near duplicates by SimHash, linked through meeting points halfway.

Two fingerprints that differ in at most ``2 r`` bits have a 64-bit number
between them that is within ``r`` bits of both.  So every fingerprint is
expanded into all its variants within ``r`` bits, and equal variants bring
linked fingerprints together; nothing else does, as two points within ``r`` bits
of a third are within ``2 r`` of each other.

A variant has a cell, a linear code of its bits.  Which changes lead from a
fingerprint to a cell follows from the two codes alone, so a fingerprint
travels to a cell once, and its variants of that cell are written out there.
Cells are as good as random: a large group of similar texts spreads over all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattsight.llm.components import connected_components
from wattsight.llm.encoding import ragged_take
from wattsight.plans.stage import staged

#: Variants that a task compares at a time, on average.
VARIANTS = 1 << 22
#: Binary digits of a cell at least.  Up to COMMON_CELLS digits a fingerprint has variants in nearly all
#: cells; then tasks share it by its first LEAST_CELLS digits and go through the others one by one.
LEAST_CELLS, COMMON_CELLS, MOST_CELLS = 6, 11, 40
#: Fingerprints that travel as one value.
CHUNK = 1 << 14

_hash = partial(xxh64_intdigest, seed=42)
_CODE = np.random.default_rng(13).integers(0, 1 << MOST_CELLS, 64, np.uint64)


def fingerprint(text: bytes, words: int) -> int:
    """Majority of each bit over the hashes of all runs of ``words`` words; A-Z count as a-z."""
    w = text.lower().split()
    if not w:
        return 0
    runs = zip(*(w[i:] for i in range(words))) if len(w) > words else [w]
    hashes = np.fromiter((_hash(b" ".join(r)) for r in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255):  # sums of so many bits fit in a byte
        bits = np.unpackbits(hashes[i : i + 255].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
        found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])


def cell_codes(numbers: np.ndarray, digits: int) -> np.ndarray:
    """Code of each number: the codes of its one bits, added without carry."""
    codes = np.zeros(len(numbers), np.uint64)
    for bit in range(64):
        codes ^= (numbers >> np.uint64(bit) & np.uint64(1)) * _CODE[bit]
    return (codes >> np.uint64(MOST_CELLS - digits)).astype(np.int64)


@cache
def changes(radius: int, digits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All changes of at most ``radius`` bits by their code: the codes that occur, where each begins, and the changes."""
    masks = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)], np.uint64)
    codes = cell_codes(masks, digits)
    order = np.argsort(codes, kind="stable")
    present, starts = np.unique(codes[order], return_index=True)
    return present, np.append(starts, len(masks)), masks[order]


def _to_cells(batches: Iterator[pa.RecordBatch], radius: int, digits: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints for every cell in which they have variants."""
    present = changes(radius, digits)[0]
    for batch in batches:
        for i in range(0, batch.num_rows, CHUNK):
            own = batch["fingerprint"].slice(i, CHUNK).to_numpy().view(np.uint64)
            cells = (cell_codes(own, digits)[:, None] ^ present).ravel()
            order = np.argsort(cells, kind="stable")
            used, first = np.unique(cells[order], return_index=True)
            values = own[order // len(present)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array([v.tobytes() for v in np.split(values, first[1:])], pa.binary())], names=["cell", "fingerprints"]
            )


def _variants(own: np.ndarray, codes: np.ndarray, cell: int, radius: int, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """The variants of ``own`` that lie in ``cell``, and which fingerprint each comes from."""
    present, starts, masks = changes(radius, digits)
    wanted = codes ^ cell
    at = np.minimum(np.searchsorted(present, wanted), len(present) - 1)
    n = np.where(present[at] == wanted, starts[at + 1] - starts[at], 0)
    owner = np.repeat(np.arange(len(own)), n)
    return own[owner] ^ ragged_take(masks, starts[at], n), owner


def _meeting(variants: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owners of equal variants: each with the first owner of the same variant."""
    ordered = np.sort(variants)
    mark = np.zeros(1 << 20, bool)
    place = lambda v: v * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
    mark[place(ordered[1:][ordered[1:] == ordered[:-1]])] = True
    near = np.flatnonzero(mark[place(variants)])
    near = near[np.argsort(variants[near], kind="stable")]
    first = np.concatenate(([True], variants[near][1:] != variants[near][:-1]))[: len(near)]
    heads = near[first][np.cumsum(first) - 1]
    return owner[heads[~first]], owner[near[~first]]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (the smallest known member of each one's group) after linking ``a[i]`` with ``b[i]``."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := group[group], group):
            group = up


def _linked(rows: pa.Table, radius: int, digits: int, shared: int) -> pa.Table:
    """Links between the fingerprints of one task's cells, one for each that has a smaller partner."""
    own = np.unique(np.frombuffer(b"".join(rows["fingerprints"].to_pylist()), np.uint64))
    codes, group = cell_codes(own, digits), np.arange(len(own))
    first = rows["cell"][0].as_py() << digits - shared
    for cell in range(first, first + (1 << digits - shared)):
        a, b = _meeting(*_variants(own, codes, cell, radius, digits))
        close = np.bitwise_count(own[a] ^ own[b]) <= 2 * radius
        group = join_groups(group, a[close], b[close])
    linked = np.flatnonzero(group != np.arange(len(own)))
    return pa.table({"a": own[linked].view(np.int64), "b": own[group[linked]].view(np.int64)})


def linked_fingerprints(classes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` that differ in at most ``distance`` bits."""
    if distance % 2 or distance < 2:
        raise ValueError("the distance must be an even number of bits, 2 or more")
    radius = distance // 2
    per_value = len(changes(radius, LEAST_CELLS)[2])
    digits = min(MOST_CELLS, max(LEAST_CELLS, int(np.ceil(np.log2(max(classes.count(), 1) * per_value / VARIANTS)))))
    shared = LEAST_CELLS if digits <= COMMON_CELLS else digits
    sent = classes.select("fingerprint").mapInArrow(lambda b: _to_cells(b, radius, shared), "cell long, fingerprints binary")
    return sent.groupBy("cell").applyInArrow(lambda rows: _linked(rows, radius, digits, shared), "a long, b long").distinct()


def simhash_duplicates(docs: DataFrame, words: int = 5, distance: int = 4) -> DataFrame:
    """For each row of ``docs`` (doc_id long, text): doc_id, fingerprint (16 hexadecimal digits) and component_id.

    The fingerprint has the majority of each bit over the XXH64 hashes (seed 42)
    of all runs of ``words`` words, repeats included.  Words are separated by
    ASCII white space and A-Z count as a-z; a text with fewer words is one run,
    and one without words, or null, has fingerprint zero.  Documents are linked
    if their fingerprints differ in at most ``distance`` bits; ``component_id``
    is the smallest doc_id that links lead to.  Rows that share a doc_id each
    count; a null doc_id gets the component of its fingerprint.
    """
    marked = staged(docs.select("doc_id", "text").mapInArrow(lambda b: _fingerprints(b, words), "doc_id long, fingerprint long"), "fingerprints")
    classes = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    groups = connected_components(linked_fingerprints(classes, distance)).withColumnRenamed("node", "fingerprint")
    grouped = staged(classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_simhash_duplicates(docs: DataFrame, words: int = 5, distance: int = 4) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each group of linked fingerprints."""
    kept = simhash_duplicates(docs, words, distance).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
