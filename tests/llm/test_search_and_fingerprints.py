"""Ranked search, hard negatives and fingerprint groups against plain versions of what they compute."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wattsight.llm import ranked_search as search_module
from wattsight.llm import simhash_balls
from wattsight.llm.hard_negatives import hard_negatives
from wattsight.llm.ranked_search import Best, ranked_search, search_block
from wattsight.llm.simhash_balls import drop_simhash_duplicates, linked_fingerprints, simhash_duplicates

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_search(texts: dict[int, str | None], items: dict, k: int) -> dict:
    terms = {i: Counter(TERM.findall(lower(t or ""))) for i, t in texts.items()}
    terms = {i: c for i, c in terms.items() if c}
    n_docs, total = len(terms), sum(sum(c.values()) for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    out = {}
    for item, text in items.items():
        scores = []
        for doc, c in terms.items():
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(TERM.findall(lower(text or ""))) if t in c)
            if s > 0:
                scores.append((-s, doc))
        out[item] = [(doc, -s) for s, doc in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("block_docs, long_list", [(1 << 16, 1 / 64), (7, 0.0), (7, 0.5), (20, 2.0)])
def test_ranked_search_against_a_full_scan(spark, docs, texts, prose, monkeypatch, block_docs, long_list):
    monkeypatch.setattr(search_module, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(search_module, "LONG_LIST", long_list)
    monkeypatch.setattr(search_module, "STRETCH", 8)
    items = {1: prose(1, 12).title(), 2: "amber1 amber1 IT'S café, 日本語!", 3: "", 4: None, 5: "nowhere", None: prose(2, 400), 7: prose(1, 12)}
    table = spark.createDataFrame([(i, t, 0) for i, t in items.items()], "item_id long, text string, score int")
    found: dict = {i: [] for i in items}
    for r in ranked_search(docs, table, k=9).orderBy("item_id", "rank").collect():
        found[r["item_id"]].append((r["doc_id"], r["score"]))
        assert r["rank"] == len(found[r["item_id"]])
    assert found == plain_search({3 * i: t for i, t in enumerate(texts)}, items, 9)


def test_search_of_many_items_takes_several_passes(spark, docs, no_docs, prose, monkeypatch):
    items = spark.createDataFrame([(str(i), prose(i, 20)) for i in range(6)], "item_id string, text string")
    once = sorted(map(tuple, ranked_search(docs, items, k=5).collect()))
    monkeypatch.setattr(search_module, "ITEM_BYTES", 300)
    assert sorted(map(tuple, ranked_search(docs, items, k=5).collect())) == once and len(once) == 30
    assert ranked_search(no_docs, items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0


def test_weak_lists_are_skipped_without_loss():
    rng = np.random.default_rng(5)
    n = 30_000
    lists = [(np.sort(rng.choice(n, size, replace=False)), rng.integers(1, top, size)) for size, top in ((40, 5000), (90, 4000), (9000, 50), (20_000, 9), (29_000, 3))]
    best = Best(10)
    search_block(np.arange(n), lists, best)
    total = np.zeros(n, np.int64)
    for at, score in lists:
        total[at] += score
    order = np.lexsort((np.arange(n), -total))[:10]
    assert best.docs.tolist() == order.tolist() and best.scores.tolist() == total[order].tolist()


def plain_negatives(rows: list[tuple[int, int, list[int]]]) -> set[tuple]:
    ids, labels, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero(ids % 100 == 0):
        s = vectors @ vectors[a]
        order = np.lexsort((ids, -s))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 80 * s[p] <= 100 * s[i] <= 100 * s[p]][:5]
            out |= {(ids[a], ids[p], rank, ids[i], s[p], s[i]) for rank, i in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_against_a_full_scan(spark, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    vectors = centres[rng.integers(0, 12, 6000)] + spread * rng.normal(size=(6000, 6))
    vectors[200:900] = vectors[200]  # one vector under all labels, with several anchors
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(7000, 1, None), (7100, None, [1.0] * 6), (7200, 1, [float("inf")] * 6), (7300, 1, [None] * 6), (7400, 1, [1.0]), (7500, 1, [0.0] * 6), (7600, 9, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd + rows[:101]], "vec_id long, label int, embedding array<double>, leaf string")
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 100 == 0).collect()]
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in [*rows, odd[5], odd[6]]]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(whole)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def plain_fingerprint(text: str | None, words: int) -> int:
    w = [x for x in re.split("[\x20\x09-\x0d]+", lower(text or "")) if x]
    runs = [" ".join(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))] if w else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int], distance: int) -> list[int]:
    group = list(range(len(values)))
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_groups_against_all_pairs(spark, texts, no_docs):
    texts = [*texts, "One two\x0bthree\x1cfour FIVE six", "zero " * 700]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(3)
    prints = [plain_fingerprint(t, 4) for t in texts]
    rows = simhash_duplicates(table, words=4).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in rows] == plain_components(prints, 4)
    assert drop_simhash_duplicates(table, words=4).columns == table.columns
    assert simhash_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("variants", [1 << 22, 1 << 12, 1 << 8])
def test_links_join_what_is_close_and_nothing_else(spark, monkeypatch, variants):
    monkeypatch.setattr(simhash_balls, "VARIANTS", variants)
    rng = np.random.default_rng(2)
    values = {0, 2**64 - 1, *map(int, rng.integers(0, 1 << 64, 40, np.uint64))}
    for v in list(values):  # around each number others that differ in 1 to 8 bits
        values |= {v ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in range(1, 9)}
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(3), 4).collect()
    place = {v: i for i, v in enumerate(signed)}
    group = list(range(len(values)))
    for r in links:
        a, b = group[place[r["a"]]], group[place[r["b"]]]
        group = [min(a, b) if g in (a, b) else g for g in group]
    assert group == plain_components(values, 4)
    with pytest.raises(ValueError):
        linked_fingerprints(spark.createDataFrame([], "fingerprint long"), 3)
