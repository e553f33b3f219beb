"""Nearest neighbours by inner product through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then filed under its
leaf.  A search walks the tree best branch first, with a priority queue, and
looks at whole leaves.  How many leaves it takes is measured: a set of searches
is answered exactly by a scan of all vectors, and visits widen until those
searches find the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.plans.stage import staged

#: Vectors that the tree is fitted on, at most.
SAMPLE_VECTORS = 20_000
#: Branches of a node.  A node stays a leaf with this many sample vectors or fewer, or with this share of the
#: sample or less, so that trees of small and large tables have about as many leaves.
BRANCHES, LEAF_SAMPLE, LEAF_SHARE = 12, 160, 1 / 48
#: Searches answered exactly to set the number of visits, and the share of true neighbours they must find.
CALIBRATION_SEARCHES, RECALL = 200, 0.97
#: Vectors and searches that meet in one block at most.
BLOCK = 4096


class ClusterTree:
    """Centres of a k-means tree: node i's branches are ``first[i]`` to ``first[i] + count[i] - 1``; a leaf has none."""

    def __init__(self, centres: np.ndarray, first: np.ndarray, count: np.ndarray):
        self.centres, self.first, self.count = centres, first, count

    @classmethod
    def fit(cls, sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE, seed: int = 7) -> ClusterTree:
        rng = np.random.default_rng(seed)
        centres, first, count, open_nodes = [sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])], [0], [0], [(0, sample)]
        leaf_sample = max(leaf_sample, LEAF_SHARE * len(sample))
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(rows) <= leaf_sample:
                continue
            found = kmeans(rows, branches, rng)
            side = nearest(rows, found)
            used = np.unique(side)
            if len(used) < 2:
                continue
            first[node], count[node] = len(centres), len(used)
            for k in used:
                open_nodes.append((len(centres), rows[side == k]))
                centres.append(found[k])
                first.append(0)
                count.append(0)
        return cls(np.array(centres), np.array(first), np.array(count))

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each vector is filed under."""
        at = np.zeros(len(rows), np.int64)
        while len(inner := np.unique(at[self.count[at] > 0])):
            for node in inner:
                own = np.flatnonzero(at == node)
                a = self.first[node]
                at[own] = a + nearest(rows[own], self.centres[a : a + self.count[node]])
        return at

    def best_first(self, query: np.ndarray, visits: int | None = None) -> list[int]:
        """Leaves in the order in which a search visits them."""
        near = -(self.centres @ query)
        queue, found = [(near[0], 0)], []
        while queue and len(found) != visits:
            _, node = heapq.heappop(queue)
            if self.count[node]:
                for branch in range(self.first[node], self.first[node] + self.count[node]):
                    heapq.heappush(queue, (near[branch], branch))
            else:
                found.append(node)
        return found


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * (rows @ centres.T), axis=1)


def kmeans(rows: np.ndarray, k: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(steps):
        side = nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, side, rows)
        n = np.bincount(side, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def top(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact inner products of the ``k`` best rows, ties to the smaller id.  ``scores`` may be off by rounding."""
    near = np.arange(len(ids))
    if len(ids) > k:
        least = np.partition(scores, len(ids) - k)[len(ids) - k]
        near = np.flatnonzero(scores >= least - 1e-9 * (1 + abs(least)))
    exact = (vectors[near] * query).sum(axis=1)  # in the same order of additions for every row
    best = np.lexsort((ids[near], -exact))[:k]
    return ids[near][best], exact[best]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    return np.stack(list(column)).astype(np.float64)


HITS = "query long, vec_id long, score double"


def _hits(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({
        "query": np.repeat([q for q, _, _ in rows], [len(i) for _, i, _ in rows]).astype(np.int64),
        "vec_id": np.concatenate([i for _, i, _ in rows] or [np.zeros(0, np.int64)]),
        "score": np.concatenate([s for _, _, s in rows] or [np.zeros(0)]),
    })


def _calibrated_visits(tree: ClusterTree, filed: DataFrame, searches: DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that a bounded set of searches finds ``recall`` of its true neighbours."""
    tried = searches.orderBy(F.xxhash64("query")).limit(CALIBRATION_SEARCHES).collect()
    queries = np.array([r["embedding"] for r in tried], np.float64)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                vectors, leaf = _matrix(rows["embedding"]), rows["leaf"].to_numpy()
                scores = queries @ vectors.T
                found = [(i, *top(vectors, np.arange(len(rows)), q, s, k)) for i, (q, s) in enumerate(zip(queries, scores))]
                hits = _hits(found)
                hits["vec_id"] = leaf[hits["vec_id"]]
                yield hits

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    hits = filed.mapInPandas(scan, HITS).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).collect()
    order = [{leaf: i for i, leaf in enumerate(tree.best_first(q))} for q in queries]
    steps = np.sort([order[h["query"]][h["vec_id"]] for h in hits])
    return int(steps[min(len(steps) - 1, int(np.ceil(recall * len(steps))))]) + 1 if len(steps) else 1


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query row of ``vectors`` (vec_id long, embedding array).

    Returns query_id, rank from 1, vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id, and a query does not find its own
    row.  Vectors that are null, zero, not finite or of an unusual length take
    no part.  Equal vectors are searched once and filed with their ``k + 1``
    smallest ids, since no others of them can be among the nearest.
    """
    spark = vectors.sparkSession
    valid = vectors.filter(_usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    size = valid.agg(F.mode(F.size("embedding"))).first()[0] or 0
    valid = staged(valid.filter(F.size("embedding") == size), "vectors")
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    kept = valid.withColumn("nth", F.row_number().over(alike)).filter(F.col("nth") <= k + 1).drop("nth", "is_query")

    total = valid.count()
    chance = min(1.0, 1.2 * SAMPLE_VECTORS / max(total, 1))
    sample = valid.select("embedding").sample(chance, seed=5).limit(SAMPLE_VECTORS).toPandas()
    tree = ClusterTree.fit(_matrix(sample["embedding"]) if len(sample) else np.zeros((0, size)))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(leaf=tree.leaves_of(_matrix(rows["embedding"])))

    filed = staged(kept.mapInPandas(file, "vec_id long, embedding array<double>, leaf long"), "filed-vectors")
    asked = valid.filter("is_query").groupBy("embedding").agg(F.min("vec_id").alias("query"))
    searches = staged(asked, "searches")
    visits = _calibrated_visits(tree, filed, searches, k + 1, recall)

    # Large leaves are cut into blocks; a search goes to every block of a leaf that it visits.
    blocks = {r["leaf"]: -(-r["n"] // BLOCK) for r in filed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 100):  # each search is repeated for all its leaves
                rows = batch.iloc[start : start + 100]
                goes = [(i, leaf, b) for i, q in enumerate(rows["embedding"]) for leaf in tree.best_first(np.asarray(q), visits) for b in range(blocks.get(leaf, 0))]
                at, leaf, block = np.array(goes, np.int64).reshape(-1, 3).T
                yield pd.DataFrame({"leaf": leaf, "block": block, "query": rows["query"].to_numpy()[at], "embedding": rows["embedding"].to_numpy()[at]})

    goes = searches.mapInPandas(visit, "leaf long, block long, query long, embedding array<double>")
    count = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]) if blocks else F.create_map(F.lit(0), F.lit(1))
    stored = filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(count, F.col("leaf")).cast("long")))

    def search(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return _hits([])
        matrix, ids, found = _matrix(rows["embedding"]), rows["vec_id"].to_numpy(), []
        for i in range(0, len(queries), 512):
            part = queries.iloc[i : i + 512]
            asked = _matrix(part["embedding"])
            found += [(q, *top(matrix, ids, v, s, k + 1)) for q, v, s in zip(part["query"], asked, asked @ matrix.T)]
        return _hits(found)

    hits = stored.groupBy("leaf", "block").cogroup(goes.groupBy("leaf", "block")).applyInPandas(search, HITS)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = hits.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1)
    # Rows with the same vector share an answer, but for their own id.
    rows = valid.filter("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(searches, "embedding").drop("embedding")
    own = Window.partitionBy("query_id").orderBy("nth")
    return (
        rows.join(answers, "query").filter("query_id != vec_id").withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
