"""Hard negatives: for anchors and their positives, rows of other labels that are almost as near.

Vectors are filed in a tree.  A node has some split points; each row goes to the
point that it is nearest to, so planes halfway between the points part the
subtrees.  For every pair of points the node also keeps the least and the
greatest distance from the one to all rows of the other's subtree.  A search
asks for scores in a window, which is a ring around the anchor: a subtree whose
distances cannot meet the ring is left out.  What remains is compared whole, so
answers are exact.

Scores are inner products.  With one more component that brings all rows to the
same length, and is zero for an anchor, a larger product is a smaller distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.plans.stage import staged

#: Components are counted in steps of 1 / SCALE.  Rows with a component of LARGEST or more take no part:
#: products of longer numbers would not fit in 64 bits.
SCALE, LARGEST = 256, 1 << 17
#: Components of all vectors together that the tree is fitted on, at most.
SAMPLE_VALUES = 1 << 21
#: Split points of a node, rows at which a subtree is split, and rows of a leaf that one task holds.
POINTS, LEAF_ROWS, BLOCK_ROWS = 8, 2048, 8192
#: No bound on a score.
LOW, HIGH = -(1 << 62), 1 << 62
WINDOW = "leaf long, block long, query long, label long, low long, high long, vector array<long>"
HITS = "query long, high long, vec_id long, score long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    if a.size and b.size and a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * (rows @ points.T), 0))


class PlaneTree:
    """Nodes with split points; ``children[node]`` has a node for each point, or ``~leaf``."""

    def __init__(self, longest: float):
        self.longest = longest  # squared length of the longest row
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.low = self.high = np.zeros(0)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the component that makes all of them equally long."""
        rows = rows.astype(np.float64)
        return np.column_stack((rows, np.sqrt(np.maximum(self.longest - (rows**2).sum(axis=1), 0))))

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, leaf_sample: float, seed: int = 3) -> PlaneTree:
        tree, rng = cls(longest), np.random.default_rng(seed)

        def grow(rows: np.ndarray) -> int:
            node = len(tree.points)
            tree.points.append(spread_points(rows, rng))
            tree.children.append([])
            side = np.argmin(distances(rows, tree.points[node]), axis=1)
            for k in range(len(tree.points[node])):
                part = rows[side == k]
                if leaf_sample < len(part) < len(rows):
                    tree.children[node].append(grow(part))
                else:
                    tree.children[node].append(~tree.leaves)
                    tree.leaves += 1
            return node

        grow(tree.lifted(sample))
        shape = len(tree.points), POINTS, POINTS
        tree.low, tree.high = np.full(shape, np.inf), np.full(shape, -np.inf)
        return tree

    def descend(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node: the lifted rows that reach it, their distances to its points and the point each goes to."""
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            far = distances(rows[own], self.points[node])
            side = np.argmin(far, axis=1)
            yield node, own, far, side
            todo += [(child, own[side == k]) for k, child in enumerate(self.children[node]) if child >= 0 and (side == k).any()]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf = np.zeros(len(rows), np.int64)
        for node, own, _, side in self.descend(self.lifted(rows)):
            leaf[own] = ~np.array(self.children[node])[side]
        return leaf

    def measure(self, rows: np.ndarray) -> None:
        """Widen the ranges of distances by ``rows``."""
        for node, _, far, side in self.descend(self.lifted(rows)):
            for k in np.unique(side):
                part = far[side == k]
                n = part.shape[1]
                self.low[node, :n, k] = np.minimum(self.low[node, :n, k], part.min(axis=0))
                self.high[node, :n, k] = np.maximum(self.high[node, :n, k], part.max(axis=0))

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(anchor, leaf) for all leaves that may have rows with scores from ``low`` to ``high``."""
        anchors = np.column_stack((anchors.astype(np.float64), np.zeros(len(anchors))))
        most = (anchors**2).sum(axis=1) + self.longest
        near, far = (np.sqrt(np.maximum(most - 2.0 * score, 0))[:, None] for score in (high, low))
        slack = 1e-6 * np.sqrt(most)[:, None]  # for rounding
        found, todo = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], [(0, np.arange(len(anchors)))]
        while todo:
            node, own = todo.pop()
            off = distances(anchors[own], self.points[node])
            n = off.shape[1]
            least, greatest = np.maximum(off - far[own], near[own] - off) - slack[own], off + far[own] + slack[own]
            for k, child in enumerate(self.children[node]):
                meets = own[((self.high[node, :n, k] >= least) & (self.low[node, :n, k] <= greatest)).all(axis=1)]
                if child >= 0 and len(meets):
                    todo.append((child, meets))
                elif len(meets):
                    found.append((meets, np.full(len(meets), ~child)))
        return tuple(np.concatenate(x) for x in zip(*found))


def spread_points(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Up to POINTS different rows that lie far from each other, out of some random ones."""
    tried = rows[rng.choice(len(rows), min(3 * POINTS, len(rows)), replace=False)]
    chosen, off = [0], distances(tried, tried[:1])[:, 0]
    while len(chosen) < POINTS and off.max() > 1e-6 * (1 + np.abs(tried).max()):
        chosen.append(int(off.argmax()))
        off = np.minimum(off, distances(tried, tried[chosen[-1:]])[:, 0])
    return tried[chosen]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(list(column)).astype(np.int64)


def _fitting(score: np.ndarray, rows: np.ndarray, asked: pd.DataFrame, same: bool) -> np.ndarray:
    """Which scores (one line for each search) are in the window and of a row with the same, or another, label."""
    low, high, label = (asked[c].to_numpy()[:, None] for c in ("low", "high", "label"))
    return (score >= low) & (score <= high) & ((rows == label) == same)


class _Filed:
    """Vectors in the leaves of a tree, with a sample that bounds searches from the start."""

    def __init__(self, vectors: DataFrame, size: int):
        total, longest = vectors.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
        most = max(SAMPLE_VALUES // max(size, 1), 64)
        sample = vectors.select("label", "vector").sample(min(1.0, 1.2 * most / max(total, 1)), seed=5).limit(most).toPandas()
        self.labels = sample["label"].to_numpy().astype(np.int64)
        self.sample = _matrix(sample["vector"]) if len(sample) else np.zeros((1, size), np.int64)
        if not len(sample):
            self.labels = np.full(1, -1)
        tree = PlaneTree.fit(self.sample, longest or 0.0, max(8, LEAF_ROWS * len(self.sample) / max(total, 1)))

        def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    yield rows.assign(leaf=tree.leaf_of(_matrix(rows["vector"])))

        self.rows = staged(vectors.mapInPandas(file, "vec_id long, label long, vector array<long>, leaf long"), "filed-vectors")

        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    tree.measure(_matrix(rows["vector"]))
            at = np.argwhere(tree.low <= tree.high)
            yield pd.DataFrame(at, columns=["node", "point", "side"]).assign(low=tree.low[tuple(at.T)], high=tree.high[tuple(at.T)])

        ranges = self.rows.select("vector").mapInPandas(measure, "node long, point long, side long, low double, high double")
        for r in ranges.groupBy("node", "point", "side").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            tree.low[r["node"], r["point"], r["side"]], tree.high[r["node"], r["point"], r["side"]] = r["low"], r["high"]
        self.tree = tree
        self.blocks = {r["leaf"]: -(-r["n"] // BLOCK_ROWS) for r in self.rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}

    def search(self, asked: DataFrame, same: bool, k: int) -> DataFrame:
        """The ``k`` best rows for each (query, label, low, high, vector): score from low to high, label the same or another."""
        tree, blocks, sample, labels = self.tree, self.blocks, self.sample, self.labels

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 64):
                    rows = batch.iloc[start : start + 64]
                    vectors = _matrix(rows["vector"])
                    score = products(vectors, sample)
                    # The k-th best of the sample is a bound for the k-th best of all rows.
                    score = np.where(_fitting(score, labels, rows, same), score, LOW)
                    if len(labels) >= k:
                        rows = rows.assign(low=np.maximum(rows["low"], np.partition(score, len(labels) - k, axis=1)[:, len(labels) - k]))
                    at, leaf = tree.reached(vectors, rows["low"].to_numpy(), rows["high"].to_numpy())
                    n = np.array([blocks.get(x, 0) for x in leaf.tolist()], np.int64)
                    at, leaf, block = np.repeat(at, n), np.repeat(leaf, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    yield rows.iloc[at].assign(leaf=leaf, block=block)[["leaf", "block", "query", "label", "low", "high", "vector"]]

        def compare(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            found = [np.zeros((4, 0), np.int64)]
            if len(rows) and len(asked):
                vectors, ids, label = _matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                for start in range(0, len(asked), 256):
                    part = asked.iloc[start : start + 256]
                    score = products(_matrix(part["vector"]), vectors)
                    for query, high, s, fits in zip(part["query"], part["high"], score, _fitting(score, label, part, same)):
                        near = np.flatnonzero(fits)
                        near = near[np.lexsort((ids[near], -s[near]))[:k]]
                        found.append(np.stack((np.full(len(near), query), np.full(len(near), high), ids[near], s[near])))
            return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["query", "high", "vec_id", "score"])

        count = F.create_map(*[F.lit(int(x)) for pair in (self.blocks or {0: 1}).items() for x in pair])
        stored = self.rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(count, F.col("leaf").cast("int")).cast("long")))
        hits = stored.groupBy("leaf", "block").cogroup(asked.mapInPandas(visit, WINDOW).groupBy("leaf", "block")).applyInPandas(compare, HITS)
        order = Window.partitionBy("query", "high").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives for the anchor rows of ``vectors`` (vec_id long, label, embedding array).

    An anchor's positives are its ``positives`` best other rows of the same
    label.  For each of them come the ``negatives`` best rows of other labels that
    score no more than the positive and at least ``percent`` hundredths of it.
    Scores are inner products with the anchor, of components counted in whole
    steps of 1/256 (rounded down); ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score.  Rows with a null label or vec_id, and vectors that are null,
    hold null, infinite or very large components or have an unusual length, take
    no part.  A row that is there twice counts once.  Equal vectors of one label are
    searched once and filed with their smallest ids, since no others of them can
    be among the best.
    """
    component = F.col("embedding").cast("array<double>")
    fits = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    valid = vectors.filter(F.coalesce(fits, F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.transform(component, lambda x: F.floor(SCALE * x)).alias("vector"), is_anchor.alias("is_anchor")
    )
    size = valid.agg(F.mode(F.size("vector"))).first()[0] or 0
    valid = staged(valid.filter(F.size("vector") == size).dropDuplicates(["vec_id", "label", "vector"]), "vectors")
    alike = Window.partitionBy("vector", "label").orderBy("vec_id")
    few = valid.withColumn("nth", F.row_number().over(alike)).filter(F.col("nth") <= max(positives + 1, negatives))
    filed = _Filed(few.select("vec_id", "label", "vector"), size)

    anchors = valid.filter("is_anchor").select("vec_id", "label", "vector")
    searches = staged(anchors.groupBy("vector", "label").agg(F.min("vec_id").alias("query")), "searches")
    every = searches.select("query", "label", F.lit(LOW).alias("low"), F.lit(HIGH).alias("high"), "vector")
    near = staged(filed.search(every, True, positives + 1).select("query", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    windows = near.filter("positive_score >= 0").select("query", F.col("positive_score").alias("high")).distinct()
    least = F.ceil(F.col("high") * percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    windows = windows.join(searches, "query").select("query", "label", least.alias("low"), "high", "vector")
    hard = filed.search(windows, False, negatives).select("query", F.col("high").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))

    own = Window.partitionBy("anchor_id").orderBy("nth")
    pairs = (
        anchors.withColumnRenamed("vec_id", "anchor_id").join(searches, ["vector", "label"]).select("anchor_id", "query")
        .join(near.withColumnRenamed("rank", "nth"), "query").filter("anchor_id != positive_id")
        .withColumn("nth", F.row_number().over(own)).filter(F.col("nth") <= positives)
    )
    return pairs.join(hard, ["query", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
