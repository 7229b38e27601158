"""Hard negatives: rows of another label that score nearly as high as an anchor's best matches.

Anchors are linked into spanning trees.  An anchor's score with a candidate
differs from its parent's by at most the length of the edge between the two
anchors times the candidate's length, so a parent's scores bound those of its
children.  Exact scores are computed only where such bounds overlap what is
sought: at least the weakest match found so far, or the range that a match sets
for its negatives.

A bounded number of trees goes to every task at a time.  Candidates are read
where they lie, as often as there are such groups of trees, and each task hands
on its best rows only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stumpline.llm.tables import stored
from stumpline.session import scratch_folder

#: Anchors of one spanning tree.
TREE = 1024
#: Bytes of trees that each task holds at a time.
HELD = 32 << 20
#: Tasks that share the candidates while one group of trees is sought.
SLICES = 32
#: Candidates compared at a time within a task.
CHUNK = 2048
#: Longest scaled vector whose scores are exact in double precision.
LONGEST = float(1 << 26)

TREES = "ids array<long>, labels array<long>, parents array<int>, edges array<double>, vectors binary"


def scaled_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: float) -> DataFrame:
    """``id, label, vector`` of the rows that take part, each component ``x`` as ``floor(scale * x)``."""
    x = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), x.alias("x"))
    sound = ~F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform("x", lambda v: F.floor(v * F.lit(float(scale))).cast("double"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & sound).select("id", "label", whole.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    return (rows.where(length <= LONGEST).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", "row.label", "row.vector"))


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parents (as places in that order) and edge lengths of a shortest spanning tree; parents come first."""
    near, parent = np.full(len(x), np.inf), np.full(len(x), -1)
    place, order, parents, edges = np.full(len(x), -1), [], [], []
    at = 0
    for step in range(len(x)):
        place[at] = step
        order.append(at)
        parents.append(place[parent[at]] if parent[at] >= 0 else -1)
        edges.append(near[at] if parent[at] >= 0 else 0.0)
        away = np.sqrt(((x - x[at]) ** 2).sum(axis=1))
        closer = (away < near) & (place < 0)
        near[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(place < 0, near, np.inf)))
    return np.array(order, np.int64), np.array(parents, np.int32), np.array(edges)


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and matrix of the vectors of each dimension."""
    size = np.asarray(column.value_lengths())
    for s in np.unique(size):
        at = np.flatnonzero(size == s)
        yield at, np.asarray(column.take(pa.array(at)).flatten(), float).reshape(len(at), s)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links anchors, in the order they come, into trees of at most ``TREE``."""
    rows = []

    def linked(ids, labels, x):
        order, parents, edges = spanning_tree(x)
        return {"ids": ids[order], "labels": labels[order], "parents": parents, "edges": edges, "vectors": x[order].tobytes()}

    for batch in batches:
        ids, labels = np.asarray(batch.column("id")), np.asarray(batch.column("label"))
        for at, x in _matrices(batch.column("vector")):
            for k in range(0, len(at), TREE):
                part = ids[at[k : k + TREE]], labels[at[k : k + TREE]], x[k : k + TREE]
                if rows and rows[-1][2].shape[1] == x.shape[1] and len(rows[-1][0]) + len(part[0]) <= TREE:
                    part = tuple(np.concatenate(p) for p in zip(rows.pop(), part))
                rows.append(part)
        while len(rows) > 1:
            yield pa.RecordBatch.from_pylist([linked(*rows.pop(0))], _TREE_SCHEMA)
    for part in rows:
        yield pa.RecordBatch.from_pylist([linked(*part)], _TREE_SCHEMA)


_TREE_SCHEMA = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("parents", pa.list_(pa.int32())),
                          ("edges", pa.list_(pa.float64())), ("vectors", pa.binary())])


class _Best:
    """The ``most`` highest scores offered so far, of equal ones those with the smallest ids, within a range."""

    def __init__(self, most: int, low: float = -np.inf, high: float = np.inf):
        self.most, self.low, self.high = most, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.low) & (scores <= self.high)
        if not fit.any():
            return
        scores, ids = np.concatenate([self.scores, scores[fit]]), np.concatenate([self.ids, ids[fit]])
        first = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.most:
            self.low = max(self.low, self.scores[-1])


def _descend(tree: dict, sought: list[list[_Best]], same_label: bool, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
    """Offers candidates to each anchor of a tree; exact scores only where the parent's bounds overlap what it seeks."""
    length = np.linalg.norm(x, axis=1) * (1 + 1e-9)
    low, high = np.empty((2, len(tree["ids"]), len(ids)))
    for k, (anchor, label, parent) in enumerate(zip(tree["ids"], tree["labels"], tree["parents"])):
        if parent < 0:
            low[k] = high[k] = x @ tree["x"][k]
        else:
            slack = tree["edges"][k] * length
            low[k], high[k] = low[parent] - slack, high[parent] + slack
        if not sought[k]:
            continue
        fit = (high[k] >= min(b.low for b in sought[k])) & (low[k] <= max(b.high for b in sought[k]))
        fit &= (labels == label) & (ids != anchor) if same_label else labels != label
        at = np.flatnonzero(fit)
        if parent >= 0:
            low[k, at] = high[k, at] = x[at] @ tree["x"][k]
        for best in sought[k]:
            best.offer(low[k, at], ids[at])


def _seek(held, same_label: bool, most: int):
    """A task function: each anchor's best candidates among the task's rows, ``other`` telling for which match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [dict(t, x=np.frombuffer(t["vectors"], float).reshape(len(t["ids"]), -1)) for t in held.value]
        sought = [[[_Best(most)] if same_label else [_Best(most, low, high) for low, high in ranges]
                   for ranges in t.get("ranges", t["ids"])] for t in trees]
        for batch in batches:
            ids, labels = np.asarray(batch.column("id")), np.asarray(batch.column("label"))
            for at, x in _matrices(batch.column("vector")):
                for tree, best in zip(trees, sought):
                    if tree["x"].shape[1] == x.shape[1]:
                        for k in range(0, len(at), CHUNK):
                            part = at[k : k + CHUNK]
                            _descend(tree, best, same_label, ids[part], labels[part], x[k : k + CHUNK])
        for tree, anchors in zip(trees, sought):
            found = [(a, j, i, int(s)) for a, bests in zip(tree["ids"], anchors) for j, b in enumerate(bests) for s, i in zip(b.scores, b.ids)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor", "match", "id", "score"])

    return run


def _best_of_all(candidates: DataFrame, trees: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``anchor, match, id, score, rank``: the ``most`` best candidates for each anchor and match of ``trees``."""
    spark, path = candidates.sparkSession, f"{scratch_folder(candidates.sparkSession, 'best-candidates')}/table"
    found = "anchor long, match long, id long, score long"
    spark.createDataFrame([], found).write.parquet(path)
    at_once = max(1, spark.sparkContext.defaultParallelism // SLICES)
    groups, group, size = [], [], 0

    def scan(parts):
        held = [spark.sparkContext.broadcast(p) for p in parts]
        scans = [candidates.coalesce(SLICES).mapInArrow(_seek(h, same_label, most), found) for h in held]
        reduce(DataFrame.union, scans).write.mode("append").parquet(path)
        for h in held:
            h.unpersist()

    for row in trees.toLocalIterator():
        if group and size + len(row["vectors"]) > HELD:
            groups, group, size = [*groups, group], [], 0
        if len(groups) == at_once:
            scan(groups)
            groups = []
        group.append(row.asDict(recursive=True))
        size += len(row["vectors"])
    if group:
        scan([*groups, group])
    order = Window.partitionBy("anchor", "match").orderBy(F.desc("score"), "id")
    return spark.read.schema(found).parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: float = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components are
    ``floor(scale * x)``.  Each row that ``anchors`` (a condition on ``id``)
    picks gets its ``positives`` best rows of the same label, and for each of
    these its ``negatives`` best rows of other labels that score between ``low``
    and ``high`` per cent of it.  Equal scores go by the smaller id.  Rows
    without an id or label, with a null vector or a null or non-finite
    component, and vectors too long for exact scores take no part; vectors of
    different dimensions do not compare.  Of rows that share an id, the one with
    the smallest label and vector counts.
    """
    rows = stored(scaled_rows(vectors, id_col, vector_col, label_col, scale), "scaled-vectors")
    asked = rows.where(anchors)
    # Anchors whose first components have the same signs lie near each other and come into one tree.
    key = [F.size("vector"), F.transform(F.slice("vector", 1, 12), lambda v: v >= 0), F.col("id")]
    parts = max(1, asked.count() // TREE)
    trees = stored(asked.repartitionByRange(parts, *key).sortWithinPartitions(*key).mapInArrow(_trees, TREES), "anchor-trees")
    best = stored(_best_of_all(rows, trees, True, positives), "best-matches")
    # The range of scores that each match allows its negatives, in the order of the matches.
    # Whole numbers n with low * score <= 100 * n <= high * score.
    allowed = F.struct(F.ceil(F.col("score") * low / F.lit(100)).cast("double").alias("low"),
                       F.floor(F.col("score") * high / F.lit(100)).cast("double").alias("high"))
    ranges = best.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", allowed.alias("range")))),
                                                    lambda m: F.array(m["range"]["low"], m["range"]["high"])).alias("ranges"))
    places = trees.select(F.xxhash64("ids").alias("tree"), F.posexplode("ids").alias("place", "anchor"))
    with_ranges = (places.join(ranges, "anchor", "left").groupBy("tree").agg(F.transform(F.array_sort(F.collect_list(
        F.struct("place", F.coalesce("ranges", F.array().cast("array<array<double>>")).alias("ranges")))), lambda p: p["ranges"]).alias("ranges")))
    sought = stored(trees.join(with_ranges, F.xxhash64("ids") == F.col("tree")).drop("tree"), "anchor-ranges")
    found = _best_of_all(rows, sought, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    matches = best.select("anchor", (F.col("rank") - 1).cast("long").alias("match"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(matches, ["anchor", "match"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
