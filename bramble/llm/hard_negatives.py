"""Hard negatives: for an anchor and each of its nearest vectors of the same label, the vectors of
other labels that come close to it, but not too close.

Nearness is the integer inner product of fixed-point vectors, so scores are exact and the same on
every machine. The search is exact too. It runs on trees of split points: a node picks a few of its
vectors that lie far apart, every other vector goes to the nearest of them, and each split point
remembers between which distances each of the subtrees lies. The scores that an anchor still looks
for bound the distances at which they can occur (a ring around it); a subtree that lies outside this
ring as seen from any split point is skipped. Leaves compare all their vectors.

Vectors are dealt over trees by a hash of their id, so copies of one vector never gather in one place.
Each tree goes to a task together with up to ``ANCHORS_A_TASK`` anchors, and answers all of them
in one walk.

Defined results: rows with a null id, label or vector, or with a null or non-finite component, take no
part; rows that repeat an id count once (of differing ones that with the smallest label, then hash);
vectors of different lengths are never compared; an empty table gives no rows.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.session import stored

#: Parts that a component's unit is divided into.
STEPS_A_UNIT = 256
VECTORS_A_TREE = 16_384
ANCHORS_A_TASK = 32_768
#: Anchors that walk a tree together, and vectors that they are compared with at once.
ANCHORS_AT_ONCE, LEAF_VECTORS = 1024, 256
BRANCHES = 8
#: Relative room for rounding when distances are compared.
SLACK = 1e-9
#: Inner products below this size are exact in double precision.
EXACT = 2.0**53
NO_SCORE = np.iinfo(np.int64).min


@dataclass
class Leaf:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass
class Node:
    """``nearest[i, c]`` and ``farthest[i, c]`` bound the distances from split point i to subtree c."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    squares: np.ndarray  # smallest and largest squared length in each subtree
    branches: list


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if left.size and right.size and left.shape[1] * float(np.abs(left).max()) * float(np.abs(right).max()) < EXACT:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors.astype(float), vectors.astype(float))


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(_squares(left)[:, None] + _squares(right) - 2.0 * _products(left, right), 0.0))


def _split_points(vectors: np.ndarray) -> np.ndarray:
    """Of evenly spread candidates, each time the one farthest from those already chosen."""
    candidates = vectors[np.linspace(0, len(vectors) - 1, 4 * BRANCHES).astype(int)]
    apart = _distances(candidates, candidates)
    chosen, gap = [0], apart[0]
    while len(chosen) < BRANCHES and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, apart[chosen[-1]])
    return candidates[chosen]


def grow(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Leaf | Node:
    """The tree over vectors that are given in ascending order of their ids."""
    if len(ids) > LEAF_VECTORS and len(points := _split_points(vectors)) > 1:
        distances = _distances(vectors, points)
        home = distances.argmin(axis=1)
        members = [rows for branch in range(len(points)) if len(rows := np.flatnonzero(home == branch))]
        if len(members) > 1:
            squares = _squares(vectors)
            return Node(points, np.stack([distances[rows].min(axis=0) for rows in members], axis=1),
                        np.stack([distances[rows].max(axis=0) for rows in members], axis=1),
                        np.array([(squares[rows].min(), squares[rows].max()) for rows in members]),
                        [grow(ids[rows], labels[rows], vectors[rows]) for rows in members])
    return Leaf(ids, labels, vectors)


class Search:
    """The best ``k`` vectors for each of several score ranges of each anchor, all found in one walk.

    ``low`` and ``high`` hold the ranges, one row per anchor. ``alike`` asks for vectors of the anchor's
    own label instead of other ones.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, alike: bool):
        self.ids, self.labels, self.vectors, self.high, self.k, self.alike = ids, labels, vectors, high, k, alike
        self.squares = _squares(vectors)
        self.ranges = low.shape[1]
        # Places are (anchor, range) pairs. Once k vectors are found for one, only better ones count.
        self.least = low.copy()
        self.least_id = np.full(low.shape, np.iinfo(np.int64).max)
        self.found = tuple(np.empty(0, np.int64) for _ in range(3))  # place, score, id

    def walk(self, tree: Leaf | Node, anchors: np.ndarray) -> None:
        if not len(anchors):
            return
        if isinstance(tree, Leaf):
            for start in range(0, len(tree.ids), LEAF_VECTORS):
                self._compare(tree, slice(start, start + LEAF_VECTORS), anchors)
            return
        distances = _distances(self.vectors[anchors], tree.points)
        for branch, subtree in enumerate(tree.branches):
            self.walk(subtree, anchors[self._within_reach(tree, branch, anchors, distances)])

    def _within_reach(self, node: Node, branch: int, anchors: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Which anchors may find something in a subtree, by the ring that it would lie in around them."""
        shortest, longest = node.squares[branch]
        least, most = self.least[anchors].astype(float), self.high[anchors].astype(float)
        wanted = least <= most
        inner = self.squares[anchors] + shortest - 2.0 * np.where(wanted, most, -np.inf).max(axis=1)
        outer = self.squares[anchors] + longest - 2.0 * np.where(wanted, least, np.inf).min(axis=1)
        slack = SLACK * (1.0 + self.squares[anchors] + longest)
        inner, outer = np.sqrt(np.maximum(inner - slack, 0.0))[:, None], np.sqrt(np.maximum(outer + slack, 0.0))[:, None]
        room = SLACK * (1.0 + distances)
        meets = (distances + outer + room >= node.nearest[:, branch]) \
            & (np.maximum(inner - distances, distances - outer) - room <= node.farthest[:, branch])
        return wanted.any(axis=1) & meets.all(axis=1)

    def _compare(self, leaf: Leaf, rows: slice, anchors: np.ndarray) -> None:
        ids = leaf.ids[rows]
        scores = _products(self.vectors[anchors], leaf.vectors[rows])
        allowed = (self.labels[anchors][:, None] == leaf.labels[rows]) == self.alike
        allowed &= self.ids[anchors][:, None] != ids
        places, columns = [], []
        for number in range(self.ranges):
            least, least_id = self.least[anchors, number][:, None], self.least_id[anchors, number][:, None]
            better = allowed & (scores <= self.high[anchors, number][:, None]) & ((scores > least) | ((scores == least) & (ids < least_id)))
            row, column = np.nonzero(better)
            places.append(row * self.ranges + number)
            columns.append(column)
        places, columns = np.concatenate(places), np.concatenate(columns)
        if len(places):
            rows_found = places // self.ranges
            self._keep_best(anchors[rows_found] * self.ranges + places % self.ranges, scores[rows_found, columns], ids[columns])

    def _keep_best(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.isin(self.found[0], places)
        place, score, vec_id = (np.concatenate([old[touched], new]) for old, new in zip(self.found, (places, scores, ids)))
        order = np.lexsort((vec_id, -score, place))
        place, score, vec_id = place[order], score[order], vec_id[order]
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        rank = np.arange(len(place)) - np.repeat(starts, np.diff(np.r_[starts, len(place)]))
        full = rank == self.k - 1
        self.least.flat[place[full]] = score[full]
        self.least_id.flat[place[full]] = vec_id[full]
        best = rank < self.k
        self.found = tuple(np.concatenate([old[~touched], new[best]]) for old, new in zip(self.found, (place, score, vec_id)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column.iloc[0]) else np.zeros((len(column), 0), np.int64)


def fixed_point(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector, size)`` of the rows that take part, components as whole numbers of steps."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(STEPS_A_UNIT * x.cast("double")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
            .where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                  steps.alias("vector"), F.size("embedding").alias("size")))


def _dealt(rows: DataFrame, a_part: int) -> tuple[Column, int]:
    """A part number for every row so that parts get about ``a_part`` rows, and how many parts there are."""
    parts = max(1, -(-rows.count() // a_part))
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"), parts


def plant(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Trees over all vectors, stored as ``(size, tree, nodes)``, and the number of trees for each vector size."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        size, tree = int(rows["size"].iloc[0]), int(rows["tree"].iloc[0])
        rows = rows.sort_values(["vec_id", "label", "version"]).drop_duplicates("vec_id")
        vectors = _matrix(rows["vector"])
        smallest = next((t for t in (np.int16, np.int32) if np.abs(vectors).max(initial=0) <= np.iinfo(t).max), np.int64)
        grown = grow(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors.astype(smallest))
        return pd.DataFrame({"size": [size], "tree": [tree], "nodes": [pickle.dumps(grown)]})

    number, trees = _dealt(vectors, VECTORS_A_TREE)
    dealt = vectors.select("*", number.alias("tree"), F.xxhash64("vector").alias("version"))
    return stored(dealt.groupBy("size", "tree").applyInPandas(build, "size int, tree int, nodes binary"), "vector-trees"), trees


def search(planted: tuple[DataFrame, int], anchors: DataFrame, k: int, alike: bool) -> DataFrame:
    """``(anchor_id, number, vec_id, score, position)``: the best ``k`` vectors in each score range of each anchor.

    ``anchors`` holds ``(vec_id, label, vector, size, low, high)``, the last two as arrays of equal length
    with the bounds of the score ranges; ``number`` counts these from 0.
    """
    trees, count = planted
    shelf, shelves = _dealt(anchors, ANCHORS_A_TASK)

    def answer(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 4), np.int64)]
        if len(tree) and len(asked):
            nodes = pickle.loads(tree["nodes"].iloc[0])
            for start in range(0, len(asked), ANCHORS_AT_ONCE):
                part = asked.iloc[start:start + ANCHORS_AT_ONCE]
                ranges = part["low"].str.len().max()
                # Anchors with fewer ranges than others get empty ones.
                low, high = (np.array([[*given, *[fill] * (ranges - len(given))] for given in part[name]], np.int64).reshape(len(part), -1)
                             for name, fill in (("low", 1), ("high", 0)))
                ids = part["vec_id"].to_numpy()
                walked = Search(ids, part["label"].to_numpy(), _matrix(part["vector"]), low, high, k, alike)
                walked.walk(nodes, np.arange(len(part)))
                place, score, vec_id = walked.found
                found.append(np.column_stack([ids[place // ranges], place % ranges, vec_id, score]))
        return pd.DataFrame(np.concatenate(found), columns=["anchor_id", "number", "vec_id", "score"])

    sent = trees.withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))))
    asked = anchors.select("*", shelf.alias("shelf"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("tree"))
    keys = ["size", "tree", "shelf"]
    found = sent.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(answer, "anchor_id long, number long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
         most_percent: int = 90) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` holds ``(vec_id, embedding, label)``; ``is_anchor`` chooses the anchors among them by
    ``vec_id`` or ``label``. A negative's score lies between the two percentages of the positive's.
    """
    points = stored(fixed_point(vectors), "fixed-point-vectors")
    planted = plant(points)
    anchors = points.where(is_anchor).dropDuplicates(["vec_id"])
    anywhere = anchors.select("*", F.array(F.lit(NO_SCORE)).alias("low"), F.array(F.lit(-NO_SCORE - 1)).alias("high"))
    near = stored(search(planted, anywhere, positives, alike=True).select(
        "anchor_id", "position", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # No vector can lie between the shares of a negative score, as the smaller share is then the larger number.
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("position", "positive_score"))), lambda p: p["positive_score"])
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(ordered.alias("scores")).select(
        "vec_id", F.expr(f"transform(scores, s -> if(s < 0, 1L, ({least_percent} * s + 99) div 100))").alias("low"),
        F.expr(f"transform(scores, s -> if(s < 0, 0L, {most_percent} * s div 100))").alias("high"))
    found = search(planted, anchors.join(ranges, "vec_id"), negatives, alike=False).select(
        "anchor_id", (F.col("number") + 1).alias("positive"), F.col("position").alias("rank"), F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    near = near.withColumnRenamed("position", "positive")
    return found.join(near, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
