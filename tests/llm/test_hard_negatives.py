"""Hard negatives against comparing every pair of vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.llm import hard_negatives


def plainly(rows, anchors):
    """Hard negatives of ``anchors`` by comparing them with every row ``(vec_id, vector, label)``."""
    rows = {vec_id: ([int(np.floor(256 * float(x))) for x in vector], label) for vec_id, vector, label in rows}
    found = []
    for anchor in anchors:
        vector, label = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, mark) for vec_id, (other, mark) in rows.items()
                        if vec_id != anchor and len(other) == len(vector))
        for negated, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 30 * -negated <= 100 * -s[0] <= 90 * -negated][:10]
            found += [(anchor, positive, rank, vec_id, -negated, -score) for rank, (score, vec_id, _) in enumerate(close, start=1)]
    return sorted(found)


@pytest.fixture()
def small_trees(monkeypatch):
    for name, value in (("VECTORS_A_TREE", 300), ("ANCHORS_A_TASK", 16), ("ANCHORS_AT_ONCE", 7), ("LEAF_VECTORS", 8)):
        monkeypatch.setattr(hard_negatives, name, value)


def clustered(rng, count, size=6):
    centres = rng.normal(size=(12, size))
    return centres[rng.integers(0, 12, count)] + 0.15 * rng.normal(size=(count, size))


def test_equals_comparing_every_pair(spark, small_trees):
    rng = np.random.default_rng(5)
    vectors = clustered(rng, 900)
    vectors[100:400] = vectors[7]  # a third are copies of one vector
    rows = [(i * 3, [float(x) for x in v], int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(90001, [1.0, 0.5], 1), (90003, [0.5, 1.0], 1), (90004, [0.4, 0.6], 2), (90006, [1e6] * 6, 2), (90009, [0.0] * 6, 3)]
    odd = [(None, [1.0] * 6, 1), (5, None, 1), (8, [1.0] * 6, None), (11, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (14, [float("nan")] * 6, 1),
           (17, [float("inf")] * 6, 1), rows[3], rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("tree", F.lit("clash"))
    found = hard_negatives.mine(table, (F.col("vec_id") % 30 == 0) | (F.col("vec_id") > 90000))
    anchors = [vec_id for vec_id, _, _ in rows if vec_id % 30 == 0 or vec_id > 90000]
    assert sorted(map(tuple, found.collect())) == plainly(rows, anchors)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, F.lit(True)).collect() == []


def test_subtrees_out_of_reach_are_skipped():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * clustered(rng, 6000)).astype(np.int64)
    ids, labels = np.arange(6000), np.zeros(6000, np.int64)
    asked, compared = np.arange(40), []

    class Counting(hard_negatives.Search):
        def _compare(self, leaf, rows, anchors):
            compared.append(len(leaf.ids[rows]) * len(anchors))
            super()._compare(leaf, rows, anchors)

    low, high = np.full((40, 1), hard_negatives.NO_SCORE), np.full((40, 1), np.iinfo(np.int64).max)
    search = Counting(ids[asked], labels[asked], vectors[asked], low, high, 5, alike=True)
    search.walk(hard_negatives.grow(ids, labels, vectors), asked)
    assert sum(compared) < 0.6 * 40 * 6000
    scores = vectors[asked] @ vectors.T
    for anchor in asked:
        best = sorted((-scores[anchor, i], i) for i in ids if i != anchor)[:5]
        mine = search.found[0] == anchor
        assert sorted(zip(-search.found[1][mine], search.found[2][mine])) == best
