"""Approximate nearest neighbours by the order in which vectors see a few pivots.

Near vectors see the same pivots nearest, in about the same order. Each block of vectors
has a file for every pivot with the vectors that have it among their nearest, and its rank
there. A query adds up the files of its own nearest pivots, which gives every vector's
footrule distance to it; the vectors at the smallest distances are then compared exactly.
A task reads the blocks one after another for its queries and keeps only the best of each.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.llm.storage import open_file, write_file
from bramble.session import work_path

#: Pivots, and how many of them a vector's order keeps.
PIVOTS = 128
PREFIX = 32
#: Vectors in a block; queries that make a task of their own, and how many a task holds while it reads all blocks.
BLOCK = 16_384
QUERIES = 512
HELD = 32_768
#: The part of a block, and the least number of vectors, compared exactly for each query.
SHARE = 0.35
LEAST = 1_500


def prefixes(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Each vector's nearest pivots, nearest first.

    A further coordinate lifts all vectors to one length, after which the largest inner
    product is the smallest angle. Queries do without it, as they may have any length.
    """
    lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    near = vectors @ pivots[:, :-1].T + lift[:, None] * pivots[:, -1]
    keep = min(PREFIX, len(pivots))
    return np.argsort(-near, axis=1, kind="stable")[:, :keep]


class Block:
    """Vectors with their pivot files."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, members: np.ndarray, nearness: np.ndarray, sizes: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        ends = np.cumsum(sizes)[:-1]
        self.members, self.nearness = np.split(members.astype(np.intp), ends), np.split(nearness.astype(np.int16), ends)

    @staticmethod
    def write(folder: str, name: str, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float) -> None:
        order = prefixes(vectors, pivots, longest)
        keep = order.shape[1]
        by_pivot = np.argsort(order.ravel(), kind="stable")
        with np.errstate(over="ignore"):
            single = vectors.astype(np.float32)
        # Each array takes the smallest type that holds it exactly.
        data = io.BytesIO()
        for array in (ids, single if np.array_equal(single, vectors) else vectors,
                      (by_pivot // keep).astype(np.min_scalar_type(len(ids))), (keep - by_pivot % keep).astype(np.min_scalar_type(keep)),
                      np.bincount(order.ravel(), minlength=len(pivots))):
            np.save(data, array)
        write_file(folder, name, [data.getvalue()])

    @classmethod
    def read(cls, folder: str, name: str) -> Block:
        with open_file(folder, name) as file:
            data = io.BytesIO(file.read())
        return cls(*[np.load(data) for _ in range(5)])

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors but the query itself, best first."""
        # Footrule distance is a constant less twice this sum over shared pivots.
        shared = np.zeros(len(self.ids), np.int16)
        for rank, pivot in enumerate(order):
            shared[self.members[pivot]] += np.minimum(self.nearness[pivot], len(order) - rank)
        shared[self.ids == query_id] = -1
        wanted = max(LEAST, int(SHARE * len(self.ids)))
        least = np.partition(shared, -wanted)[-wanted] if wanted < len(shared) else 0
        found = np.flatnonzero(shared >= max(least, 0))  # all at the last distance, so that ties stay together
        scores = self.vectors[found] @ query
        if len(found) > k:
            found = found[scores >= np.partition(scores, -k)[-k] - 1e-9 * (1 + abs(scores).max())]
        # Summed row by row, equal vectors get equal scores.
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def _groups(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of ``size`` rows at a time, and of those left at the end."""
    def arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_list()).astype(np.float64)

    kept: list[pd.DataFrame] = []
    for batch in batches:
        kept.append(batch)
        while sum(map(len, kept)) >= size:
            joined = pd.concat(kept, ignore_index=True)
            yield arrays(joined.iloc[:size])
            kept = [joined.iloc[size:]]
    if sum(map(len, kept)):
        yield arrays(pd.concat(kept, ignore_index=True))


def nearest(table: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product for each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, in double precision; ties go to the
    smaller id, and a row of the query's own id is no candidate. Rows without an id, and
    vectors that are null, all zero, of another length than most, or that hold a null, NaN or
    infinity, take no part. Rows that repeat an id are vectors of their own.
    """
    spark = table.sparkSession
    folder = work_path(spark, "permutation-index")

    def usable(df: DataFrame) -> DataFrame:
        values = F.col("vector")
        finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")) \
            .where(F.col("id").isNotNull() & finite & F.exists(values, lambda x: x != 0))

    rows = usable(table)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")) \
        .orderBy(F.desc("rows"), "size").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], schema)
    size, count, longest = sizes[0]["size"], sizes[0]["rows"], sizes[0]["longest"] ** 0.5
    rows = rows.where(F.size("vector") == size)
    chosen = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in chosen])
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest**2 - (pivots**2).sum(axis=1), 0))])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece, (ids, vectors) in enumerate(_groups(batches, BLOCK)):
            name = f"block-{TaskContext.get().partitionId():06d}-{piece:04d}.bin"
            Block.write(folder, name, ids, vectors, pivots, longest)
            yield pd.DataFrame({"file": [name]})

    def dealt(df: DataFrame, source: DataFrame, tasks: int) -> DataFrame:
        # Single-precision vectors travel as such.
        kind = "array<float>" if source.select(vector).dtypes[0][1] == "array<float>" else "array<double>"
        return df.select("id", F.col("vector").cast(kind).alias("vector")).repartition(tasks, "id")

    blocks = dealt(rows, table, max(1, round(count / BLOCK))).mapInPandas(write, "file string")
    blocks.write.parquet(f"{folder}/files")
    names = sorted(row["file"] for row in spark.read.parquet(f"{folder}/files").collect())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for query_ids, queries in _groups(batches, HELD):
            orders = prefixes(queries, pivots, 0.0)
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
            for name in names:
                block = Block.read(folder, name)
                for i, (ids, scores) in enumerate(best):
                    more_ids, more_scores = block.search(query_ids[i], queries[i], orders[i], k)
                    ids, scores = np.append(ids, more_ids), np.append(scores, more_scores)
                    first = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[first], scores[first]
            for at in range(0, len(best), QUERIES):
                part = best[at:at + QUERIES]
                sizes = [len(ids) for ids, _ in part]
                yield pd.DataFrame({"query_id": np.repeat(query_ids[at:at + QUERIES], sizes),
                                    "rank": np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in sizes]),
                                    "vec_id": np.concatenate([ids for ids, _ in part]),
                                    "score": np.concatenate([scores for _, scores in part])})

    asked = usable(queries).where(F.size("vector") == size)
    # More tasks than the cluster can use would only read the blocks more often.
    tasks = max(1, min(round(asked.count() / QUERIES), 4 * spark.sparkContext.defaultParallelism))
    return dealt(asked, queries, tasks).mapInPandas(search, schema)
