"""Hotspot clustering of incident locations with k-means.

Assignment rule: a point goes to the lowest-id centre whose X and Y both equal its
own after rounding to 6 decimals; otherwise to the nearest centre by planar
Euclidean distance on raw degrees, ties to the highest id. A round assigns every
point and then moves each centre that has points (``mean`` update, or the project's
order-dependent running ``midpoint``); a centre left without points is removed for
good. After the rounds, points are assigned once more.

Execution plan: the point set is projected once and persisted. Centres are
model-sized (k rows), so each round embeds them in the assignment expression as
literals: the nearest-centre search is an array expression evaluated per row in
whole-stage codegen, with no join and no shuffle of points. The update is one
partially aggregated ``groupBy(cluster_id)`` whose k result rows come back to the
Spark driver for the next round.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.geometry import euclidean, squared_distance
from bramble.operators.common import collect_bounded, spread
from bramble.session import stored

# Executors need NumPy and pandas for the midpoint update, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CENTRES = 100_000
ROUNDS_A_STORE = 10


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    x: float
    y: float


def incident_points(incidents: DataFrame, category: str, keep_order: bool = False) -> DataFrame:
    """``(id, x, y)`` for one category's rows with both coordinates present.

    Every row counts (exact repeats and later versions included). With
    ``keep_order`` the ``LoadedAt`` column is kept to order rows sharing an id.
    """
    cols = [F.col("PdId").alias("id"), F.col("X").alias("x"), F.col("Y").alias("y")]
    if keep_order:
        cols.append(F.col("LoadedAt"))
    return (incidents.where((F.col("Category") == F.lit(category))
                            & F.col("X").isNotNull() & F.col("Y").isNotNull())
            .select(*cols))


def _by_id(points: DataFrame) -> DataFrame:
    """``(id, x, y)``: every distinct id once, at its earliest ``LoadedAt``."""
    times = [c for c in ("LoadedAt",) if c in points.columns]
    return (points.groupBy("id").agg(F.min(F.struct(*times, "x", "y")).alias("_p"))
            .select("id", "_p.x", "_p.y"))


def _seed_frame(spark: SparkSession, rows: list) -> DataFrame:
    data = [(i, r["id"], float(r["x"]), float(r["y"])) for i, r in enumerate(rows, start=1)]
    return spark.createDataFrame(data, "cluster_id int, id bigint, x double, y double")


def seeds_first(points: DataFrame, k: int) -> DataFrame:
    """``(cluster_id, id, x, y)``: the ``k`` smallest distinct ids, coordinates from each
    id's earliest ``LoadedAt`` row; ``cluster_id`` 1..k in ascending id."""
    if k < 1:
        raise ValueError("k must be >= 1")
    rows = _by_id(points).orderBy("id").limit(k).collect()
    if len(rows) < k:
        raise ValueError(f"only {len(rows)} distinct points for k = {k}")
    return _seed_frame(points.sparkSession, rows)


def seeds_random(points: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """``(cluster_id, id, x, y)``: the smallest id, then ``k - 1`` other distinct ids drawn
    without replacement, each subset equally likely, reproducible for a given ``seed``.

    Each distinct id gets a seeded 64-bit hash as its random key; the ``k - 1``
    smallest keys are drawn, so repeated rows of an id never raise its chance.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    distinct = _by_id(points)
    first = distinct.orderBy("id").limit(1).collect()
    if not first:
        raise ValueError(f"no points for k = {k}")
    rest = distinct.where(F.col("id") != F.lit(first[0]["id"]))
    drawn = rest.orderBy(F.xxhash64(F.col("id"), F.lit(seed)), "id").limit(k - 1).collect()
    if len(drawn) < k - 1:
        raise ValueError(f"only {len(drawn) + 1} distinct points for k = {k}")
    return _seed_frame(points.sparkSession, first + drawn)


def start_centres(centres: DataFrame, category: str) -> list[Centre]:
    """Starting centres of one category from a ``(Category, cluster_id, X, Y)`` table."""
    rows = collect_bounded(
        centres.where(F.col("Category") == F.lit(category)).select("cluster_id", "X", "Y").distinct(),
        MAX_CENTRES, "starting centres")
    return sorted((Centre(int(r["cluster_id"]), float(r["X"]), float(r["Y"])) for r in rows),
                  key=lambda c: c.cluster_id)


def centres_from_frame(frame: DataFrame) -> list[Centre]:
    """Read a ``(cluster_id, x, y)`` frame of centres into a sorted list."""
    rows = collect_bounded(frame.select("cluster_id", "x", "y"), MAX_CENTRES, "centres")
    return sorted((Centre(int(r["cluster_id"]), float(r["x"]), float(r["y"])) for r in rows),
                  key=lambda c: c.cluster_id)


def _centre_array(centres: list[Centre]) -> Column:
    ordered = sorted(centres, key=lambda c: c.cluster_id)
    if not ordered:
        return F.array().cast("array<struct<id:int,cx:double,cy:double>>")
    return F.array(*[F.struct(F.lit(c.cluster_id).cast("int").alias("id"), F.lit(float(c.x)).alias("cx"),
                              F.lit(float(c.y)).alias("cy")) for c in ordered])


def nearest_centre(x: Column, y: Column, centres: Column) -> Column:
    """``struct(cluster_id, distance)`` of the centre a point is assigned to.

    ``centres`` is an ``array<struct<id, cx, cy>>`` sorted by id. A 6-decimal match wins
    (lowest id); otherwise the least Euclidean distance, ties to the highest id.
    Null when there are no centres.
    """
    scored = F.transform(centres, lambda c: F.struct(
        euclidean(x, y, c["cx"], c["cy"]).alias("d"),
        (-c["id"]).alias("neg_id"),
        ((F.round(x, 6) == F.round(c["cx"], 6)) & (F.round(y, 6) == F.round(c["cy"], 6))).alias("hit"),
        c["id"].alias("id")))
    hits = F.filter(scored, lambda s: s["hit"])
    best = F.when(F.size(hits) > 0, F.element_at(hits, 1)).otherwise(
        F.when(F.size(scored) > 0, F.array_min(scored)))
    return F.struct(best["id"].alias("cluster_id"), best["d"].alias("distance"))


# Up to this many centres the assignment is spelled out as plain arithmetic (compiled
# into the stage's generated code); more centres use the array form above.
EXPLICIT_CENTRES_LIMIT = 64


def nearest_centre_explicit(x: Column, y: Column, centres: list[Centre]) -> Column:
    """``struct(cluster_id, distance)`` with the same rule as ``nearest_centre``, written
    as one distance expression per centre so it stays in whole-stage codegen."""
    return _nearest_of(x, y, [(F.lit(c.cluster_id), F.lit(float(c.x)), F.lit(float(c.y)))
                              for c in sorted(centres, key=lambda c: c.cluster_id)])


def _nearest_of(x: Column, y: Column, centres: list[tuple[Column, Column, Column]]) -> Column:
    """The rule over columns ``(id, x, y)`` in ascending id; null centres are passed over."""
    if not centres:
        return F.struct(F.lit(None).cast("int").alias("cluster_id"), F.lit(None).cast("double").alias("distance"))
    ids = [c[0] for c in centres]
    dist = [euclidean(x, y, cx, cy) for _, cx, cy in centres]
    hit = [(F.round(x, 6) == F.round(cx, 6)) & (F.round(y, 6) == F.round(cy, 6)) for _, cx, cy in centres]
    nearest = F.least(*dist) if len(dist) > 1 else dist[0]
    first_hit_id = F.coalesce(*[F.when(h, i) for h, i in zip(hit, ids)], F.lit(None))
    first_hit_d = F.coalesce(*[F.when(h, d) for h, d in zip(hit, dist)], F.lit(None))
    nearest_id = F.coalesce(*[F.when(d == nearest, i) for d, i in reversed(list(zip(dist, ids)))], F.lit(None))
    return F.struct(F.coalesce(first_hit_id, nearest_id).cast("int").alias("cluster_id"),
                    F.coalesce(first_hit_d, nearest).alias("distance"))


def _nearest(x: Column, y: Column, centres: list[Centre]) -> Column:
    if len(centres) <= EXPLICIT_CENTRES_LIMIT:
        return nearest_centre_explicit(x, y, centres)
    return nearest_centre(x, y, _centre_array(centres))


def assign(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` to every point for the given centres."""
    chosen = _nearest(F.col("x"), F.col("y"), centres)
    return points.withColumn("_a", chosen).select(
        *points.columns, F.col("_a.cluster_id").alias("cluster_id"), F.col("_a.distance").alias("distance"))


def update_mean(assigned: DataFrame) -> DataFrame:
    """``(cluster_id, x, y, size)``: mean position of each cluster with points."""
    return (assigned.where(F.col("cluster_id").isNotNull())
            .groupBy("cluster_id").agg(F.avg("x").alias("x"), F.avg("y").alias("y"),
                                       F.count(F.lit(1)).alias("size")))


def in_load_order(points: DataFrame) -> DataFrame:
    """Points in ascending ``(id, LoadedAt)`` within and across partitions."""
    order = [c for c in ("id", "LoadedAt") if c in points.columns]
    return points.repartitionByRange(*order).sortWithinPartitions(*order)


def _fold_midpoints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a partition's points do to each centre: halve it ``size`` times and add ``x``, ``y``."""
    found: dict[int, list] = {}
    for batch in batches:
        for cluster_id, rows in batch.groupby("cluster_id", sort=False):
            position = rows[["x", "y"]].to_numpy()
            moved = 0.5 ** np.arange(len(rows), 0, -1.0) @ position
            if cluster_id in found:
                found[cluster_id][1] += len(rows)
                found[cluster_id][2] = found[cluster_id][2] * 0.5 ** len(rows) + moved
            else:
                found[cluster_id] = [position[0], len(rows), moved]
    part = TaskContext.get().partitionId()
    yield pd.DataFrame([(cluster_id, part, size, *moved, *first) for cluster_id, (first, size, moved) in found.items()],
                       columns=["cluster_id", "part", "size", "x", "y", "first_x", "first_y"])


def update_midpoint(assigned: DataFrame, ordered: bool = False) -> DataFrame:
    """``(cluster_id, x, y, size)`` with the running-midpoint update.

    Points of a cluster are taken in ascending ``(id, LoadedAt)``; the centre starts at
    the first and moves halfway to each later point. Every partition folds its stretch of
    points into one row per cluster, and these rows are combined in order. ``ordered``
    says that the points already lie as ``in_load_order`` leaves them.
    """
    valid = assigned.where(F.col("cluster_id").isNotNull())
    stretches = (valid if ordered else in_load_order(valid)).select("cluster_id", "x", "y").mapInPandas(
        _fold_midpoints, "cluster_id int, part int, size long, x double, y double, first_x double, first_y double")
    per_cluster = stretches.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "size", "x", "y", "first_x", "first_y"))).alias("_s"),
        F.sum("size").alias("size"))

    def folded(axis: str) -> Column:
        # Starting at the first point and moving halfway to it changes nothing.
        return F.aggregate("_s", F.col("_s")[0][f"first_{axis}"],
                           lambda centre, s: centre * F.pow(F.lit(0.5), s["size"]) + s[axis]).alias(axis)

    return per_cluster.select("cluster_id", folded("x"), folded("y"), "size")


def cluster_sizes(assigned: DataFrame, k: int) -> DataFrame:
    """``(cluster, size)`` for every label ``C1..Ck``, 0 for empty clusters."""
    spark = assigned.sparkSession
    counts = assigned.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"))
    labels = spark.range(1, k + 1).select(F.col("id").cast("int").alias("cluster_id"))
    return (labels.join(counts, "cluster_id", "left")
            .select(F.concat(F.lit("C"), F.col("cluster_id").cast("string")).alias("cluster"),
                    F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


@dataclass
class KMeansResult:
    """Final centres (after the last round) and the final assignment of every point."""

    centres: list[Centre]
    assigned: DataFrame
    rounds: int
    k: int

    def sizes(self) -> DataFrame:
        return cluster_sizes(self.assigned, self.k)

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        counts = update_mean(self.assigned).select("cluster_id", "size")
        frame = spark.createDataFrame([(c.cluster_id, c.x, c.y) for c in self.centres],
                                      "cluster_id int, x double, y double")
        return (frame.join(counts, "cluster_id", "left")
                .select("cluster_id", "x", "y", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


def _updated(assigned: DataFrame, update: str) -> list[Centre]:
    if update == "mean":
        frame = update_mean(assigned)
    elif update == "midpoint":
        frame = update_midpoint(assigned, ordered=True)
    else:
        raise ValueError(f"unknown update {update!r}; use 'mean' or 'midpoint'")
    return centres_from_frame(frame)


def kmeans(points: DataFrame, centres: list[Centre], rounds: int = 3,
           update: str = "mean") -> KMeansResult:
    """Run exactly ``rounds`` assign/update rounds from the given centres, then assign once more.

    ``points`` is persisted for the duration of the rounds; each round is one scan of
    the persisted points and one k-row aggregate.
    """
    kept = (in_load_order(points) if update == "midpoint" else spread(points)).persist(StorageLevel.MEMORY_AND_DISK)
    current = list(centres)
    for _ in range(rounds):
        current = _updated(assign(kept, current), update)
    kept.unpersist()
    return KMeansResult(centres=current, assigned=assign(points, current), rounds=rounds, k=len(centres))


def cost_by_k(points: DataFrame, most: int = 10, rounds: int = 3) -> DataFrame:
    """``(k, centres, sse)``: the squared distance left with 1 to ``most`` starting centres.

    Each k starts from the k smallest distinct ids and has its own rounds of the mean
    update; all of them run side by side in the same scans. A k above the number of distinct ids has no row.
    """
    first = _by_id(points).orderBy("id").limit(most).collect()
    starts = [(str(k), i, r["x"], r["y"]) for k in range(1, len(first) + 1) for i, r in enumerate(first[:k], start=1)]
    seeds = points.sparkSession.createDataFrame(starts, "Category string, cluster_id int, X double, Y double")
    numbers = F.explode(F.array(*[F.lit(str(k)) for k in range(1, len(first) + 1)]).cast("array<string>")).alias("Category")
    tried = kmeans_by_category(points.select(numbers, F.col("x").alias("X"), F.col("y").alias("Y")), seeds, rounds)
    return tried.groupBy(F.col("Category").cast("int").alias("k")).agg(
        F.count("x").cast("int").alias("centres"), F.sum("sse").alias("sse"))


def kmeans_until_stable(points: DataFrame, centres: list[Centre], update: str = "mean",
                        max_rounds: int = 10_000) -> KMeansResult:
    """Repeat rounds until round t assigns every point as round t-1 did (t >= 2).

    Every point keeps its last cluster beside it, so a round assigns each point once; points whose
    cluster changed are counted in the same aggregate that moves the centres. Every
    ``ROUNDS_A_STORE`` rounds the points are written to the shared folder, which bounds
    what a lost executor makes Spark repeat.
    """
    if update != "mean":
        raise ValueError("kmeans_until_stable supports the mean update")
    k = len(centres)
    held = spread(points.select("x", "y", F.lit(None).cast("int").alias("cluster_id")))
    current = list(centres)
    for t in range(1, max_rounds + 1):
        now = _nearest(F.col("x"), F.col("y"), current)["cluster_id"]
        assigned = held.select("x", "y", now.alias("cluster_id"), F.col("cluster_id").alias("_before"))
        assigned = stored(assigned, "assigned-points") if t % ROUNDS_A_STORE == 0 else assigned.persist(StorageLevel.MEMORY_AND_DISK)
        changed = F.lit(t == 1) | ~F.col("cluster_id").eqNullSafe(F.col("_before"))
        rows = collect_bounded(
            assigned.groupBy("cluster_id").agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count_if(changed).alias("_moved")),
            MAX_CENTRES, "centres")
        held.unpersist()
        held = assigned
        moved = sum(r["_moved"] for r in rows)
        nxt = sorted((Centre(int(r["cluster_id"]), float(r["x"]), float(r["y"]))
                      for r in rows if r["cluster_id"] is not None), key=lambda c: c.cluster_id)
        if t >= 2 and moved == 0:
            held.unpersist()
            return KMeansResult(centres=nxt, assigned=assign(points, current), rounds=t, k=k)
        current = nxt
    raise RuntimeError(f"assignments did not settle within {max_rounds} rounds")


def within_cluster_cost(assigned: DataFrame, centres: list[Centre]) -> DataFrame:
    """``(cluster_id, size, sse)``: points and squared planar distance to their centre.

    One row per centre; a centre without points has size 0 and sse 0.
    """
    arr = _centre_array(centres)
    own = F.filter(arr, lambda c: c["id"] == F.col("cluster_id"))
    centre = F.element_at(own, 1)
    costs = (assigned.where(F.col("cluster_id").isNotNull())
            .withColumn("_sq", squared_distance(F.col("x"), F.col("y"), centre["cx"], centre["cy"]))
            .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"), F.sum("_sq").alias("sse")))
    listed = assigned.sparkSession.createDataFrame([(c.cluster_id,) for c in centres], "cluster_id int")
    return listed.join(costs, "cluster_id", "left").select(
        "cluster_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), F.coalesce("sse", F.lit(0.0)).alias("sse"))


def kmeans_by_category(incidents: DataFrame, seeds: DataFrame, rounds: int = 3) -> DataFrame:
    """Cluster every category at once, each from its own seeds, with the mean update.

    ``seeds`` is ``(Category, cluster_id, X, Y)``. Per round, every point is joined to one
    row with its own category's centres and one aggregate by ``(Category,
    cluster_id)`` moves all centres of all categories together. Result:
    ``(Category, cluster_id, x, y, size, sse)`` per seed row, ``sse`` being the squared
    distance of its points; removed centres have null ``x``/``y``, size 0 and sse 0.
    """
    spark = incidents.sparkSession
    seed_rows = collect_bounded(seeds.select("Category", "cluster_id", "X", "Y").distinct(),
                                MAX_CENTRES, "seed centres")
    seed_keys = sorted({(r["Category"], int(r["cluster_id"])) for r in seed_rows})
    current: dict[str, list[Centre]] = {}
    for r in sorted(seed_rows, key=lambda r: r["cluster_id"]):
        current.setdefault(r["Category"], []).append(Centre(int(r["cluster_id"]), float(r["X"]), float(r["Y"])))
    categories = sorted(current)
    points = spread(incidents.where(F.col("Category").isin(categories) & F.col("X").isNotNull()
                                    & F.col("Y").isNotNull())
                    .select("Category", F.col("X").alias("x"), F.col("Y").alias("y"))
                    ).persist(StorageLevel.MEMORY_AND_DISK)

    def assigned_with(centres_by_cat: dict[str, list[Centre]]) -> DataFrame:
        # At most MAX_CENTRES centres, so the broadcast stays small.
        rows = [(cat, [(c.cluster_id, c.x, c.y) for c in centres]) for cat, centres in centres_by_cat.items()]
        centres = F.broadcast(spark.createDataFrame(rows, "Category string, centres array<struct<id:int,cx:double,cy:double>>"))
        x, y, most = F.col("x"), F.col("y"), max((len(c) for c in centres_by_cat.values()), default=0)
        if most <= EXPLICIT_CENTRES_LIMIT:
            columns = [F.get("centres", i) for i in range(most)]
            nearest = _nearest_of(x, y, [(c["id"], c["cx"], c["cy"]) for c in columns])
        else:
            nearest = nearest_centre(x, y, F.col("centres"))
        return points.join(centres, "Category").select("Category", "x", "y", nearest.alias("_a")) \
            .select("Category", "x", "y", "_a.cluster_id", "_a.distance")

    for _ in range(rounds):
        rows = collect_bounded(
            assigned_with(current).where(F.col("cluster_id").isNotNull())
            .groupBy("Category", "cluster_id").agg(F.avg("x").alias("x"), F.avg("y").alias("y")),
            MAX_CENTRES, "centres")
        nxt: dict[str, list[Centre]] = {cat: [] for cat in categories}
        for r in rows:
            nxt[r["Category"]].append(Centre(int(r["cluster_id"]), float(r["x"]), float(r["y"])))
        current = {cat: sorted(v, key=lambda c: c.cluster_id) for cat, v in nxt.items()}
    sizes = stored(assigned_with(current).where(F.col("cluster_id").isNotNull())
                   .groupBy("Category", "cluster_id").agg(
                       F.count(F.lit(1)).alias("size"), F.sum(F.col("distance") * F.col("distance")).alias("sse")),
                   "hotspot-sizes")
    points.unpersist()
    final = {(cat, c.cluster_id): c for cat, cs in current.items() for c in cs}
    table = spark.createDataFrame(
        [(cat, cid, final[(cat, cid)].x if (cat, cid) in final else None,
          final[(cat, cid)].y if (cat, cid) in final else None) for cat, cid in seed_keys],
        "Category string, cluster_id int, x double, y double")
    return (table.join(sizes, ["Category", "cluster_id"], "left")
            .select("Category", "cluster_id", "x", "y", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse")))
