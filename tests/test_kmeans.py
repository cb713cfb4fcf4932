import pytest
from pyspark.sql import functions as F

from bramble.operators import kmeans
from fixtures import incidents_df


def theft_points(spark, keep_order=True):
    return kmeans.incident_points(incidents_df(spark), "THEFT", keep_order=keep_order)


def first_two(spark):
    return kmeans.centres_from_frame(kmeans.seeds_first(theft_points(spark), 2))


def test_first_seeds_and_tie_to_highest_id(spark):
    seeds = first_two(spark)
    assert [(c.cluster_id, c.x, c.y) for c in seeds] == [(1, 0.0, 0.0), (2, 10.0, 0.0)]
    assigned = {r.id: r.cluster_id for r in kmeans.assign(theft_points(spark), seeds).collect()}
    assert assigned[4] == 2
    sizes = {r.cluster: r.size for r in kmeans.cluster_sizes(kmeans.assign(theft_points(spark), seeds), 2).collect()}
    assert sizes == {"C1": 3, "C2": 3}


@pytest.mark.parametrize("rounds", [1, 3])
def test_mean_rounds(spark, rounds):
    result = kmeans.kmeans(theft_points(spark), first_two(spark), rounds, "mean")
    got = {c.cluster_id: (c.x, c.y) for c in result.centres}
    assert got[1] == pytest.approx((2 / 3, 4 / 3))
    assert got[2] == pytest.approx((9.0, 4 / 3))
    assert {r.cluster: r.size for r in result.sizes().collect()} == {"C1": 3, "C2": 3}


@pytest.mark.parametrize("rounds,c1,c2", [(1, (0.5, 2.0), (9.75, 2.0)), (3, (1.5, 2.0), (11.0, 2.0))])
def test_midpoint_rounds(spark, rounds, c1, c2):
    result = kmeans.kmeans(theft_points(spark), first_two(spark), rounds, "midpoint")
    got = {c.cluster_id: (c.x, c.y) for c in result.centres}
    assert got[1] == pytest.approx(c1)
    assert got[2] == pytest.approx(c2)
    assert {r.cluster: r.size for r in result.sizes().collect()} == {"C1": 4, "C2": 2}


def test_midpoint_depends_on_order_not_partitioning(spark):
    pts = spark.range(1, 301).select(F.col("id"), (F.col("id") % 17).cast("double").alias("x"),
                                     (F.col("id") % 5).cast("double").alias("y"),
                                     F.lit(None).cast("timestamp").alias("LoadedAt"))
    seeds = [kmeans.Centre(1, 0.0, 0.0)]
    fold_x = fold_y = None
    for i in range(1, 301):
        x, y = float(i % 17), float(i % 5)
        fold_x, fold_y = (x, y) if fold_x is None else ((fold_x + x) / 2, (fold_y + y) / 2)
    for parts in (1, 3, 11):
        row = kmeans.update_midpoint(kmeans.assign(pts.repartition(parts), seeds)).first()
        assert (row.x, row.y) == pytest.approx((fold_x, fold_y), rel=1e-12)
        assert row.size == 300


def test_coincident_point_takes_lowest_matching_centre(spark):
    pts = spark.createDataFrame([(1, 1.0000001, 2.0), (2, 5.0, 5.0)], "id long, x double, y double")
    centres = [kmeans.Centre(1, 9.0, 9.0), kmeans.Centre(2, 1.0, 2.0), kmeans.Centre(3, 1.0, 2.0)]
    got = {r.id: r.cluster_id for r in kmeans.assign(pts, centres).collect()}
    assert got[1] == 2


def test_empty_centre_is_removed_and_reported_zero(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0)], "id long, x double, y double")
    centres = [kmeans.Centre(1, 0.0, 0.0), kmeans.Centre(2, 100.0, 100.0)]
    result = kmeans.kmeans(pts, centres, 2)
    assert [c.cluster_id for c in result.centres] == [1]
    assert {r.cluster: r.size for r in result.sizes().collect()} == {"C1": 2, "C2": 0}


def test_random_seeds_are_reproducible_and_distinct(spark):
    pts = spark.range(1, 200).select(F.col("id"), F.col("id").cast("double").alias("x"),
                                     F.lit(0.0).alias("y"), F.current_timestamp().alias("LoadedAt"))
    pts = pts.unionByName(pts)
    a = [r.id for r in kmeans.seeds_random(pts, 5, seed=7).collect()]
    b = [r.id for r in kmeans.seeds_random(pts, 5, seed=7).collect()]
    c = [r.id for r in kmeans.seeds_random(pts, 5, seed=8).collect()]
    assert a == b and a[0] == 1 and len(set(a)) == 5
    assert a != c
    with pytest.raises(ValueError):
        kmeans.seeds_random(pts.where("id < 3"), 5)


def test_until_stable_and_cost_law(spark):
    result = kmeans.kmeans_until_stable(theft_points(spark, keep_order=False), first_two(spark))
    assert result.rounds >= 2
    cost = {r.cluster_id: r.sse for r in kmeans.within_cluster_cost(result.assigned, result.centres).collect()}
    before = kmeans.within_cluster_cost(result.assigned, [kmeans.Centre(1, 0.0, 0.0), kmeans.Centre(2, 10.0, 0.0)])
    assert sum(cost.values()) <= sum(r.sse for r in before.collect()) + 1e-9


def test_all_categories_match_single_runs(spark):
    df = incidents_df(spark)
    seeds = spark.createDataFrame([("THEFT", 1, 0.0, 0.0), ("THEFT", 2, 10.0, 0.0), ("ASSAULT", 1, 0.0, 0.0),
                                   ("NOPE", 1, 0.0, 0.0)], "Category string, cluster_id int, X double, Y double")
    got = {(r.Category, r.cluster_id): (r.x, r.y, r.size) for r in kmeans.kmeans_by_category(df, seeds, 3).collect()}
    single = kmeans.kmeans(kmeans.incident_points(df, "THEFT"), kmeans.start_centres(seeds, "THEFT"), 3)
    for c in single.centres:
        assert got[("THEFT", c.cluster_id)][:2] == pytest.approx((c.x, c.y))
    assert got[("ASSAULT", 1)][2] == 3
    assert got[("NOPE", 1)] == (None, None, 0)


def test_explicit_and_array_assignment_agree(spark):
    pts = spark.range(0, 3000).select(
        F.col("id"), ((F.col("id") * 7919) % 1000 / 100.0).alias("x"), ((F.col("id") * 104729) % 1000 / 100.0).alias("y"))
    centres = [kmeans.Centre(i, float(i % 10), float((i * 3) % 10)) for i in range(1, 13)]
    centres.append(kmeans.Centre(13, 1.0, 3.0))
    explicit = pts.select("id", kmeans.nearest_centre_explicit(F.col("x"), F.col("y"), centres).alias("a"))
    array = pts.select("id", kmeans.nearest_centre(F.col("x"), F.col("y"), kmeans._centre_array(centres)).alias("b"))
    joined = explicit.join(array, "id").collect()
    assert len(joined) == 3000
    assert all(r.a.cluster_id == r.b.cluster_id and r.a.distance == r.b.distance for r in joined)


def test_first_seeds_use_earliest_version_and_need_enough_ids(spark):
    from datetime import datetime, timedelta, timezone

    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(5, 9.0, 9.0, t0 + timedelta(days=1)), (5, 1.0, 1.0, t0), (5, 1.0, 1.0, t0),
            (7, 2.0, 2.0, t0), (3, 3.0, 3.0, t0 + timedelta(days=2)), (3, 4.0, 4.0, t0 + timedelta(days=3))]
    pts = spark.createDataFrame(rows, "id long, x double, y double, LoadedAt timestamp")
    got = [(r.cluster_id, r.id, r.x, r.y) for r in kmeans.seeds_first(pts, 2).collect()]
    assert got == [(1, 3, 3.0, 3.0), (2, 5, 1.0, 1.0)]
    with pytest.raises(ValueError):
        kmeans.seeds_first(pts, 4)


def test_cost_lists_centres_without_points(spark):
    assigned = spark.createDataFrame([(1, 3.0, 4.0, 1)], "id int, x double, y double, cluster_id int")
    rows = kmeans.within_cluster_cost(assigned, [kmeans.Centre(1, 0.0, 0.0), kmeans.Centre(2, 9.0, 9.0)]).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 25.0), (2, 0, 0.0)]


def test_cost_by_k(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 2.0, 0.0), (2, 2.0, 0.0), (9, 11.0, 0.0)], "id long, x double, y double")
    got = [tuple(r) for r in kmeans.cost_by_k(pts, 10).orderBy("k").collect()]
    assert got[0] == (1, 1, pytest.approx(sum((x - 3.75) ** 2 for x in (0, 2, 2, 11))))
    assert got[-1][:2] == (3, 3) and got[-1][2] == pytest.approx(0)


def test_no_cached_points_stay(spark):
    spark.catalog.clearCache()
    kmeans.kmeans(theft_points(spark), first_two(spark), 2, "midpoint").sizes().collect()
    kmeans.kmeans_until_stable(theft_points(spark), first_two(spark))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
