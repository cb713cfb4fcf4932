"""Hotspot clustering jobs over a folder of tables holding ``incidents`` and ``start_centres``.

Standard job: category ``THEFT`` from its five starting centres, three rounds of the
mean update. The project's example run uses ``GAMBLING`` with three centres and the
running-midpoint update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.operators import incidents as inc
from bramble.operators import kmeans
from bramble.session import work_path
from bramble.sources.tables import read_incidents, read_start_centres

CATEGORY = "THEFT"
EXAMPLE_CATEGORY = "GAMBLING"
ROUNDS = 3
RANDOM_SEED = 20160501


def _points(spark: SparkSession, tables_dir: str, category: str, keep_order: bool = False) -> DataFrame:
    return kmeans.incident_points(read_incidents(spark, tables_dir), category, keep_order=keep_order)


def _seeds(spark: SparkSession, tables_dir: str, category: str) -> list[kmeans.Centre]:
    return kmeans.start_centres(read_start_centres(spark, tables_dir), category)


def _standard_run(spark: SparkSession, tables_dir: str) -> kmeans.KMeansResult:
    return kmeans.kmeans(_points(spark, tables_dir, CATEGORY), _seeds(spark, tables_dir, CATEGORY), ROUNDS)


def _midpoint_run(spark: SparkSession, tables_dir: str) -> kmeans.KMeansResult:
    points = _points(spark, tables_dir, EXAMPLE_CATEGORY, keep_order=True)
    return kmeans.kmeans(points, _seeds(spark, tables_dir, EXAMPLE_CATEGORY), ROUNDS, update="midpoint")


def incident_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir, CATEGORY)


def incidents_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.category_points_sql(spark, read_incidents(spark, tables_dir), EXAMPLE_CATEGORY)


def incidents_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.filter_incidents(read_incidents(spark, tables_dir), ["GAMBLING", "ARSON"])


def kmeans_seeds_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans.seeds_first(_points(spark, tables_dir, EXAMPLE_CATEGORY, keep_order=True), 3)


def kmeans_seeds_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans.seeds_random(_points(spark, tables_dir, EXAMPLE_CATEGORY, keep_order=True), 3, RANDOM_SEED)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans.assign(_points(spark, tables_dir, CATEGORY), _seeds(spark, tables_dir, CATEGORY))


def kmeans_update_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    assigned = kmeans.assign(_points(spark, tables_dir, CATEGORY), _seeds(spark, tables_dir, CATEGORY))
    return kmeans.update_mean(assigned)


def kmeans_update_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _points(spark, tables_dir, CATEGORY, keep_order=True)
    return kmeans.update_midpoint(kmeans.assign(points, _seeds(spark, tables_dir, CATEGORY)))


def kmeans_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeds = _seeds(spark, tables_dir, CATEGORY)
    return kmeans.cluster_sizes(kmeans.assign(_points(spark, tables_dir, CATEGORY), seeds), len(seeds))


def crime_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole hotspot job: cluster sizes C1..Ck after three rounds, written as a table."""
    sizes = _standard_run(spark, tables_dir).sizes()
    path = work_path(spark, "hotspot-sizes")
    sizes.write.parquet(path)
    return spark.read.parquet(path)


def crime_hotspots_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _midpoint_run(spark, tables_dir).sizes()


def crime_hotspots_random_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotspot job started from the first point plus seeded random points (k = 3)."""
    points = _points(spark, tables_dir, EXAMPLE_CATEGORY, keep_order=True)
    seeds = kmeans.centres_from_frame(kmeans.seeds_random(points, 3, RANDOM_SEED))
    return kmeans.kmeans(points, seeds, ROUNDS).sizes()


def hotspot_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standard_run(spark, tables_dir).centres_frame(spark)


def hotspot_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its final hotspot, written as a table and read back."""
    result = _standard_run(spark, tables_dir)
    path = work_path(spark, "hotspot-assignments")
    result.assigned.select("id", "x", "y", "cluster_id").write.parquet(path)
    return spark.read.parquet(path)


def hotspot_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = _standard_run(spark, tables_dir)
    return kmeans.within_cluster_cost(result.assigned, result.centres)


def hotspot_midpoint_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centres and sizes of the running-midpoint run on the example category."""
    return _midpoint_run(spark, tables_dir).centres_frame(spark)


def hotspot_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much squared distance is left with 1 to 10 hotspots, to choose their number by."""
    return kmeans.cost_by_k(_points(spark, tables_dir, CATEGORY, keep_order=True), 10, ROUNDS)


def hotspots_all_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans.kmeans_by_category(read_incidents(spark, tables_dir),
                                     read_start_centres(spark, tables_dir), ROUNDS).drop("sse")


def kmeans_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    result = kmeans.kmeans_until_stable(_points(spark, tables_dir, CATEGORY), _seeds(spark, tables_dir, CATEGORY))
    return result.centres_frame(spark).withColumn("rounds", F.lit(result.rounds).cast("int"))


# Checking SQL (DuckDB dialect) over the raw ``incidents`` and ``start_centres``
# tables. The fixed rounds are unrolled into a chain of CTEs: ``a<t>`` assigns every
# point to the centres ``c<t-1>`` and ``c<t>`` moves them.

def _assign_sql(points: str, centres: str, keys: str = "") -> str:
    on = " AND ".join(f"p.{k} = c.{k}" for k in keys.split(",") if k) or "TRUE"
    hit = "(round(p.x, 6) = round(c.cx, 6) AND round(p.y, 6) = round(c.cy, 6))"
    dist = "sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy))"
    return f"""SELECT p.*, c.cluster_id, {dist} AS distance FROM {points} p JOIN {centres} c ON {on}
    QUALIFY row_number() OVER (PARTITION BY p.rid ORDER BY {hit} DESC,
      CASE WHEN {hit} THEN c.cluster_id END ASC NULLS LAST, {dist} ASC, c.cluster_id DESC) = 1"""


def _update_sql(assigned: str, update: str, keys: str = "") -> str:
    group = ", ".join([k for k in keys.split(",") if k] + ["cluster_id"])
    if update == "mean":
        return f"SELECT {group}, avg(x) AS cx, avg(y) AS cy, count(*)::BIGINT AS size FROM {assigned} GROUP BY {group}"
    weight = "pow(2.0e0, -least(r, n - 1))"
    return f"""SELECT {group}, sum(x * {weight}) AS cx, sum(y * {weight}) AS cy, max(n)::BIGINT AS size FROM (
      SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY id DESC, LoadedAt DESC) AS r,
             count(*) OVER (PARTITION BY {group}) AS n FROM {assigned}) GROUP BY {group}"""


def kmeans_rounds_sql(category: str | None, rounds: int, update: str = "mean") -> str:
    """CTE chain: ``pts``, ``c0`` .. ``c<rounds>`` and ``a1`` .. ``a<rounds+1>``.

    With ``category`` None every category is clustered, each from its own seeds."""
    keys = "" if category else "Category"
    where = f"Category = '{category}' AND " if category else ""
    ctes = [
        f"""pts AS (SELECT row_number() OVER () AS rid, Category, PdId AS id, X AS x, Y AS y, LoadedAt
          FROM incidents WHERE {where}X IS NOT NULL AND Y IS NOT NULL)""",
        f"c0 AS (SELECT Category, cluster_id, X AS cx, Y AS cy FROM start_centres"
        + (f" WHERE Category = '{category}')" if category else ")"),
    ]
    for t in range(1, rounds + 2):
        ctes.append(f"a{t} AS ({_assign_sql('pts', f'c{t - 1}', keys)})")
        if t <= rounds:
            ctes.append(f"c{t} AS ({_update_sql(f'a{t}', update, keys)})")
    return "WITH " + ",\n".join(ctes) + "\n"


CATEGORY_POINTS_SQL = "SELECT PdId, X, Y FROM incidents WHERE Category = 'GAMBLING'"

CATEGORY_FILTER_SQL = "SELECT * FROM incidents WHERE Category IN ('GAMBLING', 'ARSON')"

THEFT_POINTS_SQL = """
SELECT PdId AS id, X AS x, Y AS y FROM incidents WHERE Category = 'THEFT' AND X IS NOT NULL AND Y IS NOT NULL
"""

FIRST_SEEDS_SQL = """
WITH p AS (SELECT PdId AS id, X AS x, Y AS y FROM incidents
           WHERE Category = 'GAMBLING' AND X IS NOT NULL AND Y IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY PdId ORDER BY LoadedAt) = 1)
SELECT row_number() OVER (ORDER BY id)::INTEGER AS cluster_id, id, x, y FROM p
QUALIFY cluster_id <= 3
"""

START_ASSIGNMENT_SQL = kmeans_rounds_sql("THEFT", 0) + """
SELECT id, x, y, cluster_id, distance FROM a1
"""

FIRST_MEAN_UPDATE_SQL = kmeans_rounds_sql("THEFT", 1) + """
SELECT cluster_id, cx AS x, cy AS y, size FROM c1
"""

FIRST_MIDPOINT_UPDATE_SQL = kmeans_rounds_sql("THEFT", 1, "midpoint") + """
SELECT cluster_id, cx AS x, cy AS y, size FROM c1
"""

START_CLUSTER_SIZES_SQL = kmeans_rounds_sql("THEFT", 0) + """
SELECT 'C' || c0.cluster_id AS cluster, count(a1.rid)::BIGINT AS size
FROM c0 LEFT JOIN a1 ON a1.cluster_id = c0.cluster_id GROUP BY c0.cluster_id
"""

HOTSPOT_SIZES_SQL = kmeans_rounds_sql("THEFT", 3) + """
SELECT 'C' || c0.cluster_id AS cluster, count(a4.rid)::BIGINT AS size
FROM c0 LEFT JOIN a4 ON a4.cluster_id = c0.cluster_id GROUP BY c0.cluster_id
"""

MIDPOINT_HOTSPOT_SIZES_SQL = kmeans_rounds_sql("GAMBLING", 3, "midpoint") + """
SELECT 'C' || c0.cluster_id AS cluster, count(a4.rid)::BIGINT AS size
FROM c0 LEFT JOIN a4 ON a4.cluster_id = c0.cluster_id GROUP BY c0.cluster_id
"""

HOTSPOT_CENTRES_SQL = kmeans_rounds_sql("THEFT", 3) + """
SELECT c3.cluster_id, c3.cx AS x, c3.cy AS y, count(a4.rid)::BIGINT AS size
FROM c3 LEFT JOIN a4 ON a4.cluster_id = c3.cluster_id GROUP BY c3.cluster_id, c3.cx, c3.cy
"""

HOTSPOT_ASSIGNMENTS_SQL = kmeans_rounds_sql("THEFT", 3) + """
SELECT id, x, y, cluster_id FROM a4
"""

HOTSPOT_COST_SQL = kmeans_rounds_sql("THEFT", 3) + """
SELECT c3.cluster_id, count(a4.cluster_id)::BIGINT AS size,
       coalesce(sum((a4.x - c3.cx) * (a4.x - c3.cx) + (a4.y - c3.cy) * (a4.y - c3.cy)), 0) AS sse
FROM c3 LEFT JOIN a4 ON a4.cluster_id = c3.cluster_id GROUP BY c3.cluster_id
"""

ALL_CATEGORY_HOTSPOTS_SQL = kmeans_rounds_sql(None, 3) + """
SELECT c0.Category, c0.cluster_id, c3.cx AS x, c3.cy AS y, count(a4.rid)::BIGINT AS size
FROM c0 LEFT JOIN c3 ON c3.Category = c0.Category AND c3.cluster_id = c0.cluster_id
LEFT JOIN a4 ON a4.Category = c0.Category AND a4.cluster_id = c0.cluster_id
GROUP BY c0.Category, c0.cluster_id, c3.cx, c3.cy
"""
