"""Incident hygiene jobs over a folder of tables holding ``incidents`` and ``districts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators import incidents as inc
from bramble.operators.repeats import near_repeats
from bramble.session import stored, work_path
from bramble.sources.sinks import PartedTable
from bramble.sources.tables import INCIDENTS_SCHEMA, read_districts, read_incidents


def incidents_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.dedup(read_incidents(spark, tables_dir))


def incidents_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export into a stored current-incidents table and return that table."""
    table = PartedTable(spark, work_path(spark, "current-incidents"), "PdId", INCIDENTS_SCHEMA)
    table.merge(read_incidents(spark, tables_dir), inc.latest_versions)
    return table.read()


def incidents_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table the incident models should read: newest versions with district and weekday put right.

    Newest versions without a known district go to a quarantine table instead.
    """
    newest = inc.latest_versions(read_incidents(spark, tables_dir))
    judged = stored(inc.with_district(newest, read_districts(spark, tables_dir)), "incidents-judged")
    stored(judged.where("district IS NULL").drop("district"), "incidents-without-district")
    clean = judged.where("district IS NOT NULL").withColumn("PdDistrict", F.col("district"))
    return stored(clean.withColumn("DayOfWeek", inc.weekday_name(F.col("Dates"))).drop("district"), "incidents-clean")


def incident_near_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences that follow another of their category close by and within four weeks."""
    return near_repeats(read_incidents(spark, tables_dir))


def incidents_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every row version; failing rows are written to a quarantine table."""
    incidents = read_incidents(spark, tables_dir)
    districts = read_districts(spark, tables_dir)
    inc.quarantine(incidents, districts).write.parquet(work_path(spark, "incident-quarantine"))
    return inc.validate(incidents, districts)


def incident_distinct_addresses_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.distinct_addresses_approx(read_incidents(spark, tables_dir))


# Checking SQL (DuckDB dialect) over the raw ``incidents`` and ``districts`` tables.

DISTINCT_VERSIONS_SQL = """
SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY PdId, LoadedAt ORDER BY PdId) = 1
"""

LATEST_VERSIONS_SQL = """
SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY PdId ORDER BY LoadedAt DESC) = 1
"""

APPLIED_CHANGES_SQL = """
WITH v AS (SELECT NULL::BIGINT AS change_id, false AS withdrawn, * FROM incidents
           UNION ALL BY NAME SELECT * FROM incident_changes),
  n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY PdId ORDER BY LoadedAt DESC, change_id DESC NULLS LAST) = 1)
SELECT * EXCLUDE (change_id, withdrawn) FROM n WHERE NOT withdrawn
"""

NEAR_REPEATS_SQL = """
WITH o AS (SELECT * FROM (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY PdId ORDER BY LoadedAt DESC) = 1)
           WHERE X IS NOT NULL AND Y IS NOT NULL)
SELECT b.PdId, b.Category, b.Dates, a.PdId AS prior_PdId, a.Dates AS prior_Dates, sqrt((a.X - b.X) ** 2 + (a.Y - b.Y) ** 2) AS distance
FROM o a JOIN o b ON a.Category = b.Category AND a.IncidntNum <> b.IncidntNum AND a.Dates < b.Dates
  AND a.Dates >= b.Dates - INTERVAL 672 HOUR AND round(sqrt((a.X - b.X) ** 2 + (a.Y - b.Y) ** 2), 9) <= 0.005
QUALIFY row_number() OVER (PARTITION BY b.PdId ORDER BY a.Dates DESC, a.PdId DESC) = 1
"""

ROW_PROBLEMS_SQL = """
WITH v AS (SELECT * FROM incidents
           QUALIFY row_number() OVER (PARTITION BY PdId, LoadedAt ORDER BY PdId) = 1),
  p AS (
    SELECT PdId, LoadedAt, list_filter([
        CASE WHEN X IS NULL OR Y IS NULL THEN 'no_point' END,
        CASE WHEN PdDistrict IS NULL OR PdDistrict NOT IN (SELECT PdDistrict FROM districts)
             THEN 'unknown_district' END,
        CASE WHEN DayOfWeek IS NULL OR DayOfWeek NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday',
             'Friday', 'Saturday', 'Sunday') THEN 'bad_day' END], lambda x: x IS NOT NULL) AS problems
    FROM v)
SELECT PdId, LoadedAt, problems, len(problems) = 0 AS valid FROM p
"""

CLEAN_INCIDENTS_SQL = r"""
WITH d AS (SELECT upper(regexp_replace(PdDistrict, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS k, PdDistrict AS code
           FROM districts QUALIFY row_number() OVER (PARTITION BY k ORDER BY district_id) = 1),
  v AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY PdId ORDER BY LoadedAt DESC) = 1)
SELECT v.* REPLACE (d.code AS PdDistrict, dayname(timezone('UTC', Dates)) AS DayOfWeek)
FROM v JOIN d ON upper(regexp_replace(v.PdDistrict, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = d.k
"""

DAILY_OFFENCES_SQL = """
WITH latest AS (SELECT * FROM incidents
                QUALIFY row_number() OVER (PARTITION BY PdId ORDER BY LoadedAt DESC) = 1)
SELECT CAST(timezone('UTC', Dates) AS DATE) AS day, Category AS category, count(*)::BIGINT AS offences
FROM latest GROUP BY 1, 2
"""
