"""Incident category prediction jobs over a folder of tables holding ``incidents``.

Standard query: district ``CENTRAL``, weekday ``Tuesday``, ``alpha = 1.0`` and a
vocabulary of 17 (ten districts plus seven weekdays).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from bramble.operators import bayes
from bramble.session import work_path
from bramble.sources.tables import read_districts, read_incidents

DISTRICT = "CENTRAL"
DAY = "Tuesday"
HOLDOUT_SPLIT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def crime_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most likely categories under the project's own scoring formula."""
    return bayes.predict_top(read_incidents(spark, tables_dir), DISTRICT, DAY, alpha=1.0,
                             vocabulary=17.0, formula="reference", k=3)


def nb_top3_laplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bayes.predict_top(read_incidents(spark, tables_dir), DISTRICT, DAY, alpha=1.0,
                             vocabulary=17.0, formula="laplace", k=3)


def nb_top3_data_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most likely categories, the vocabulary being the districts and weekdays that occur."""
    return bayes.predict_top(read_incidents(spark, tables_dir), DISTRICT, DAY, alpha=1.0, vocabulary=None,
                             formula="laplace", k=3)


def nb_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bayes.class_counts(read_incidents(spark, tables_dir))


def nb_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bayes.class_priors(read_incidents(spark, tables_dir))


def nb_conditional_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bayes.conditional_counts(read_incidents(spark, tables_dir), DISTRICT, DAY)


def nb_joined_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bayes.joined_counts(read_incidents(spark, tables_dir), DISTRICT, DAY)


def nb_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bayes.scores(read_incidents(spark, tables_dir), DISTRICT, DAY, alpha=1.0, vocabulary=17.0)


def nb_top3_all_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bayes.top_for_all_cells(read_incidents(spark, tables_dir), read_districts(spark, tables_dir))


def nb_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the count model, store it as a table and return the stored table."""
    path = work_path(spark, "nb-count-model")
    bayes.count_model(read_incidents(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def nb_holdout_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bayes.holdout_hit_rate(read_incidents(spark, tables_dir), HOLDOUT_SPLIT)


# Checking SQL (DuckDB dialect) for the jobs above, over the raw ``incidents`` and
# ``districts`` tables, used to check the Spark results.

_COUNTS_CTE = """
WITH c AS (
  SELECT Category AS category, count(*)::BIGINT AS n,
         count_if(PdDistrict = 'CENTRAL')::BIGINT AS n_d,
         count_if(DayOfWeek = 'Tuesday')::BIGINT AS n_w
  FROM incidents GROUP BY Category
), t AS (SELECT count(*)::BIGINT AS total FROM incidents)
"""

_REFERENCE_SCORE = """(CASE WHEN n_d > 0 THEN (n_d + 1.0e0) / n ELSE 0.0e0 END)
  * (CASE WHEN n_w > 0 THEN (n_w + 1.0e0) / n ELSE 0.0e0 END)
  * (n::DOUBLE / total + 1.0e0 * 17.0e0)"""

_LAPLACE_SCORE = """(n_d + 1.0e0) / (n + 1.0e0 * 17.0e0) * ((n_w + 1.0e0) / (n + 1.0e0 * 17.0e0))
  * (n::DOUBLE / total)"""

CLASS_COUNTS_SQL = "SELECT Category AS category, count(*)::BIGINT AS n FROM incidents GROUP BY Category"

CLASS_PRIORS_SQL = """
SELECT Category AS category, count(*)::BIGINT AS n,
       (SELECT count(*) FROM incidents)::BIGINT AS total,
       count(*)::DOUBLE / (SELECT count(*) FROM incidents) AS prior
FROM incidents GROUP BY Category
"""

CONDITIONAL_COUNTS_SQL = """
SELECT 'PdDistrict' AS feature, 'CENTRAL' AS value, Category AS category, count(*)::BIGINT AS cnt
FROM incidents WHERE PdDistrict = 'CENTRAL' GROUP BY Category
UNION ALL
SELECT 'DayOfWeek' AS feature, 'Tuesday' AS value, Category AS category, count(*)::BIGINT AS cnt
FROM incidents WHERE DayOfWeek = 'Tuesday' GROUP BY Category
"""

JOINED_COUNTS_SQL = _COUNTS_CTE + """
SELECT category, n, n::DOUBLE / total AS prior, n_d AS n_district, n_w AS n_day FROM c, t
"""

BOTH_SCORES_SQL = _COUNTS_CTE + f"""
SELECT category, {_REFERENCE_SCORE} AS score_reference, {_LAPLACE_SCORE} AS score_laplace FROM c, t
"""

OWN_FORMULA_TOP3_SQL = _COUNTS_CTE + f"""
SELECT row_number() OVER (ORDER BY score DESC, category)::INTEGER AS position, category, score
FROM (SELECT category, {_REFERENCE_SCORE} AS score FROM c, t)
QUALIFY position <= 3
"""

LAPLACE_TOP3_SQL = _COUNTS_CTE + f"""
SELECT row_number() OVER (ORDER BY score DESC, category)::INTEGER AS position, category, score
FROM (SELECT category, {_LAPLACE_SCORE} AS score FROM c, t)
QUALIFY position <= 3
"""

COUNT_MODEL_SQL = """
SELECT Category AS category, 'PdDistrict' AS feature, PdDistrict AS value, count(*)::BIGINT AS cnt
FROM incidents WHERE PdDistrict IS NOT NULL GROUP BY Category, PdDistrict
UNION ALL
SELECT Category, 'DayOfWeek', DayOfWeek, count(*)::BIGINT
FROM incidents WHERE DayOfWeek IS NOT NULL GROUP BY Category, DayOfWeek
UNION ALL
SELECT Category, '*', '*', count(*)::BIGINT FROM incidents GROUP BY Category
"""

_CELL_SCORES = """
  cls AS (SELECT Category AS category, count(*)::BIGINT AS n FROM {train} GROUP BY 1),
  tot AS (SELECT count(*)::BIGINT AS total FROM {train}),
  dc AS (SELECT Category AS category, PdDistrict, count(*)::BIGINT AS n_d FROM {train} GROUP BY 1, 2),
  wc AS (SELECT Category AS category, DayOfWeek, count(*)::BIGINT AS n_w FROM {train} GROUP BY 1, 2),
  scored AS (
    SELECT cells.PdDistrict, cells.DayOfWeek, cls.category,
           (coalesce(n_d, 0) + 1.0e0) / (n + 1.0e0 * 17.0e0)
             * ((coalesce(n_w, 0) + 1.0e0) / (n + 1.0e0 * 17.0e0)) * (n::DOUBLE / total) AS score
    FROM cells CROSS JOIN cls CROSS JOIN tot
    LEFT JOIN dc ON dc.category = cls.category AND dc.PdDistrict = cells.PdDistrict
    LEFT JOIN wc ON wc.category = cls.category AND wc.DayOfWeek = cells.DayOfWeek),
  top AS (
    SELECT PdDistrict, DayOfWeek,
           row_number() OVER (PARTITION BY PdDistrict, DayOfWeek ORDER BY score DESC, category)::INTEGER
             AS position, category, score
    FROM scored QUALIFY position <= 3)
"""

ALL_CELLS_TOP3_SQL = """
WITH days AS (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday',
                             'Sunday']) AS DayOfWeek),
  cells AS (SELECT d.PdDistrict, days.DayOfWeek FROM districts d CROSS JOIN days),
""" + _CELL_SCORES.format(train="incidents") + """
SELECT PdDistrict, DayOfWeek, position, category, score FROM top
"""

HOLDOUT_HIT_RATE_SQL = """
WITH train AS (SELECT * FROM incidents WHERE Dates < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
  test AS (SELECT * FROM incidents WHERE Dates >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
           AND PdDistrict IS NOT NULL AND DayOfWeek IS NOT NULL),
  cells AS (SELECT DISTINCT PdDistrict, DayOfWeek FROM test),
""" + _CELL_SCORES.format(train="train") + """
SELECT count(*)::BIGINT AS test_rows,
       count_if(top.category IS NOT NULL)::BIGINT AS hits,
       count_if(top.category IS NOT NULL)::DOUBLE / count(*) AS hit_rate
FROM test LEFT JOIN top ON top.PdDistrict = test.PdDistrict AND top.DayOfWeek = test.DayOfWeek
  AND top.category = test.Category
"""
