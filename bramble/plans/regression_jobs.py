"""Least-squares jobs over a folder of tables holding ``yx_lines`` (one problem per file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.operators import regression as ols
from bramble.session import stored
from bramble.sources.tables import read_yx_lines, read_yx_wide_lines


def linreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: fit every file, quarantine bad lines, write the coefficients."""
    lines = read_yx_lines(spark, tables_dir)
    sums = stored(ols.normal_equations(lines), "linreg-sums")
    stored(ols.rejected_lines(lines, sums.select("file", "width").distinct()), "linreg-quarantine")
    return stored(ols.solve(sums).select("file", "idx", "term", "coefficient"), "linreg-coefficients")


def ols_fit_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of every file with many features per line."""
    return ols.fit(read_yx_wide_lines(spark, tables_dir))


def linreg_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each file's fit predicts unseen lines, by five folds."""
    return ols.cross_validation(read_yx_lines(spark, tables_dir), folds=5)


def linreg_coefficient_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard error and t value of every coefficient of every file's fit."""
    return ols.coefficient_errors(read_yx_lines(spark, tables_dir))


def yx_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ols.parse_lines(read_yx_lines(spark, tables_dir))


def yx_lines_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with their reason, written as a quarantine table and read back."""
    return stored(ols.rejected_lines(read_yx_lines(spark, tables_dir)), "yx-quarantine")


def ols_design(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ols.add_intercept(ols.parse_lines(read_yx_lines(spark, tables_dir)))


def ols_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ols.normal_equations(read_yx_lines(spark, tables_dir)).where("j >= 0").select("file", "i", "j", "value")


def ols_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ols.normal_equations(read_yx_lines(spark, tables_dir)).where("j = -1").select("file", "i", "value")


def ols_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_yx_lines(spark, tables_dir)
    return ols.predictions(ols.numeric_design(lines), stored(ols.fit(lines), "fit-coefficients"))


def ols_fit_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ols.fit_quality(read_yx_lines(spark, tables_dir))


# Checking SQL (DuckDB dialect) over the raw ``yx_lines`` table.

_CLASSIFIED_CTE = r"""
WITH f AS (
  SELECT line_id, file, line,
         list_transform(string_split(line, ','), lambda s: regexp_replace(s, '^[ \t\r]+|[ \t\r]+$', '', 'g'))
           AS fields,
         regexp_full_match(line, '[\x00-\x20]*') AS blank
  FROM yx_lines),
g AS (
  SELECT *, len(fields) AS nfields,
         list_transform(fields, lambda s: CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                          AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END) AS vals
  FROM f),
h AS (SELECT *, list_count(vals) = len(vals) AS all_numeric FROM g),
w AS (
  SELECT file, nfields AS width FROM (
    SELECT file, nfields, count(*) AS k FROM h WHERE NOT blank AND all_numeric GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY file ORDER BY k DESC, nfields DESC) = 1),
r AS (
  SELECT h.*, CASE WHEN blank THEN 'blank' WHEN NOT all_numeric THEN 'not_numeric'
                   WHEN w.width IS NULL OR nfields <> w.width THEN 'wrong_width' END AS reason
  FROM h LEFT JOIN w USING (file))
"""

PARSED_LINES_SQL = _CLASSIFIED_CTE + """
SELECT line_id, file, vals[1] AS label, vals[2:] AS features FROM r WHERE reason IS NULL
"""

REJECTED_LINES_SQL = _CLASSIFIED_CTE + """
SELECT line_id, file, line, reason FROM r WHERE reason IS NOT NULL
"""

DESIGN_ROWS_SQL = _CLASSIFIED_CTE + """
SELECT line_id, file, vals[1] AS label, [1.0e0] || vals[2:] AS design FROM r WHERE reason IS NULL
"""

CROSS_PRODUCTS_SQL = _CLASSIFIED_CTE + """, d AS (SELECT file, vals[1] AS label, [1.0e0] || vals[2:] AS design
  FROM r WHERE reason IS NULL)
SELECT file, (i - 1)::INTEGER AS i, (j - 1)::INTEGER AS j, sum(design[i] * design[j]) AS value
FROM d, generate_series(1, len(design)) AS a(i), generate_series(1, len(design)) AS b(j)
GROUP BY file, i, j
"""

MOMENTS_SQL = _CLASSIFIED_CTE + """, d AS (SELECT file, vals[1] AS label, [1.0e0] || vals[2:] AS design
  FROM r WHERE reason IS NULL)
SELECT file, (i - 1)::INTEGER AS i, sum(design[i] * label) AS value
FROM d, generate_series(1, len(design)) AS a(i)
GROUP BY file, i
"""
