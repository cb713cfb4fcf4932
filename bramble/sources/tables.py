"""Declared schemas and readers for the job input tables.

Every reader applies the declared schema instead of trusting the file's, so a
producer that changes a column type fails the scan instead of silently changing
results, and Spark can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bramble.session import table_path

INCIDENTS_SCHEMA = T.StructType([
    T.StructField("PdId", T.LongType()),
    T.StructField("IncidntNum", T.LongType()),
    T.StructField("Dates", T.TimestampType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Descript", T.StringType()),
    T.StructField("DayOfWeek", T.StringType()),
    T.StructField("PdDistrict", T.StringType()),
    T.StructField("Resolution", T.StringType()),
    T.StructField("Address", T.StringType()),
    T.StructField("X", T.DoubleType()),
    T.StructField("Y", T.DoubleType()),
    T.StructField("LoadedAt", T.TimestampType()),
])

#: Versions of incident rows and withdrawals of them, in the order in which they were sent.
INCIDENT_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("withdrawn", T.BooleanType()),
    *INCIDENTS_SCHEMA.fields,
])

WIKI_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

YX_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

DISTRICTS_SCHEMA = T.StructType([
    T.StructField("district_id", T.IntegerType()),
    T.StructField("PdDistrict", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("area_km2", T.DoubleType()),
])

START_CENTRES_SCHEMA = T.StructType([
    T.StructField("Category", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("X", T.DoubleType()),
    T.StructField("Y", T.DoubleType()),
])

SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "incident_changes": INCIDENT_CHANGES_SCHEMA,
    "wiki_lines": WIKI_LINES_SCHEMA,
    "yx_lines": YX_LINES_SCHEMA,
    "yx_wide_lines": YX_LINES_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "start_centres": START_CENTRES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def read_wiki_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_lines")


def read_yx_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yx_lines")


def read_yx_wide_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yx_wide_lines")


def read_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "districts")


def read_start_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "start_centres")
