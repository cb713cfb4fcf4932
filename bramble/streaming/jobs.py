"""Streaming jobs over a folder of tables: each reads its table as a stream, runs to the
end of the available input, and returns the table it maintains.

Sinks, state and checkpoints go to a fresh folder under the session's shared
checkpoint folder; calling the underlying ``stream_*`` function again with the same
locations resumes from the recorded progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.session import work_path
from bramble.sources.sinks import PartedTable, VersionedState, VersionedTable
from bramble.sources.tables import INCIDENT_CHANGES_SCHEMA, INCIDENTS_SCHEMA, read_incidents
from bramble.streaming import incidents as si
from bramble.streaming import models as sm
from bramble.streaming.sources import read_table_stream


def incidents_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "stream-dedup")
    si.stream_dedup(read_table_stream(spark, tables_dir, "incidents"), f"{base}/clean",
                    f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{base}/clean").select(*INCIDENTS_SCHEMA.names)


def incidents_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "stream-latest")
    table = PartedTable(spark, f"{base}/current", "PdId", INCIDENTS_SCHEMA)
    si.stream_latest(read_table_stream(spark, tables_dir, "incidents"), table, f"{base}/checkpoint").awaitTermination()
    return table.read()


def incidents_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's offences after all corrections, new offences and withdrawals from the stream of changes."""
    base = work_path(spark, "stream-changes")
    table = PartedTable(spark, f"{base}/current", "PdId", INCIDENT_CHANGES_SCHEMA)
    si.load_export(table, read_incidents(spark, tables_dir))
    si.stream_changes(read_table_stream(spark, tables_dir, "incident_changes"), table, f"{base}/checkpoint").awaitTermination()
    return si.current_incidents(table)


def incident_stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "stream-daily")
    si.stream_daily_counts(read_table_stream(spark, tables_dir, "incidents"), f"{base}/state",
                           f"{base}/checkpoint").awaitTermination()
    return VersionedState(spark, f"{base}/state").read("counts", si.DAILY_COUNTS_SCHEMA)


def incident_window_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "stream-windows")
    si.stream_window_counts(read_table_stream(spark, tables_dir, "incidents"), f"{base}/counts",
                            f"{base}/checkpoint").awaitTermination()
    return VersionedState(spark, f"{base}/counts").read("counts", si.WINDOW_COUNTS_SCHEMA)


def nb_count_model_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "stream-nb-model")
    sm.stream_count_model(read_table_stream(spark, tables_dir, "incidents"), f"{base}/model",
                          f"{base}/checkpoint").awaitTermination()
    return VersionedTable(spark, f"{base}/model").read(sm.COUNT_MODEL_SCHEMA)


def linreg_fit_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fits from sums that the line stream keeps current."""
    base = work_path(spark, "stream-linreg")
    sm.stream_normal_equations(read_table_stream(spark, tables_dir, "yx_lines"), f"{base}/sums",
                               f"{base}/checkpoint").awaitTermination()
    return sm.coefficients_from_sums(VersionedTable(spark, f"{base}/sums").read())
