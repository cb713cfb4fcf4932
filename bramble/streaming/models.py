"""Models kept current from streams: the Naive Bayes count model and per-file OLS sums.

Both are Structured Streaming aggregations: the running counts and sums live in the
query's state store (durable in its checkpoint location), and each micro-batch's
updated groups replace the stored rows of the model table. Nothing is ever
recomputed from all input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bramble.operators.regression import RCOND, cross_products, keep_usual_width, numeric_design, solve
from bramble.sources.sinks import VersionedTable

COUNT_MODEL_SCHEMA = "category string, feature string, value string, cnt bigint"


def _start(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _replace_rows(stored: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    if stored is None:
        return updates
    renamed = updates.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return stored.join(renamed, cond, "left_anti").unionByName(updates.select(*stored.columns))


def stream_count_model(stream: DataFrame, table_root: str, checkpoint_path: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Maintain ``(category, feature, value, cnt)`` from an incident stream; every row counts."""
    entries = F.array(
        F.struct(F.lit("PdDistrict").alias("feature"), F.col("PdDistrict").alias("value")),
        F.struct(F.lit("DayOfWeek").alias("feature"), F.col("DayOfWeek").alias("value")),
        F.struct(F.lit("*").alias("feature"), F.lit("*").alias("value")))
    counts = (stream.select(F.col("Category").alias("category"), F.inline(entries))
              .where(F.col("value").isNotNull())
              .groupBy("category", "feature", "value").agg(F.count(F.lit(1)).alias("cnt")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, table_root)
        stored = table.read(COUNT_MODEL_SCHEMA)
        table.commit(_replace_rows(stored, batch.select("category", "feature", "value", "cnt"),
                                   ["category", "feature", "value"]))

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    return _start(writer, trigger_once)


def stream_normal_equations(stream: DataFrame, table_root: str, checkpoint_path: str,
                            trigger_once: bool = True) -> StreamingQuery:
    """Keep X'X and X'y current by file and field count as numeric lines arrive.

    The sums are a streaming aggregate, so each micro-batch only adds its own lines. A
    file's width is chosen from the stored sums when they are read.
    """
    keys = ["file", "width", "i", "j"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, table_root)
        table.commit(_replace_rows(table.read(), batch, keys))

    writer = (cross_products(numeric_design(stream)).writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    return _start(writer, trigger_once)


def coefficients_from_sums(sums: DataFrame, rcond: float = RCOND) -> DataFrame:
    """``(file, idx, term, coefficient)`` from the stored sums."""
    return solve(keep_usual_width(sums), rcond=rcond).select("file", "idx", "term", "coefficient")
