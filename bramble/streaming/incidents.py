"""Streaming maintenance of clean and current incident tables and of incident counts.

Incidents arrive in ``LoadedAt`` order. Progress lives in each query's checkpoint
location, and every sink is either Spark's exactly-once file sink or a versioned
table written from ``foreachBatch`` by an idempotent merge, so stopping and
restarting at any point gives the same final tables with nothing lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bramble.operators.incidents import INCIDENT_COLUMNS, latest_versions, merge_latest, newest_changes
from bramble.sources import fs
from bramble.sources.sinks import PartedTable, VersionedState
from bramble.sources.tables import INCIDENTS_SCHEMA

DAILY_COUNTS_SCHEMA = "day date, category string, offences bigint"
WINDOW_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, PdDistrict string, offences bigint"
NEWEST_EVENT_SCHEMA = "hour bigint, newest timestamp"


def _start(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_dedup(stream: DataFrame, output_path: str, checkpoint_path: str,
                 trigger_once: bool = True) -> StreamingQuery:
    """Append each distinct ``(PdId, LoadedAt)`` row version to ``output_path`` once.

    Every micro-batch is compared with the stored rows of the same load times, so a row
    counts as a repeat however late it comes, and none is dropped for being late. A batch has
    a folder of its own: replaying it after a failure replaces what it wrote.
    """
    def insert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(*INCIDENT_COLUMNS).dropDuplicates(["PdId", "LoadedAt"])
        earlier = [f"{output_path}/{name}" for name in fs.list_names(spark, output_path)
                   if name.startswith("batch=") and name != f"batch={batch_id}"]
        if earlier:
            span = fresh.agg(F.min("LoadedAt").alias("first"), F.max("LoadedAt").alias("last")).first()
            known = spark.read.schema(INCIDENTS_SCHEMA).parquet(*earlier) \
                .where(F.col("LoadedAt").between(F.lit(span["first"]), F.lit(span["last"])))
            fresh = fresh.join(known.select("PdId", "LoadedAt"), ["PdId", "LoadedAt"], "left_anti")
        fresh.select(*INCIDENT_COLUMNS).write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    return _start(stream.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint_path), trigger_once)


def stream_latest(stream: DataFrame, table: PartedTable, checkpoint_path: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep a current-incidents table (newest version per PdId) up to date from the stream.

    Each micro-batch is merged by PdId into the parts of the table that it touches; the merge keeps
    the greater ``LoadedAt``, so replaying a batch after a failure changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, latest_versions)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    return _start(writer, trigger_once)


def load_export(table: PartedTable, incidents: DataFrame) -> None:
    """Merge a whole export into a table that ``stream_changes`` keeps."""
    table.merge(incidents.withColumns({"change_id": F.lit(None).cast("bigint"), "withdrawn": F.lit(False)}), newest_changes)


def stream_changes(stream: DataFrame, table: PartedTable, checkpoint_path: str, trigger_once: bool = True) -> StreamingQuery:
    """Apply new versions and withdrawals to a stored table of the newest state of every offence.

    Merging the same rows again changes nothing, and neither does their order, so a batch
    that is replayed after a failure does no harm. ``current_incidents`` shows the table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, newest_changes)

    return _start(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path), trigger_once)


def current_incidents(table: PartedTable) -> DataFrame:
    """The offences that aren't withdrawn, each as its newest version has it."""
    return table.read().where(~F.col("withdrawn")).select(*INCIDENT_COLUMNS)


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def stream_daily_counts(stream: DataFrame, state_root: str, checkpoint_path: str,
                        trigger_once: bool = True) -> StreamingQuery:
    """Offences per UTC event day and category over the newest version of every PdId.

    Per micro-batch: the batch's newest versions are compared with the stored current
    rows of the same ids (a semi-join, so only touched ids are read); each id that got
    a newer version leaves its old ``(day, category)`` group and joins its new one.
    The signed changes are pre-aggregated per group and added to the stored counts.
    The current rows and the counts are committed together as one version.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = VersionedState(spark, state_root)
        if state.last_tag() is not None and state.last_tag() >= batch_id:
            return
        current = state.read("current", INCIDENTS_SCHEMA)
        counts = state.read("counts", DAILY_COUNTS_SCHEMA)
        batch = batch.persist()
        incoming = latest_versions(batch.select(*INCIDENT_COLUMNS))
        if current is None:
            old = incoming.limit(0)
        else:
            old = current.join(incoming.select("PdId"), "PdId", "left_semi")
        newer = (incoming.alias("n").join(old.alias("o"), "PdId", "left")
                 .where(F.col("o.LoadedAt").isNull() | (F.col("n.LoadedAt") > F.col("o.LoadedAt"))))
        plus = newer.select(utc_day(F.col("n.Dates")).alias("day"), F.col("n.Category").alias("category"),
                            F.lit(1).alias("d"))
        minus = (newer.where(F.col("o.LoadedAt").isNotNull())
                 .select(utc_day(F.col("o.Dates")).alias("day"), F.col("o.Category").alias("category"),
                         F.lit(-1).alias("d")))
        delta = plus.unionByName(minus).groupBy("day", "category").agg(F.sum("d").alias("d"))
        base = counts if counts is not None else spark.createDataFrame([], DAILY_COUNTS_SCHEMA)
        merged = (base.join(delta, ["day", "category"], "full")
                  .select("day", "category",
                          (F.coalesce("offences", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint")
                          .alias("offences"))
                  .where(F.col("offences") != 0))
        new_current = merge_latest(current, batch)
        state.commit({"current": new_current, "counts": merged}, tag=batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    return _start(writer, trigger_once)


def stream_window_counts(stream: DataFrame, state_root: str, checkpoint_path: str,
                         window: str = "1 hour", lateness: str = "7 days",
                         trigger_once: bool = True) -> StreamingQuery:
    """Offences per event-time window and district, dropping rows later than ``lateness``.

    A row is late if its event lies more than ``lateness`` behind the newest event loaded in
    an earlier hour. Spark's own watermark moves between batches only, so what it drops
    depends on how the input is cut into batches; this rule judges each row by its load time.
    The newest event of every load hour is kept beside the counts and committed with them.
    """
    load_hour = F.floor(F.unix_seconds("LoadedAt") / 3600).cast("bigint")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = VersionedState(spark, state_root)
        if state.last_tag() is not None and state.last_tag() >= batch_id:
            return
        rows = batch.select("Dates", "PdDistrict", load_hour.alias("hour"))
        newest = rows.groupBy("hour").agg(F.max("Dates").alias("newest"))
        stored, counts = state.read("newest", NEWEST_EVENT_SCHEMA), state.read("counts", WINDOW_COUNTS_SCHEMA)
        if stored is not None:
            newest = newest.unionByName(stored).groupBy("hour").agg(F.max("newest").alias("newest"))
        # One row per hour of loading: a single ordered pass over them is small.
        before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        limits = newest.select("hour", (F.max("newest").over(before) - F.expr(f"interval {lateness}")).alias("limit"))
        merged = (rows.join(limits, "hour").where(F.col("limit").isNull() | (F.col("Dates") >= F.col("limit")))
                  .groupBy(F.window("Dates", window).alias("w"), "PdDistrict").agg(F.count(F.lit(1)).alias("offences"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "PdDistrict", "offences"))
        if counts is not None:
            merged = merged.unionByName(counts).groupBy("window_start", "window_end", "PdDistrict") \
                .agg(F.sum("offences").alias("offences"))
        state.commit({"newest": newest, "counts": merged}, tag=batch_id)

    return _start(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path), trigger_once)
