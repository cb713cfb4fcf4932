"""Sinks: rank text files and versioned Parquet tables for upserts and durable state."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bramble.sources import fs


#: Line breaks inside a page title are written as two characters that XML titles cannot hold.
LINE_BREAKS, STAND_INS = "\n\r", "\x01\x02"


def write_ranks_text(ranks: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``rank<TAB>page`` lines, highest rank first, no header.

    The rank is written in Spark's double-to-string form, which reads back to the
    same double. Without ``single_file`` the sort is range-partitioned and the part
    files are in rank order; with it all lines go to one file, sorted and written by one task.
    ``path`` must not exist. It appears once all lines are written; a write that fails
    removes what it has written so far.
    """
    line = F.concat_ws("\t", F.col("rank").cast("string"), F.translate("page", LINE_BREAKS, STAND_INS)).alias("value")
    # One file is sorted by the task that writes it; merging sorted partitions promises no order.
    ordered = ranks.repartition(1).sortWithinPartitions(F.desc("rank")) if single_file else ranks.orderBy(F.desc("rank"))
    lines = ordered.select(line)
    if fs.exists(ranks.sparkSession, path):
        lines.write.mode("errorifexists").text(path)  # raises Spark's own error
    unfinished = f"{path.rstrip('/')}.unfinished-{uuid.uuid4().hex[:12]}"
    try:
        lines.write.text(unfinished)
        fs.rename(ranks.sparkSession, unfinished, path)
    except BaseException:
        fs.remove_own(ranks.sparkSession, unfinished)
        raise


def read_ranks_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``rank<TAB>page`` lines back: ``(rank double, page string)``.

    The rank is the text before the first tab; the page is everything after it.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).cast("double").alias("rank"),
        F.translate(F.expr("substr(value, instr(value, '\t') + 1)"), STAND_INS, LINE_BREAKS).alias("page"))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


class VersionedTable:
    """A Parquet table kept as numbered, immutable versions under one root folder.

    Each commit writes ``version=<n>`` in full; a version counts only once Spark's
    ``_SUCCESS`` marker is in place, so a write cut off by a failure is ignored and
    simply redone. Readers always see the newest committed version. Older versions
    are kept for the owner to expire.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith("version="):
                try:
                    n = int(name.split("=", 1)[1])
                except ValueError:
                    continue
                if fs.is_committed(self.spark, self._path(n)):
                    out.append(n)
        return sorted(out)

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def latest_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def read(self, schema=None) -> DataFrame | None:
        version = self.latest_version()
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._path(version))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        version = (self.latest_version() or 0) + 1
        df.write.mode("overwrite").parquet(self._path(version))
        return version


class VersionedState:
    """Several tables that must change together, kept as numbered versions.

    ``commit({"current": df1, "counts": df2})`` writes every part of version ``n`` and
    then a one-row commit marker; a version without its marker is ignored and redone,
    so the parts are never seen out of step with each other.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def latest_version(self) -> int | None:
        done = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith("version="):
                try:
                    n = int(name.split("=", 1)[1])
                except ValueError:
                    continue
                if fs.is_committed(self.spark, f"{self._path(n)}/commit"):
                    done.append(n)
        return max(done) if done else None

    def read(self, part: str, schema) -> DataFrame | None:
        version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.schema(schema).parquet(f"{self._path(version)}/{part}")

    def commit(self, parts: dict[str, DataFrame], tag: int | None = None) -> int:
        version = (self.latest_version() or 0) + 1
        base = self._path(version)
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        marker = self.spark.createDataFrame([(version, tag)], "version int, tag bigint")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{base}/commit")
        return version

    def last_tag(self) -> int | None:
        version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self._path(version)}/commit").first()["tag"]


class PartedTable:
    """A keyed Parquet table in parts by a hash of the key; a merge rewrites only the parts that its rows fall into.

    ``version=<n>/part=<k>`` holds part ``k`` as merge ``n`` left it. A version counts once Spark's
    ``_SUCCESS`` marker is in place, so a merge that was cut off is ignored and simply redone.
    Choose ``parts`` so that one part takes a task or a few; a stored table keeps its number.
    Versions that this object wrote and replaced are removed one merge later, so that what was
    read before a merge stays readable during it.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: StructType, parts: int = 32):
        self.spark, self.root, self.key, self.schema, self.parts = spark, root.rstrip("/"), key, schema, parts
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def _versions(self) -> list[int]:
        numbers = [int(name.removeprefix("version=")) for name in fs.list_names(self.spark, self.root) if name.startswith("version=")]
        return sorted(n for n in numbers if fs.is_committed(self.spark, f"{self.root}/version={n}"))

    def folders(self) -> dict[int, str]:
        """The folder that holds each part now."""
        return {int(name.removeprefix("part=")): f"{self.root}/version={n}/{name}" for n in self._versions()
                for name in fs.list_names(self.spark, f"{self.root}/version={n}") if name.startswith("part=")}

    def read(self, spark: SparkSession | None = None, only: set[int] | None = None) -> DataFrame:
        """The table, or those of its parts that ``only`` names."""
        spark = spark or self.spark
        paths = [path for part, path in self.folders().items() if only is None or part in only]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> set[int]:
        """Put ``rows`` beside the stored ones of their parts, write what ``resolve`` makes of both, and return these parts.

        ``resolve`` must leave at least one row of every key that it is given.
        """
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        touched = {row["part"] for row in rows.select(part.alias("part")).distinct().collect()}
        if not touched:
            return touched
        before = self.folders()
        stored = self.read(rows.sparkSession, touched)
        merged = resolve(stored.unionByName(rows.select(*self.schema.names))).withColumn("part", part)
        version = f"{self.root}/version={max(self._versions(), default=0) + 1}"
        # Rebalancing gives each part few files, and several tasks if it is large.
        merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(version)
        for path in self._replaced:
            fs.remove_own(self.spark, path)
        self._replaced = {before[p] for p in touched & before.keys()} & self._written
        self._written |= {f"{version}/part={p}" for p in touched}
        return touched
