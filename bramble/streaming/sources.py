"""Streaming scans of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bramble.sources import fs
from bramble.sources.tables import SCHEMAS
from bramble.session import table_path


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a named table with its declared schema, files in arrival order.

    A table stored as a folder of files is streamed file by file; a table stored as a
    single file is picked out of its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    # By default Spark skips files older than a week behind the newest one, without a word.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
