"""Raw text and CSV scans: dump lines, numeric text files and incident exports."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.session import stored
from bramble.sources import fs
from bramble.sources.tables import INCIDENTS_SCHEMA


def _as_list(paths: str | Sequence[str]) -> list[str]:
    if isinstance(paths, str):
        return [p for p in paths.split(",") if p]
    return list(paths)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan one or more text locations (a comma-separated string or a list).

    Returns ``(file string, line string)``: one row per line, nothing trimmed,
    decoded or dropped, so empty and blank lines survive for validation.
    """
    return (spark.read.text(_as_list(paths), wholetext=False)
            .select(F.input_file_name().alias("file"), F.col("value").alias("line")))


def _file_name() -> Column:
    """The plain name of the file a row comes from; Spark reports it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_page_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan wiki dump text files, one page fragment per line, as ``(line_id, line)``.

    ``line_id`` counts from 1 over all lines: locations in the order given, the files of a
    location by name, and lines as they stand in their file. Where the dump was cut into files
    makes no difference. Lines end at LF, CR or CRLF.

    Spark reads files in parts and packs these into tasks by size, so a row's place in its task
    says nothing about the dump. Lines are therefore stored once with their part and place; the
    parts are put in order and counted, and every line adds its place to the lines before its part.
    Only that list of parts (one row for each file split) is sorted as a whole.
    """
    part = ["location", "name", "path", "start"]
    scans = [spark.read.text(path).select(
        F.lit(number).alias("location"), _file_name().alias("name"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
        for number, path in enumerate(_as_list(paths))]
    scan = scans[0]
    for other in scans[1:]:
        scan = scan.union(other)
    lines = stored(scan.withColumn("place", F.monotonically_increasing_id()), "page-lines")
    before = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy(*part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
             .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size"))
    return lines.join(parts, part).select((F.col("before") + F.col("place") - F.col("first") + 1).alias("line_id"), "line")


def read_numeric_lines(spark: SparkSession, sources: str | Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Scan headerless ``y,x1,...,xp`` text files as ``(line_id, file, line)``.

    Each file is its own regression problem. With a mapping from folders to names, ``file`` is the
    name given to the folder that holds a line's text file, whatever the file itself is called.
    With plain paths it is the file's full path. Either way files of one base name in different
    folders stay apart.
    """
    if not isinstance(sources, Mapping):
        return read_text_lines(spark, sources).select(F.monotonically_increasing_id().alias("line_id"), "file", "line")
    names = spark.createDataFrame([(fs.qualified(spark, folder), name) for folder, name in sources.items()],
                                  "folder string, file string")
    folder = F.regexp_extract(F.col("_metadata.file_path"), "^(.*)/[^/]*$", 1)
    lines = spark.read.text(list(sources)).select(
        F.monotonically_increasing_id().alias("line_id"), folder.alias("folder"), F.col("value").alias("line"))
    return lines.join(names, "folder").select("line_id", "file", "line")


def read_incidents_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Load an incident export from CSV files with a header, typed by the declared incident schema.

    The dialect: quotes inside quoted text are doubled; quoted text may hold commas and line
    breaks; nothing is trimmed; an empty field is null and ``""`` is empty text. A header that
    names other columns, a record with too few or too many fields, and a number or timestamp that
    can't be read stop the job.

    Because line breaks may be part of a value, each file is read by one task: export large
    tables as many files.
    """
    # Spark turns text that equals its null marker into null, so the marker is text that no file can hold by chance.
    null_marker = f"null-{uuid.uuid4()}"
    return (spark.read.schema(INCIDENTS_SCHEMA)
            .options(header=True, enforceSchema=False, multiLine=True, escape='"', nullValue=null_marker, emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, columnPruning=False, mode="FAILFAST")
            .csv(_as_list(path)))
