"""Small file-system helpers that work on any Hadoop-compatible store.

Spark jobs here write and remove their own step and state folders; those calls go
through the Hadoop FileSystem of the running session so they work the same on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """The full location of a path, written as Spark reports it for files that it reads."""
    fs, p = _fs_and_path(spark, path)
    # Local paths come as file:/a from a listing and as file:///a from a bare path.
    return fs.makeQualified(p).toUri().toString().replace("file:///", "file:/", 1)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name; fails if the target exists."""
    fs, p = _fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(p, _fs_and_path(spark, target)[1]):
        raise FileExistsError(f"{source} could not be renamed to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder the calling job created itself."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
