"""A stored word index of wiki pages, and searches answered from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.functions.text import clean_title
from bramble.operators.graph import BASE_RANK, rounded

#: A word is a longest run of letters and decimal digits of any script.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
INDEX_SCHEMA = "word string, page string, rank double"
#: Bytes of text whose words one task sorts.
TASK_BYTES = 32_000_000


def words(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), F.lower))


def write_word_index(pages: DataFrame, ranks: DataFrame, path: str) -> None:
    """Store ``(word, page, rank)`` for every word of every page (``title``, ``text``), in order of words.

    Lines of one title are one page. A page without a rank gets that of a page that nobody links to.
    The index is divided by word and page together, so a word that most pages hold takes many
    files, while its order lets a search skip all files and row groups without its words.

    ``pages`` is read twice, first for its size: large dumps are divided among more tasks than usual, so that
    none needs more memory. Words that several lines of a page hold meet in the sorted index and are dropped there.
    """
    tasks = _tasks(pages)
    held = pages.select(clean_title("title").alias("page"), words(F.concat_ws("\n", "title", "text")).alias("words"))
    held = held.repartition(*tasks, "page") if tasks else held
    ranked = held.join(ranks, "page", "left").select("page", F.coalesce("rank", F.lit(BASE_RANK)).alias("rank"), "words")
    entries = ranked.select(F.explode("words").alias("word"), "page", "rank").repartitionByRange(*tasks, "word", "page")
    lines = Window.partitionBy("word", "page").orderBy("rank")
    once = entries.withColumn("_line", F.row_number().over(lines)).where("_line = 1").drop("_line")
    once.sortWithinPartitions("word", "page").write.parquet(path)


def _tasks(pages: DataFrame) -> list[int]:
    """The number of tasks for the words of all pages, if it is larger than the session's own."""
    size = pages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    needed = size // TASK_BYTES + 1
    return [needed] if needed > int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def search(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """``(search, position, page, rank)``: for each search the ``k`` highest-ranked pages that hold all its words.

    Ranks are compared by 9 significant digits, ties go by page in code point order. A search
    without any word finds nothing.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select("search", words(F.col("search")).alias("words"))
    wanted = asked.collect()  # as many rows as searches were given
    index = spark.read.schema(INDEX_SCHEMA).parquet(path).where(F.col("word").isin(sorted({w for row in wanted for w in row["words"]})))
    terms = asked.select("search", F.size("words").alias("_needed"), F.explode("words").alias("word"))
    matches = (index.join(F.broadcast(terms), "word").groupBy("search", "_needed", "page")
               .agg(F.count(F.lit(1)).alias("_held"), F.max("rank").alias("rank")).where("_held = _needed"))
    best = Window.partitionBy("search").orderBy(F.desc("_r"), F.asc("page"))
    return (matches.withColumn("_r", rounded("rank", 9)).withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= k).select("search", "position", "page", "rank"))
