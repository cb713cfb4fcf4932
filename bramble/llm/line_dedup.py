"""Removal of passages that earlier documents hold, with built-in Spark expressions only.

A passage is a run of lines with at least PASSAGE_WORDS words. Every passage is covered by
the windows inside it that no line can be taken from at one end without falling below that
many words. Where such windows begin and end follows from their own lines alone, so equal
passages hold equal windows wherever they stand, and there are at most two for each line.
Windows are looked up over the whole corpus; the first document keeps its lines. A shorter
text of several lines is one window by itself, so that a repeated document goes whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter runs of lines say too little to be a copy.
PASSAGE_WORDS = 50
LAST_ID = 2**63 - 1


def _digest(text: Column) -> Column:
    """128 bits of SHA-256: texts of equal digest are equal."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _words(line: Column) -> Column:
    """The line's words, of which no more than PASSAGE_WORDS are counted."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare == "", 0).otherwise(F.least(F.size(F.split(bare, r"\s+", PASSAGE_WORDS + 1)), F.lit(PASSAGE_WORDS)))


def with_windows(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``windows``: begin, end (places of lines, end exclusive) and key of the text's windows.

    Lines without words do not count; they belong to the line before them, or to the first.
    """
    def first_word(p: Column) -> Column:
        return F.get("line_of", p) != F.coalesce(F.get("line_of", p - 1), F.lit(-1))

    def reach(p: Column) -> Column:
        """The place behind the shortest window from this line on, or behind the end if there is none."""
        whole = (p == 0) & (F.size("line_of") < PASSAGE_WORDS) & (F.size("lines") > 1)
        return F.when(whole, F.size("lines")).otherwise(F.coalesce(F.get("line_of", p + PASSAGE_WORDS - 1), F.size("lines")) + 1)

    def windows_from(i: Column) -> Column:
        # Up to where the next line's shortest window ends, this line cannot be spared.
        first, following = F.get("reach", i), F.coalesce(F.get("reach", i + 1), F.size("lines") + 1)
        ends = F.when(first <= F.size("lines"), F.sequence(first, F.greatest(first, following - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(ends, lambda end: F.struct(
            F.when(i == 0, 0).otherwise(F.get("lines", i)["at"]).alias("begin"),
            F.coalesce(F.get("lines", end)["at"], F.col("n_lines")).alias("end"),
            _digest(F.array_join(F.transform(F.sequence(i, end - 1), lambda j: F.get("lines", j)["digest"]), "")).alias("key")))

    # Single elements are taken by get: slice would copy the whole array each time.
    return (
        rows.withColumn("lines", F.transform(F.split(text, "\n"), lambda line, at: F.struct(
            at.alias("at"), _words(line).alias("words"), F.sha2(line, 256).alias("digest"))))
        .withColumn("n_lines", F.size("lines"))
        .withColumn("lines", F.filter("lines", lambda line: line["words"] > 0))
        .withColumn("line_of", F.flatten(F.transform("lines", lambda line, i: F.array_repeat(i, line["words"]))))
        .withColumn("reach", F.transform(F.filter(F.sequence(F.lit(0), F.size("line_of")), first_word), reach))
        .withColumn("windows", F.flatten(F.transform("reach", lambda _, i: windows_from(i))))
        .drop("lines", "n_lines", "line_of", "reach")
    )


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             removed: str | None = None) -> DataFrame:
    """Take passages out of every text that a document of smaller id holds, or that came before in it.

    All columns and rows stay; ``removed``, if given, names a new column with the number of
    chunks taken out, which are stretches of overlapping windows. A null text stays null, an
    empty one empty, and one whose lines all go becomes empty. Rows of one id count as one
    document, each keeping its own first copy. Rows without an id come after all others and
    lose only what a row with an id holds.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc", F.coalesce(F.col(f"doc.`{doc_id}`").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64(f"doc.`{text}`").alias("version"))
    body = F.col(f"doc.`{text}`")

    # explode_outer: a plain explode adds a filter on the array that repeats its whole computation.
    places = with_windows(rows, body).select("id", "version", F.explode_outer("windows").alias("window")) \
        .where("window.key is not null").select("id", "version", "window.*")
    repeated = places.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("places")) \
        .where("places > 1").select("key", "first")
    # Dealt by document before grouping, a window that very many documents hold is no burden to one task.
    lost = places.join(repeated, "key").repartition("id", "version") \
        .groupBy("id", "version", "key").agg(
            F.min("first").alias("first"), F.min("end").alias("own_end"), F.collect_set(F.struct("begin", "end")).alias("spans")) \
        .select("id", "version", F.filter("spans", lambda s: (F.col("first") < F.col("id")) | (s["begin"] >= F.col("own_end"))).alias("spans")) \
        .groupBy("id", "version").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("lost"))

    # In order of their begins the windows' ends are in order too, so what stays lies between neighbours.
    def begin(i: Column) -> Column:
        return F.coalesce(F.get("lost", i)["begin"], F.size("lines"))

    def end_before(i: Column) -> Column:
        return F.coalesce(F.get("lost", i - 1)["end"], F.lit(0))

    spans = F.sequence(F.lit(0), F.size("lost"))
    kept = F.flatten(F.transform(spans, lambda i: F.slice("lines", end_before(i) + 1, F.greatest(begin(i) - end_before(i), F.lit(0)))))
    chunks = F.size(F.filter(spans, lambda i: (i < F.size("lost")) & (begin(i) >= end_before(i))))
    result = rows.join(lost.hint("shuffle_hash"), ["id", "version"], "left") \
        .withColumn("lines", F.when(F.size("lost") > 0, F.split(body, "\n"))) \
        .withColumn("new", F.when(F.size("lost") > 0, F.struct(F.array_join(kept, "\n").alias("text"), chunks.alias("gone")))
                    .otherwise(F.struct(body.alias("text"), F.lit(0).alias("gone"))))
    # The one-row explode keeps a caller's filter from repeating the work above inside itself.
    result = result.select("doc", F.explode_outer(F.array("new")).alias("new"))
    columns = [F.col("new.text").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns if c != removed]
    return result.select(*columns, *([F.col("new.gone").alias(removed)] if removed else []))
