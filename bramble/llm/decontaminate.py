"""Documents that hold passages of benchmark items.

A window of an item's words occurs in a document only if the window's rarest word does. So
the windows are looked up by their rarest word, by counts over the whole corpus; where that
word stands in a document fixes the window's place, and comparing the words there decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.session import work_path

WINDOW_WORDS = 10
#: Words or windows broadcast in one piece; larger benchmarks take more pieces, used one after another.
PIECE_ROWS = 200_000
#: Lower-cases A-Z and turns all ASCII characters but letters and digits into blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The text's words: runs of ASCII letters, digits and all other characters from U+0080 on."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                 size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, place, word) for every word of every window; a shorter item is one window."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, body in batch.itertuples(index=False):
                found = words(body)
                for i in range(max(1, len(found) - size + 1) if found else 0):
                    window = found[i:i + size]
                    rows += [(item, b" ".join(window), place, word) for place, word in enumerate(window)]
            yield pd.DataFrame(rows, columns=["item_id", "window", "place", "word"])

    return benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text")) \
        .mapInPandas(cut, "item_id string, window binary, place int, word binary")


def _pieces(df: DataFrame) -> list[Broadcast]:
    """A stored table as broadcasts of about PIECE_ROWS rows each; the driver holds one at a time."""
    context, count = df.sparkSession.sparkContext, -(-df.count() // PIECE_ROWS)
    piece = F.pmod(F.xxhash64(*df.columns), F.lit(max(count, 1)))
    return [context.broadcast([tuple(r) for r in df.where(piece == i).collect()]) for i in range(count)]


def _document_counts(docs: DataFrame, text: str, vocabulary: DataFrame) -> DataFrame:
    """In how many documents each word of the vocabulary occurs."""
    pieces = _pieces(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = [{word for word, in piece.value} for piece in pieces]
        total: Counter = Counter()
        for batch in batches:
            for body in batch["text"]:
                found = words(body)
                for piece in wanted:
                    total.update(piece.intersection(found))
        yield pd.DataFrame({"word": list(total.keys()), "docs": list(total.values())})

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, docs long") \
        .groupBy("word").agg(F.sum("docs").alias("docs"))


class _Lookup:
    """Windows of one piece by their rarest word."""

    def __init__(self, rows: list[tuple]):
        self.shapes: dict[bytes, set[tuple[int, int]]] = {}
        self.items: dict[bytes, set[str | None]] = {}
        for window, word, place, item in rows:
            window, word = bytes(window), bytes(word)
            self.shapes.setdefault(word, set()).add((place, window.count(b" ") + 1))
            self.items.setdefault(window, set()).add(item)

    def search(self, found: list[bytes], hit: bytearray, items: set) -> None:
        if self.shapes.keys().isdisjoint(found):
            return
        for at, word in enumerate(found):
            for place, size in self.shapes.get(word, ()):
                begin = at - place
                if 0 <= begin <= len(found) - size and (of := self.items.get(b" ".join(found[begin:begin + size]))):
                    hit[begin:begin + size] = b"\1" * size
                    items |= of


class Decontamination:
    """Prepared for one corpus and benchmark; ``overlap`` is the resulting column expression.

    The struct holds n_words, n_hit (words inside any occurring window) and items (ids of the
    items with occurring windows, as strings in ascending order). Null and empty texts have
    no words; an item without words occurs nowhere; one without an id counts for n_hit only.
    """

    def __init__(self, docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = WINDOW_WORDS):
        spark = docs.sparkSession
        folder = work_path(spark, "benchmark-windows")
        item_windows(benchmark, size=size).write.parquet(f"{folder}/words")
        windows = spark.read.parquet(f"{folder}/words")
        windows.select("word").distinct().write.parquet(f"{folder}/vocabulary")
        counts = _document_counts(docs, text, spark.read.parquet(f"{folder}/vocabulary"))
        # A word that no document holds makes its windows impossible: they need no search.
        rarest = windows.join(counts, "word", "left").groupBy("item_id", "window") \
            .agg(F.min(F.struct(F.coalesce("docs", F.lit(0)).alias("docs"), "word", "place")).alias("least")) \
            .where("least.docs > 0").select("window", "least.word", "least.place", "item_id")
        rarest.write.parquet(f"{folder}/rarest")
        self.pieces = _pieces(spark.read.parquet(f"{folder}/rarest"))

    def overlap(self, text: Column) -> Column:
        pieces = self.pieces

        @F.pandas_udf("n_words long, n_hit long, items array<string>")
        def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            single = _Lookup(pieces[0].value) if len(pieces) == 1 else None
            for batch in texts:
                found = [words(body) for body in batch]
                hits = [bytearray(len(f)) for f in found]
                items: list[set] = [set() for _ in found]
                for piece in pieces:
                    lookup = single or _Lookup(piece.value)
                    for f, hit, of in zip(found, hits, items, strict=True):
                        lookup.search(f, hit, of)
                yield pd.DataFrame({"n_words": [len(f) for f in found], "n_hit": [sum(h) for h in hits],
                                    "items": [sorted(of - {None}) for of in items]})

        return search(text)
