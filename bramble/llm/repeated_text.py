"""Remove every stretch of text that occurs more than once in a collection, by the byte.

A byte goes if it lies in any string of ``length`` bytes that also starts anywhere else, in the same
document or another one. All copies go, and copies are judged on the texts as they were given.

1. *Places.* Each string of ``length`` bytes has an anchor: of its short substrings the one with the
   smallest hash. It follows from the string alone, so equal strings have equal anchors at the same
   distance. Neighbouring strings mostly share theirs; such a run of strings is a place, and all
   comparisons go by places, of which there is one for about 70 bytes.
2. *Whole places.* Places whose anchor occurs once hold nothing repeated. Places with equal bytes are
   repeated as a whole. What remains are places that share an anchor but differ somewhere, mostly at
   the edges of copied passages.
3. *Parts of places.* One place of each kind that remains is compared with the others of its anchor by
   sorting all their suffixes. The Burrows-Wheeler transform of many texts grows column by column: each
   round puts one more symbol of every text in front of its last suffix, at the rank that the transform
   so far gives it. Strings that stand next to each other in the final order and agree in ``length``
   bytes are repeated. Anchors with very many different places don't fit into one such transform;
   their strings are counted by their hashes, which spreads over all tasks.

Defined results: a null text counts as empty; texts shorter than ``length`` stay; rows that repeat a
document are copies of it; an empty table gives no rows; columns other than the two named are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.session import stored

LENGTH = 200
#: Bytes of an anchor.
ANCHOR = 64
#: Different places that a transform usually holds, so that it stays in a processor's cache while it grows.
PLACES_A_TRANSFORM = 1000
#: The most places of one anchor that a task's memory lets one transform hold. Strings of more common anchors are
#: counted one by one, which takes up to a hundred rows for each place.
PLACES_AN_ANCHOR = 10_000
#: Symbols that are counted together while a transform grows; a place in a block fits one byte.
BLOCK = 256
#: Distances between a string and its anchor that are told apart before a comparison.
BAND = 32
#: Strings compared at once.
SLICE = 50_000
#: Bytes of text that are searched for places at once.
SCAN_BYTES = 4_000_000

#: Hashes of a row's id and of its text. Rows that agree in both repeat each other, and so do their results.
KEY = ["row", "version"]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes that start at each position, put together from halves."""
    hashes, factor, width = _mixed(data.astype(np.uint64) + np.uint64(1)), 0xD6E8FEB86659FD93, 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % 2**64, 2 * width
    return _mixed(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while 2 * covered <= width:
        values, covered = np.minimum(values[:-covered], values[covered:]), 2 * covered
    rest = width - covered
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def find_places(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, anchor position, start and end of every place in texts that lie one after the other in ``data``.

    ``bounds`` holds where texts start, and the end of the last one. No place crosses texts.
    """
    if len(data) < length:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    hashes = _anchor_hashes(data)
    # The upper half of a hash decides, then the smaller position.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_sliding_minimum(ranked, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    long_enough = np.diff(bounds) >= length
    first, behind = bounds[:-1][long_enough], bounds[1:][long_enough] - length + 1
    change = np.zeros(len(anchors) + 1, np.int8)
    change[first] += 1
    change[behind] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    # A place starts where the anchor changes or a text starts, and ends before the next such position.
    starts = np.r_[True, anchors[1:] != anchors[:-1]]
    starts[first] = True
    starts[behind[behind < len(starts)]] = True
    begin = np.flatnonzero(starts)
    end = np.r_[begin[1:], len(anchors)]
    kept = inside[begin]
    return hashes[anchors[begin[kept]]], anchors[begin[kept]], begin[kept], end[kept] + length - 1


def places(texts: DataFrame, length: int) -> DataFrame:
    """``(row, version, anchor, digest, start, size, anchored, times, covered)`` for every place of ``(row, version, text)``.

    ``anchored`` is where in the place its anchor starts. A place that follows itself, as in a long row of equal signs, is one row: ``times`` counts it and
    ``covered`` is the length of all of them together.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch.column("text")))
            parts = np.cumsum(sizes) // SCAN_BYTES
            for part in np.unique(parts):
                first, last = np.searchsorted(parts, [part, part + 1])
                yield _places_of(batch.slice(first, last - first), length)

    types = "row long, version long, anchor long, digest long, start int, size int, anchored int, times int, covered int"
    return texts.select(*KEY, "text").mapInArrow(scan, types)


def _places_of(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = batch.column("text")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds -= bounds[0]
    anchor, position, start, end = find_places(data, bounds, length)
    view = memoryview(data)
    digest = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))
    document = np.searchsorted(bounds, start, side="right") - 1
    same = np.zeros(len(start), bool)
    same[1:] = (anchor[1:] == anchor[:-1]) & (digest[1:] == digest[:-1]) & (document[1:] == document[:-1])
    first = np.flatnonzero(~same)
    times = np.diff(np.r_[first, len(start)])
    covered = (end[first + times - 1] - start[first]) if len(first) else times
    rows = pa.array(document[first])
    return pa.RecordBatch.from_arrays(
        [batch.column("row").take(rows), batch.column("version").take(rows), pa.array(anchor[first].view(np.int64)),
         pa.array(digest[first].view(np.int64)), *[pa.array(values.astype(np.int32)) for values in
                                                   (start[first] - bounds[document[first]], end[first] - start[first],
                                                    position[first] - start[first], times, covered)]],
        names=[*KEY, "anchor", "digest", "start", "size", "anchored", "times", "covered"])


class Transform:
    """The Burrows-Wheeler transform of several texts at once, grown by one symbol of each text a round."""

    def __init__(self, texts: list[bytes]):
        self.count, self.sizes = len(texts), np.array([len(text) for text in texts])
        self.width = int(self.sizes.max())
        # Texts stand flush right. Symbol 0 stands before every text; bytes follow in their order.
        used, symbols = np.unique(np.frombuffer(b"".join(texts), np.uint8), return_inverse=True)
        self.columns = np.zeros((self.count, self.width), np.uint8)
        self.columns[np.arange(self.width) >= self.width - self.sizes[:, None]] = symbols + 1
        self.symbols = len(used) + 1
        self.order = self._grow()

    def _grow(self) -> np.ndarray:
        total = int(self.sizes.sum()) + self.count
        block_keys = np.repeat(np.arange(total // BLOCK + 1) * self.symbols, BLOCK)
        transform = self.columns[:, -1].copy()
        # The last suffix of each text, from the empty one on, stands at this rank behind this symbol.
        rank, symbol = np.arange(self.count), transform
        texts = np.arange(self.count)
        for column in range(self.width - 1, -1, -1):
            going_on = symbol > 0
            texts, rank, symbol = texts[going_on], rank[going_on], symbol[going_on]
            rank = self.count + self._ranks(transform, block_keys, rank, symbol)
            symbol = self.columns[texts, column - 1] if column else np.zeros(len(texts), np.uint8)
            grown = np.empty(len(transform) + len(rank), np.uint8)
            old = np.ones(len(grown), bool)
            old[rank] = False
            grown[old], grown[rank] = transform, symbol
            transform = grown
        return transform

    def _ranks(self, transform: np.ndarray, block_keys: np.ndarray, rank: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """For each suffix the number of longer suffixes that sort before it with its next symbol in front."""
        blocks = len(transform) // BLOCK + 1
        counts = np.bincount(block_keys[:len(transform)] + transform, minlength=blocks * self.symbols).reshape(blocks, self.symbols)
        through = np.cumsum(counts, axis=0)
        smaller = np.cumsum(through[-1]) - through[-1] - through[-1][0]
        padded = np.zeros(blocks * BLOCK, np.uint8)
        padded[:len(transform)] = transform
        block, place = np.divmod(rank, BLOCK)
        equal = padded.reshape(blocks, BLOCK)[block] == symbol[:, None]
        equal &= np.arange(BLOCK, dtype=np.uint8) < place.astype(np.uint8)[:, None]
        return smaller[symbol] + through[block, symbol] - counts[block, symbol] + equal.view(np.uint8).sum(axis=1, dtype=np.uint8)

    def repeated(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and start of every string of ``length`` bytes that occurs more than once, in text order."""
        next_rank = np.empty(len(self.order), np.int64)
        next_rank[np.argsort(self.order, kind="stable")] = np.arange(len(self.order))
        text_at, size_at = np.full(len(self.order), -1), np.zeros(len(self.order), np.int64)
        texts, rank = np.arange(self.count), np.arange(self.count)
        for size in range(1, self.width + 1):
            going_on = self.order[rank] > 0
            texts, rank = texts[going_on], next_rank[rank[going_on]]
            if size >= length:
                text_at[rank], size_at[rank] = texts, size
        found = text_at >= 0
        text, column = text_at[found], self.width - size_at[found]
        strings = np.lib.stride_tricks.sliding_window_view(self.columns.ravel(), length)
        at = text * self.width + column
        as_before = np.zeros(len(at) + 1, bool)
        for start in range(1, len(at), SLICE):
            here = slice(start, min(start + SLICE, len(at)))
            as_before[here] = (strings[at[here]] == strings[at[here.start - 1:here.stop - 1]]).all(axis=1)
        twice = np.flatnonzero(as_before[:-1] | as_before[1:])
        text, start = text[twice], column[twice] - (self.width - self.sizes[text[twice]])
        ordered = np.lexsort((start, text))
        return text[ordered], start[ordered]


def _runs(text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of every run of neighbouring starts in one text."""
    broken = np.flatnonzero((np.diff(text) != 0) | (np.diff(start) != 1))
    return np.r_[0, broken + 1], np.r_[broken, len(text) - 1]


def _in_company(texts: list[bytes], anchored: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each text that may hold strings which another text holds too; empty if there is none.

    Strings whose distances to their anchor lie in one band have a long stretch around it in common.
    A band is worth comparing only if another text has the same stretch.
    """
    stretches = []
    for text, anchor in zip(texts, anchored):
        bands = range(max(0, anchor - len(text) + length) // BAND, anchor // BAND + 1)
        stretches.append({band: (band, text[anchor - band * BAND:anchor - (band + 1) * BAND + 1 + length]) for band in bands})
    owners = Counter(stretch for found in stretches for stretch in found.values())
    start, end = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for number, found in enumerate(stretches):
        shared = [band for band, stretch in found.items() if owners[stretch] > 1]
        if shared:
            start[number] = max(0, anchored[number] - (shared[-1] + 1) * BAND + 1)
            end[number] = min(len(texts[number]), anchored[number] - shared[0] * BAND + length)
    return start, end


def _repeated_parts(kinds: DataFrame, total: int, length: int) -> DataFrame:
    """``(row, version, start, covered)`` for strings shared by different places of one anchor."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        begin, end = _in_company(rows["bytes"].tolist(), rows["anchored"].tolist(), length)
        worth = np.flatnonzero(end)
        rows, begin, end = rows.iloc[worth], begin[worth], end[worth]
        text, start = Transform([text[a:b] for text, a, b in zip(rows["bytes"], begin, end)]).repeated(length) if len(rows) else (worth, worth)
        if not len(text):
            return rows.iloc[:0].assign(covered=0)[[*KEY, "start", "covered"]]
        start = start + begin[text]
        first, last = _runs(text, start)
        found = rows.iloc[text[first]]
        return found.assign(start=found["start"].to_numpy() + start[first], covered=start[last] - start[first] + length)[[*KEY, "start", "covered"]]

    transform = F.pmod(F.xxhash64("anchor"), F.lit(-(-total // PLACES_A_TRANSFORM)))
    return kinds.withColumn("transform", transform).groupBy("transform").applyInPandas(
        compare, "row long, version long, start int, covered int")


def _repeated_strings(kinds: DataFrame, length: int) -> DataFrame:
    """The same for places of very common anchors, by counting every string."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                view = memoryview(row.bytes)
                digests = [xxhash.xxh3_128_digest(view[i:i + length]) for i in range(len(view) - length + 1)]
                yield pd.DataFrame({"row": row.row, "version": row.version, "start": row.start + np.arange(len(digests)), "string": digests})

    every = stored(kinds.mapInPandas(strings, "row long, version long, start int, string binary"), "common-strings")
    repeated = every.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return every.join(repeated, "string", "left_semi").select(*KEY, "start", F.lit(length).alias("covered"))


def repeated_stretches(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(row, version, start, covered)``: stretches, which may overlap, that cover all repeated bytes."""
    found = stored(places(texts, length), "places")
    anchors = found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    shared = stored(found.join(anchors, "anchor", "left_semi"), "shared-places")
    one = F.min(F.struct(*KEY, "start", "size", "anchored")).alias("one")
    kinds = stored(shared.groupBy("anchor", "digest").agg(F.sum("times").alias("n"), one), "kinds-of-places")
    whole = shared.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi").select(*KEY, "start", "covered")
    differing = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    open_kinds = kinds.join(differing, "anchor").select("anchor", "kinds", "one.*")
    asked = open_kinds.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "kinds", "start", "size", "anchored")).alias("places"))
    # Bytes are cut from the text in binary form: places start and end anywhere in a character.
    cut = texts.join(asked, KEY).select(*KEY, F.col("text").cast("binary").alias("text"), F.explode("places").alias("place")) \
        .select(*KEY, "place.anchor", "place.kinds", "place.start", "place.anchored", F.expr("substring(text, place.start + 1, place.size)").alias("bytes"))
    cut = stored(cut, "differing-places")
    common = F.col("kinds") > PLACES_AN_ANCHOR
    few, many = cut.agg(F.count_if(~common), F.count_if(common)).first()
    if few:
        whole = whole.unionByName(_repeated_parts(cut.where(~common), few, length))
    return whole.unionByName(_repeated_strings(cut.where(common), length)) if many else whole


@F.pandas_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]))
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, stretches in batches:
        rows = []
        for text, found in zip(texts, stretches):
            kept, spans, end = [], 0, 0
            for start, covered in sorted((s["start"], s["covered"]) for s in found) if found is not None else ():
                if start > end or not spans:
                    kept.append(text[end:start])
                    spans += 1
                end = max(end, start + covered)
            kept = b"".join([*kept, text[end:]])
            rows.append((kept, len(text) - len(kept), spans))
        yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``(doc_id, text)``.

    ``kept`` holds the bytes that are left, one after the other; a cut may split a character.
    """
    if length < ANCHOR:
        raise ValueError(f"repeated strings must have at least {ANCHOR} bytes")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id").alias("row"), F.xxhash64(text).alias("version"), text.alias("text"))
    stretches = repeated_stretches(texts, length).groupBy(*KEY).agg(F.collect_list(F.struct("start", "covered")).alias("stretches"))
    marked = texts.join(stretches, KEY, "left").select("doc_id", F.col("text").cast("binary").alias("text"), "stretches")
    left = marked.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _without("text", "stretches").alias("left"))
    return left.select("doc_id", "n_bytes", "left.n_removed", "left.n_spans", "left.kept")
