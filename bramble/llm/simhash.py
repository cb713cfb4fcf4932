"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Sorted by Gray rank, fingerprints that share leading bits lie side by side. A run of them is
a node that knows which bits all its members share; two nodes whose shared bits differ in
more places than allowed are passed over with all they hold. To spread the work, the index
is kept once for each quarter of the bits in front: near fingerprints agree in one quarter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from bramble.llm.components import connected_components
from bramble.session import work_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints in an upper node, which is also the largest unit sent to a task, and in a leaf.
BLOCK = 2048
LEAF = 32


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The text's 64 majority bits over the hashes of all its word shingles; 0 without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[begin:begin + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def gray_rank(code: Column) -> Column:
    """A code's place in the Gray sequence, as a long that sorts like it."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-2**63))


def _nodes(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins, first codes and shared-bit masks of runs of ``size`` codes."""
    begins = np.arange(0, len(codes), size)
    first = codes[begins]
    return begins, first, ~np.bitwise_or.reduceat(codes ^ np.repeat(first, size)[:len(codes)], begins)


def near_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all codes that differ in at most ``distance`` bits; both sides in Gray order."""
    a, first_a, mask_a = _nodes(left, LEAF)
    b, first_b, mask_b = _nodes(right, LEAF)
    apart = np.bitwise_count((first_a[:, None] ^ first_b) & mask_a[:, None] & mask_b)
    found = [(np.zeros(0, np.int64),) * 2]
    for i in range(len(a)):
        near = np.flatnonzero(apart[i] <= distance)
        if len(near):
            places = (b[near][:, None] + np.arange(LEAF)).ravel()
            places = places[places < len(right)]
            own = left[a[i]:a[i] + LEAF]
            x, y = np.nonzero(np.bitwise_count(own[:, None] ^ right[places]) <= distance)
            found.append((x + a[i], places[y]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _forest(codes: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same codes connected."""
    label = np.arange(len(codes))
    while True:
        lower = label.copy()
        np.minimum.at(lower, i, label[j])
        np.minimum.at(lower, j, label[i])
        lower = lower[lower]
        if np.array_equal(lower, label):
            moved = np.flatnonzero(label != np.arange(len(codes)))
            return codes[moved], codes[label[moved]]
        label = lower


def near_links(codes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct longs in column ``code`` within ``distance`` bits of each other.

    Of links among codes already connected some are left out: the connected components are
    those of all links. Codes cut into ``distance`` + 1 parts agree in at least one of them.
    """
    spark = codes.sparkSession
    bands = distance + 1
    width = 64 // bands

    def turned(band: Column) -> Column:
        left = band * width
        return F.when(band == 0, F.col("code")).otherwise(
            F.call_function("shiftleft", F.col("code"), left).bitwiseOR(
                F.call_function("shiftrightunsigned", F.col("code"), F.lit(64) - left)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows.empty:
                continue
            turned_codes = rows["turned"].to_numpy(np.int64).view(np.uint64)
            bucket = (rows["band"].to_numpy(np.int64) << width) | (turned_codes >> np.uint64(64 - width)).astype(np.int64)
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(starts[1:], len(bucket))
            rest = rows.iloc[starts[-1]:] if len(rows) - starts[-1] < BLOCK else None
            blocks = [(bucket[s], i, min(i + BLOCK, e)) for s, e in zip(starts, ends, strict=True)
                      for i in range(s, e, BLOCK) if rest is None or s < starts[-1]]
            yield packed(blocks, turned_codes, part, number)
            number += len(blocks)
        if rest is not None and len(rest):
            turned_codes = rest["turned"].to_numpy(np.int64).view(np.uint64)
            bucket = (int(rest["band"].iloc[0]) << width) | int(turned_codes[0] >> np.uint64(64 - width))
            yield packed([(bucket, 0, len(rest))], turned_codes, part, number)

    def packed(blocks: list, turned_codes: np.ndarray, part: int, number: int) -> pd.DataFrame:
        parts = [turned_codes[s:e] for _, s, e in blocks]
        masks = [~np.bitwise_or.reduce(p ^ p[0]) for p in parts]
        return pd.DataFrame({
            "bucket": np.array([b for b, _, _ in blocks], np.int64),
            "block": (part << 32) + number + np.arange(len(blocks)),
            "first": np.array([p[0] for p in parts], np.uint64).view(np.int64),
            "mask": np.array(masks, np.uint64).view(np.int64),
            "codes": [p.tobytes() for p in parts]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64),) * 2]
            for bucket, left, right in batch.itertuples(index=False):
                a = np.frombuffer(left, np.uint64)
                b = a if right is None else np.frombuffer(right, np.uint64)
                i, j = near_pairs(a, b, distance)
                if len(i) > (len(a) if right is None else 0):
                    turn = np.uint64((bucket >> width) * width)
                    both = a if right is None else np.concatenate([a, b])
                    both = both if turn == 0 else (both >> turn) | (both << (np.uint64(64) - turn))
                    found.append(_forest(both, i, j if right is None else j + len(a)))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pd.DataFrame({"a": a, "b": b})

    folder = work_path(spark, "gray-index")
    codes.select("code", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")) \
        .select("band", turned(F.col("band")).alias("turned")).withColumn("rank", gray_rank(F.col("turned"))) \
        .repartitionByRange("band", "rank").sortWithinPartitions("band", "rank").select("band", "turned") \
        .mapInPandas(pack, "bucket long, block long, first long, mask long, codes binary").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    other = blocks.select("bucket", *[F.col(c).alias(f"{c}_2") for c in ("block", "first", "mask", "codes")])
    shared = F.col("first").bitwiseXOR(F.col("first_2")).bitwiseAND(F.col("mask")).bitwiseAND(F.col("mask_2"))
    within = blocks.where(F.length("codes") > 8).select("bucket", "codes", F.lit(None).cast("binary").alias("codes_2"))
    across = blocks.join(other, "bucket").where((F.col("block") < F.col("block_2")) & (F.bit_count(shared) <= distance))
    return within.union(across.select("bucket", "codes", "codes_2")).mapInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; a
    component is all that links reach, named by its smallest id. Texts without words, null
    ones included, have fingerprint 0. Documents without an id take part, but name no
    component; a component of such documents alone has the id null.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "fingerprints")
    docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text)).alias("fingerprint")).write.parquet(folder)
    prints = spark.read.parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = connected_components(near_links(distinct.select(F.col("fingerprint").alias("code")), distance))
    named = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
