"""Token ids of a corpus in binary files, documents in ascending order of id.

A file holds a header, all ids side by side, and two Elias-Fano lists: where each document
begins, and the document ids. Files are cut at a bound, so neither writing nor reading needs
more memory for more documents.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice
from string import ascii_lowercase, ascii_uppercase
from typing import TYPE_CHECKING
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.llm import elias_fano
from bramble.llm.storage import open_file, write_file

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Magic, bytes per id, documents, documents without an id, ids, smallest document id, length of the first list.
HEADER = struct.Struct("<4sBQQQqQ")
MAGIC = b"TKF1"
#: A file is closed once it holds so many ids.
FILE_IDS = 8_000_000
#: Words that an encoder's memo may hold before it starts anew, and characters encoded at once; both only save time.
MEMO_WORDS = 500_000
BATCH_CHARS = 1_000_000
#: A control character that makes a token of its own.
SEPARATOR = "\x02"
#: A full stop or comma at the end of a word; after Latin letters only, as NFC may end others in a mark.
WORD_END = re.compile("[.,](?<=[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f].)(?= )")


class WordEncoder:
    """Encodes words of a text once and looks them up afterwards.

    Valid for tokenizers that never join characters across a blank or line feed, and that give
    the separator between blanks exactly one id. Words are numbered as they appear; arrays hold
    where each one's ids begin and how many they are.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype = dtype
        self.separator, = self._ids(SEPARATOR)
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # What this tokenizer does to every text anyway can be done first, so that more words are alike.
        self.ignores_case = self._ids(f"{ascii_uppercase} \u00c9") == self._ids(f"{ascii_lowercase} \u00e9")
        self.parts_word_ends = self._ids("a. b, c") == self._ids("a . b , c")
        # Plain letters need only the model, without the costly steps before it.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        if self._ids(ascii_lowercase) != self.plain.encode(ascii_lowercase).ids:
            self.plain = self.tokenizer
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_letters(self, words: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters only, told apart by the tokens that end a word, and how many each has."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_mixed(words)

    def _encode_mixed(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of any characters but the separator, whose id tells them apart."""
        ids = np.array(self._ids(f" {SEPARATOR} ".join(words)), self.dtype)
        between = ids == self.separator
        return ids[~between], np.diff(np.append(np.flatnonzero(between), len(ids)), prepend=-1) - 1

    def _encode_singly(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(word), self.dtype) for word in words]
        return np.concatenate(ids), np.array([len(i) for i in ids])

    def _learn(self) -> None:
        """Encode the words numbered since the last time, each kind in one call, which costs far less than one for each."""
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.sizes)))[::-1]
        kinds = np.array([(0 if word.isascii() and word.islower() else 1) if word.isalpha() else 3 if SEPARATOR in word else 2
                          for word in new], np.int8)
        begins, sizes, found, used = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), [self.ids], len(self.ids)
        for kind, encode in enumerate((lambda words: self._encode_letters(words, self.plain),
                                       lambda words: self._encode_letters(words, self.tokenizer),
                                       self._encode_mixed, self._encode_singly)):
            places = np.flatnonzero(kinds == kind)
            if len(places):
                ids, sizes[places] = encode([new[i] for i in places.tolist()])
                begins[places] = used + np.cumsum(sizes[places]) - sizes[places]
                found.append(ids)
                used += len(ids)
        self.begins, self.sizes = np.append(self.begins, begins), np.append(self.sizes, sizes)
        self.ids = np.concatenate(found)

    def _words(self, text: str) -> list[str]:
        text = text.replace("\n", " ")
        if self.ignores_case and "\u03a3" not in text:  # a capital sigma's small form depends on its place
            lower = text.lower()
            if is_normalized("NFC", text) and is_normalized("NFC", lower):  # else accents might join other letters
                text = lower
        return (WORD_END.sub(r" \g<0>", text) if self.parts_word_ends else text).split(" ")

    def _encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        if max(len(self.numbers), len(self.ids) // 8) > MEMO_WORDS:
            self._forget()
        numbered = []
        for text in texts:
            words = self._words(text)
            numbered.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self._learn()
        for numbers in numbered:
            sizes = self.sizes[numbers]
            ends = np.cumsum(sizes)
            yield self.ids[np.repeat(self.begins[numbers] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        batch, chars = [], 0
        for text in texts:
            batch.append(text)
            chars += len(text)
            if chars >= BATCH_CHARS:
                yield from self._encode_batch(batch)
                batch, chars = [], 0
        yield from self._encode_batch(batch)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, dtype: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that later ones know the words of earlier ones."""
    return WordEncoder(tokenizer_json, dtype)


def _file(ids: list[bytes], doc_ids: list[int | None], width: int) -> list[bytes]:
    starts = np.cumsum([0, *(len(x) // width for x in ids)])
    named = np.array([d for d in doc_ids if d is not None], np.int64)
    least = int(named[0]) if len(named) else 0
    begins = elias_fano.encode(starts)
    header = HEADER.pack(MAGIC, width, len(ids), len(ids) - len(named), int(starts[-1]), least, len(begins))
    return [header, *ids, begins, elias_fano.encode(named.astype(np.uint64) - np.uint64(least % 2**64))]


def read_file(folder: str, name: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its id, its first id's place in the file, and its ids."""
    with open_file(folder, name) as file:
        data = file.read()
    magic, width, docs, unnamed, n_ids, least, begins_len = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError(f"{name} is no token file")
    ids = np.frombuffer(data, f"<u{width}", n_ids, HEADER.size)
    lists = HEADER.size + n_ids * width
    starts = elias_fano.EliasFano(data[lists:lists + begins_len]).values()
    named = elias_fano.EliasFano(data[lists + begins_len:]).values() + least
    for i in range(docs):
        yield None if i < unnamed else int(named[i - unnamed]), int(starts[i]), ids[starts[i]:starts[i + 1]]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id``, and write all of them by ascending document id.

    Returns the list of files (part, piece, file, n_docs, n_ids), which is stored in the
    folder ``files`` beside them. Documents without an id come first; rows that share an id
    follow in the order of their texts' hashes. A null text counts as empty: its end id only.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    vocabulary = json.loads(shared.value)["model"]["vocab"]
    width = 2 if max(end_id, *vocabulary.values()) < 2**16 else 4

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value, f"<u{width}")
        end = np.array([end_id], f"<u{width}").tobytes()
        part, piece = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        size = 0

        def close() -> pd.DataFrame:
            name = f"tokens-{part:06d}-{piece:04d}.bin"
            write_file(folder, name, _file(ids, doc_ids, width))
            return pd.DataFrame({"part": [part], "piece": [piece], "file": [name], "n_docs": [len(ids)], "n_ids": [size]})

        for batch in batches:
            names = [None if pd.isna(d) else int(d) for d in batch["id"].array]
            for name, coded in zip(names, encoder.encode(batch["body"].tolist()), strict=True):
                ids.append(coded + end)
                doc_ids.append(name)
                size += len(ids[-1]) // width
                if size >= FILE_IDS:
                    yield close()
                    ids, doc_ids, size, piece = [], [], 0, piece + 1
        if ids:
            yield close()

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("body")]
    # Ids travel as text, for pandas would turn a column with nulls into doubles.
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.col("id").cast("string")) \
        .mapInPandas(write, "part int, piece int, file string, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, read back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum covers the ids as little-endian 32-bit numbers.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    tasks = max(1, min(files.count(), 4 * spark.sparkContext.defaultParallelism))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["before"], strict=True):
                rows = [(None if d is None else str(d), start + s, len(x), zlib.crc32(x.astype("<u4").tobytes()))
                        for d, s, x in read_file(folder, name)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartitionByRange(tasks, "part", "piece") \
        .mapInPandas(read, "doc_id string, start long, n_tokens long, ids_crc32 long") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))
