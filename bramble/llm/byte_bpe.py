"""Byte-level BPE encoding and decoding in linear time.

Instead of merging pair by pair, the encoder walks a text from longest match to longest
match and steps back where two neighbouring tokens could not come out of the merges. Bytes
are mapped to Latin-1 characters so that an Aho-Corasick automaton over text finds all
matches in one pass.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are cut before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, pieces of words and pairs of neighbouring tokens that are remembered; that only saves time.
REMEMBERED_WORDS, REMEMBERED_PIECES, REMEMBERED_PAIRS = 320_000, 160_000, 320_000
#: Longer texts are encoded anew each time, so that a memo's size in bytes is bounded too.
REMEMBERED_CHARS = 40
#: More than any token id.
PAIR = 1 << 32
#: Texts encoded or decoded before their results leave the worker.
SLICE = 500


class Memo(dict):
    """A dict that computes what it lacks and forgets what was not used lately.

    Entries are young or old. Once half of ``entries`` are young, they become the old ones and the old ones
    go; an old entry that is asked for is young again.
    """

    def __init__(self, compute, entries: int):
        super().__init__()
        self.compute, self.half, self.old = compute, entries // 2, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
            if isinstance(key, str) and len(key) > REMEMBERED_CHARS:
                return value
        if len(self) >= self.half:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one vocabulary of ``base64(token) rank`` lines."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.by_rank = np.empty(max(self.tokens, default=-1) + 1, object)
        for rank, token in self.tokens.items():
            self.by_rank[rank] = token
        self.widths = {rank: len(token) for token, rank in self.ranks.items()}
        self.find_pieces = regex.compile(pattern).findall
        self.cut_at_blanks = pattern == SPLIT_PATTERN
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        self.automaton.make_automaton()
        self.piece_ids = Memo(self._piece, REMEMBERED_PIECES)
        self.word_ids = Memo(self._word, REMEMBERED_WORDS)
        # A pair is one number, which takes less room than a tuple.
        self.fits = Memo(lambda pair: self._fits(*divmod(pair, PAIR)), REMEMBERED_PAIRS)
        # These two hold one entry for each token at most.
        self.halves = Memo(self._halves, 2 * PAIR)
        self.shorter = Memo(self._shorter, 2 * PAIR)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; none for a single byte."""
        parts = [bytes([b]) for b in self.tokens[token]]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)))
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merges leave these neighbours apart.

        Merges are undone from the last one on. If the parts that then meet at the border
        could have merged with each other earlier, the merges would have taken that way.
        """
        undone = len(self.ranks)
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < undone:
                return False
            left_halves, right_halves = self.halves[left], self.halves[right]
            if left_halves and (left > right or not right_halves):
                undone, left = left, left_halves[1]
            elif right_halves:
                # Of two equal merges the left one comes first.
                undone, right = right + 1, right_halves[0]
            else:
                return True

    def _shorter(self, key: int) -> int | None:
        token = self.tokens[key]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def encode_bytes(self, data: bytes) -> list[int]:
        """Token ids of one piece, as if the pair of lowest rank were merged until none is left."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        longest: list[int | None] = [None] * (len(data) + 1)
        for end, (rank, before_end) in self.automaton.iter(data.decode("latin-1")):
            longest[end - before_end] = rank  # later ends mean longer matches
        fits, widths, last = self.fits, self.widths, None
        open_ends = bytearray(b"\1") * (len(data) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while token is not None:
            end = at + widths[token]
            if open_ends[end] and (last is None or fits[last * PAIR + token]):
                ids.append(token)
                at, last, token = end, token, longest[end]
                continue
            token = self.shorter[token]
            if token is None:  # nothing can follow here: give up this place and the token before it
                open_ends[at] = 0
                token = ids.pop()
                last = ids[-1] if ids else None
                at -= widths[token]
        return ids

    def _piece(self, piece: str) -> bytes:
        return array("i", self.encode_bytes(piece.encode())).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word behind a blank; one of plain letters is a single piece, remembered as a word only."""
        return self._piece(" " + word) if word.isascii() and word.isalpha() else self._join(self.find_pieces(" " + word))

    def _join(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.piece_ids.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        if not self.cut_at_blanks or "  " in text:
            return np.frombuffer(self._join(self.find_pieces(text)), np.int32)
        # A single blank always starts a new piece, so words can be looked up whole.
        first, *words = text.split(" ")
        return np.frombuffer(self._join(self.find_pieces(first)) + b"".join(map(self.word_ids.__getitem__, words)), np.int32)

    def decode(self, ids) -> bytes:
        # Unsigned, so that a negative id is an error too.
        return b"".join(self.by_rank[np.asarray(ids, np.int32).view(np.uint32)].tolist())


@lru_cache(maxsize=2)
def _coder(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


class BpeColumns:
    """Encoding and decoding as column expressions; the vocabulary, a few MB at most, is broadcast."""

    def __init__(self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_file, "rb") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.pandas_udf("array<int>")
        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = _coder(shared.value, pattern)
            for batch in texts:
                for begin in range(0, len(batch), SLICE):
                    yield pd.Series([coder.encode(text or "") for text in batch.iloc[begin:begin + SLICE]])

        @F.pandas_udf("binary")
        def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = _coder(shared.value, pattern)
            for batch in ids:
                for begin in range(0, len(batch), SLICE):
                    rows = batch.iloc[begin:begin + SLICE]
                    yield pd.Series([coder.decode(() if row is None else row) for row in rows])

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of each whole text; null and empty texts have none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that a list of token ids stands for; null gives none."""
        return self._decode(ids)
