"""Language identification by character language models, one per language.

The models are interpolated Kneser-Ney over the letters of words. A text belongs to the
language that needs the fewest bits a letter for it. Texts that would cost far more than the
language's own texts do are rejected. Models are sorted arrays of n-gram hashes with a
column for each language, so one search serves all of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.common import collect_bounded

ORDER = 4
DISCOUNT = 0.75
#: Letters assumed to exist when a model meets one it has never seen.
ALPHABET = 4096
#: About so many different texts of each language are fitted on, of each its first TRAIN_CHARS characters.
TRAIN_DOCS = 400
TRAIN_CHARS = 20_000
MAX_LANGUAGES = 500
#: Bits a letter above the calibration texts' mean, and standard errors on top, before a text is rejected.
MARGIN_BITS = 2.0
MARGIN_ERRORS = 6.0
UNKNOWN = "und"
MEMO_WORDS = 150_000
LETTERS = regex.compile(r"\p{L}+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """For every place the hash of the ``size`` characters that end there."""
    total = np.zeros(len(codes), np.uint64)
    for back in reversed(range(size)):
        total = total * MULTIPLIER + np.roll(codes, back) + np.uint64(1)
    return total


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all words with ORDER - 1 blanks before and one after each, which are scored, and whose they are."""
    gap = " " * (ORDER - 1)
    parts = [gap + gap.join(w + " " for w in LETTERS.findall(word.lower())) if word else "" for word in words]
    parts = [p if p != gap else "" for p in parts]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
    blank = codes == 32
    # Scored are all letters and the blank right after a word.
    return codes, ~blank | ~np.roll(blank, 1), owner


class LanguageModels:
    """Fitted on lists of texts by language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        tables: list[dict] = [defaultdict(lambda: np.zeros(len(self.languages))) for _ in range(2 * ORDER)]
        held_out = {}
        for column, language in enumerate(self.languages):
            known = texts[language]
            held_out[language] = known[::5] if len(known) >= 10 else known
            fitted = [t for i, t in enumerate(known) if i % 5] if len(known) >= 10 else known
            self._count(Counter(w for t in fitted for w in LETTERS.findall(t.lower())), column, tables)
        self.tables = []
        for table in tables:
            keys = np.array(list(table), np.uint64)
            order = np.argsort(keys)
            self.tables.append((keys[order], np.array(list(table.values())).reshape(len(keys), len(self.languages))[order]))
        self.limits = self._calibrate(held_out)

    @staticmethod
    def _count(words: Counter, column: int, tables: list[dict]) -> None:
        """Discounted shares of n-grams (even tables) and the weights their contexts leave to shorter ones (odd)."""
        codes, scored, owner = _letters(list(words))
        weight = np.array(list(words.values()), float)[owner] if len(owner) else np.zeros(0)
        longer = None
        for size in range(ORDER, 0, -1):
            grams, context = _hashes(codes, size)[scored], np.roll(_hashes(codes, size - 1), 1)[scored]
            unique, first, inverse = np.unique(grams, return_index=True, return_inverse=True)
            # Shorter n-grams count in how many longer ones they occur, not how often.
            counts = np.bincount(inverse, weight[scored]) if longer is None else np.bincount(inverse[longer], minlength=len(unique))
            contexts, of = np.unique(context[first], return_inverse=True)
            total = np.bincount(of, counts)
            kinds = np.bincount(of)
            for key, value in zip(unique.tolist(), ((counts - DISCOUNT).clip(0) / total[of]).tolist(), strict=True):
                tables[2 * size - 2][key][column] = value
            for key, value in zip(contexts.tolist(), (DISCOUNT * kinds / total - 1).tolist(), strict=True):
                tables[2 * size - 1][key][column] = value
            longer = first

    def _look_up(self, table: int, keys: np.ndarray) -> np.ndarray:
        known, values = self.tables[table]
        if not len(known):
            return np.zeros((len(keys), len(self.languages)))
        at = np.searchsorted(known, keys).clip(max=len(known) - 1)
        return np.where((known[at] == keys)[:, None], values[at], 0.0)

    def word_bits(self, words: list[str]) -> np.ndarray:
        """For each word its bits under each language, and in the last column its letters."""
        codes, scored, owner = _letters(words)
        places = np.flatnonzero(scored)
        # All of a letter's cost follows from the n-gram that ends there, and these repeat.
        _, first, inverse = np.unique(_hashes(codes, ORDER)[places], return_index=True, return_inverse=True)
        ends = places[first]
        chance = np.full((len(ends), len(self.languages)), 1.0 / ALPHABET)
        for size in range(1, ORDER + 1):
            # Stored weights are less by 1, so that an unknown context passes everything on.
            rest = self._look_up(2 * size - 1, _hashes(codes, size - 1)[ends - 1]) + 1
            chance = self._look_up(2 * size - 2, _hashes(codes, size)[ends]) + rest * chance
        bits = np.column_stack([-np.log2(chance), np.ones(len(chance))])
        return np.column_stack([np.bincount(owner[places], column[inverse], len(words)) for column in bits.T])

    def _calibrate(self, texts: dict[str, list[str]]) -> np.ndarray:
        limits = []
        for column, language in enumerate(self.languages):
            rows = self.word_bits([w for t in texts[language] for w in t.split()] or [""])
            rows = rows[rows[:, -1] > 0]
            each = rows[:, column] / rows[:, -1] if len(rows) else np.zeros(1)
            limits.append((rows[:, column].sum() / max(rows[:, -1].sum(), 1), each.std()))
        return np.array(limits)

    def judge(self, totals: np.ndarray) -> tuple[str, float, bool]:
        """Language, confidence and acceptance from a text's summed bits and letters."""
        letters = totals[-1]
        if not letters or not self.languages:
            return UNKNOWN, 0.0, False
        entropy = totals[:-1] / letters
        best = int(entropy.argmin())
        share = np.exp2(entropy[best] - entropy)
        mean, spread = self.limits[best]
        allowed = mean + MARGIN_BITS + MARGIN_ERRORS * spread / max(letters / 5, 1) ** 0.5
        return self.languages[best], float(1 / share.sum()), bool(entropy[best] <= allowed)


class _Scorer:
    """Looks words up that were scored before."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.places: dict[str, int] = {}
        self.rows = np.zeros((0, len(models.languages) + 1))

    def totals(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        split = [(t or "").split() for t in texts]
        new = list({w for words in split for w in words if w not in self.places})
        if len(self.places) + len(new) > MEMO_WORDS:
            self.places, self.rows = {}, self.rows[:0]
            new = list({w for words in split for w in words})
        self.places.update((w, len(self.rows) + i) for i, w in enumerate(new))
        self.rows = np.concatenate([self.rows, *(self.models.word_bits(new[i:i + 20_000]) for i in range(0, len(new), 20_000))])
        for words in split:
            yield self.rows[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(axis=0)


def fit(docs: DataFrame, language: str = "lang", text: str = "text") -> LanguageModels:
    """Models for every non-null language in ``docs``, fitted on a sample of bounded size.

    The sample takes each text by a hash of it, so it is the same on every run. Copies count
    once. Languages of few texts use all of them; null and empty texts teach nothing.
    """
    known = docs.select(F.col(language).alias("language"), F.substring(F.col(text), 1, TRAIN_CHARS).alias("text")) \
        .where(F.col("language").isNotNull() & (F.col("text") != ""))
    different = known.select("language", F.xxhash64("text").alias("hash")).distinct()
    sizes = collect_bounded(different.groupBy("language").count(), MAX_LANGUAGES, "languages")
    texts: dict[str, list[str]] = {row["language"]: [] for row in sizes}
    if texts:
        shares = F.create_map(*[F.lit(x) for row in sizes for x in (row["language"], min(1.0, TRAIN_DOCS / row["count"]))])
        place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
        # Copies are taken together or not at all, and would crowd the sample.
        sample = known.where(place < shares[F.col("language")]).distinct()
        for row in collect_bounded(sample, 4 * TRAIN_DOCS * len(texts) + 1000, "sampled texts"):
            texts[row["language"]].append(row["text"])
    return LanguageModels({language: sorted(found) for language, found in texts.items() if found})


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> Column:
    """A struct of language, score (0 to 1) and accepted for each whole text.

    A text that is null or has no letters gets the language ``und``, score 0, not accepted;
    so does every text if no model could be fitted. Equal costs go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("language string, score double, accepted boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            rows = []
            for begin in range(0, len(batch), 500):
                rows += [scorer.models.judge(t) for t in scorer.totals(batch.iloc[begin:begin + 500].tolist())]
            yield pd.DataFrame(rows, columns=["language", "score", "accepted"])

    return judge(F.col(text))
