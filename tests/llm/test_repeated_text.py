"""Removal of repeated text against counting every string of the given length."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.llm import repeated_text


def plainly(texts, length):
    """``(n_bytes, n_removed, n_spans, kept)`` of each text by counting all strings of ``length`` bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    found = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = np.count_nonzero(gone[:-1] & ~np.r_[False, gone[:-2]]) if text else 0
        found.append((len(text), int(gone.sum()), int(spans), bytes(byte for byte, out in zip(text, gone) if not out)))
    return found


def made_up_texts():
    """Texts that share passages, whole or changed somewhere, at different places."""
    rng = random.Random(8)
    words = ["wort", "né", "日本", "ab", "longer-word", "x", "\U0001F600", "tab\t", "the"]
    own = lambda n: " ".join(rng.choice(words) + str(rng.randrange(1000)) for _ in range(n))
    passages = [own(n) for n in (8, 12, 20, 60, 150)]
    texts = [None, "", "short", "=" * 700, "ab" * 300, "x" + "=" * 300, "c" * 99, "c" * 100, own(3000)]
    for _ in range(150):
        parts = [own(rng.randrange(12))]
        for passage in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(passage))
            parts += [passage if rng.random() < 0.6 else passage[:at] + "#" + passage[at + 1:], own(rng.randrange(12))]
        texts.append(" ".join(parts))
    return texts + texts[-20:]


@pytest.mark.parametrize("places_an_anchor", [5000, 3])
def test_equals_counting_every_string(spark, monkeypatch, places_an_anchor):
    # The smaller bound sends common anchors through the count of single strings.
    monkeypatch.setattr(repeated_text, "PLACES_AN_ANCHOR", places_an_anchor)
    monkeypatch.setattr(repeated_text, "SCAN_BYTES", 5000)
    texts = made_up_texts()
    rows = [(i if i % 10 else None, text) for i, text in enumerate(texts)] + [(11, texts[11])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("start", F.lit("clash"))
    found = repeated_text.remove_repeated_text(docs, 100).collect()
    expected = [(doc_id, *result) for (doc_id, _), result in zip(rows, plainly([text for _, text in rows], 100))]
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted((( *r[:4], bytes(r.kept)) for r in found), key=order) == sorted(expected, key=order)


def test_transform_orders_all_suffixes():
    texts = [b"banana", b"ananas", b"nana", b"banana"]
    suffixes = sorted((text[i:], number, i) for number, text in enumerate(texts) for i in range(len(text) + 1))
    before = Counter((suffix, texts[number][i - 1:i]) for suffix, number, i in suffixes)
    transform = repeated_text.Transform(texts)
    symbols = [b"", b"a", b"b", b"n", b"s"]
    assert Counter((suffix, symbols[s]) for (suffix, _, _), s in zip(suffixes, transform.order)) == before
    text, start = transform.repeated(5)
    assert sorted(zip(text.tolist(), start.tolist())) == [(0, 0), (0, 1), (1, 0), (3, 0), (3, 1)]


def test_no_documents(spark):
    assert repeated_text.remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).collect() == []
