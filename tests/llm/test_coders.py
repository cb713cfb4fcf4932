"""Token coders and number lists against the libraries and by exact round trips."""

import json
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bramble.llm import byte_bpe, elias_fano, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")

# Made up: words, runs of blanks, joined accents, control characters and special tokens' names.
TEXTS = ["", "Hello, world's  end.", "a" * 3000, " " * 900 + "x", "\n\n\n x\n y ", "é ́x ΑΣ İ", "a\x02b \x02 c",
         "<|endoftext|> x", " \U0001F600" * 30, "naïve café 123 4567"]
LETTERS = random.Random(5)
TEXTS += ["".join(LETTERS.choice("ab eioé\n\t09's,.=́\xa0\x85") for _ in range(LETTERS.randint(1, 80))) for _ in range(800)]


def test_byte_bpe_equals_tiktoken_and_decodes():
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as file:
        coder = byte_bpe.ByteBpe(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    for text in TEXTS:
        ids = coder.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_byte_bpe_columns_take_nulls(spark):
    coder = byte_bpe.BpeColumns(spark, f"{FOLDER}/byte_bpe_50k.tiktoken")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "one two")], "id int, text string") \
        .select("id", coder.encode(F.col("text")).alias("ids")).withColumn("back", coder.decode(F.col("ids"))).orderBy("id").collect()
    assert [len(r.ids) for r in rows] == [0, 0, 2]
    assert [bytes(r.back) for r in rows] == [b"", b"", b"one two"]


def test_word_encoder_equals_whole_texts():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read(), "<u2")
    whole = [e.ids for e in encoder.tokenizer.encode_batch(TEXTS, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(TEXTS)] == whole


def test_word_encoder_equals_whole_texts_in_every_script():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read(), "<u2")
    # Made up: each character among letters, accents and stops.
    texts = [shape.replace("{}", chr(c)) for c in range(0x3100) for shape in ("A{}b. {}, x", "{}\u030c. B{}.", "Q {}\u0323\u0307 {}")]
    whole = [e.ids for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)] == whole


def test_word_encoder_asks_the_library_once_for_a_word(monkeypatch):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    monkeypatch.setattr(token_files, "BATCH_CHARS", 1)
    encoder = token_files._encoder(tokenizer_json, "<u2")
    first, *others = encoder.encode(["stone water ", "Stone water ", "STONE WATER "])
    known = len(encoder.ids)
    stops = list(encoder.encode(["stone, water. ", "Water, stone. Stone, water. "]))
    assert first == others[0] == others[1] and [len(ids) for ids in stops] == [2 * 4, 2 * 8]
    assert len(encoder.ids) == known + 2  # the comma and the full stop
    assert token_files._encoder(tokenizer_json, "<u2") is encoder


@pytest.mark.parametrize("numbers", [[], [0], [7], [0, 0, 0], list(range(0, 1300, 13)), [0, 2**40, 2**40, 2**41 + 1]])
def test_elias_fano_round_trip(numbers):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(numbers, np.uint64)))
    assert coded.values().tolist() == numbers
    assert [coded.select(i) for i in range(len(numbers))] == numbers
    with pytest.raises(IndexError):
        coded.select(len(numbers))


def test_token_files_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 50)
    docs = spark.createDataFrame([(5, "five words are in here"), (-3, None), (None, "lost"), (5, "again"), (9, "x " * 200)],
                                 "doc_id long, text string").withColumn("id", F.lit("clash"))
    token_files.write_token_files(docs, scratch + "/files", f"{FOLDER}/word_bpe_49k.json")
    rows = sorted(token_files.read_token_files(spark, scratch + "/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -3, 5, 5, 9]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    last = library.encode("x " * 200, add_special_tokens=False).ids + [1]
    assert rows[-1].ids_crc32 == zlib.crc32(np.array(last, "<u4").tobytes())
    assert json.loads(library.to_str())["model"]["type"] == "BPE"


def test_token_files_of_nothing(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, scratch + "/none", f"{FOLDER}/word_bpe_49k.json")
    assert token_files.read_token_files(spark, scratch + "/none").collect() == []
