"""Document operators against brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.llm import decontaminate, language_id, line_dedup, pii, simhash
from bramble.llm.components import connected_components


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


# Made up for the test: no address, number or account here belongs to anyone.
PERSONAL = [
    None, "", "a@b.c_d@e.f, x..y@mail-1.example.com.", "1.2.3.4.5.6.7.8 999.1.1.1 010.0.0.1", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 (555) 010-9999 or +12 3", "é\U0001F600 a@b.de", "iban GB82 WEST 1234 5698 7654 32 and GB82WEST12345698765431",
    "ssn 078-05-1120, part 078-05-1120", "9" * 5000 + " " + "a" * 5000 + "@", "0000 0000 0000 00",
]


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [(m.start(), 2, m.end())] if 14 <= len(digits) <= 19 and luhn(digits) else []
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_personal_data_equals_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id int, text string").withColumn("kind", F.lit("clash"))
    for row in pii.find_personal_data(docs).collect():
        base = [(e.start, e.order, e.end) for e in row.entities if e.kind in pii.BASE_KINDS]
        assert base == base_spans(row.text or ""), row.text
        extra = [(e.kind, row.text[e.start:e.end]) for e in row.entities if e.kind not in pii.BASE_KINDS]
        assert extra == {7: [("iban", "GB82 WEST 1234 5698 7654 32")], 8: [("ssn", "078-05-1120")] * len(extra)}.get(row.doc_id, [])


def test_shared_passages_go_and_the_first_copy_stays(spark):
    passage = "\n".join(f"shared line {i}" for i in range(40))
    long_line = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"own start\n{passage}\nown end"), (2, f"another\nbeginning\n{passage}"), (3, f"hello\n{long_line}"),
            (4, f"bye\n{long_line}\n{long_line}"), (5, "hello"), (6, "hello"), (7, None), (8, ""), (None, f"x\n{long_line}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lost", F.lit(1)).withColumn("chunks", F.lit(2))
    result = line_dedup.remove_repeated_chunks(docs, removed="gone")
    assert result.columns == ["doc_id", "text", "lost", "chunks", "gone"]
    found = {r.doc_id: r for r in result.where("gone >= 0").collect()}
    for doc_id in (1, 3, 5, 6, 7, 8):
        assert found[doc_id].text == dict(rows)[doc_id] and found[doc_id].gone == 0
    assert found[2].text.startswith("another") and found[2].text.count("shared line") < 12
    assert found[4].text == "bye" and found[4].gone == 2 and found[None].text == "x"
    assert line_dedup.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_context_words_count_on_both_sides(spark):
    # Made up for the test: the number belongs to nobody.
    docs = spark.createDataFrame([(1, "078-05-1120 (SSN)"), (2, "SSN 078-05-1120"), (3, "part 078-05-1120 sold")], "doc_id int, text string")
    found = pii.find_personal_data(docs).orderBy("doc_id").collect()
    assert [[e.kind for e in r.entities] for r in found] == [["ssn"], ["ssn"], []]


def test_passages_of_a_few_short_lines_go_whole(spark):
    rows = []
    for i in range(30):
        passage = "\n".join(" ".join(f"p{i}l{line}w{word}" for word in range(18)) for line in range(3 + i % 4))
        rows += [(i, f"own {i}\n{passage}\nend {i}"), (100 + i, f"other {i}\n{passage}\n\nmore {i}")]
    result = line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in result} == {i: text if i < 100 else f"other {i - 100}\nmore {i - 100}" for i, text in rows}


def test_repeated_documents_of_several_lines_go_whole(spark):
    long_line = " ".join(f"w{i}" for i in range(60))
    texts = [f"Short one\n{long_line}\nAlone\n\n{long_line} x\nLast", "Two\nlines", "\n\nA few\n\nmore lines\n"]
    rows = [(i, text) for i, text in enumerate(texts * 2)] + [(9, "Two\nlines\nand one")]
    found = line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == texts + [""] * 3 + [rows[-1][1]]


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 60)] + [(1, 2), (2, 1), (3, 3), (-5, 2**62)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == sorted([list(range(100, 161)), [7, *range(10, 60)], [1, 2], [-5, 2**62]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [4, 2048])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(11)
    codes = {draw.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for code in list(codes)[:20]:
        codes |= {code ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(12)}
    codes = np.array(sorted(codes), np.uint64)
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(table)).collect()}
    near = np.bitwise_count(codes[:, None] ^ codes) <= simhash.MAX_DISTANCE
    label = np.arange(len(codes))
    while (lower := np.array([label[row].min() for row in near])).tolist() != label.tolist():
        label = lower
    mine = [found.get(int(c), int(c)) for c in codes.view(np.int64)]
    assert len(set(zip(mine, label.tolist()))) == len(set(mine)) == len(set(label.tolist()))


def test_near_duplicate_groups_take_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(3, text), (9, text + " more"), (4, None), (2, " "), (None, text), (8, "alone here")],
                                 "doc_id long, text string").withColumn("component", F.lit("clash"))
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert found == [(0, 3), (2, 2), (3, 3), (4, 2), (8, 8), (9, 3)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [3, 200_000])
def test_benchmark_overlap_equals_all_windows(spark, monkeypatch, piece):
    monkeypatch.setattr(decontaminate, "PIECE_ROWS", piece)
    item = " ".join(f"q{i}" for i in range(14))
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny one"), (3, None), (4, "!!"), (None, "tiny")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "start, " + item.upper() + " end"), (2, " ".join(item.split()[:9])), (3, "a TINY-one b"), (4, None), (5, "tiny"),
        (6, "x " + " ".join(item.split()[2:12]))], "doc_id long, text string")
    check = decontaminate.Decontamination(docs, benchmark)
    rows = docs.select("doc_id", check.overlap(F.col("text")).alias("o")).orderBy("doc_id").collect()
    assert [(r.o.n_words, r.o.n_hit, r.o["items"]) for r in rows] == [
        (16, 14, ["1"]), (9, 0, []), (4, 2, ["2"]), (0, 0, []), (1, 1, []), (11, 10, ["1"])]


def test_language_models_on_held_out_texts(spark):
    # Made-up words over the syllables of two invented languages.
    draw = random.Random(2)
    kinds = {"aa": ["ba", "lo", "mi", "re"], "bb": ["sch", "ker", "unt", "wo"]}

    def text(kind):
        return " ".join("".join(draw.choices(kinds[kind], k=draw.randint(1, 3))) for _ in range(30))

    train = spark.createDataFrame([(k, text(k)) for k in kinds for _ in range(60)] + [(None, "x"), ("aa", None)], "lang string, text string")
    models = language_id.fit(train)
    rows = [(k, text(k)) for k in kinds for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 %%")]
    docs = spark.createDataFrame(rows, "want string, text string")
    found = docs.select("want", language_id.identify(docs, models).alias("f")).collect()
    assert all(r.f.language == r.want and 0 <= r.f.score <= 1 and r.f.accepted == (r.want != "und") for r in found)
    foreign = spark.createDataFrame([("Съешь ещё этих мягких булок да выпей чаю",)], "text string")
    assert not foreign.select(language_id.identify(foreign, models).alias("f")).first().f.accepted
    empty = language_id.fit(train.limit(0))
    assert docs.select(language_id.identify(docs, empty)["language"]).distinct().collect()[0][0] == "und"


def test_languages_of_copies_or_long_texts_get_models(spark):
    # Made-up words: one text copied very often beside a few others, and a language of long texts only.
    few = spark.createDataFrame([("aa", f"balo mire {'lo' * i}") for i in range(1, 6)] + [("bb", "schker untwo " * 2000)], "lang string, text string")
    copies = spark.range(400_000).select(F.lit("aa").alias("lang"), F.lit("mimi rere").alias("text"))
    models = language_id.fit(few.union(copies))
    assert models.languages == ["aa", "bb"]
    docs = spark.createDataFrame([("aa", "balo mire balo"), ("bb", "untwo schker")], "want string, text string")
    assert all(r.want == r.found for r in docs.select("want", language_id.identify(docs, models)["language"].alias("found")).collect())


def test_number_signs_are_no_letters():
    assert language_id.LETTERS.findall("² ½ Ⅷ 7 é日x") == ["é日x"]


def test_places_in_a_text_full_of_personal_data(spark):
    # Made-up log lines, enough of them for several blocks of spans.
    log = "".join(f"é{i}: user{i}@host.example asked, ssn 123-45-{i % 10000:04d}\n" for i in range(5000))
    row = pii.find_personal_data(spark.createDataFrame([(log,)], "text string")).first()
    want = [(m.start(), m.end(), "email") for m in re.finditer(r"user\d+@host\.example", log)]
    want += [(m.start(), m.end(), "ssn") for m in re.finditer(r"\d{3}-\d\d-\d{4}", log)]
    assert [(e.start, e.end, e.kind) for e in row.entities] == sorted(want)
