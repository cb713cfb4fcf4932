"""Fill-in-the-middle texts against plain string cutting."""

from hashlib import sha256

from pyspark.sql import functions as F

from bramble.llm import fill_middle, jobs


def plainly(doc_id, text):
    """The form, cut lengths and output of one document, by slicing its text."""
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [None, "", "a", "<", "<P", "S><M", "<<P<S<M>>", "x<S>y", "ends in <M>", "é\U0001F600́ zwei\r\n\x00", "word " * 30_000, "\U0001F600" * 70_000]


def test_texts_equal_plain_cutting_and_are_restored(spark):
    rows = [(i * len(TEXTS) + j, text) for i in range(25) for j, text in enumerate(TEXTS) if i < 2 or len(text or "") < 100]
    rows += [(None, "no key"), (7, "a repeated key"), (7, "a repeated key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pieces", F.lit("clash"))
    cut = docs.withColumn("cut", fill_middle.cut_and_arrange(F.col("doc_id"), F.col("text")))
    shown = cut.withColumn("output", fill_middle.render(F.col("text"), F.col("cut.pieces")))
    back = shown.withColumn("back", fill_middle.restoring_pieces(F.col("output"), F.col("cut.form")))
    found = back.select("*", fill_middle.render(F.col("output"), F.col("back")).alias("restored"),
                        fill_middle.digest(F.col("text"), F.col("cut.pieces")).alias("digest")).collect()
    assert len(found) == len(rows)
    forms = set()
    for row in found:
        assert (row.cut.form, row.cut.prefix_chars, row.cut.middle_chars, row.output) == plainly(row.doc_id, row.text)
        assert row.restored == (row.text or "") and row.digest == sha256(row.output.encode()).hexdigest()
        forms.add(row.cut.form)
    assert forms == {"plain", "psm", "spm"}


def test_report_over_all_documents(spark, odd_tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text").collect()}
    report = jobs.fill_middle_report(spark, odd_tables).collect()
    assert len(report) == len(texts)
    for row in report:
        text = texts[row.doc_id] or ""
        form, prefix, middle, output = plainly(row.doc_id, text)
        assert tuple(row) == (row.doc_id, len(text), form, prefix, middle, sha256(output.encode()).hexdigest(), sha256(text.encode()).hexdigest())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(fill_middle.cut_and_arrange(F.col("doc_id"), F.col("text"))).count() == 0
