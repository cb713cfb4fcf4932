"""Jobs over the corpus tables: each function takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm import (byte_bpe, decontaminate, fill_middle, html_text, language_id, line_dedup, permutation_index, pii,
                         repeated_text, simhash, token_files, warc)
from bramble.session import table_path, work_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, a digest of its places, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, "text", "entities").drop("text") \
        .withColumn("base", F.filter("entities", lambda s: s["kind"].isin(*pii.BASE_KINDS)))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in pii.BASE_KINDS], F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"),
                        pii.span_list(F.col("entities")).alias("spans"))


def shared_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and how many chunks it lost."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(docs, removed="chunks_removed")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hex and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies, its length and checksum."""
    folder = work_path(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder)


def byte_tokens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of byte-level tokens, a digest of their ids, and one of the text decoded from them."""
    coder = byte_bpe.BpeColumns(spark, _tokenizer("byte_bpe_50k.tiktoken"))
    ids = _table(spark, tables_dir, "documents").select("doc_id", coder.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(coder.decode(F.col("ids")), 256).alias("decoded_sha256"))


def benchmark_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and which items these are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    check = decontaminate.Decontamination(docs, _table(spark, tables_dir, "benchmark"))
    found = docs.select("doc_id", check.overlap(F.col("text")).alias("overlap"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (F.col("overlap.n_hit") > 0).alias("contaminated"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language by models that have not seen a fifth of the documents, and whether it is one of these."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    models = language_id.fit(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_id.identify(docs, models).alias("found")) \
        .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = _table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", html_text.main_text(F.col("html"), html_text.fit(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def warc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back by their index, and list every record."""
    folder = work_path(spark, "warc")
    index = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_records(index, folder, with_payload=False).drop("payload")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return permutation_index.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def fill_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how it was arranged for filling in its middle, and digests of that text and of the document restored from it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = docs.select("doc_id", "text", fill_middle.cut_and_arrange(F.col("doc_id"), F.col("text")).alias("cut"))
    shown = cut.select("*", fill_middle.render(F.col("text"), F.col("cut.pieces")).alias("output"))
    restored = fill_middle.restoring_pieces(F.col("output"), F.col("cut.form"))
    return shown.select("doc_id", F.length("text").cast("long").alias("n"), "cut.form", "cut.prefix_chars", "cut.middle_chars",
                        fill_middle.digest(F.col("text"), F.col("cut.pieces")).alias("output_sha256"),
                        fill_middle.digest(F.col("output"), restored).alias("restored_sha256"))


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those in strings of 200 bytes that also occur elsewhere, and a digest of the rest."""
    left = repeated_text.remove_repeated_text(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
