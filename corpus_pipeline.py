"""From raw documents to token ids: five stages, each stored before the next one reads it.

Every stage takes the session, the documents that the stage before kept, and the folder of
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm import byte_bpe, decontaminate, language_id, line_dedup, simhash
from bramble.session import table_path, work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit none of the documents' languages.

    Without any document of known language nothing can be judged, and nothing is dropped.
    """
    models = language_id.fit(docs)
    return docs.where(language_id.identify(docs, models)["accepted"]) if models.languages else docs


def remove_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out that earlier documents hold; a document left without text goes."""
    left = line_dedup.remove_repeated_chunks(docs, removed="chunks_removed")
    return left.where("chunks_removed = 0 or trim(text) <> ''") \
        .withColumn("n_chars", F.when(F.col("chunks_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(docs.columns)


def _key() -> Column:
    """The document's id; one without an id gets a number behind all ids from its text."""
    behind = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    return F.coalesce(F.col("doc_id").cast("long"), behind)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document of smallest id (and rows that repeat it)."""
    groups = simhash.near_duplicate_groups(docs.select(_key().alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept.hint("shuffle_hash"), _key() == kept["kept"], "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    check = decontaminate.Decontamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.where(check.overlap(F.col("text"))["n_hit"] == 0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text again."""
    coder = byte_bpe.BpeColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = docs.select("doc_id", "lang", "source", "text", coder.encode(F.col("text")).alias("token_ids"))
    exact = coder.decode(F.col("token_ids")) == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        exact.alias("decodes_to_text"))


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", remove_shared_passages),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = work_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
