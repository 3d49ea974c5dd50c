"""The operators with production settings, applied to whole tables of a folder.

Each function takes the session and a folder with ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``.  Vocabulary files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    bpe, language_id, mixing, near_duplicates, neighbours, passages, phrases, quality_model, repeated_text, repetition, token_counts, token_files,
)
from basketry.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A third of the documents, by id, that no model is trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again: counts and digests."""
    coded = bpe.round_trip(F.col("text"), _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return _table(spark, folder, "documents").select("doc_id", coded.alias("c")).select(
        "doc_id",
        F.size("c.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("c.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and reads back where each one lies."""
    path = work_path(spark, "token_files", uuid.uuid4().hex)
    files = token_files.write_tokens(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_model.fit(docs, labels.where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_model.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_weight(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``weight``: 1 for documents labelled good, 0.25 for bad, else 0.75."""
    known = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.avg("quality").alias("_good"))
    weight = F.coalesce(0.25 + 0.75 * F.col("_good"), F.lit(0.75))
    return docs.join(known, F.col("doc_id") == F.col("_id"), "left").withColumn("weight", weight).drop("_id", "_good")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(document_weight(docs, _table(spark, folder, "labels")), F.col("weight"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = passages.drop_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that occur elsewhere."""
    kept = repeated_text.drop_repeated_text(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["to"] - span["from"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules."""
    measured = _table(spark, folder, "documents").select("doc_id", repetition.repetition_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", *repetition.MEASURES, failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram pieces of every document, and the score of the best cut."""
    counted = token_counts.count_tokens(F.col("text"), _tokenizer("piece_bpe_32k.model"))
    return _table(spark, folder, "documents").select("doc_id", counted.alias("c")).select("doc_id", "c.*")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language."""
    return phrases.collocations(_table(spark, folder, "documents"))
