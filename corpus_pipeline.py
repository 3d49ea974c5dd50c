"""Turns a table of raw documents into training tokens, in five stages.

Each stage takes (session, documents, data folder) and returns documents again, the
last one token ids.  ``run`` writes each stage's result to the shared work folder and
reads it for the next, so a lost executor costs at most its tasks of one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, mixing, near_duplicates, quality_model, repeated_text
from basketry.llm.queries import document_weight
from basketry.session import work_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of their own, ``row``: a doc_id may be null or repeated.

    They are written to the shared work folder, so that every reader sees the same numbers.
    """
    path = work_path(spark, "rows", uuid.uuid4().hex)
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model scores below one half."""
    model = quality_model.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_model.score(F.col("text"), model) >= 0.5).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that of the smallest doc_id."""
    rows = _numbered(spark, docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def without_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts strings of 400 bytes and more that occur elsewhere."""
    cut = repeated_text.drop_repeated_text(docs)
    return cut.withColumn("text", repeated_text.remaining_text(F.col("text"), F.col("removed"))).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents so that sources meet their target weights."""
    rows = _numbered(spark, docs)
    sized = rows.select("row", "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    weighted = document_weight(sized, spark.read.parquet(f"{folder}/labels.parquet"))
    times = mixing.mix(weighted, F.col("weight"), carried=("row",)).where("times > 0").select("row", "times")
    repeated = rows.join(times, "row").withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return repeated.select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts: doc_id, source, n_tokens and ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(docs.select("doc_id", "source", "text"), ranks).select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("repeated text", without_repeated_text),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents of a data folder to token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
