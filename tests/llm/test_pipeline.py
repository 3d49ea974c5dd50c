"""The corpus pipeline on a table with nulls and repeated rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import bpe, repeated_text


def test_each_stage_works_on_what_the_last_one_kept(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, odd_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= before
    ids = encode(spark, docs, odd_dir)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = {i: t for t, i in bpe.read_ranks(ranks).items()}
    decoded = sorted((r.doc_id, b"".join(tokens[i] for i in r.ids).decode()) for r in ids.collect())
    assert decoded == sorted((r.doc_id, r.text or "") for r in docs.collect())


def test_characters_cut_in_two_go_whole(spark):
    # Bytes 1 to 4 cut "é" and "è" in two; what is left of them would read as another letter.
    texts = [("éxè�z", [(1, 4)]), ("plain", []), (None, []), ("gone", [(0, 4)])]
    rows = spark.createDataFrame(texts, "text string, removed array<struct<from: int, to: int>>")
    found = rows.select(repeated_text.remaining_text(F.col("text"), F.col("removed")).alias("t")).collect()
    assert [r.t for r in found] == ["�z", "plain", None, ""]


def _documents(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], schema).repartition(3)


def test_one_of_each_counts_rows_not_ids(spark):
    same, near, other = (" ".join(f"{c}{k}" for k in range(200)) for c in "abc")
    # Two equal rows, a copy without id, and two texts under one id of which one is a near copy.
    rows = [(1, same), (1, same), (None, same), (2, near), (3, f"{near} more"), (3, other), (None, "alone"), (4, ""), (4, "")]
    kept = corpus_pipeline.one_of_each(spark, _documents(spark, rows), "")
    expected = [(1, same), (2, near), (3, other), (None, "alone"), (4, ""), (4, "")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_mix_repeats_documents_without_id_and_with_a_shared_one(spark, odd_dir):
    rows = [(None if k % 2 else 7, f"text {k}") for k in range(40)]
    mixed = corpus_pipeline.mixed_sources(spark, _documents(spark, rows), odd_dir).collect()
    # One source of 80 words: the target is 120, each text comes once or twice.
    assert len(mixed) == 60
    assert {(r.doc_id, r.text) for r in mixed} == set(rows)
