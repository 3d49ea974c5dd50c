"""Operators on whole tables against brute force, on made-up rows with nulls,
repeated rows, equal ids, empty texts and columns whose names clash."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import bpe, mixing, near_duplicates, neighbours, passages, quality_model, repeated_text, token_files

SCHEMA = "doc_id long, text string, source string, ids string, kept string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=90))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(30)]
    near = [" ".join(w if rng.random() > 0.01 else "new" for w in texts[0].split()) for _ in range(8)]
    texts += near + [f"{t} {passage} {t[:50]}" for t in texts[5:12]] + [texts[1]] * 3 + ["ab " * 400, "", " \n", None, "short one"]
    table = [(i, t, rng.choice(["a", "b", None]), "x", "y") for i, t in enumerate(texts)]
    return [*table, table[3], (4, "another text under a used id", "a", "x", "y"), (None, texts[2], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_byte_bpe_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = bpe.Codec(bpe.read_ranks(path))
    coded = docs.select("doc_id", bpe.round_trip("text", path).alias("c"), bpe.token_ids("text", path).alias("alone"))
    got = coded.select("doc_id", "c.decoded", "c.ids", "alone", bpe.decoded_text("alone", path).alias("text")).collect()
    assert Counter((r.doc_id, r.decoded, tuple(r.ids)) for r in got) == Counter((i, t or "", tuple(codec.encode(t or ""))) for i, t, *_ in rows)
    assert all(r.alone == r.ids and r.text == r.decoded for r in got)
    assert docs.limit(0).select(bpe.round_trip("text", path)).collect() == []


def test_passages(docs, rows):
    first = {}
    windows = [[] if t is None or i is None else [tuple(t.split()[k : k + 13]) for k in range(len(t.split()) - 12)] for i, t, *_ in rows]
    for (i, *_), own in zip(rows, windows, strict=True):
        for w in own:
            first[w] = min(first.get(w, i), i)
    expected = Counter()
    for (i, t, *_), own in zip(rows, windows, strict=True):
        gone = {k + n for k, w in enumerate(own) if first[w] < i for n in range(13)}
        expected[i, len(gone), " ".join(w for k, w in enumerate((t or "").split()) if k not in gone)] += 1
    got = passages.drop_repeated_passages(docs)
    assert Counter(tuple(r) for r in got.select("doc_id", "n_removed", "kept_text").collect()) == expected
    assert "ids" in got.columns


def test_a_document_with_repeated_passages_gets_one_row(spark):
    passage = " ".join(f"w{k}" for k in range(300))
    rows = [(i, i, f"own{i} {passage} end{i} {passage}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, _text_hash long, text string").repartition(3)
    got = passages.repeated_windows(docs, 13, 16).collect()
    runs = {r.doc_id: np.frombuffer(r.covered, "<i4").tolist() for r in got}
    assert len(got) == len(runs)
    assert runs == {i: [1, 301, 302, 602] for i in range(1, 40)}


@pytest.mark.parametrize("shard", [2000, 1_500_000])
def test_repeated_text(docs, rows, shard, monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
    data = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(t[k : k + 100] for t in data for k in range(len(t) - 99))
    expected = Counter()
    for (i, *_), t in zip(rows, data, strict=True):
        gone = {k + n for k in range(len(t) - 99) if seen[t[k : k + 100]] > 1 for n in range(100)}
        expected[i, bytes(b for k, b in enumerate(t) if k not in gone)] += 1
    got = repeated_text.drop_repeated_text(docs, size=100).select("doc_id", "kept").collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == expected


def test_copies_of_a_text_send_their_segments_once(spark):
    text = " ".join(f"w{k}" for k in range(200))
    rows = spark.createDataFrame([(t,) for t in [text] * 50 + [text.replace("w150", "new")]], "text string").repartition(3)
    texts = rows.select(F.xxhash64("text").alias("text_hash"), "text")
    sent = repeated_text._pieces(texts, repeated_text._candidates(texts, 100, 4), 4).drop("piece").collect()
    assert sent
    assert len(sent) == len(set(sent))


def test_texts_to_cut_travel_once_and_compressed(spark):
    rng = random.Random(5)
    texts = [" ".join(f"word{rng.randrange(1000)}" for _ in range(400)) for _ in range(20)]
    rows = spark.createDataFrame([(t,) for t in texts * 3], "text string").select(F.xxhash64("text").alias("text_hash"), "text")
    sent = repeated_text._distinct_texts(rows).collect()
    assert len(sent) == len(texts)
    assert sum(len(value) for row in sent for value in row if isinstance(value, (str, bytes, bytearray))) < 0.5 * sum(map(len, texts))


def test_chunks_with_one_text_deal_out_their_repeats():
    window = np.tile(np.arange(100, dtype=np.uint64), (2, 1))
    chunks = [list(passages._chunk([(2 * k, 0), (2 * k + 1, 0)], [window, window], k, 16)) for k in range(16)]
    settled = [bucket for rows in chunks for bucket, *_, hashes in rows if hashes is None]
    assert sorted(settled) == list(range(16))


def _grouped(rows):
    """doc_id, smallest doc_id reachable and kept of each row, by comparing all pairs."""
    sets = [set(near_duplicates.shingles(t).tolist()) if i is not None else set() for i, t, *_ in rows]
    linked = [[b for b, y in enumerate(sets) if x and y and 100 * len(x & y) >= 75 * len(x | y)] for x in sets]
    label = [i for i, *_ in rows]
    for _ in rows:
        for a, others in enumerate(linked):
            for b in others:
                label[a] = label[b] = min(label[a], label[b])
    return Counter((i, label[k], i is None or i == label[k]) for k, (i, *_) in enumerate(rows))


def test_near_duplicates(docs, rows):
    got = near_duplicates.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert Counter(map(tuple, got)) == _grouped(rows)


@pytest.mark.parametrize("block", [7, 4000])
def test_near_duplicates_of_a_group_around_the_threshold(spark, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(3)
    text = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(160):
        changed = set(rng.sample(range(150), rng.choice([2, 3, 3, 4])))
        rows.append((i, " ".join(f"new{i}" if k in changed else w for k, w in enumerate(text))))
    expected = _grouped(rows)
    assert 10 < len({component for _, component, _ in expected}) < 150
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, got.select("doc_id", "component_id", "kept").collect())) == expected


@pytest.mark.parametrize("others", [0, 1])
def test_a_large_component_is_not_paired_with_itself(others):
    node = np.arange(60_000)
    root = np.where(node < others, -1, 0)
    tracemalloc.start()
    found = near_duplicates._met_blocks(np.zeros(len(node), np.uint32), node, root, node % 300)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The other node is in the first block: it visits all, and its neighbours there visit it.
    assert len(found) == others * (300 + 60_000 // 300 - 1)
    assert peak < 50_000_000


def test_mix_meets_targets_and_reruns_agree(docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    got = mixing.mix(sized, F.lit(1.0)).toPandas()
    by_source = got.groupby("source", dropna=False).agg({"size": ["sum", "max"], "source_size": "first", "target": "first", "taken": "sum"})
    by_source.columns = ["size", "largest", "source_size", "target", "taken"]
    assert (by_source["size"] == by_source["source_size"]).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= by_source["largest"]).all()
    assert abs(by_source["target"].sum() - 1.5 * got["size"].sum()) < 1e-6
    assert (got["taken"] <= 2 * got["size"]).all()
    again = mixing.mix(sized.repartition(5), F.lit(1.0)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert Counter(got[key].fillna(-1).itertuples(index=False, name=None)) == Counter(again[key].fillna(-1).itertuples(index=False, name=None))


def test_word_encoder_with_a_full_table(rows, monkeypatch):
    monkeypatch.setattr(token_files, "MAX_WORD_BYTES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = token_files.WordEncoder(path), Tokenizer.from_file(path)
    for _, text, *_ in rows * 2:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode([text or ""]) == [np.array(ids, "<u4").tobytes()]


def test_token_files_round_trip(docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_tokens(docs, str(tmp_path / "tokens"), path, end_id=1)
    tokenizer, at, expected = Tokenizer.from_file(path), 0, []
    for i, text, *_ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    got = token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids")).orderBy("start").collect()
    assert [tuple(r) for r in got] == expected
    file = files.orderBy("part").first().path
    assert [d for d, *_ in token_files.read_file(file, {2})] in ([2], [])


def test_neighbours_equal_brute_force_when_all_leaves_are_visited(spark):
    rng = np.random.default_rng(1)
    held = np.round(rng.standard_normal((200, 8)), 1).astype(np.float32)
    held[50:80] = held[3]
    table = [(i, v.tolist()) for i, v in enumerate(held)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5, visited=99.0).collect()
    score = (held.astype(float)[:, None] * held.astype(float)[None]).sum(axis=2)
    expected = set()
    for q in range(0, 200, 20):
        order = [i for i in np.lexsort((np.arange(200), -score[q])).tolist() if i != q][:5]
        expected |= {(q, rank, i) for rank, i in enumerate(order, 1)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == expected


def test_neighbours_of_a_small_table_are_all_found(spark):
    held = np.random.default_rng(2).standard_normal((21, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(held)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(a, b) for a in range(21) for b in range(21) if a != b}


def test_quality_model_takes_one_document_for_each_id(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "fit_trees", lambda x, y: (x.shape, y.tolist()))
    docs = spark.createDataFrame([(1, f"text {k}") for k in range(50)] + [(2, "other"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, quality int")
    assert quality_model.fit(docs, labels) == ((3, len(quality_model.STATISTICS)), [1.0, 0.0, 1.0])


def test_empty_tables(spark, docs):
    empty = docs.where("doc_id < 0")
    assert passages.drop_repeated_passages(empty).count() == 0
    assert repeated_text.drop_repeated_text(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert mixing.mix(empty.withColumn("size", F.lit(1)), F.lit(1.0)).count() == 0
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
