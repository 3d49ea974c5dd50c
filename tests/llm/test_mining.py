"""Languages, phrases and shared beginnings against plain versions.  All texts and
conversations are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import language_id, phrases, prefix_trie

ENGLISH = "the ship that was lost in the night came back with the morning tide and nobody knew who had been on board"
GERMAN = "das schiff das in der nacht verloren ging kam mit der flut am morgen zurück und niemand wusste wer an bord war"
GREEK = "το πλοίο που χάθηκε τη νύχτα γύρισε με την πρωινή παλίρροια και κανείς δεν ήξερε ποιος ήταν μέσα"


def _model(spark):
    rows = [(ENGLISH, "en", 1), (GERMAN, "de", 2), (GREEK, "el", 3), (None, "en", 4), ("no label", None, 5), ("", "fr", 6)]
    return language_id.fit(spark.createDataFrame(rows, "text string, lang string, bucket int"))


def test_spans_of_mixed_text(spark):
    model = _model(spark)
    assert model.languages == ["de", "el", "en"]
    mixed = f"{ENGLISH}. {GERMAN}! {GREEK}"
    [(main, score, spans)] = language_id.label([mixed], model)
    assert [s["lang"] for s in spans] == ["en", "de", "el"]
    assert [mixed[s["from"] : s["to"]] for s in spans] == [ENGLISH, GERMAN, GREEK]
    shares = Counter({k: sum(map(str.isalpha, t)) for k, t in [("en", ENGLISH), ("de", GERMAN), ("el", GREEK)]})
    assert main == shares.most_common(1)[0][0] and score == shares[main] / shares.total()


def test_texts_without_letters_and_long_texts(spark, monkeypatch):
    model = _model(spark)
    texts = [None, "", "12 ; 3", GERMAN, "x" * 3000, f"{GREEK} " * 50, "漢字"]
    table = spark.createDataFrame(enumerate(texts), "n int, text string")
    found = [r.x for r in table.select("n", language_id.languages(F.col("text"), model).alias("x")).orderBy("n").collect()]
    assert [tuple(x) for x in found[:3]] == [("und", 0.0, [])] * 3
    assert (found[3].lang, found[3].score, found[5].lang, found[5].score) == ("de", 1.0, "el", 1.0)
    assert found[6].lang in model.languages
    monkeypatch.setattr(language_id, "SLICE_CHARS", 40)  # texts longer than a slice
    assert [r[0] for r in language_id.label([GERMAN, "", GREEK], model)] == ["de", "und", "el"]


def test_best_path_equals_trying_all():
    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = rng.normal(0, rng.choice([1, 8]), (rng.integers(1, 6), 3))
        paths = np.stack(np.meshgrid(*[range(3)] * len(scores), indexing="ij"), -1).reshape(-1, len(scores))
        value = scores[np.arange(len(scores)), paths].sum(1) - 12.0 * (np.diff(paths, axis=1) != 0).sum(1)
        path = language_id.best_languages(scores)
        assert np.isclose(scores[np.arange(len(scores)), path].sum() - 12.0 * (np.diff(path) != 0).sum(), value.max())


def test_no_labels_no_language(spark):
    model = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert language_id.label([ENGLISH], model) == [("und", 0.0, [])]


def _plain_phrases(rows, least, top, part_of):
    counts, total, result = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        parts = {q[i:j] for q, a in kept.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and 100 * a >= part_of * kept[q[i:j]]}
        scored = []
        for p, a in kept.items():
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        scored = sorted(s for s in scored if tuple(s[2].decode().split(" ")) not in parts)
        result += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(scored[:top])]
    return sorted(result)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(7)
    words = ["New", "york", "city", "é", "of", "the", "a b", "漢", "x,", "end.\n", "\t"]
    rows = [(" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(200)]
    rows += [(None, "en"), ("", None), ("of the " * 500, "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("id", F.lit(1)).repartition(3)
    for chunk, group in ((1_500_000, 500_000), (100, 500_000), (100, 300)):
        monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
        monkeypatch.setattr(phrases, "GROUP_WORDS", group)
        got = phrases.collocations(docs, least=5, top=40)
        assert sorted(tuple(r) for r in got.collect()) == _plain_phrases(rows, 5, 40, 80)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), np.uint64)
    assert sorted(prefix_trie.PerfectHash(keys)[keys].tolist()) == list(range(5000))


def test_trie_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, None, "user", "hi"), (2, 1, "bot", "hello"), (2, 2, "user", "bye"),
        (3, 5, "user", "hi"), (3, 9, "bot", None), (4, 0, None, None), (None, 0, "user", "hi"), (5, 0, None, ""), (5, 0, None, ""),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    got = {(r.conv_id, r.depth): tuple(r)[2:7] for r in prefix_trie.prefix_trie(table).collect()}
    assert got == {  # parent, conversations, children, leaves, saved
        (1, 0): (None, 5, 2, 3, 4 + 5), (1, 1): (1, 3, 2, 2, 4 + 5), (1, 2): (1, 2, 1, 1, 5), (2, 3): (1, 1, 0, 1, 0),
        (3, 2): (1, 1, 0, 1, 0), (4, 1): (1, 2, 1, 1, 0), (5, 2): (4, 1, 0, 1, 0),
    }
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_long_conversations_are_summed_in_parts(spark):
    turns = spark.range(2500).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("ok").alias("text"))
    nodes = prefix_trie.prefix_trie(turns)
    assert nodes.count() == 2501
    assert nodes.where("depth = 0").first().saved_tokens == 5000
