"""Operators on the text of single documents, against the public tokenizers and
plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from basketry.llm import bpe, near_duplicates, quality_model, repetition, suffixes, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "\n\n", "a  b", " a", "a \n b ", "don't I'LL", "naïve 漢字 😀!?", "x" * 3000, "\x00\x1c　z"]


def _texts(seed: int, count: int = 300) -> list[str]:
    rng = random.Random(seed)
    alphabet = ["the ", "ing", "er", " an", "\n", " ", "é", "漢", "7", "!", "'s", "😀"]
    return ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(count)]


@pytest.mark.parametrize("states", [1, 50, 100_000])
def test_bpe_equals_tiktoken_and_decodes(states, monkeypatch):
    import tiktoken

    monkeypatch.setattr(bpe, "MAX_STATES", states)
    ranks = bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    expected = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.Codec(ranks)
    together, counts = codec.encode_all(_texts(1))
    assert together.tolist() == [rank for text in _texts(1) for rank in expected.encode_ordinary(text)]
    assert counts.tolist() == [len(expected.encode_ordinary(text)) for text in _texts(1)]
    assert len(codec.encode_all([])[0]) == 0
    for text in _texts(1):
        ids = codec.encode(text)
        assert ids == expected.encode_ordinary(text)
        assert bpe.decode({rank: token for token, rank in ranks.items()}, ids, chunk=3) == text


def test_token_counts_equal_unigram_model():
    from tokenizers import Tokenizer, models

    pieces = token_counts.read_pieces(f"{TOKENIZERS}/piece_bpe_32k.model")
    fallback = [(f"<0x{i:02X}>", -5.0) for i in range(256)]
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *fallback, *pieces.items()], 0, True))
    counter = token_counts.Counter(pieces)
    for text in _texts(2):
        marked = token_counts.SPACE + text.replace(" ", token_counts.SPACE)
        assert counter.text(text)[1] == (len(model.encode(marked).ids) if text else 0)


def test_suffix_array_and_repeats_equal_sorting():
    rng = random.Random(3)
    for _ in range(300):
        s = [rng.randint(1, rng.choice([1, 2, 8])) for _ in range(rng.randint(1, 40))] * rng.choice([1, 3]) + [0]
        assert suffixes.suffix_array(np.array(s, np.uint16)).tolist() == sorted(range(len(s)), key=lambda i, s=s: s[i:])
        texts = [bytes(rng.choices(b"abc", k=rng.randint(0, 40))) for _ in range(rng.randint(1, 5))]
        seen = Counter(t[i : i + 5] for t in texts for i in range(len(t) - 4))
        expected = [[i for i in range(len(t) - 4) if seen[t[i : i + 5]] > 1] for t in texts]
        assert [found.tolist() for found in suffixes.repeated_starts(texts, 5)] == expected


def test_repetition_measures_equal_counting():
    for text in [None, *_texts(4), "a b c d a b c\na b c d a b c\n \n"]:
        words = (text or "").encode().split()
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
        expected = len(words), len(b"".join(words).decode()), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)
        assert repetition.measure(text)[:5] == expected


def test_trees_learn_and_one_class_is_constant():
    x = np.random.default_rng(0).random((2000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality_model.fit_trees(x[:1500], y[:1500])
    assert ((model.predict(x[1500:]) >= 0.5) == y[1500:]).mean() > 0.95
    assert quality_model.fit_trees(x, np.ones(len(x))).predict(x).min() > 0.99
    assert quality_model.statistics(None) == quality_model.statistics("") == [0.0] * len(quality_model.STATISTICS)


def test_shingles_ignore_case_and_spacing():
    assert len(near_duplicates.shingles(None)) == len(near_duplicates.shingles(" \n")) == 0
    assert len(near_duplicates.shingles("one two")) == 1
    assert near_duplicates.shingles("A b  c D e f").tolist() == near_duplicates.shingles("a B c d\nE f").tolist()
