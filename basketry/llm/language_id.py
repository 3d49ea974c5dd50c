"""Languages of a text and of its parts.

Scripts narrow a word's candidates: a Greek word is not French.  Among the languages
left, each word is scored by its letter trigrams, and the Viterbi algorithm cuts the
text into spans of one language each, where every change of language costs a fixed
penalty.  So a borrowed word stays in its sentence, and a quoted sentence does not.

All labelled documents are counted, in one pass.  A model is a table of fixed height,
``BUCKETS`` trigram counts for each language, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trigrams share so many counters.
BUCKETS = 1 << 17

# What a change of language costs, as a log-likelihood.
SWITCH = 12.0

# A script is a candidate's if at least this share of the language's letters is in it.
MIN_SHARE = 0.01

# Words of scripts without spaces are cut after so many characters.
WORD_CHARS = 32

# Characters that are looked at together: many short texts, or a part of a long one.
# A word across the border of two parts counts as two.
SLICE_CHARS = 1 << 18

UNKNOWN = "und"

# First code points of Unicode's script ranges; None is for ranges of no single script.
SCRIPTS = (
    (0x0000, None), (0x0041, "Latin"), (0x0250, None), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0700, None), (0x0750, "Arabic"), (0x0780, None), (0x0900, "Devanagari"),
    (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"),
    (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, None), (0x1780, "Khmer"),
    (0x1800, None), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, None), (0x3040, "Kana"), (0x3100, None), (0x3400, "Han"),
    (0xA000, None), (0xAC00, "Hangul"), (0xD7B0, None), (0xF900, "Han"), (0xFB00, None), (0x20000, "Han"), (0x40000, None),
)
_NAMES = [None, *sorted({name for _, name in SCRIPTS if name})]

_LETTER, _MARK = 1, 2


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: letter, mark or neither; its lower case; its script's number."""
    kind, lower = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32)
    for code in range(0x40000):
        char = chr(code)
        group = category(char)[0]
        kind[code] = _LETTER if group == "L" else _MARK if group == "M" else 0
        small = char.lower()
        if len(small) == 1:
            lower[code] = ord(small)
    firsts = [first for first, _ in SCRIPTS]
    number = np.array([_NAMES.index(name) for _, name in SCRIPTS], np.uint8)
    script = np.repeat(number, np.diff([*firsts, 0x110000]))
    return kind, lower, script


@dataclass
class Words:
    """The words of a text: where each begins and ends, its letters and script, and
    the trigram bucket around each of its characters, with the first of each word."""

    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray


def _words(codes: np.ndarray) -> Words:
    """Words are runs of letters and marks of one script."""
    kinds, lower, scripts = _characters()
    at = np.flatnonzero(kinds[codes])
    char, kind, script = codes[at], kinds[codes[at]], scripts[codes[at]]
    apart = np.diff(at) > 1
    other = (script[1:] != script[:-1]) & (script[1:] > 0) & (script[:-1] > 0)
    new = np.ones(len(at), bool)
    new[1:] = apart | other
    runs = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))) % WORD_CHARS == 0
    first = np.flatnonzero(new)
    char = lower[char].astype(np.uint64)
    before, after = np.zeros_like(char), np.zeros_like(char)
    before[1:][~new[1:]] = char[:-1][~new[1:]]
    after[:-1][~new[1:]] = char[1:][~new[1:]]
    mixed = ((before << np.uint64(42)) | (char << np.uint64(21)) | after) * np.uint64(0x9E3779B97F4A7C15)
    trigrams = (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    if not len(at):
        return Words(at, at, at, script, trigrams, first)
    last = np.append(first[1:], len(at)) - 1
    letters = np.add.reduceat((kind == _LETTER).astype(np.int64), first)
    return Words(at[first], at[last] + 1, letters, np.maximum.reduceat(script, first), trigrams, first)


def _slices(text: str) -> Iterator[tuple[int, Words]]:
    for begin in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[begin : begin + SLICE_CHARS].encode("utf-32-le", "replace"), np.uint32)
        yield begin, _words(codes)


@dataclass
class LanguageModel:
    """Log-likelihoods of trigrams (BUCKETS x languages) and the languages of each script."""

    languages: list[str]
    trigrams: np.ndarray
    by_script: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word in each language, 0 for its best one."""
        scores = np.add.reduceat(self.trigrams[words.trigrams], words.first, axis=0)
        scores[~self.by_script[words.script]] -= 1e6
        return scores - scores.max(axis=1, keepdims=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task: each language's trigram buckets, then its letters by script."""
    counts: dict[str, np.ndarray] = {}
    waiting: dict[str, list[str]] = {}

    def add(language: str) -> None:
        total = counts.setdefault(language, np.zeros(BUCKETS + len(_NAMES), np.int64))
        for _, words in _slices("\n".join(waiting.pop(language))):
            total[:BUCKETS] += np.bincount(words.trigrams, minlength=BUCKETS)
            total[BUCKETS:] += np.bincount(words.script, words.letters, len(_NAMES)).astype(np.int64)

    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            texts = waiting.setdefault(language, [])
            texts.append(text.as_py())
            if len(texts) * 1000 > SLICE_CHARS or len(texts[-1]) > SLICE_CHARS:
                add(language)
    for language in list(waiting):
        add(language)
    for language, total in counts.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [language] * len(found), "bucket": found, "n": total[found]})


def fit(docs: DataFrame) -> LanguageModel:
    """Learns the languages of ``docs``: columns ``text`` and ``lang``, others are ignored.

    Rows without text or language teach nothing.  Repeated rows count each time.  Without
    any labelled letter the model has no language.
    """
    labelled = docs.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = labelled.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    names, number = np.unique(np.array(rows["lang"].to_pylist(), object), return_inverse=True) if len(rows) else (np.array([]), np.array([], int))
    counts = np.zeros((BUCKETS + len(_NAMES), len(names)))
    counts[rows["bucket"].to_numpy(), number] = rows["n"].to_numpy()
    trigrams, letters = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    usual = letters >= MIN_SHARE * letters.sum(axis=0)
    usual[~usual.any(axis=1)] = True  # a script that no language has leaves all of them
    usual[0] = True
    return LanguageModel(names.tolist(), np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), usual & (len(names) > 0))


def best_languages(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the best path; ties go to the earlier language.

    No change can pay if no stretch of words gains the penalty over the best single
    language, nor the best beginning and end together.  Then that language is the
    answer without a search.
    """
    total = scores.sum(axis=0, dtype=np.float64)
    single = int(total.argmax())
    gain = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, [single]], axis=0, out=gain[1:])
    stretch = (gain - np.minimum.accumulate(gain, axis=0)).max()
    if stretch <= switch and gain.max() + (gain[-1] - gain).max() <= switch:
        return np.full(len(scores), single)
    best, stays, tops = [0.0] * scores.shape[1], [], []
    for word in scores:
        top = max(best)
        least, stay = top - switch, [value >= top - switch for value in best]
        tops.append(best.index(top))
        stays.append(stay)
        best = [(value if kept else least) + score for value, kept, score in zip(best, stay, word.tolist(), strict=True)]
    path, language = np.empty(len(scores), np.int64), best.index(max(best))
    for place in range(len(scores) - 1, -1, -1):
        path[place] = language
        if not stays[place][language]:
            language = tops[place]
    return path


def _spans(path: np.ndarray, start: np.ndarray, end: np.ndarray, letters: np.ndarray, names: list[str]) -> tuple[str, float, list[dict]]:
    """The result for one text from the languages of its words."""
    total = np.bincount(path, letters, len(names))
    first = np.flatnonzero(np.diff(path, prepend=-1))
    last = np.append(first[1:], len(path)) - 1
    spans = zip(start[first].tolist(), end[last].tolist(), path[first].tolist(), strict=True)
    main = int(total.argmax())
    return names[main], float(total[main] / total.sum()), [{"from": a, "to": b, "lang": names[k]} for a, b, k in spans]


def label(texts: list[str], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """For each text its main language, that one's share of the letters, and all spans."""
    joined = [(begin, words, model.word_scores(words)) for begin, words in _slices("\n".join(texts)) if len(words.first) and model.languages]
    if not joined:
        return [(UNKNOWN, 0.0, [])] * len(texts)
    start, end = (np.concatenate([begin + getattr(words, side) for begin, words, _ in joined]) for side in ("start", "end"))
    letters, scores = np.concatenate([words.letters for _, words, _ in joined]), np.concatenate([s for _, _, s in joined])
    offset = np.cumsum([0, *[len(text) + 1 for text in texts]])
    border = np.searchsorted(start, offset)
    results = []
    for begin, a, b in zip(offset, border, border[1:]):
        known = letters[a:b].any()
        results.append(_spans(best_languages(scores[a:b]), start[a:b] - begin, end[a:b] - begin, letters[a:b], model.languages) if known else (UNKNOWN, 0.0, []))
    return results


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, as many together as fit into a slice."""
    group, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if group and size + len(text) > SLICE_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def languages(text: Column, model: LanguageModel) -> Column:
    """Column expression: struct of ``lang``, ``score`` and ``spans``.

    ``lang`` has most letters of the text, ``score`` is its share of them (0 to 1), and
    ``spans`` are the text's parts in order, as characters ``from`` up to ``to`` with
    their language.  Null texts and texts without a letter get 'und', 0 and no span.
    """
    span = pa.struct([("from", pa.int32()), ("to", pa.int32()), ("lang", pa.string())])
    kinds = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<from: int, to: int, lang: string>>>")
    def labelled(texts: pa.Array) -> pa.Array:
        found = [result for group in _groups(texts) for result in label(group, model)]
        return pa.array([dict(zip(("lang", "score", "spans"), result, strict=True)) for result in found], kinds)

    return labelled(text)
