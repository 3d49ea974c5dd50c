"""Quality rules on repetition within a document.

Rolling hashes of word n-grams of several lengths show which parts of a text were
said before; the rules bound the share of characters in those parts, in repeated
lines and in markup symbols.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
_SYMBOLS = "#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)

# Largest shares of a text's word characters that may lie in repeats of earlier
# n-grams, by n, and in repeats of earlier lines; symbols for each word.
MAX_REPEATED = {3: 0.40, 5: 0.35, 7: 0.33, 10: 0.30}
MAX_LINES = 0.30
MAX_SYMBOLS = 0.10

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Polynomial hash of each run of n words."""
    size = max(0, len(hashes) - n + 1)
    rolled = np.zeros(size, np.uint64)
    for k in range(n):
        rolled = rolled * _BASE + hashes[k : k + size]
    return rolled


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of n words that starts at ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return edges.cumsum()[:-1] > 0


def measure(text: str | None) -> tuple:
    """The five MEASURES and whether the repetition rules pass.

    Null, empty and blank texts have zeros everywhere and pass.
    """
    text = text or ""
    data = text.encode()
    words = data.split()  # splits bytes at the six ASCII white-space characters only
    if not words:
        return 0, 0, sum(map(text.count, _SYMBOLS)), 0, 0, True
    word_chars = len(text) - sum(map(text.count, _SPACES))
    n_symbols = sum(map(text.count, _SYMBOLS))

    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    seen, line_bytes, n_dup_lines = set(), 0, 0
    for line in lines:
        if line in seen:
            n_dup_lines += 1
            line_bytes += len(line)
        seen.add(line)
    fine = line_bytes <= MAX_LINES * len(data) and n_symbols <= MAX_SYMBOLS * len(words)

    hashes = word_hashes(words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    n_repeat_words = 0
    for n, most in MAX_REPEATED.items():
        windows = window_hashes(hashes, n)
        if not len(windows):
            break
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        if not same.any():
            break  # longer windows can't repeat either
        later = order[1:][same]
        if n == 3:
            n_repeat_words = int(_covered(np.union1d(later, order[:-1][same]), n, len(words)).sum())
        fine &= bool(length[_covered(later, n, len(words))].sum() <= most * length.sum())
    return len(words), word_chars, n_symbols, n_dup_lines, n_repeat_words, bool(fine)


def repetition_measures(text: Column) -> Column:
    """Column expression: struct of the MEASURES (long) and ``passes`` (boolean)."""
    fields = [pa.field(name, pa.int64()) for name in MEASURES] + [pa.field("passes", pa.bool_())]

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in MEASURES) + ", passes: boolean>")
    def measured(texts: pa.Array) -> pa.Array:
        columns = zip(*[measure(t.as_py()) for t in texts], strict=True) if len(texts) else [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=fields)

    return measured(text)
