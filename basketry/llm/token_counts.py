"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word; dynamic
programming carries the best score and its number of pieces to each position.  Of
equal scores the one whose last piece starts first stands, as in the tokenizers
that define these vocabularies.  A character without a piece of its own costs ten
below the lowest score and counts as its UTF-8 bytes.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
MAX_WORDS = 400_000
_UNKNOWN_PENALTY = 10.0
_AFTER_SPACES = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Counter:
    """Counts the pieces of texts; ``pieces`` maps each piece to its score.

    Pieces may hold the space mark only at their start or alone, so that each word
    can be counted by itself and looked up after.
    """

    def __init__(self, pieces: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece reaches over a space")
        self._found = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._found.add_word(piece, (len(piece), score))
        self._found.make_automaton()
        self._single = {piece for piece in pieces if len(piece) == 1}
        self._unknown = min(pieces.values()) - _UNKNOWN_PENALTY
        self._known: dict[str, tuple[float, int]] = {}

    def word(self, word: str) -> tuple[float, int]:
        """Score and number of pieces of the best segmentation."""
        best, count = [0.0], [0]
        matches = self._found.iter(word)
        end, piece = next(matches, (len(word), None))
        for at, char in enumerate(word):
            score, pieces = None, 0
            while end == at:  # longest piece first
                size, own = piece
                total = best[at + 1 - size] + own
                if score is None or total > score:
                    score, pieces = total, count[at + 1 - size] + 1
                end, piece = next(matches, (len(word), None))
            if char not in self._single:
                total = best[at] + self._unknown
                if score is None or total > score:
                    score, pieces = total, count[at] + len(char.encode())
            best.append(score)
            count.append(pieces)
        return best[-1], count[-1]

    def text(self, text: str) -> tuple[float, int]:
        """Score and number of pieces of a text, which starts with a space mark."""
        if not text:
            return 0.0, 0
        known, score, count = self._known, 0.0, 0
        for word in _AFTER_SPACES.findall(SPACE + text.replace(" ", SPACE)):
            found = known.get(word)
            if found is None:
                if len(known) >= MAX_WORDS:
                    known.clear()
                known[word] = found = self.word(word)
            score += found[0]
            count += found[1]
        return score, count


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in normal}


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> Counter:
    return Counter(read_pieces(path))


def count_tokens(text: Column, model_path: str) -> Column:
    """Column expression: struct of ``n_tokens`` and ``score`` (null text: zeros)."""

    @F.arrow_udf("struct<n_tokens: long, score: double>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model_path)
        for texts in batches:
            found = [counter.text(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays([pa.array([n for _, n in found], pa.int64()), pa.array([s for s, _ in found], pa.float64())], ["n_tokens", "score"])

    return counted(text)
