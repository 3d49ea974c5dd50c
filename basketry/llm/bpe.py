"""Byte-level BPE encoding and decoding.

The merges are compiled into a finite-state transducer that reads one byte at a
time.  BPE encodings are closed under prefixes: the encoding of a text cut at a
token boundary is the start of the full encoding.  So every prefix of a piece
has exactly one encoding, and a token ``t`` can follow a token ``p`` exactly
when merging the bytes of ``p + t`` gives ``[p, t]`` again.

A state is the set of token boundaries that are still open, because a token may yet
grow from them: for each one the position in the token trie and the token before it.
A transition's output is the last token of the encoding that ends at its byte, and
these outputs lead back from any certain boundary to the start.  A boundary is certain
once the encodings of all open ones go through it, which takes a lookahead of a few
tokens.  States and transitions are made on first use; when the table is full it is
started anew.

The distinct pieces of many texts go through the transducer side by side, one byte at
a time, in numpy; only very long pieces go alone.
"""

from __future__ import annotations

import base64
import codecs
import functools
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the published rank files split a text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# States that a worker keeps with their transitions.
MAX_STATES = 250_000

# Bytes of a very long piece after which its certain tokens are emitted.
BLOCK = 1024

# Pieces of up to SHORT bytes are encoded together, PIECES at a time.
SHORT = 64
PIECES = 20_000

# Characters of the texts that are encoded together.
BATCH = 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Maps the bytes of one piece to its BPE tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._child: dict[int, int] = {}
        self._ends = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                edge = node << 8 | byte
                node = self._child.get(edge) or self._grow(edge)
            self._ends[node] = rank
        self._inner = {edge >> 8 for edge in self._child}
        self._edge: dict[int, tuple] = {}
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))
        self._depth = [0] * len(self._ends)
        for edge, node in self._child.items():  # parents come before their children
            self._depth[node] = self._depth[edge >> 8] + 1
        self._restart()

    def _restart(self) -> None:
        # A state holds a number for each open boundary: the position in the trie, and in the
        # lower 32 bits the token before it plus one.
        start = (0,)
        self._states, self._ids = [start], {start: 0}
        self._steps: dict[int, int] = {}

    def _grow(self, edge: int) -> int:
        self._ends.append(-1)
        self._child[edge] = len(self._ends) - 1
        return len(self._ends) - 1

    def _edges(self, token: int) -> tuple[list, list] | None:
        """How a token grows from single bytes at its left and at its right edge: each part
        with the rank of the merge that ends it.  None if merging its bytes gives others."""
        known = self._edge.get(token)
        if known is None:
            piece, rank, none = self.tokens[token], self.ranks.get, 1 << 60
            parts = [piece[i : i + 1] for i in range(len(piece))]
            pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
            left, right = [], []
            while pairs and (lowest := min(pairs)) < none:
                at = pairs.index(lowest)
                if at == 0:
                    left.append((parts[0], lowest))
                if at == len(pairs) - 1:
                    right.append((parts[-1], lowest))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                del pairs[at]
                if at < len(pairs):
                    pairs[at] = rank(parts[at] + parts[at + 1], none)
                if at:
                    pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
            known = ([*left, (piece, none)], [*right, (piece, none)]) if len(parts) == 1 else ()
            self._edge[token] = known
        return known or None

    def _can_follow(self, before: int, token: int) -> bool:
        """Whether no merge crosses the border of two tokens while both grow.

        Merges go by rank, equal ones from the left: a merge across the border comes
        after an equal one in the left token and before one in the right token.
        """
        if not (edges := self._edges(token)):
            return False
        if before < 0:
            return True
        lefts, rights, rank = self._edge[before][1], edges[0], self.ranks.get
        i = j = 0
        while True:
            (left, left_ends), (right, right_ends) = lefts[i], rights[j]
            across = rank(left + right)
            if across is not None and across < left_ends and across <= right_ends:
                return False
            if left_ends <= right_ends:
                i += 1
                if i == len(lefts):
                    return True
            else:
                j += 1

    def _number(self, key: tuple) -> int:
        """The number of a state, which is made on first use."""
        number = self._ids.setdefault(key, len(self._states))
        if number == len(self._states):
            self._states.append(key)
        return number

    def _step(self, edge: int) -> int:
        """Makes the transition of a state on a byte, both in ``edge``: next state and output in one number."""
        reached, last, byte = [], -1, edge & 255
        for boundary in self._states[edge >> 8]:
            node = self._child.get(boundary >> 32 << 8 | byte, 0)
            if not node:
                continue
            token, before = self._ends[node], boundary & 0xFFFFFFFF
            if last < 0 and token >= 0 and self._can_follow(before - 1, token):
                last = token
            if node in self._inner:
                reached.append(node << 32 | before)
        if last < 0:
            raise ValueError(f"no token of the vocabulary covers byte {byte}")
        self._steps[edge] = step = self._number((*reached, last + 1)) << 32 | last
        return step

    def _path(self, outputs: list[int], end: int) -> list[int]:
        """The tokens up to a boundary, from its last one back."""
        found, size = [], self.tokens
        while end:
            token = outputs[end - 1]
            found.append(token)
            end -= len(size[token])
        return found[::-1]

    def _certain(self, outputs: list[int], state: int) -> int:
        """The last boundary that all open encodings go through."""
        ends = {len(outputs) - self._depth[boundary >> 32] for boundary in self._states[state]}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - len(self.tokens[outputs[last - 1]]))
        return ends.pop()

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece of any length; certain ones are emitted block by block."""
        state, found, outputs = 0, [], []
        for begin in range(0, len(piece), BLOCK):
            if begin:
                settled = self._certain(outputs, state)
                found += self._path(outputs, settled)
                del outputs[:settled]
            if len(self._states) >= MAX_STATES:
                key = self._states[state]
                self._restart()
                state = self._number(key)
            steps = self._steps
            for byte in piece[begin : begin + BLOCK]:
                edge = state << 8 | byte
                step = steps.get(edge)
                if step is None:
                    step = self._step(edge)
                state = step >> 32
                outputs.append(step & 0xFFFFFFFF)
        return found + self._path(outputs, len(outputs))

    def encode_short(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many short pieces of ``text``, and how many each has.

        All pieces take their next byte together, so each transition is looked up once
        for all pieces that make it.
        """
        if len(self._states) >= MAX_STATES:
            self._restart()
        outputs = np.zeros(len(text), np.int64)
        state, open_, known = np.zeros(len(starts), np.int64), np.flatnonzero(sizes), self._steps.get
        at = 0
        while len(open_):
            here = starts[open_] + at
            edges, which = np.unique(state[open_] << 8 | text[here], return_inverse=True)
            steps = np.array([known(edge) or self._step(edge) for edge in edges.tolist()], np.int64)[which]
            state[open_], outputs[here] = steps >> 32, steps & 0xFFFFFFFF
            at += 1
            open_ = open_[sizes[open_] > at]
        # The outputs lead back from the end of each piece, one token at a time.
        left, counts, rounds = sizes.copy(), np.zeros(len(starts), np.int64), []
        open_ = np.flatnonzero(left)
        while len(open_):
            tokens = outputs[starts[open_] + left[open_] - 1]
            rounds.append((open_, tokens))
            left[open_] -= self._sizes[tokens]
            counts[open_] += 1
            open_ = open_[left[open_] > 0]
        ends = np.cumsum(counts)
        found = np.empty(counts.sum(), np.int32)
        for back, (pieces, tokens) in enumerate(rounds, 1):
            found[ends[pieces] - back] = tokens
        return found, counts


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class Codec:
    """Encodes whole texts with one vocabulary and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._transducer = Transducer(ranks)
        self._split = regex.compile(pattern).findall
        self.tokens = self._transducer.tokens
        self._whole = pa.array(ranks, pa.binary())
        self._ranks = np.array(list(ranks.values()), np.int64)

    def encode(self, text: str) -> list[int]:
        """The token ids of a text."""
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, and how many each text has.

        Each distinct piece is encoded once.
        """
        split = [self._split(text) for text in texts]
        pieces = pa.array(chain.from_iterable(split), pa.large_string(), size=sum(map(len, split))).dictionary_encode()
        found, counts = self._encode_pieces(pieces.dictionary.cast(pa.large_binary()))
        which = pieces.indices.to_numpy()
        starts = np.cumsum(counts) - counts
        before = np.concatenate([[0], np.cumsum(counts[which])])
        ends = before[np.cumsum([0, *map(len, split)])]
        return found[_ranges(starts[which], counts[which])], np.diff(ends)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces, and how many each has."""
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset :][: len(pieces) + 1]
        text = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        sizes = np.diff(ends)
        # A piece that is a token by itself is not merged.
        whole = pc.index_in(pieces.cast(pa.binary()), self._whole).fill_null(-1).to_numpy()
        counts = np.ones(len(pieces), np.int64)
        parts, places = [self._ranks[whole[whole >= 0]]], [np.flatnonzero(whole >= 0)]
        for piece in np.flatnonzero((whole < 0) & (sizes > SHORT)):
            parts.append(np.array(self._transducer.encode(text[ends[piece] : ends[piece + 1]].tobytes())))
            places.append(np.array([piece]))
            counts[piece] = len(parts[-1])
        short = np.flatnonzero((whole < 0) & (sizes <= SHORT))
        for some in np.array_split(short, len(short) // PIECES + 1):
            starts = np.cumsum(sizes[some]) - sizes[some]
            tokens, counts[some] = self._transducer.encode_short(text[_ranges(ends[some], sizes[some])], starts, sizes[some])
            parts.append(tokens)
            places.append(some)
        order = np.concatenate(places)
        begins = np.empty(len(pieces), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(parts)[_ranges(begins, counts)].astype(np.int32), counts


def decode(tokens: Mapping[int, bytes], ids: list[int], chunk: int = 4096) -> str:
    """The text of token ids, decoded chunk by chunk.

    A character may be spread over tokens and chunks: the incremental decoder
    keeps the state of an unfinished one.  Bytes that are not UTF-8 become U+FFFD.
    """
    stream = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [stream.decode(b"".join(map(tokens.__getitem__, ids[i : i + chunk]))) for i in range(0, len(ids), chunk)]
    return "".join([*parts, stream.decode(b"", final=True)])


@functools.lru_cache(maxsize=1)
def _codec(path: str, pattern: str) -> Codec:
    return Codec(read_ranks(path), pattern)


@functools.lru_cache(maxsize=1)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def _batches(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in runs of about BATCH characters, null ones as empty."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= BATCH:
            yield some
            some, size = [], 0
    if some:
        yield some


def _encoded(batches: Iterator[pa.Array], codec: Codec) -> Iterator[pa.ListArray]:
    """The token ids of texts, in arrays of bounded size."""
    for texts in batches:
        for some in _batches(texts):
            ids, counts = codec.encode_all(some)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids))


def _decoded(lists: pa.ListArray, tokens: Mapping[int, bytes]) -> pa.Array:
    rows = (row.values.to_numpy().tolist() if row.is_valid else [] for row in lists)
    return pa.array([decode(tokens, ids) for ids in rows], pa.string())


def token_ids(text: str | Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Column expression: the token ids of a text; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoded(batches, _codec(ranks_path, pattern))

    return encode(F.col(text) if isinstance(text, str) else text)


def decoded_text(ids: str | Column, ranks_path: str) -> Column:
    """Column expression: the text of token ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens(ranks_path)
        for lists in batches:
            yield _decoded(lists, tokens)

    return text_of(F.col(ids) if isinstance(ids, str) else ids)


def round_trip(text: str | Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Column expression: ``ids`` of a text, and ``decoded``, the text of these ids.

    Both are made by one worker, which takes less memory than :func:`token_ids` and
    :func:`decoded_text` in a row.  A null text counts as empty.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks_path, pattern)
        for ids in _encoded(batches, codec):
            yield pa.StructArray.from_arrays([ids, _decoded(ids, codec.tokens)], ["ids", "decoded"])

    return there_and_back(F.col(text) if isinstance(text, str) else text)


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Adds the token ids of each document; a column named ``out`` is replaced.

    Every row is kept, repeated rows too.  Null and empty texts get no tokens.
    """
    return docs.withColumn(out, token_ids(F.col(text), ranks_path))
