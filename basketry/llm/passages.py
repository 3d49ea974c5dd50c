"""Removal of word passages that an earlier document already has.

Every run of ``words`` consecutive words is hashed (Rabin-Karp), and Spark brings
equal hashes together to find the first document of each.  A task that reads
documents settles what it can by itself: of equal windows in its own documents
only those of the smallest doc_id need an answer from elsewhere.  So a passage in
a third of all documents sends one document's windows per task, not all.

Windows travel as arrays, about nine bytes for each.  They are dealt out by the
smallest hash of a few words in them: equal windows have it in common, and so do most
neighbours, so a repeated passage goes to a few tasks and not to all.

What a task finds goes back in one row for each group of documents, and each document
gets one row with its covered words, however many tasks found some of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.repetition import window_hashes, word_hashes

# Words whose windows a task holds at a time (about 100 MB of arrays).
CHUNK_WORDS = 1_500_000

# Words whose smallest hash in a window decides where it goes.
DEALT_WORDS = 5

_SENT = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary()), ("hashes", pa.binary())])
_FOUND = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary())])
_COVERED = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("covered", pa.binary())])


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _send(bucket: int, ids: np.ndarray, doc: np.ndarray, start: np.ndarray, hashes: np.ndarray | None) -> tuple:
    """Windows in order of document and start as one row.  Without hashes they
    are known to be repeats."""
    first = np.flatnonzero(_runs(doc))
    step = np.diff(start, prepend=0).astype(np.int32)
    step[first] = start[first]
    counts = np.diff(np.append(first, len(doc))).astype(np.int32)
    return bucket, _pack(ids[doc[first]]), _pack(counts), _pack(step), None if hashes is None else hashes.tobytes()


def _received(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (doc_id, text hash) pairs, each window's index among them, the starts."""
    ids, counts, start = _unpack(row["ids"], "<i8").reshape(-1, 2), _unpack(row["counts"], "<i4"), _unpack(row["starts"], "<i4").cumsum()
    first = np.cumsum(counts) - counts
    before = np.where(first > 0, start[first - 1], 0)
    return ids, np.repeat(np.arange(len(ids)), counts), start - np.repeat(before, counts)


def _found(ids: np.ndarray, doc: np.ndarray, start: np.ndarray, parts: int) -> Iterator[tuple]:
    """Repeated windows, in one row for each of ``parts`` groups of documents."""
    part = (((ids[:, 0] ^ ids[:, 1]).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts))[doc]
    order = np.lexsort((start, doc, part))
    edges = np.flatnonzero(np.append(_runs(part[order]), True)) if len(order) else order
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        some = order[a:b]
        yield _send(int(part[some[0]]), ids, doc[some], start[some], None)[:-1]


def _covered_words(rows: list[dict], words: int) -> Iterator[tuple]:
    """For each document of :func:`_found` rows the runs of words that its repeated
    windows cover, packed as offsets from and to."""
    ids, docs, starts = zip(*map(_received, rows), strict=True)
    first = np.cumsum([0, *map(len, ids[:-1])])
    own, doc, start = np.concatenate(ids), np.concatenate([d + n for d, n in zip(docs, first, strict=True)]), np.concatenate(starts)
    order = np.lexsort(own.T)
    own, place = own[order], np.empty(len(order), np.int64)
    place[order] = _runs(*own.T).cumsum() - 1
    own, doc = own[_runs(*own.T)], place[doc]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = _runs(doc)
    new[1:] |= np.diff(start) > words
    begin = np.flatnonzero(new)
    runs = np.stack([start[begin], start[np.append(begin[1:], len(start)) - 1] + words], axis=1).astype("<i4")
    edges = np.flatnonzero(np.append(_runs(doc[begin]), True))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        yield *own[k].tolist(), runs[a:b].tobytes()


def smallest_inside(words: np.ndarray, n: int) -> np.ndarray:
    """For each window of n words the smallest hash of DEALT_WORDS words in it."""
    short = min(DEALT_WORDS, n)
    hashes = window_hashes(words, short)
    size = len(words) - n + 1
    least = hashes[:size].copy()
    for k in range(1, n - short + 1):
        np.minimum(least, hashes[k : k + size], out=least)
    return least


def _chunk(ids: list[tuple[int, int]], hashes: list[np.ndarray], number: int, buckets: int) -> Iterator[tuple]:
    """The rows that a chunk of documents sends; ``hashes`` has two rows for each, of the
    windows and of the smallest hashes inside.  Repeats settled here need no common
    bucket: ``number`` deals them out, so that chunks with one text don't meet."""
    keys = np.array(ids, np.int64).reshape(-1, 2)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys, hashes = keys[order], [hashes[k] for k in order]
    size = [h.shape[1] for h in hashes]
    if not sum(size):
        return
    doc = np.repeat(np.arange(len(size)), size)
    start = np.concatenate([np.arange(n) for n in size])
    window, inside = np.concatenate(hashes, axis=1)
    order = np.argsort(window, kind="stable")
    first = _runs(window[order])
    owner = keys[doc[order], 0]
    # The smallest doc_id of each group of equal windows comes first in it.
    repeated = np.empty(len(order), bool)
    repeated[order] = owner > owner[np.flatnonzero(first)][first.cumsum() - 1]
    if repeated.any():
        yield _send(number % buckets, keys, doc[repeated], start[repeated], None)
    rest = np.flatnonzero(~repeated)
    bucket = (inside[rest] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for k in range(buckets):
        part = rest[order[edges[k] : edges[k + 1]]]
        if len(part):
            yield _send(k, keys, doc[part], start[part], window[part])


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def repeated_windows(docs: DataFrame, words: int, buckets: int) -> DataFrame:
    """doc_id, text_hash and the packed runs of words that are covered by windows which
    also start in a document with a smaller doc_id: one row for each such document."""
    parts = max(1, buckets // 2)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, held = [], [], 0
        number = TaskContext.get().partitionId()
        for batch in batches:
            for doc_id, text_hash, text in zip(*(c for c in batch.columns), strict=True):
                single = word_hashes(text.as_py().encode().split())
                found = window_hashes(single, words)
                if len(found):
                    ids.append((doc_id.as_py(), text_hash.as_py()))
                    hashes.append(np.stack([found, smallest_inside(single, words)]))
                    held += len(found)
                if held >= CHUNK_WORDS:
                    yield from (_rows(_SENT, [row]) for row in _chunk(ids, hashes, number, buckets))
                    ids, hashes, held = [], [], 0
                    number += 1
        yield from (_rows(_SENT, [row]) for row in _chunk(ids, hashes, number, buckets))

    def settled(table: pa.Table) -> pa.Table:
        rows, ids, docs_, starts, windows, sizes = [], [], [], [], [], 0
        for row in table.to_pylist():
            own, doc, start = _received(row)
            if row["hashes"] is None:
                rows += _found(own, doc, start, parts)
            else:
                ids.append(own)
                docs_.append(doc + sizes)
                starts.append(start)
                windows.append(np.frombuffer(row["hashes"], np.uint64))
                sizes += len(own)
        if ids:
            own, doc, start, window = map(np.concatenate, (ids, docs_, starts, windows))
            order = np.argsort(window, kind="stable")
            first = _runs(window[order])
            smallest = np.minimum.reduceat(own[doc[order], 0], np.flatnonzero(first))
            again = order[own[doc[order], 0] > smallest[first.cumsum() - 1]]
            rows += _found(own, doc[again], start[again], parts)
        return pa.Table.from_batches([_rows(_FOUND, rows)] if rows else [], _FOUND)

    def gathered(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_rows(_COVERED, list(_covered_words(table.to_pylist(), words)))], _COVERED)

    sent = docs.mapInArrow(hashed, "bucket int, ids binary, counts binary, starts binary, hashes binary")
    found = sent.groupBy("bucket").applyInArrow(settled, "part int, ids binary, counts binary, starts binary")
    return found.groupBy("part").applyInArrow(gathered, "doc_id long, text_hash long, covered binary")


def drop_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Removes each word covered by a window that also starts in an earlier document.

    A word is a run of characters other than the six ASCII white-space ones; an
    earlier document is one with a smaller doc_id.  Windows are judged on the
    input.  Adds n_words, n_removed, removed (the maximal runs, as word offsets
    from and to) and kept_text (the rest, joined by single spaces); columns with
    these names are replaced.  Null texts count as empty.  Rows without doc_id
    neither lose words nor make others lose any; repeated rows are treated alike.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    windows = hashed.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "_text_hash", "text")
    found = repeated_windows(windows, words, buckets).toDF("_id", "_hash", "_covered")

    result = "struct<n_words: long, n_removed: long, removed: array<struct<from: int, to: int>>, kept_text: string>"

    @F.arrow_udf(result)
    def cut(texts: pa.Array, covered: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts, covered, strict=True):
            held = (text.as_py() or "").encode().split()
            runs = np.frombuffer(runs.as_py() or b"", "<i4").reshape(-1, 2).tolist()
            edges = [0, *(x for run in runs for x in run), len(held)]
            kept = b" ".join(word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in held[a:b])
            rows.append((len(held), sum(b - a for a, b in runs), [{"from": a, "to": b} for a, b in runs], kept.decode()))
        span = pa.struct([("from", pa.int32()), ("to", pa.int32())])
        kinds = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(span)), ("kept_text", pa.string())]
        return pa.array([dict(zip([k for k, _ in kinds], row, strict=True)) for row in rows], pa.struct(kinds))

    joined = hashed.join(found, (F.col("doc_id") == F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    cut_docs = joined.withColumn("_cut", cut(F.col("text"), F.col("_covered")))
    added = {name: F.col("_cut")[name] for name in ("n_words", "n_removed", "removed", "kept_text")}
    return cut_docs.withColumns(added).drop("_cut", "_id", "_hash", "_covered", "_text_hash")
