"""Removal of long strings that occur more than once in a corpus.

Suffix arrays of shards find the repeats exactly.  What decides the shard is the
text itself: each window of ``size`` bytes is known by the smallest hash of its
32-byte substrings, its anchor, so equal windows have equal anchors wherever they
stand.  Windows that follow each other mostly share their anchor and travel as one
segment.  Segments whose anchor occurs once in the corpus can hold no repeat and
never travel with their text; equal segments are sent once with their count.  Texts
that must be cut into segments travel compressed, each by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from basketry.llm.suffixes import repeated_starts
from basketry.session import materialize

GRAM = 32  # bytes; a power of two
_BASE = 0x9E3779B97F4A7C15

# Bytes in one suffix array; numpy needs about 100 times as much memory.
SHARD_BYTES = 1_500_000

_SEGMENT = "anchor long, content long, text_hash long, start int, length int, periodic boolean, copies int"


def segments(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, starts and lengths of the runs of windows with one anchor.

    The last result says where a run's windows find their anchor at more than one
    place: only such a run can repeat a window within itself.
    """
    grams = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    n = 1
    while n < GRAM:
        grams = grams[:-n] * np.uint64(pow(_BASE, n, 1 << 64)) + grams[n:]
        n *= 2
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    width = size - GRAM + 1
    count = len(data) - size + 1
    # Smallest of each window from running minima of blocks of its width.
    blocks = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(grams)] = grams
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = np.minimum(right[:count], left[width - 1 : width - 1 + count])
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    windows = np.diff(np.append(first, count))
    at = np.empty(len(first), np.int64)
    for a in range(0, len(first), 2048):
        at[a : a + 2048] = first[a : a + 2048] + grams[first[a : a + 2048, None] + np.arange(width)].argmin(axis=1)
    return anchors[first].view(np.int64), first, windows + size - 1, at < first + windows - 1


def _candidates(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    """Segments that may hold a repeat, with two flags: ``repeated``, an equal
    segment exists; ``alone``, there is nothing else to compare it with."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("text_hash").to_pylist()
            copies = Counter(hashes)
            columns: list[list] = [[] for _ in range(7)]
            for text_hash, text in zip(hashes, batch.column("text"), strict=True):
                data = text.as_py().encode()
                count = copies.pop(text_hash, 0)
                if not count or len(data) < size:
                    continue
                anchor, start, length, periodic = segments(data, size)
                content = [xxhash.xxh3_64_intdigest(data[a : a + n]) - (1 << 63) for a, n in zip(start.tolist(), length.tolist(), strict=True)]
                same = np.full(len(anchor), text_hash), np.full(len(anchor), count)
                for column, values in zip(columns, (anchor, np.array(content, np.int64), same[0], start, length, periodic, same[1]), strict=True):
                    column.append(values)
            if columns[0]:
                anchor, content, text_hash, start, length, periodic, count = map(np.concatenate, columns)
                small = [pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(periodic), pa.array(count.astype(np.int32))]
                bucket = pa.array(((anchor.view(np.uint64) >> np.uint64(8)) % np.uint64(buckets)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [bucket, pa.array(anchor), pa.array(content), pa.array(text_hash), *small],
                    ["bucket", "anchor", "content", "text_hash", "start", "length", "periodic", "copies"],
                )

    def met(table: pa.Table) -> pa.Table:
        anchor, content, copies = (table[c].to_numpy() for c in ("anchor", "content", "copies"))
        order = np.lexsort((content, anchor))
        anchor, content, copies = anchor[order], content[order], copies[order]

        def totals(first: np.ndarray, values: np.ndarray) -> np.ndarray:
            starts = np.flatnonzero(first)
            return np.add.reduceat(values, starts)[first.cumsum() - 1]

        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_content = new_anchor | np.append(True, content[1:] != content[:-1])
        periodic = totals(new_anchor, table["periodic"].to_numpy()[order].astype(np.int64)) > 0
        keep = (totals(new_anchor, copies) > 1) | periodic
        found = table.take(order[keep]).drop_columns(["bucket", "periodic", "copies"])
        found = found.append_column("repeated", pa.array((totals(new_content, copies) > 1)[keep]))
        return found.append_column("alone", pa.array(((totals(new_anchor, new_content.astype(np.int64)) == 1) & ~periodic)[keep]))

    sent = texts.mapInArrow(cut, "bucket int, " + _SEGMENT)
    return sent.groupBy("bucket").applyInArrow(met, _SEGMENT.replace("periodic boolean, copies int", "repeated boolean, alone boolean"))


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=1)
    return pa.array([packer.compress(text.as_py().encode()) for text in texts], pa.binary())


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Each text once, compressed: text_hash and packed.  A text may have millions of copies."""
    return texts.select("text_hash", _packed("text").alias("packed")).dropDuplicates(["text_hash"])


def _pieces(texts: DataFrame, candidates: DataFrame, buckets: int) -> DataFrame:
    """Segments that differ but share an anchor, with their bytes, for each shard that
    compares them: shard, anchor, content and piece."""
    distinct = candidates.where("not alone").groupBy("anchor", "content").agg(F.min(F.struct("text_hash", "start", "length")).alias("at"))
    distinct = materialize(distinct.select("anchor", "content", "at.*"))
    held = distinct.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    total = held.agg(F.sum("bytes")).first()[0] or 0
    shards = max(buckets, int(2 * total / SHARD_BYTES))

    # An anchor with more text than a shard holds is dealt out as pairs of blocks.
    held = held.select("anchor", F.ceil(2 * F.col("bytes") / SHARD_BYTES).cast("int").alias("blocks"))
    dealt = distinct.join(held, "anchor").withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shard = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("anchor"), F.lit(shards))).otherwise(F.xxhash64("anchor", F.least("block", "other"), F.greatest("block", "other")))
    wanted = dealt.groupBy("text_hash").agg(F.collect_list(F.struct(shard.alias("shard"), "anchor", "content", "start", "length")).alias("parts"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for packed, parts in zip(batch.column("packed"), batch.column("parts"), strict=True):
                data, parts = unpacker.decompress(packed.as_py()), parts.as_py()
                columns = [pa.array([p[c] for p in parts], pa.int64()) for c in ("shard", "anchor", "content")]
                pieces = pa.array([data[p["start"] : p["start"] + p["length"]] for p in parts])
                yield pa.RecordBatch.from_arrays([*columns, pieces], ["shard", "anchor", "content", "piece"])

    return _distinct_texts(texts).join(wanted, "text_hash").select("packed", "parts").mapInArrow(slices, "shard long, anchor long, content long, piece binary")


def _matched(texts: DataFrame, candidates: DataFrame, size: int, buckets: int) -> DataFrame:
    """Of segments that differ but share an anchor: anchor, content and the starts
    (packed, from the segment's start) of windows found elsewhere."""

    def sort_shard(table: pa.Table) -> pa.Table:
        pieces = {(row["anchor"], row["content"]): row["piece"] for row in table.to_pylist()}
        found = repeated_starts(list(pieces.values()), size)
        rows = [(*key, starts.astype("<i4").tobytes()) for key, starts in zip(pieces, found, strict=True) if len(starts)]
        anchor, content, starts = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.table({"anchor": pa.array(anchor, pa.int64()), "content": pa.array(content, pa.int64()), "starts": pa.array(starts, pa.binary())})

    found = _pieces(texts, candidates, buckets).groupBy("shard").applyInArrow(sort_shard, "anchor long, content long, starts binary")
    return found.groupBy("anchor", "content").agg(F.collect_list("starts").alias("starts"))


def drop_repeated_text(docs: DataFrame, size: int = 400) -> DataFrame:
    """Removes each byte covered by ``size`` bytes that also start anywhere else.

    Texts count as UTF-8, null ones as empty; matches never reach from one document
    into another and are judged on the input.  Adds n_bytes, removed (the maximal
    runs, as byte offsets from and to) and kept (the remaining bytes); columns with
    these names are replaced.  Repeated rows are repeats of each other.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    texts = hashed.where("octet_length(text) >= " + str(size)).select(F.col("_text_hash").alias("text_hash"), "text")
    candidates = materialize(_candidates(texts, size, buckets))
    matched = _matched(texts, candidates, size, buckets)

    placed = candidates.join(matched, ["anchor", "content"], "left").where("repeated or starts is not null")
    whole = F.when(F.col("repeated"), F.col("length") - size + 1).otherwise(0)
    found = placed.dropDuplicates(["text_hash", "start"]).groupBy("text_hash").agg(F.collect_list(F.struct("start", whole.alias("whole"), "starts")).alias("_found"))
    found = materialize(found)

    @F.arrow_udf("struct<n_bytes: long, removed: array<struct<from: int, to: int>>, kept: binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = pa.struct([("from", pa.int32()), ("to", pa.int32())])
        kind = pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])
        for texts, found in batches:
            rows = []
            for text, parts in zip(texts, found, strict=True):
                data, spans = (text.as_py() or "").encode(), []
                if parts.is_valid:
                    begins = np.zeros(len(data) + 1, np.int64)
                    for part in parts.as_py():
                        begins[part["start"] : part["start"] + part["whole"]] = 1
                        for starts in part["starts"] or ():
                            begins[part["start"] + np.frombuffer(starts, "<i4")] = 1
                    ends = np.concatenate([np.zeros(size, np.int64), begins[: len(data) - size + 1]])
                    gone = (begins[: len(data)] - ends[: len(data)]).cumsum() > 0
                    spans = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append({"n_bytes": len(data), "removed": [{"from": a, "to": b} for a, b in spans], "kept": kept})
            yield pa.array(rows, kind)

    joined = hashed.join(found, F.col("_text_hash") == F.col("text_hash"), "left").drop("text_hash")
    done = joined.withColumn("_cut", cut(F.col("text"), F.col("_found")))
    return done.withColumns({name: F.col("_cut")[name] for name in ("n_bytes", "removed", "kept")}).drop("_cut", "_found", "_text_hash")


def remaining_text(text: Column, removed: Column) -> Column:
    """The text without the ``removed`` byte runs; characters cut in two go whole."""

    @F.arrow_udf("string")
    def rest(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
            if text and spans:
                data = text.encode()
                edges = [0, *(x for s in spans for x in (s["from"], s["to"])), len(data)]
                text = "".join(data[a:b].decode(errors="ignore") for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append(text)
        return pa.array(rows, pa.string())

    return rest(text, removed)
