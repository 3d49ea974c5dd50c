"""Token ids in seekable binary files.

A file is a row of independent zstandard frames, each with a content checksum,
and ends with a seek table: a skippable frame that any zstandard reader passes
over.  The table holds one entry for each frame (byte offset, size, documents)
and the id and token count of every document, so a reader decompresses only the
frames of the documents it wants.  Ids are little-endian unsigned 32-bit
integers; a document's ids never span two frames.
"""

from __future__ import annotations

import functools
import os
import posixpath
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A skippable zstandard frame: magic number and payload size; the payload ends
# with its own size again and a mark, so that it can be found from the file's end.
_SKIPPABLE = struct.Struct("<II")
_TAIL = struct.Struct("<IIQ")
_SKIPPABLE_MAGIC = 0x184D2A5E
_MARK = 0x4B4F5453

FRAME_BYTES = 1 << 20

# What a worker keeps of encoded words, in bytes.
MAX_WORD_BYTES = 300_000_000

_NO_ID = -(1 << 63)  # stands for a null document id in the seek table


def _open(path: str):
    if "://" in path or path.startswith("file:"):
        return pa.fs.FileSystem.from_uri(path)
    return pa.fs.LocalFileSystem(), os.path.abspath(path)


class Writer:
    """Writes documents, given as id and token bytes, to one file."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self._stream, self._frame_bytes = stream, frame_bytes
        self._compress = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True).compress
        self._open_frame: list[bytes] = []
        self._size = 0
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int]] = []
        self._offset = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._open_frame.append(ids)
        self._size += len(ids)
        self.docs.append((_NO_ID if doc_id is None else doc_id, len(ids) // 4))
        if self._size >= self._frame_bytes:
            self._flush()

    def _flush(self) -> None:
        if self._open_frame:
            frame = self._compress(b"".join(self._open_frame))
            self._stream.write(frame)
            self.frames.append((self._offset, len(frame), len(self._open_frame)))
            self._offset += len(frame)
            self._open_frame, self._size = [], 0

    def close(self) -> None:
        self._flush()
        table = np.array(self.frames, "<i8").tobytes() + np.array(self.docs, "<i8").tobytes()
        table += _TAIL.pack(len(self.frames), _MARK, len(self.docs))
        self._stream.write(_SKIPPABLE.pack(_SKIPPABLE_MAGIC, len(table)) + table)


def read_file(path: str, doc_ids: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """The documents of a file: id, tokens before it in the file, token bytes.

    With ``doc_ids`` only frames that hold one of them are read.  A frame that
    fails its checksum raises ``zstandard.ZstdError``.
    """
    system, where = _open(path)
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), "<i8")
    with system.open_input_file(where) as file:
        n_frames, mark, n_docs = _TAIL.unpack(file.read_at(_TAIL.size, file.size() - _TAIL.size))
        if mark != _MARK:
            raise ValueError(f"{path} has no seek table")
        size = 24 * n_frames + 16 * n_docs
        table = np.frombuffer(file.read_at(size, file.size() - _TAIL.size - size), "<i8")
        frames, docs = table[: 3 * n_frames].reshape(-1, 3), table[3 * n_frames :].reshape(-1, 2)
        before = np.concatenate([[0], np.cumsum(docs[:, 1])])
        take = np.ones(n_docs, bool) if wanted is None else np.isin(docs[:, 0], wanted)
        first = 0
        for offset, length, count in frames.tolist():
            if take[first : first + count].any():
                # The decompressor checks the frame's checksum.
                ids = zstandard.ZstdDecompressor().decompress(file.read_at(length, offset))
                for k in range(first, first + count):
                    if take[k]:
                        a, b = 4 * (before[k] - before[first]), 4 * (before[k + 1] - before[first])
                        yield (None if docs[k, 0] == _NO_ID else int(docs[k, 0])), int(before[k]), ids[a:b]
            first += count


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    Such a tokenizer treats each word by itself, so every distinct word is
    encoded once and looked up after.  When the table is full, the words that come
    again soon are taken over from its older half.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if self._size > MAX_WORD_BYTES // 2:
            self._known, self._older, self._size = {}, self._known, 0
        known, older = self._known, self._older
        missing = set(chain.from_iterable(split)).difference(known)
        again = missing.intersection(older)
        known.update((word, older[word]) for word in again)
        new = list(missing - again)
        for a in range(0, len(new), 10_000):
            part = new[a : a + 10_000]
            for word, found in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                known[word] = np.array(found.ids, "<u4").tobytes()
        # A word and its ids take about 200 bytes besides their own length.
        self._size += sum(200 + len(word) + len(known[word]) for word in missing)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    return WordEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encodes ``doc_id`` and ``text`` into files in ascending order of doc_id.

    Returns the written files in order: part, path, n_docs, n_tokens.  Null texts
    count as empty, null ids come first, repeated rows are all written; every
    document ends with ``end_id``.  ``folder`` must be new and shared by all
    executors.  Each attempt of a task writes a file of its own and only files of
    successful attempts are listed, so a lost executor costs no more than its tasks.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = posixpath.join(folder, f"{part:06d}-{uuid.uuid4().hex}.tokens")
        writer, file = None, None
        for batch in batches:
            if writer is None:
                system, where = _open(path)
                system.create_dir(posixpath.dirname(where), recursive=True)
                file = system.open_output_stream(where)
                writer = Writer(file)
            ids = batch.column(0).to_pylist()
            for a in range(0, len(ids), 500):
                texts = [text or "" for text in batch.column(1).slice(a, 500).to_pylist()]
                for doc_id, found in zip(ids[a : a + 500], _encoder(tokenizer_path).encode(texts), strict=True):
                    writer.add(doc_id, found + end)
        if writer is not None:
            writer.close()
            file.close()
            rows = [[part], [path], [len(writer.docs)], [sum(n for _, n in writer.docs)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int32()), pa.array(rows[1]), *(pa.array(r, pa.int64()) for r in rows[2:])],
                names=["part", "path", "n_docs", "n_tokens"],
            )

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    listed = posixpath.join(folder, "files")
    ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long").write.parquet(listed)
    return spark.read.parquet(listed)


def read_tokens(files: DataFrame) -> DataFrame:
    """Reads files of :func:`write_tokens`: doc_id, start, n_tokens, ids (binary).

    ``start`` counts the ids of all documents before this one.
    """
    # One row for each file, not for each document, passes this window.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", "path", F.coalesce(before, F.lit(0)).alias("before"))
    count = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                rows, size = [], 0
                for doc_id, at, ids in read_file(path):
                    rows.append((doc_id, start + at, len(ids) // 4, ids))
                    size += len(ids)
                    if size > 8 * FRAME_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return files.repartitionByRange(count, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
