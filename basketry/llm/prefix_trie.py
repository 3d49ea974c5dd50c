"""Which beginnings conversations share, as a trie with the tokens that sharing saves.

Every beginning of a conversation has a digest, and equal digests are one node of the
trie.  Spark deals out the conversations, not the subtrees, to shards: so a first turn
that a third of all conversations have is in every shard, once.  A shard numbers its
nodes by a minimal perfect hash of their digests, scatters its counts into flat arrays
and adds them up along the parents' numbers, the deepest nodes first.  The shards'
sums for one node are then added.

Nodes that a single conversation reaches need no shard: nothing branches there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import running_totals
from basketry.session import materialize

# Shared turns in a shard, about 100 bytes each in its arrays.
SHARD_TURNS = 500_000

_LANES = 4
_ROOT = bytes(4 * _LANES)


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Keys that are alone in their place of the first table take its next number; the
    others go on to the next, smaller table.
    """

    def __init__(self, keys: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        numbered = 0
        while len(keys):
            size = 2 * len(keys)
            place = self._place(keys, len(self.tables), size)
            alone = np.bincount(place, minlength=size) == 1
            self.tables.append((alone, numbered + np.cumsum(alone) - 1))
            numbered += int(alone.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ keys[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, number) in enumerate(self.tables):
            place = self._place(keys[left], level, len(alone))
            hit = alone[place]
            found[left[hit]] = number[place[hit]]
            left = left[~hit]
        return found


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns in their order within each conversation: conv_id, place, content, n_bytes.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  ``place``
    counts from 1 by ``turn``, nulls first, ties by role and text; repeated rows are
    turns of their own.  Null roles and texts are empty.  ``content`` is a digest of
    role and text.  Rows without conv_id belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.md5(role), text)).alias("content"), F.octet_length(text).cast("long").alias("n_bytes"),
    )
    bucket = F.coalesce(F.shiftright("turn", 10), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = running_totals(rows, bucket, order, {"place": F.lit(1)}, partition_by=("conv_id",))
    return placed.select("conv_id", F.col("place").cast("long").alias("place"), "content", "n_bytes")


def _beginnings(turns: DataFrame, members: DataFrame) -> DataFrame:
    """A row for each beginning of each conversation: conv_id, depth, digest, n_bytes.

    A digest is the sum of digests of (place, content), in four lanes of 32 bits, so a
    very long conversation is summed up in parts.
    """
    salted = F.md5(F.concat(F.col("place").cast("string"), F.lit(":"), "content"))
    lanes = {f"lane{k}": F.conv(F.substring(salted, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(_LANES)}
    summed = running_totals(turns, F.shiftright("place", 10), [F.col("place")], lanes, partition_by=("conv_id",))
    packed = F.concat(*[F.lpad(F.hex(F.col(lane) % (1 << 32)), 8, "0") for lane in lanes])
    deep = summed.select("conv_id", F.col("place").alias("depth"), F.unhex(packed).alias("digest"), "n_bytes")
    none = F.lit(0).cast("long")
    return deep.unionByName(members.select("conv_id", none.alias("depth"), F.lit(_ROOT).alias("digest"), none.alias("n_bytes")))


def add_up(conv: np.ndarray, depth: np.ndarray, digests: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sums of the values over each node's subtree, and the nodes' digests.

    Rows are the beginnings of some conversations, from the empty one on without gaps.
    """
    order = np.lexsort((depth, conv))
    depth, digests, values = depth[order], digests[order], [value[order] for value in values]
    distinct = np.unique(digests, axis=0)
    hashed = PerfectHash(distinct)
    table = np.empty_like(distinct)
    table[hashed[distinct]] = distinct
    slot = hashed[digests]
    if (table[slot] != digests).any():
        raise ValueError("two digests have one slot")
    parent, level = np.full(len(table), -1), np.zeros(len(table), np.int64)
    inner = np.flatnonzero(depth > 0)
    parent[slot[inner]], level[slot] = slot[inner - 1], depth
    totals = [np.zeros(len(table), np.int64) for _ in values]
    for total, value in zip(totals, values, strict=True):
        np.add.at(total, slot, value)
    deepest = np.argsort(-level, kind="stable")
    for nodes in np.split(deepest, np.flatnonzero(np.diff(level[deepest])) + 1)[:-1]:
        for total in totals:
            np.add.at(total, parent[nodes], total[nodes])
    return table, totals


def _shard(rows: pa.Table) -> pa.Table:
    """Partial sums of a shard's nodes: digest, n_leaves and saved."""
    digests = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint64).reshape(-1, 2)
    conv, depth, leaf, again = (rows[name].to_numpy() for name in ("conv_id", "depth", "leaf", "again"))
    table, (leaves, saved) = add_up(conv, depth, digests, leaf, again)
    return pa.table({"digest": pa.array([row.tobytes() for row in table], pa.binary()), "n_leaves": leaves, "saved": saved})


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of conversations that end there.

    Ids are joined in blocks of 65,536 numbers, and a task hashes a node's blocks one
    after the other, so a node where very many conversations end takes no memory.
    """
    blocks = ends.groupBy("digest", F.shiftright("conv_id", 16).alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for digest, ids in zip(batch["digest"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if digest == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = digest, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"digest": [d for d, _ in done], "ends_sha256": [h for _, h in done]}, pa.schema([("digest", pa.binary()), ("ends_sha256", pa.string())]))
        if node is not None:
            yield pa.RecordBatch.from_pydict({"digest": [node], "ends_sha256": [state.hexdigest()]})

    dealt = blocks.repartition("digest").sortWithinPartitions("digest", "block")
    return dealt.mapInArrow(hashed, "digest binary, ends_sha256 string")


def trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations; see :func:`prefix_trie` for the columns.

    ``turns`` has conv_id, place (1, 2, ... without gaps), content and n_bytes, as
    :func:`numbered_turns` makes them; ``members`` has the conv_id of every conversation
    once, those without turns too.
    """
    rows = materialize(_beginnings(turns, members))
    one, none = F.lit(1), F.lit(0)
    ends = rows.groupBy("conv_id").agg(F.max_by("digest", "depth").alias("digest"))
    passing = rows.select("digest", "conv_id", "depth", one.alias("member"), none.alias("end"))
    ending = ends.select("digest", "conv_id", none.cast("long").alias("depth"), none.alias("member"), one.alias("end"))
    nodes = passing.unionByName(ending).groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("member").alias("n_convs"), F.sum("end").alias("n_ends")
    )
    nodes = materialize(nodes)

    # A node's values are in the row of its smallest member; those of the others repeat it.
    first = nodes.select("conv_id", "depth", "n_convs", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"))
    rows = rows.join(first, ["conv_id", "depth"], "left")
    again = F.when(F.col("n_convs").isNull(), F.col("n_bytes")).otherwise(0)
    shared = rows.where("n_convs is null or n_convs > 1").select("conv_id", "depth", "digest", F.coalesce("leaf", F.lit(0)).alias("leaf"), again.alias("again"))
    alone = nodes.where("n_convs = 1").groupBy("conv_id").agg(F.min(F.struct("depth", "digest")).alias("at"))
    alone = alone.select("conv_id", "at.*", F.lit(1).cast("long").alias("leaf"), F.lit(0).cast("long").alias("again"))
    shared = materialize(shared.unionByName(alone))
    shards = 1 + shared.count() // SHARD_TURNS
    sums = shared.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")).applyInArrow(_shard, "digest binary, n_leaves long, saved long")
    sums = sums.groupBy("digest").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    # Where a conversation leaves the beginnings it repeats, its node hangs below another's.
    left = rows.where("n_convs is null").groupBy("conv_id").agg(F.max(F.struct("depth", "digest")).alias("at"))
    above = left.select(F.col("conv_id").alias("child"), (F.col("at.depth") + 1).alias("depth"), F.col("at.digest").alias("digest"))
    above = above.join(nodes.select("digest", F.col("conv_id").alias("above")), "digest").select(F.col("child").alias("conv_id"), "depth", "above")
    found = nodes.join(above, ["conv_id", "depth"], "left").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")))
    children = found.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    found = found.join(children, ["conv_id", "depth"], "left").join(sums, "digest", "left").join(_end_digests(ends), "digest", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` is read as by :func:`numbered_turns`.  A node is named by ``conv_id``, the
    smallest conversation that begins so, and ``depth``, its number of turns;
    ``parent_conv_id`` names the node one turn shorter (null for the root, which has no
    turn).  ``n_convs`` conversations begin so, in ``n_children`` ways of going on and
    with ``n_leaves`` different ends.  ``saved_tokens`` is the size in bytes of the turns
    that need not be stored or processed again in this subtree if each node is kept
    once.  ``ends_sha256`` is the SHA-256 of the ids of the conversations that end here,
    in order and joined by commas.  An empty table has no node.
    """
    placed = materialize(numbered_turns(turns))
    return trie(placed, placed.select("conv_id").distinct())
