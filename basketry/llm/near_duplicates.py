"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

A signature has POSITIONS values of 16 bits; two documents of similarity 0.75
differ in a quarter of them on average, and in more than MAX_DISTANCE with a
chance of about 1 in 13,000.  The join finds every pair within that distance: of
CHUNKS parts of the signature at least one differs in at most ``MAX_DISTANCE //
CHUNKS`` = 1 position, so documents are brought together by each part with any one
position left out.  Links are confirmed on the full shingle sets.

Documents with equal shingle sets are one node.  Components are joined by trying
one link for each first; nodes that share a key and are still in different
components are then compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from basketry.llm.components import connected_components
from basketry.llm.repetition import window_hashes, word_hashes
from basketry.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
POSITIONS = 128
CHUNKS = 26
MAX_DISTANCE = 2 * CHUNKS - 1

# Nodes, and shingles of them, that are compared with as many others at a time.
BLOCK = 4000
BLOCK_SHINGLES = 2_000_000

# Keys that one task sorts at a time, unless that takes more buckets than there are tasks for.
BUCKET_KEYS = 1_000_000

# Pairs of a node and a block that a task holds at a time (about 100 MB of arrays).
PAIRS = 1_000_000

_RANDOM = np.random.default_rng(5)
_FACTORS = (_RANDOM.integers(0, 1 << 31, (POSITIONS, 1)) * 2 + 1).astype(np.uint32)
_OFFSETS = _RANDOM.integers(0, 1 << 32, (POSITIONS, 1)).astype(np.uint32)
_PARTS = [np.array(part) for part in np.array_split(np.arange(POSITIONS), CHUNKS)]
_KEYS = [np.delete(part, k) for part in _PARTS for k in range(len(part))]
_MIX = _RANDOM.integers(0, 1 << 62, POSITIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of SHINGLE_WORDS words, A-Z lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(len(words), SHINGLE_WORDS)
    return np.unique(window_hashes(word_hashes(words), size) + np.uint64(SHINGLE_WORDS - size))


def signature(found: np.ndarray) -> np.ndarray:
    least = np.full(POSITIONS, 0xFFFFFFFF, np.uint32)
    small = (found >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(small), 4096):
        np.minimum(least, (small[a : a + 4096] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2")


def _node(found: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def _profile(text: Column) -> Column:
    fields = [pa.field("n_shingles", pa.int64()), pa.field("node", pa.int64()), pa.field("signature", pa.binary())]

    @F.arrow_udf("struct<n_shingles: long, node: long, signature: binary>")
    def profile(texts: pa.Array) -> pa.Array:
        sets = [shingles(t.as_py()) for t in texts]
        columns = [len(s) for s in sets], [_node(s) for s in sets], [signature(s).tobytes() if len(s) else None for s in sets]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=fields)

    return profile(text)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _numbers(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, node and root of a bucket's rows, as :func:`_dealt` packs them."""
    node = _numbers(table["node"])
    return _numbers(table["key"], np.uint32), node, node ^ _numbers(table["root"])


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, POSITIONS)


def _keys(signed: np.ndarray) -> np.ndarray:
    """The keys of each signature: one row for each of _KEYS."""
    signed = signed.astype(np.uint64)
    keys = np.empty((len(_KEYS), len(signed)), np.uint64)
    for k, positions in enumerate(_KEYS):
        mixed = np.full(len(signed), k, np.uint64)
        for p in positions:
            mixed = (mixed ^ signed[:, p]) * _MIX[p]
            mixed ^= mixed >> np.uint64(29)
        keys[k] = mixed
    return keys.view(np.int64)


def _dealt(batches: Iterator[pa.RecordBatch], names: list[str], buckets: int, reduce: Callable | None = None) -> Iterator[pa.RecordBatch]:
    """Every key of the nodes with node, root and the columns ``names``, packed, in rows for each bucket.

    ``reduce`` gets the keys and columns of some thousand nodes; it returns the
    positions that must travel and what it has settled by itself.  Half of a key is
    enough within its bucket: keys that agree by chance only add comparisons.  A
    root is sent as its difference from the node, which is mostly 0 and packs well.
    """
    names = ["node", "root", *names]
    columns = ["bucket", "key", *names, "settled"]
    for batch in batches:
        for a in range(0, batch.num_rows, 8000):
            part = batch.slice(a, 8000)
            key = _keys(_signatures(part.column("signature"))).ravel()
            values = [key, *(np.tile(part.column(c).to_numpy(zero_copy_only=False), len(_KEYS)) for c in names)]
            settled = b""
            if reduce:
                sent, settled = reduce(*values)
                values = [v[sent] for v in values]
            bucket = (values[0].view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
            values[0], values[2] = values[0].astype(np.uint32), values[1] ^ values[2]
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(b, *(v[order[edges[b] : edges[b + 1]]].tobytes() for v in values), None) for b in range(buckets) if edges[b] < edges[b + 1]]
            if settled:
                rows.append((int(bucket[0]), *[None] * len(values), settled))
            kinds = [pa.int32(), *[pa.binary()] * (len(values) + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], columns)


def _stars(key: np.ndarray, node: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first node of each key, and what the others of the key try: for each
    component (root, root of the hub, hub, node).  Hubs list themselves."""
    order = np.lexsort((node, root, key))
    first = np.flatnonzero(_runs(key[order]))
    count = np.diff(np.append(first, len(order)))
    hub = np.repeat(order[first], count)
    tried = np.repeat(count > 1, count) & ((root[order] > root[hub]) | (order == hub))
    hub, other = hub[tried], order[tried]
    found = np.stack([root[other], root[hub], node[hub], node[other]], axis=1)
    return order[first], _least(found)


def _least(found: np.ndarray) -> np.ndarray:
    found = found[np.lexsort(found.T[::-1])]
    return found[_runs(found[:, 0])]


def star_pairs(placed: DataFrame, buckets: int) -> DataFrame:
    """For each component (``root``) that shares a key with any other node: a node of
    it and a node of the smallest component met (``hub``, ``hub_root``).

    A component that meets no smaller one is its own hub.  Tasks settle the nodes
    that they hold together and send one for each key, so a key in a third of all
    documents doesn't gather them.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reduce(*values: np.ndarray) -> tuple[np.ndarray, bytes]:
            sent, found = _stars(*values)
            return sent, found.tobytes()

        return _dealt(batches, [], buckets, reduce)

    def met(table: pa.Table) -> pa.Table:
        found = [_numbers(table["settled"]).reshape(-1, 4), _stars(*_received(table))[1]]
        return pa.table(list(_least(np.concatenate(found)).T.copy()), ["root", "hub_root", "hub", "node"])

    sent = placed.select("signature", "node", "root").mapInArrow(keyed, "bucket int, key binary, node binary, root binary, settled binary")
    found = sent.groupBy("bucket").applyInArrow(met, "root long, hub_root long, hub long, node long")
    return found.groupBy("root").agg(F.min(F.struct("hub_root", "hub", "node")).alias("p")).select("root", "p.*")


@F.arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    rows = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
        small, large = sorted((len(x), len(y)))
        if 100 * small < SIMILARITY * large:
            rows.append(False)
            continue
        both = len(np.intersect1d(x, y, assume_unique=True))
        rows.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
    return pa.array(rows, pa.bool_())


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(left, "a").join(right, "b").where(_similar("set_a", "set_b")).select("a", "b")


def _slices(count: np.ndarray) -> Iterator[slice]:
    """Cuts rows that stand for ``count`` pairs each into slices of about PAIRS pairs."""
    edges = np.flatnonzero(np.append(_runs(count.cumsum() // PAIRS), True))
    return map(slice, edges[:-1].tolist(), edges[1:].tolist())


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each row, ``count`` of them."""
    return np.repeat(first - count.cumsum() + count, count) + np.arange(count.sum())


def _met_blocks(key: np.ndarray, node: np.ndarray, root: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The distinct pairs of a block and a node that visits it, see :func:`_visits`."""
    order = np.lexsort((root, block, key))
    key, node, root, block = (v[order] for v in (key, node, root, block))
    # A key within one component has nothing to compare.
    first = np.flatnonzero(_runs(key))
    several = np.minimum.reduceat(root, first) != np.maximum.reduceat(root, first)
    open_ = several[_runs(key).cumsum() - 1]
    key, node, root, block = (v[open_] for v in (key, node, root, block))
    # Blocks of each key, with their smallest and largest component.
    low = np.flatnonzero(_runs(key, block))
    high = np.append(low[1:], len(key)) - 1
    first = np.flatnonzero(_runs(key[low]))
    blocks = np.diff(np.append(first, len(low)))
    # Nodes of one component in a block of a key visit the same blocks.
    group = np.flatnonzero(_runs(key, block, root))
    size = np.diff(np.append(group, len(key)))
    of_key, own = (_runs(key).cumsum() - 1)[group], (_runs(key, block).cumsum() - 1)[group]
    count = (first + blocks)[of_key] - own
    found = np.empty((0, 2), np.int64)
    for some in _slices(count):
        guest, host = np.repeat(np.arange(some.start, some.stop), count[some]), _spread(own[some], count[some])
        other = (root[low[host]] != root[group[guest]]) | (root[high[host]] != root[group[guest]])
        guest, host = guest[other], host[other]
        for part in _slices(size[guest]):
            n = size[guest[part]]
            pairs = np.stack([np.repeat(block[low[host[part]]], n), node[_spread(group[guest[part]], n)]], axis=1)
            pairs = np.concatenate([found, pairs])
            pairs = pairs[np.lexsort(pairs.T)]
            found = pairs[_runs(*pairs.T)]
    return found


def _visits(placed: DataFrame, buckets: int) -> DataFrame:
    """Which blocks a node must be compared with: ``block``, ``node``.

    Of two nodes that share a key and are in different components, the one of the
    smaller block number visits the block of the other.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dealt(batches, ["block"], buckets)

    def visits(table: pa.Table) -> pa.Table:
        found = _met_blocks(*_received(table), _numbers(table["block"]))
        return pa.table(list(found.T.copy()), ["block", "node"])

    sent = placed.select("signature", "node", "root", "block").mapInArrow(keyed, "bucket int, key binary, node binary, root binary, block binary, settled binary")
    return sent.groupBy("bucket").applyInArrow(visits, "block long, node long").distinct()


def _close(signed: np.ndarray, root: np.ndarray, here: np.ndarray, residents: np.ndarray, i: int) -> np.ndarray:
    """The residents of other components whose signatures are near that of node ``i``."""
    return np.flatnonzero((root[here] != root[i]) & (np.count_nonzero(residents != signed[i], axis=1) <= MAX_DISTANCE))


def _near_signatures(table: pa.Table) -> pa.Table:
    """The guests and residents of a block that may be linked, by their signatures."""
    guest, root = table["guest"].to_numpy(), table["root"].to_numpy()
    signed = _signatures(table["signature"])
    here = np.flatnonzero(~guest)
    residents, near = signed[here], np.zeros(len(guest), bool)
    for i in np.flatnonzero(guest):
        close = _close(signed, root, here, residents, i)
        near[here[close]] = True
        near[i] = len(close) > 0
    return table.select(["block", "part", "guest", "node"]).filter(pa.array(near))


def _links_of_block(table: pa.Table) -> pa.Table:
    """Links between the guests and the residents of a block, enough to join all
    components that are linked: signatures first, then the full sets."""
    guest = table["guest"].to_numpy()
    node, root = table["node"].to_numpy(), table["root"].to_numpy().copy()
    signed = _signatures(table["signature"])
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    here = np.flatnonzero(~guest)
    length = np.array([len(sets[i]) for i in here])
    known, at = np.unique(np.concatenate([sets[i] for i in here]), return_inverse=True)
    places = np.split(at, length.cumsum()[:-1])
    present, residents = np.zeros(len(known), np.int64), signed[here]
    links = []
    for i in np.flatnonzero(guest):
        close = _close(signed, root, here, residents, i)
        if not len(close):
            continue
        place = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
        place = place[known[place] == sets[i]]
        present[place] = 1
        both = np.add.reduceat(present[np.concatenate([places[k] for k in close])], length[close].cumsum() - length[close])
        present[place] = 0
        for j in here[close[100 * both >= SIMILARITY * (length[close] + len(sets[i]) - both)]]:
            if root[j] != root[i]:
                links.append((node[i], node[j]))
                root[root == root[j]] = root[i]
    a, b = zip(*links, strict=True) if links else ([], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _parts(group: str) -> Column:
    """How many parts of bounded size a group is cut into."""
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias(group)


def _blocks(placed: DataFrame) -> DataFrame:
    """Adds ``block``, so that similar nodes are in few blocks.

    A component that fills a block has its own.  Any other node lives with those that
    agree with it on two positions of the signature: of 64 such values, on its most
    frequent one.  Larger groups have larger numbers, so that the few nodes of a small
    block visit a large one and not the other way round.
    """

    @F.arrow_udf("array<long>")
    def values(signature: pa.Array) -> pa.Array:
        twos = _signatures(signature).view("<u4").astype(np.int64)
        return pa.array(list(twos + (np.arange(twos.shape[1]) << 32)), pa.list_(pa.int64()))

    held = materialize(placed.select("node", F.explode(values("signature")).alias("value")))
    frequent = held.join(held.groupBy("value").agg(F.count("*").alias("n")), "value").groupBy("node").agg(F.max(F.struct("n", "value"))["value"].alias("near"))
    sizes = placed.groupBy("root").agg(F.count("*").alias("size"))
    large = F.col("size") >= BLOCK
    found = placed.join(sizes, "root").join(frequent, "node").withColumn("near", F.when(large, F.col("root")).otherwise(F.col("near")))
    found = found.join(found.groupBy("near").agg(_parts("blocks"), F.floor(F.log2(F.count("*"))).alias("rank")), "near")
    number = F.shiftrightunsigned(F.xxhash64("near", F.pmod(F.xxhash64("node"), "blocks")), 7)
    rank = F.when(large, 63).otherwise(F.col("rank")).cast("long")
    return found.withColumn("block", F.shiftleft(rank, 57) + number).drop("near", "blocks", "rank", "size")


def _other_links(placed: DataFrame, sets: DataFrame, buckets: int) -> DataFrame:
    """Links between components that share a key.

    ``placed`` has node, root, signature and n_shingles.  A block's signatures are
    sent once for each BLOCK guests, not once for each pair; full sets follow only
    for nodes with a near signature.
    """
    placed = materialize(_blocks(placed))
    visits = materialize(_visits(placed, buckets))
    node = placed.select("node", "root", "signature", "n_shingles")
    parts = visits.join(node.select("node", "n_shingles"), "node").groupBy("block").agg(_parts("parts"))
    guests = visits.join(parts, "block").select("block", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), "node", F.lit(True).alias("guest"))
    residents = placed.select("block", "node").join(parts, "block")
    residents = residents.select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node", F.lit(False).alias("guest"))
    node = node.drop("n_shingles")
    near = guests.union(residents).join(node, "node").groupBy("block", "part")
    near = near.applyInArrow(_near_signatures, "block long, part int, guest boolean, node long")
    full = materialize(near).join(node, "node").join(sets, "node")
    return full.groupBy("block", "part").applyInArrow(_links_of_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents whose shingle sets have a similarity of 0.75 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that can be
    reached over links, the document's own included) and kept (doc_id is that
    smallest one).  Documents without words stand alone, as do rows without
    doc_id, whose component_id is null and which are kept.  Repeated rows get
    equal results.
    """
    spark = docs.sparkSession
    most = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = materialize(texts.withColumn("p", _profile(F.col("text"))).select("doc_id", "p.*"))

    linked = profiles.where("doc_id is not null and node is not null")
    nodes = linked.groupBy("node").agg(F.min("doc_id").alias("doc"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles"))
    nodes = materialize(nodes)
    buckets = min(most, 1 + nodes.count() * len(_KEYS) // BUCKET_KEYS)
    tried = materialize(star_pairs(nodes.withColumn("root", F.col("node")), buckets))
    met = materialize(nodes.join(tried.select(F.col("root").alias("node")), "node"))
    buckets = min(most, 1 + met.count() * len(_KEYS) // BUCKET_KEYS)

    @F.arrow_udf("struct<node: long, shingles: binary>")
    def full_set(texts: pa.Array) -> pa.Array:
        sets = [shingles(t.as_py()) for t in texts]
        return pa.array([{"node": _node(s), "shingles": s.tobytes()} for s in sets], pa.struct([("node", pa.int64()), ("shingles", pa.binary())]))

    wanted = texts.join(met.select(F.col("doc").alias("doc_id")).distinct(), "doc_id")
    sets = materialize(wanted.select(full_set("text").alias("s")).select("s.*").where("node is not null").dropDuplicates(["node"]))

    # Most groups are joined by trying one link for each component, twice over.
    links = None
    for last in (False, True):
        found = _confirmed(tried.where("hub_root < root").select(F.col("hub").alias("a"), F.col("node").alias("b")), sets)
        links = materialize(found if links is None else links.union(found))
        roots = connected_components(links)
        placed = materialize(met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        if not last:
            tried = star_pairs(placed, buckets)

    roots = materialize(connected_components(links.union(_other_links(placed, sets, buckets))))

    placed = nodes.join(roots, "node", "left").select("node", "doc", F.coalesce("root", "node").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("doc").alias("component"))
    placed = placed.join(smallest, "root").select(F.col("node").alias("n"), "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    found = profiles.join(placed, F.col("node") == F.col("n"), "left").withColumn("component_id", component)
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
