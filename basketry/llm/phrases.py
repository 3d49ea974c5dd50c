"""Collocations: phrases of two to four words that occur together more than by chance.

The counting follows the stripes pattern.  Each prefix of one to three words keys a
stripe, an associative counter of the words that come next; tasks build the stripes
of their texts and Spark merges those of one prefix element by element.  A merged
stripe gives the extensions of its prefix.  Their counts are the totals of the next
longer prefixes and, by their maximum, show which phrases are mere parts of longer
ones.

A phrase can't be more frequent than its parts, so only frequent phrases are extended.
Tasks know these by a bit table of fixed size: false hits cost some needless counting
and change no result.  Words are told apart by 64-bit hashes until the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

# Size of the table of frequent phrases that every task gets: 2**27 bits are 16 MB.
TABLE_BITS = 1 << 27

# Words whose stripes a task builds at a time (about 300 MB of arrays), and different
# words that it counts at a time.
CHUNK_WORDS = 5_000_000
CHUNK_TERMS = 1_000_000

# Words whose stripes are merged at a time.  The stripe of a more frequent prefix is dealt
# out in parts of that size, by next word; a part is at least a millionth of all words, so
# at most a million prefixes are dealt out so.
GROUP_WORDS = 500_000
MIN_PART = 1e-6

UNKNOWN = "und"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_STRIPES = "group long, prefix array<long>, size array<int>, next array<long>, n array<int>"


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text, with a line feed wherever a phrase must end."""
    return [word for word in text.encode().translate(_LOWER).replace(b"\n", b" \n ").split(b" ") if word]


def _seed(language: str) -> int:
    """With this seed, xxh64 of a word is Spark's ``xxhash64(lang, word)``."""
    return xxhash.xxh64_intdigest(language, 42)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stripe of the empty prefix: how often each word of each language occurs.
    The null word of a language counts them all."""

    def sent(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for language, counter in counts.items():
            counter.pop(b"\n", None)
            n = pa.array([*counter.values(), counter.total()], pa.int64())
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(n), "word": pa.array([*counter, None], pa.binary()).cast(pa.string()), "n": n})

    counts: dict[str, Counter] = {}
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            counts.setdefault(language, Counter()).update(words_of(text.as_py()))
            if sum(map(len, counts.values())) >= CHUNK_TERMS:
                yield from sent(counts)
                counts = {}
    yield from sent(counts)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """A list column of consecutive values; a list begins at each ``first``."""
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(values)), pa.int32()), pa.array(values))


def phrase_ids(words: np.ndarray, length: int) -> np.ndarray:
    """The number of each run of ``length`` words, from the numbers of the words."""
    size = max(0, len(words) - length + 1)
    total = np.zeros(size, np.uint64)
    for k in range(length):
        total = total * _BASE + words[k : k + size]
    return total


def stripes(words: np.ndarray, length: int, groups: int, table: np.ndarray, hot: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """The stripes of prefixes of ``length`` words in a sequence of word numbers.

    0 ends a phrase.  Counted are next words for which the prefix, and the words after
    the prefix's first one, are in the bit ``table`` of frequent phrases.  The stripes of
    the prefixes ``hot``, in ascending order, come in so many ``parts``.  A row holds all
    stripes of one of the ``groups``: prefixes, sizes, and next words with their counts.
    """
    prefix = phrase_ids(words, length)
    place = prefix & np.uint64(len(table) * 8 - 1)
    known = (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    for k in range(length):
        known &= words[k : k + len(known)] != 0
    at = np.flatnonzero(known[:-1] & known[1:])
    del place, known  # the arrays of a chunk are large
    prefix, after = prefix[at], words[at + length]
    group = prefix * _BASE
    if len(hot):
        place = np.minimum(np.searchsorted(hot, prefix), len(hot) - 1)
        found = np.flatnonzero(hot[place] == prefix)
        group[found] += after[found] % parts[place[found]] * _MIX
    group = ((group >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
    order = np.lexsort((after, prefix, group))
    at, prefix, after, group = at[order], prefix[order], after[order], group[order]
    new = _runs(group, prefix, after)
    n = np.diff(np.append(new, len(at))).astype(np.int32)
    at, prefix, after, group = at[new], prefix[new], after[new], group[new]
    first = _runs(group, prefix)
    size = np.diff(np.append(first, len(at))).astype(np.int32)
    keys = np.stack([words[at[first] + k] for k in range(length)], axis=1).ravel().view(np.int64)
    row = _runs(group[first])
    columns = [pa.array(group[first[row]].astype(np.int64)), _lists(keys, row * length), _lists(size, row), _lists(after.view(np.int64), first[row]), _lists(n, first[row])]
    return pa.RecordBatch.from_arrays(columns, ["group", "prefix", "size", "next", "n"])


def merge_stripes(rows: pa.Table, length: int, least: int) -> pa.Table:
    """Adds up the stripes of a group, and returns the phrases that occur ``least`` times
    or more."""
    keys, size, after, n = (rows[name].combine_chunks().flatten().to_numpy() for name in ("prefix", "size", "next", "n"))
    keys = keys.view(np.uint64).reshape(-1, length)
    prefix = np.repeat(_combined(keys), size)
    order = np.lexsort((after, prefix))
    first = _runs(prefix[order], after[order])
    total = np.add.reduceat(n[order].astype(np.int64), first) if len(first) else n.astype(np.int64)
    at = order[first[total >= least]]
    stripe = np.repeat(np.arange(len(keys)), size)[at]
    words = np.column_stack([keys[stripe], after[at].view(np.uint64)])
    columns = [_lists(words.ravel().view(np.int64), np.arange(len(words)) * (length + 1)), pa.array(_combined(words).view(np.int64)), pa.array(total[total >= least])]
    return pa.Table.from_arrays(columns, ["words", "id", "a"])


def _combined(words: np.ndarray) -> np.ndarray:
    """The numbers of phrases, a row of word numbers each; as :func:`phrase_ids`."""
    ids = np.zeros(len(words), np.uint64)
    for column in words.T:
        ids = ids * _BASE + column
    return ids


def _bit_table(ids: DataFrame) -> np.ndarray:
    """A table of TABLE_BITS bits with the bit of each id set; 64 of them in a row."""
    place = F.col("id").bitwiseAND(TABLE_BITS - 1)
    bits = ids.select((place / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(id & 63 as int))").alias("bit"))
    rows = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def _extend(docs: DataFrame, known: DataFrame, length: int, total: int, least: int) -> DataFrame:
    """The frequent phrases of ``length`` + 1 words, from the ``known`` ones of ``length``."""
    context = docs.sparkSession.sparkContext
    groups = 1 + total // GROUP_WORDS
    share = max(GROUP_WORDS, total * MIN_PART)
    hot = known.where(F.col("a") > share).select("id", F.ceil(F.col("a") / share).alias("parts")).toArrow()
    hot, parts = (hot[name].to_numpy().view(np.uint64) for name in ("id", "parts"))
    order = np.argsort(hot)
    shared = context.broadcast((_bit_table(known), hot[order], parts[order]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                words = words_of(text.as_py())
                ids = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(_seed(language))), np.uint64, len(words))
                ids[np.fromiter(map(b"\n".__eq__, words), bool, len(words))] = 0
                held += [ids, np.zeros(1, np.uint64)]
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield stripes(np.concatenate(held), length, groups, *shared.value)
                    held, size = [], 0
        if held:
            yield stripes(np.concatenate(held), length, groups, *shared.value)

    merged = docs.mapInArrow(build, _STRIPES).groupBy("group").applyInArrow(lambda rows: merge_stripes(rows, length, least), "words array<long>, id long, a long")
    return materialize(merged)


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Adds to phrases of two words and more the score of their weakest cut: its number
    ``k`` of words before the cut, the counts ``l`` and ``r`` of both sides, ``score``."""
    counts = words.select(F.array("id").alias("part"), "a", "lang").unionByName(phrases.select(F.col("words").alias("part"), "a", F.lit(None).cast("string").alias("lang")))
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left, right = F.slice("words", 1, F.col("k")), F.slice("words", F.col("k") + 1, size - F.col("k"))
    cuts = cuts.withColumn("left", left).withColumn("right", right)
    cuts = cuts.join(counts.select(F.col("part").alias("left"), F.col("a").alias("l"), "lang"), "left")
    cuts = cuts.join(counts.select(F.col("part").alias("right"), F.col("a").alias("r")), "right")
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("words", "a").agg(weakest, F.max("lang").alias("lang")).select("lang", "words", "a", "cut.*")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, part_of: int = 80) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A to Z) and end a phrase at ``. , ; : ! ?`` and line breaks;
    words are separated by spaces and tabs.  A phrase of two to four words counts if it
    occurs ``least`` times (``a``).  Its score is 2,000,000 a / (l + r), rounded down, at
    the cut that scores lowest, the first one on ties; l and r are the counts of the two
    sides, n that of all words.  Phrases whose count is at most a hundredth of that of a
    longer phrase around them, times 100 / ``part_of``, are dropped as its parts.  Ties
    in rank go by higher count, then by phrase.

    ``docs`` has ``text`` and ``lang``, other columns are ignored.  A null language is
    'und', a null text is empty, repeated rows count each time, and an empty table has
    no phrases.  All rows are counted.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text")).where("text <> ''")
    counted = docs.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("a"))
    words = materialize(counted.where((F.col("a") >= least) | F.col("word").isNull()).withColumn("id", F.xxhash64("lang", "word")))
    totals = words.where("word is null").select("lang", F.col("a").alias("n"))
    words = words.where(F.col("word").isNotNull() & (F.col("a") >= least))
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    levels, known = [], words
    for length in (1, 2, 3):
        known = _extend(docs, known, length, total, least)
        levels.append(known)
    phrases = levels[0].unionByName(levels[1]).unionByName(levels[2])

    size = F.size("words")
    longer = phrases.where(size > 2)
    inner = longer.select(F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"), "a")
    inner = inner.groupBy("words").agg(F.max("a").alias("around"))
    own = _scored(phrases, words).join(inner, "words", "left").where(F.col("around").isNull() | (100 * F.col("around") < part_of * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    own = own.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place", "around")
    spelled = own.select("*", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    spelled = spelled.withColumn("phrase", F.array_join("spelled.word", " "))
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
