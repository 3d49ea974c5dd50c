"""Mixing sources to target weights by weighted sampling without replacement.

Each document gets an exponential key, ``-ln(u) / weight``, where ``u`` is a hash
of its id: taking documents in ascending order of the key samples them with
chances in proportion to their weight.  A source's target is met by whole passes
over the source first; the rest is the documents with the smallest keys whose
running size fits.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

# Weights that sources take in turn, in ascending order of their name.
SOURCE_WEIGHTS = (3, 1, 2)

# Range buckets of the keys of a source; only the bucket in which the target is
# reached is sorted.  It holds about one in so many documents of the source.
KEY_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII white-space ones."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Targets for sources of given sizes (``source``, ``source_size``).

    ``share`` of the total is dealt out by weight; no source gets more than
    ``most`` times its size, and what it can't take goes to the others by
    weight.  That is a common level: each source gets the smaller of its cap and
    weight x level.  Sources are passed once in the order in which they reach
    their cap.  There is one row for each source here, not for each document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.select("source", "source_size", weight.alias("w"), (F.col("source_size") * F.lit(float(most))).alias("cap"))
    by_cap = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(rest)
    # The first source that stays below its cap fixes the level of all after it.
    found = capped.withColumn("level", level)
    held = F.min(F.when(F.col("level") * F.col("w") < F.col("cap"), F.struct(F.col("cap") / F.col("w"), "level"))).over(everyone)
    return found.withColumn("held", held["level"]).select(
        "source", "source_size", F.least(F.col("cap"), F.coalesce(F.col("held") * F.col("w"), F.col("cap"))).alias("target")
    )


def mix(docs: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0, seed: int = 0, carried: tuple[str, ...] = ()) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has doc_id, source, size and what ``weight`` reads; a weight that is
    null or not positive counts as the least, 1e-6.  Returns doc_id, source, size,
    source_size, target (of the source), times and taken (size x times), and the columns
    ``carried``, which tell repeated rows apart: these are separate documents with
    equal keys.  Reruns agree.
    """
    u = (F.xxhash64(F.lit(seed), "doc_id", "size").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / F.lit(float(1 << 52))
    w = F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(1e-6))
    keyed = materialize(docs.select("doc_id", "source", "size", *carried, (-F.log(u) / w).alias("key")))
    # Ascending in the key, and about even over the buckets.
    keyed = keyed.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * KEY_BUCKETS))

    filled = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("filled"))
    totals = source_targets(filled.groupBy("source").agg(F.sum("filled").alias("source_size")), share, most)
    totals = totals.withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))

    running = F.sum("filled").over(Window.partitionBy("source").orderBy("bucket"))
    filled = filled.withColumn("upto", running).withColumnRenamed("source", "s")
    # The bucket in which each source's fraction ends, and the size before it.
    last = (
        filled.join(totals, F.col("s").eqNullSafe(F.col("source")))
        .where(F.col("upto") > F.col("left"))
        .groupBy("source")
        .agg(F.min("bucket").alias("last"), F.min(F.col("upto") - F.col("filled")).alias("before"))
        .select(F.col("source").alias("s"), "last", "before")
    )
    plan = totals.join(last, F.col("s").eqNullSafe(F.col("source")), "left").drop("s").withColumnRenamed("source", "s")
    plan = materialize(plan)  # a row for each source
    placed = keyed.join(plan, F.col("s").eqNullSafe(F.col("source")), "left").drop("s")

    split = F.col("bucket") == F.col("last")
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size", *carried).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_end = placed.where(split).withColumn("upto", F.col("before") + F.sum("size").over(in_order))
    # A document counts if more than half of it fits.
    at_end = at_end.withColumn("more", (F.col("upto") - F.col("size") / 2 <= F.col("left")).cast("long")).drop("upto")
    others = placed.where(~F.coalesce(split, F.lit(False))).withColumn("more", F.coalesce(F.col("bucket") < F.col("last"), F.lit(False)).cast("long"))
    return others.unionByName(at_end).withColumn("times", F.col("passes") + F.col("more")).select(
        "doc_id", "source", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"), *carried
    )
