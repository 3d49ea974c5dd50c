"""Reproducible sampling and splitting by key hash.

Every decision depends only on a row's keys (see ``key_hash``), never on
partitioning, so a recomputed partition after an executor loss selects the
same rows, and Spark and SQL engines agree on the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import key_hash
from basketry.operators.ranking import HASH_BUCKETS, hash_bucket, running_totals

PAIR_KEYS = ("user_id", "product_id")


def sample_fraction(df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Bernoulli sample: rows whose key hash falls below ``fraction``."""
    return df.where(key_hash(purpose, seed, *keys) < F.lit(fraction))


def sample_n(df: DataFrame, keys: Sequence[str], n: int = 1000, seed: int = 42, purpose: str = "pick") -> DataFrame:
    """The n rows with the smallest key hash (ties by the keys), with the hash.

    Planned as a per-task take-ordered of n rows and a merge of those.
    """
    keyed = df.withColumn("sample_key", key_hash(purpose, seed, *keys))
    return keyed.orderBy("sample_key", *keys).limit(n)


def balance_classes(df: DataFrame, negative_fraction: float = 0.065, seed: int = 42, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """All positives plus a reproducible share of negatives, in one scan.

    Equivalent to the union of the positives and a sample of the negatives.
    """
    keep_negative = key_hash("balance", seed, *keys) < F.lit(negative_fraction)
    return df.where((F.col("label") == 1) | ((F.col("label") == 0) & keep_negative))


def random_split(df: DataFrame, test: float = 0.2, seed: int = 42, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Adds ``split`` = 'test' for rows whose key hash is below ``test``."""
    return df.withColumn("split", F.when(key_hash("split", seed, *keys) < F.lit(test), "test").otherwise("train"))


def stratified_split(
    df: DataFrame, test: float = 0.2, seed: int = 42, keys: Sequence[str] = PAIR_KEYS, label: str = "label", buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Split that keeps the class ratio exactly.

    Within each label, rows are ranked by key hash (ties by the keys); the
    first round(test * n_label) rows, half rounding up, are 'test'.  Ranks
    come from :func:`running_totals` over hash buckets, so no task holds more
    than one bucket of one label.
    """
    h = key_hash("strat", seed, *keys)
    hashed = df.withColumn("_h", h)
    bucket = F.col(label).cast("long") * F.lit(buckets) + hash_bucket("_h", buckets)
    ranked = running_totals(hashed, bucket, [F.col("_h"), *[F.col(k) for k in keys]], {"_rank": F.lit(1)})
    per_label = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    below = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    sizes = per_label.select(
        label,
        F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_before"),
        F.floor(F.col("_n") * F.lit(test) + F.lit(0.5)).alias("_take"),
    )
    joined = ranked.join(F.broadcast(sizes), label, "inner")
    split = F.when(F.col("_rank") - F.col("_before") <= F.col("_take"), "test").otherwise("train")
    return joined.select(*df.columns, split.alias("split"))
