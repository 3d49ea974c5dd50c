"""Exact running totals over a global order without a single-partition window.

A window with no partition key moves every row into one task.  Instead the
caller supplies a bucket column that is monotone in the order (for example
the top bits of a uniform hash, or a quantile bucket of a score).  Totals run
inside each bucket with a partitioned window; the offset of each bucket is a
prefix sum over the per-bucket totals, a table with one row per bucket, which
is broadcast back.  The result is exact, deterministic under task retries and
bounded per task by the bucket size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets used when ranking by a uniform hash: 2**16 gives buckets of about
# n / 65536 rows, a few thousand rows even at tens of billions of rows.
HASH_BUCKETS = 1 << 16


def hash_bucket(h: str | Column, buckets: int = HASH_BUCKETS) -> Column:
    c = F.col(h) if isinstance(h, str) else h
    return F.least(F.floor(c * F.lit(buckets)), F.lit(buckets - 1)).cast("long")


def running_totals(
    df: DataFrame, bucket: Column, order: list[Column], values: dict[str, Column], partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Adds inclusive running sums of ``values`` in the order (bucket, *order).

    With ``partition_by`` the sums restart for every key (a per-key running
    sum whose hot keys are still split into buckets).  ``order`` must break
    all ties within a bucket for the sums to be exact per row.
    """
    keys = list(partition_by)
    framed = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = framed.select("*", *[F.sum(v).over(local_w).alias(f"_local_{k}") for k, v in values.items()])
    totals = framed.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_total_{k}") for k, v in values.items()])
    before_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", *[F.coalesce(F.sum(f"_total_{k}").over(before_w), F.lit(0)).alias(f"_offset_{k}") for k in values]
    )
    # Without keys the offsets have one row per bucket and are broadcast;
    # with keys they have one row per (key, bucket) and join by shuffle.
    offsets = offsets if keys else F.broadcast(offsets)
    out = local.join(offsets, [*keys, "_bucket"], "inner")
    return out.select(
        *df.columns, *[(F.col(f"_local_{k}") + F.col(f"_offset_{k}")).alias(k) for k in values]
    )
