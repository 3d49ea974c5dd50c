"""Profiles of the source tables: shapes, summaries, counts and rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import day_name
from basketry.operators.cleaning import known_lines
from basketry.operators.joins import with_catalog


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per table (rows as delivered)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, in one pass.

    Unlike ``DataFrame.describe`` the result is typed: one row per column,
    doubles for the statistics.
    """
    stats = []
    for c in columns:
        x = F.col(c).cast("double")
        stats += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*stats)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def distinct_users(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("user_id").alias("users"))


def global_reorder_rate(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.avg("reordered").alias("reorder_rate"))


def mean_orders_per_user(orders: DataFrame) -> DataFrame:
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(F.avg("n").alias("mean_orders"))


def mean_basket_size(lines: DataFrame) -> DataFrame:
    """Mean rows per order over orders that have rows.

    Summing per-order row counts gives the row total, so the mean is rows
    divided by distinct orders.
    """
    return lines.agg((F.count(F.lit(1)) / F.count_distinct("order_id")).alias("mean_basket"))


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("order_dow")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("order_dow", day_name("order_dow").alias("day_name"), "orders")
        .orderBy("order_dow")
    )


def orders_by_gap(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("days_since_prior_order").isNotNull())
        .groupBy("days_since_prior_order")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("days_since_prior_order")
    )


def orders_by_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_hour_of_day").agg(F.count(F.lit(1)).alias("orders")).orderBy("order_hour_of_day")


def peak_hour(orders: DataFrame) -> DataFrame:
    """Busiest hour, earliest on ties."""
    return (
        orders.groupBy("order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col("order_hour_of_day").asc())
        .limit(1)
        .select(F.col("order_hour_of_day").alias("peak_hour"), "orders")
    )


def eval_set_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("eval_set").agg(F.count(F.lit(1)).alias("orders"))


def reordered_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.groupBy("reordered").agg(F.count(F.lit(1)).alias("lines")).select(F.lit(name).alias("table_name"), "reordered", "lines")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def frequent_user_count(orders: DataFrame, more_than: int = 20) -> DataFrame:
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(F.count(F.when(F.col("n") > more_than, 1)).alias("users"))


def department_reorder_rates(prior: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Reorder share per department name, highest first (ties by name)."""
    lines = with_catalog(known_lines(prior), products, departments, how="inner")
    return (
        lines.groupBy("department")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("reordered").alias("reorder_rate"))
        .orderBy(F.col("reorder_rate").desc(), F.col("department").asc())
    )


def hot_products_topk(prior: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most distinct lines, with name and share of lines.

    The top-k is a per-partition take-ordered followed by a merge of k rows
    per task; the share divides by a scalar subquery over the same lines.
    """
    lines = known_lines(prior)
    total = lines.agg(F.count(F.lit(1)).alias("n")).scalar()
    top = (
        lines.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("product_id").asc())
        .limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("product_id").asc())))
    names = products.select("product_id", "product_name")
    return ranked.join(names, "product_id", "left").select(
        "rank", "product_id", "product_name", "lines", (F.col("lines") / total).alias("line_share")
    )


def approx_basket_size_quantiles(prior: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Quantiles of basket size (distinct products per order) by Greenwald-Khanna.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error
    is at most n / accuracy, and each result is a value of the data.
    """
    sizes = (
        prior.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("basket_size"))
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = sizes.agg(F.percentile_approx("basket_size", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "basket_size")).select(
        F.get(qs, F.col("i")).alias("quantile"), F.col("basket_size").cast("double").alias("basket_size")
    )


def approx_product_unique_users(orders: DataFrame, prior: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct buyers per product from mergeable HyperLogLog sketches.

    Repeated lines and repeat purchases hash to the same register, so no
    de-duplication shuffle is needed.  Sketches stay small for the long tail
    of rarely bought products and hold 2**lg_config_k registers for popular
    ones (relative standard error about 1.04 / 2**(lg_config_k / 2)).
    """
    lines = prior.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    with_user = lines.join(orders.select("order_id", "user_id"), "order_id", "inner")
    return with_user.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_unique_users")
    )


def reorder_rate_by_cart_position(prior: DataFrame) -> DataFrame:
    """Reorder share of distinct known lines per cart position.

    Products put in the cart first are reordered more often; positions are
    few, so the grouping key stays small however large the table grows.
    """
    lines = known_lines(prior).where(F.col("add_to_cart_order").isNotNull())
    return (
        lines.groupBy("add_to_cart_order")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("reordered").alias("reorder_rate"))
        .orderBy("add_to_cart_order")
    )


def reorder_rate_by_order_gap(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """Reorder share of history lines by the days since the previous order."""
    gaps = orders.select("order_id", "days_since_prior_order").where(F.col("days_since_prior_order").isNotNull())
    lines = known_lines(prior).join(gaps, "order_id", "inner")
    return (
        lines.groupBy("days_since_prior_order")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("reordered").alias("reorder_rate"))
        .orderBy("days_since_prior_order")
    )


def aisle_reorder_rates(prior: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Reorder share per aisle name, highest first (ties by name)."""
    lines = with_catalog(known_lines(prior), products, how="inner")
    names = aisles.select(F.col("aisle_id").cast("int").alias("aisle_id"), "aisle")
    return (
        lines.join(names, "aisle_id", "inner")
        .groupBy("aisle")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("reordered").alias("reorder_rate"))
        .orderBy(F.col("reorder_rate").desc(), F.col("aisle").asc())
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value of one column (NULL included), most frequent first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("rows").desc(), F.col(column).asc_nulls_last())


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: its type, the number of rows and that of non-NULL values."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in df.columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("column_type"), F.col("_rows").alias("row_count"), F.col(c).alias("filled_values")) for c, t in df.dtypes]
    return counts.select(F.inline(F.array(*rows)))
