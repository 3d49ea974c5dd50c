"""Per-user, per-product and per-pair features of the order history.

Aggregates run with partial (map-side) aggregation, so a customer or product
holding a large share of all lines is combined inside each task before the
shuffle.  Favourites are a count per (user, value) followed by ``max_by``,
both hash aggregates, instead of a rank window over a shuffled group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import history_lines, known_lines, normalize_products, order_history, orders_in, packed_history
from basketry.schemas import LINE_COLUMNS


def favorite(df: DataFrame, value: str, name: str, key: str = "user_id", votes: str | None = None) -> DataFrame:
    """Most frequent ``value`` per ``key``: ties take the smallest, NULL last.

    Two hash aggregates: a count per (key, value), which partial aggregation
    shrinks inside each task, then ``max_by`` per key over those counts.  A
    key's groups are bounded by the value domain (hours, weekdays, aisles,
    departments), so a customer with a huge history stays cheap.  NULL is a
    value of its own that wins only with a strictly higher count.  A row counts
    once, or as often as its column ``votes`` says.
    """
    counts = df.groupBy(key, value).agg((F.sum(votes) if votes else F.count(F.lit(1))).alias("_n"))
    rank = F.struct(F.col("_n"), F.col(value).isNotNull().cast("int"), -F.col(value).cast("bigint"))
    return counts.groupBy(key).agg(F.max_by(F.col(value), rank).alias(name))


def catalog_ids(products: DataFrame) -> DataFrame:
    """product_id -> integer aisle and department ids, broadcast-ready."""
    return normalize_products(products).select("product_id", "aisle_id", "department_id")


def user_order_stats(orders: DataFrame) -> DataFrame:
    """total_orders and mean days between orders over all of a user's orders."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between_orders"),
    )


def favorite_hour(orders: DataFrame) -> DataFrame:
    return favorite(orders, "order_hour_of_day", "favorite_hour")


def favorite_day(orders: DataFrame) -> DataFrame:
    return favorite(orders, "order_dow", "favorite_day")


def _history_with_catalog(orders: DataFrame, prior: DataFrame, products: DataFrame) -> DataFrame:
    return order_history(orders, prior).join(catalog_ids(products), "product_id", "left")


def favorite_department(orders: DataFrame, prior: DataFrame, products: DataFrame) -> DataFrame:
    """Department with most of a user's lines; each empty order votes NULL."""
    return favorite(_history_with_catalog(orders, prior, products), "department_id", "favorite_department")


def favorite_aisle(orders: DataFrame, prior: DataFrame, products: DataFrame) -> DataFrame:
    """Aisle with most of a user's lines; each empty order votes NULL."""
    return favorite(_history_with_catalog(orders, prior, products), "aisle_id", "favorite_aisles")


def basket_sizes(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """Distinct known lines per order; 0 for orders without history lines.

    Lines are counted per order first, so the join with the orders pairs one
    count row with each order, whatever the size of its basket.
    """
    per_order = known_lines(prior).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return orders.select("order_id", "user_id").join(per_order, "order_id", "left").select(
        "user_id", "order_id", F.coalesce(F.col("_n"), F.lit(0)).alias("basket_size")
    )


def user_basket_size(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """Mean basket size over all of a user's orders, empty ones as zero."""
    return basket_sizes(orders, prior).groupBy("user_id").agg(F.avg("basket_size").alias("avg_basket_size"))


def user_reorder_rate(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """Mean reordered flag of a user's lines; NULL for users without lines."""
    hist = order_history(orders.select("order_id", "user_id"), prior)
    return hist.groupBy("user_id").agg(F.avg("reordered").alias("overall_reorder_rate"))


def user_features(orders: DataFrame, stats: DataFrame, products: DataFrame) -> DataFrame:
    """The eight per-user features, one row per user of ``orders``.

    Order statistics and the modal hour and weekday come from the orders;
    line count, reorder rate and the modal department and aisle from ``stats``
    (see :func:`history_stats`) joined to the catalogue: one row per user and
    product instead of one per line.  Every part is an aggregate keyed by user,
    so the parts are joined without a new shuffle.
    """
    hist = stats.select("user_id", "product_id", "up_times_bought", "up_reorders", "up_flagged").join(catalog_ids(products), "product_id", "left")
    n_lines = F.sum(F.when(F.col("product_id").isNotNull(), F.col("up_times_bought")).otherwise(0))
    line_stats = hist.groupBy("user_id").agg(
        n_lines.alias("n_lines"), F.try_divide(F.sum("up_reorders"), F.sum("up_flagged")).alias("overall_reorder_rate")
    )
    parts = [
        user_order_stats(orders),
        line_stats,
        favorite_hour(orders),
        favorite_day(orders),
        favorite(hist, "department_id", "favorite_department", votes="up_times_bought"),
        favorite(hist, "aisle_id", "favorite_aisles", votes="up_times_bought"),
    ]
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.join(part, "user_id", "inner")
    return joined.select(
        "user_id",
        "total_orders",
        "avg_days_between_orders",
        (F.col("n_lines") / F.col("total_orders")).alias("avg_basket_size"),
        "overall_reorder_rate",
        "favorite_hour",
        "favorite_day",
        "favorite_department",
        "favorite_aisles",
    )


def user_profile(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """Profile over prior orders that have lines: count, gaps, basket, modes."""
    # Count lines per order before joining: the join then pairs each prior
    # order with one count row instead of with each of its lines.
    per_order = known_lines(prior).groupBy("order_id").agg(F.count(F.lit(1)).alias("basket"))
    prior_orders = orders_in(orders, "prior").join(per_order, "order_id", "inner")
    stats = prior_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between_order"),
        F.median("days_since_prior_order").alias("median_days_between_order"),
        F.avg("basket").alias("avg_basket_size"),
    )
    return (
        stats.join(favorite(prior_orders, "order_hour_of_day", "favourite_hour"), "user_id", "inner")
        .join(favorite(prior_orders, "order_dow", "favourite_dow"), "user_id", "inner")
    )


def product_profile(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """Product popularity over lines of prior orders, plus mean cart position."""
    lines = history_lines(orders, prior).where(F.col("eval_set") == "prior")
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_total_orders"),
        F.avg("reordered").alias("product_reorder_rate"),
        F.count_distinct("user_id").alias("product_unique_users"),
        F.avg("add_to_cart_order").alias("product_avg_cart_position"),
    )


def history_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (user, product): times bought, reorder rate, cart position, last order.

    A row without a product counts the user's orders without lines.
    ``up_reorders`` (the number of reordered lines) and ``up_flagged`` (lines
    that tell whether they are reorders) are kept so that product and user
    features can be rolled up from this table.  Whole baskets are dealt by user,
    so all that follows by user or by (user, product) needs no other shuffle.
    """
    baskets = packed_history(orders.select("order_id", "user_id", "order_number"), lines).drop("order_id").repartition("user_id")
    columns = [c for c in LINE_COLUMNS if c != "order_id"]
    rows = baskets.select("user_id", "order_number", F.inline_outer(F.arrays_zip(*columns)))
    return rows.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("up_times_bought"),
        F.avg("reordered").alias("up_reorder_rate"),
        F.avg("add_to_cart_order").alias("up_avg_cart_pos"),
        F.max("order_number").alias("up_last_order"),
        F.sum("reordered").alias("up_reorders"),
        F.count("reordered").alias("up_flagged"),
    )


def product_features_from_pairs(stats: DataFrame) -> DataFrame:
    """Product popularity rolled up from the (user, product) aggregate.

    Each pair row is one distinct buyer, so the distinct-user count becomes a
    plain count and the line count and reorder rate are sums: a second-level
    aggregate over pairs instead of another pass over the lines.
    """
    return stats.groupBy("product_id").agg(
        F.sum("up_times_bought").alias("product_total_orders"),
        (F.sum("up_reorders") / F.sum("up_times_bought")).alias("product_reorder_rate"),
        F.count(F.lit(1)).alias("product_unique_users"),
    )


def user_product_features(stats: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Adds recency and rate relative to the user's total number of orders."""
    return stats.join(order_counts.select("user_id", "total_orders"), "user_id", "left").select(
        "user_id",
        "product_id",
        "up_times_bought",
        "up_reorder_rate",
        "up_avg_cart_pos",
        "up_last_order",
        (F.col("total_orders") - F.col("up_last_order")).alias("orders_since_last_buy"),
        F.try_divide(F.col("up_times_bought").cast("double"), F.col("total_orders").cast("double")).alias("up_order_rate"),
    )


def top_reorder_candidates(up_features: DataFrame, k: int = 3) -> DataFrame:
    """Each user's k pairs with the highest history order rate.

    Ordered by rate, then recency (larger last order first), then product id.
    Catalyst plans the rank filter as a per-partition group limit before the
    sort, and a user has at most one row per catalogue product.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy(
        F.col("up_order_rate").desc_nulls_last(), F.col("up_last_order").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        up_features.select("user_id", "product_id", "up_order_rate", "up_last_order")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "product_id", "up_order_rate")
    )
