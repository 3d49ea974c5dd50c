"""Joins of orders, lines, catalogue and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import history_lines, known_lines, normalize_products, orders_in
from basketry.schemas import FEATURES, PAIR_FEATURES, PRODUCT_FEATURES, USER_FEATURES


def prior_lines(orders: DataFrame, prior: DataFrame) -> DataFrame:
    """Distinct lines of prior orders with the customer and order number."""
    return history_lines(orders_in(orders, "prior"), prior).select(
        "order_id", "product_id", "add_to_cart_order", "reordered", "user_id", "order_number"
    )


def next_order_lines(orders: DataFrame, train: DataFrame) -> DataFrame:
    """Every distinct train line with its order's attributes (NULL if unknown)."""
    attrs = orders.select(
        "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"
    )
    return known_lines(train).join(attrs, "order_id", "left")


def with_catalog(lines: DataFrame, products: DataFrame, departments: DataFrame | None = None, how: str = "left") -> DataFrame:
    """Adds integer aisle and department ids, and the department name.

    The planner broadcasts dimension tables that it finds small, so that the
    fact side is not shuffled for this join.
    """
    catalog = normalize_products(products).select("product_id", "aisle_id", "department_id")
    out = lines.join(catalog, "product_id", how)
    if departments is not None:
        names = departments.select(F.col("department_id").cast("int").alias("department_id"), "department")
        out = out.join(names, "department_id", how)
    return out


def lines_of_users(orders: DataFrame, lines: DataFrame, users: DataFrame) -> DataFrame:
    """Lines, exactly as stored, of orders that belong to the given users.

    Two semi joins: repeated user ids never multiply a line, and repeated or
    product-less lines are kept as they are.
    """
    wanted = users.select("user_id").where(F.col("user_id").isNotNull())
    their_orders = orders.select("order_id", "user_id").join(wanted, "user_id", "left_semi")
    return lines.join(their_orders, "order_id", "left_semi")


def candidate_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs of history lines."""
    return lines.select("user_id", "product_id").distinct()


def label_candidates(
    candidates: DataFrame, bought_next: DataFrame, orders: DataFrame | None = None, labelled_users_only: bool = False
) -> DataFrame:
    """label = 1 when the candidate pair is in the user's train order, else 0.

    Products bought for the first time in the train order are not candidates.
    With ``labelled_users_only`` only users who have a train order are kept
    (``orders`` is then required); otherwise users whose last order is a test
    order keep label 0 throughout.
    """
    flagged = bought_next.select("user_id", "product_id", F.lit(1).alias("_hit"))
    out = candidates.join(flagged, ["user_id", "product_id"], "left").select(
        "user_id", "product_id", F.coalesce(F.col("_hit"), F.lit(0)).alias("label")
    )
    if labelled_users_only:
        if orders is None:
            raise ValueError("labelled_users_only needs the orders table")
        out = out.join(orders_in(orders, "train").select("user_id"), "user_id", "left_semi")
    return out


def training_set(labelled: DataFrame, user_f: DataFrame, product_f: DataFrame, up_f: DataFrame) -> DataFrame:
    """Attach all 17 features to each labelled candidate (left joins, unfilled)."""
    return (
        labelled.join(up_f.select("user_id", "product_id", *PAIR_FEATURES), ["user_id", "product_id"], "left")
        .join(user_f.select("user_id", *USER_FEATURES), "user_id", "left")
        .join(product_f.select("product_id", *PRODUCT_FEATURES), "product_id", "left")
        .select("user_id", "product_id", "label", *FEATURES)
    )


def next_baskets(bought_next: DataFrame) -> DataFrame:
    """Per user, the set of products of their train order (one order each)."""
    return bought_next.groupBy("user_id").agg(F.collect_set("product_id").alias("next_products"))


def training_set_from_pairs(up_f: DataFrame, bought_next: DataFrame, user_f: DataFrame, product_f: DataFrame) -> DataFrame:
    """The labelled training set built on the pair features.

    The pair-feature table has exactly one row per candidate, so it is the
    base.  The product features come first, while the rows are still narrow.
    A candidate's label is membership of its product in the user's next basket,
    so the label and the user features are then joined on ``user_id`` alone, in
    one shuffle of the pairs (none if they are bucketed by user and the product
    table is small).  A next basket is one order, so the per-user set stays
    small even for a customer with a huge history.
    """
    label = F.coalesce(F.array_contains("next_products", F.col("product_id")).cast("int"), F.lit(0))
    labelled = (
        up_f.select("user_id", "product_id", *PAIR_FEATURES)
        .join(product_f.select("product_id", *PRODUCT_FEATURES), "product_id", "left")
        .join(user_f.select("user_id", *USER_FEATURES), "user_id", "left")
        .join(next_baskets(bought_next), "user_id", "left")
    )
    return labelled.select("user_id", "product_id", label.alias("label"), *FEATURES)


def next_basket_features(next_lines: DataFrame, user_f: DataFrame, product_f: DataFrame, up_f: DataFrame) -> DataFrame:
    """Features of what each user actually bought next, first-time products too.

    ``next_lines`` are train history lines (user, product, reordered).  Keys
    absent from a feature table leave its features NULL.
    """
    return (
        next_lines.select("user_id", "product_id", "reordered")
        .join(up_f.select("user_id", "product_id", *PAIR_FEATURES), ["user_id", "product_id"], "left")
        .join(user_f.select("user_id", *USER_FEATURES), "user_id", "left")
        .join(product_f.select("product_id", *PRODUCT_FEATURES), "product_id", "left")
        .select("user_id", "product_id", "reordered", *FEATURES)
    )
