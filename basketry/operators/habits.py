"""Shopping habits: products bought together, streaks and intervals of repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import known_lines
from basketry.operators.clock import CLOCK_BUCKET, order_clock
from basketry.operators.ranking import running_totals
from basketry.session import materialize


def pairs_in_baskets(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of products that at least one in ``one_in`` baskets holds together.

    A basket is the set of products of one order.  A pair can't be more frequent than
    its rarer product, so rarer products are dropped before any pair is made.  At most
    ``one_in`` times a basket's average size are left, whatever the catalogue.  So even the largest basket makes a bounded number of pairs, which are counted
    inside each task before the shuffle, and common products need no exception.
    """
    known = lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
    baskets = materialize(known.groupBy("order_id").agg(F.collect_set("product_id").alias("products")))
    n = baskets.agg(F.count(F.lit(1))).scalar()
    held = baskets.select("order_id", F.explode("products").alias("product_id"))
    counts = materialize(held.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") * one_in >= n))
    usual = held.join(counts, "product_id", "left_semi").groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    first = usual.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together")).where(F.col("baskets_together") * one_in >= n)
    a = counts.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("_a"))
    b = counts.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("_b"))
    both = F.col("baskets_together").cast("double")
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a",
        "product_b",
        "baskets_together",
        (both / n).alias("support"),
        (both / F.col("_a")).alias("confidence_ab"),
        (both / F.col("_b")).alias("confidence_ba"),
        (both * n / F.col("_a") / F.col("_b")).alias("lift"),
    )


def product_streaks(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer and product, the longest run of consecutive orders with the product.

    A customer's orders are numbered by ``order_number``, then ``order_id``, without gaps.
    Within one run the order's place minus the purchase's number stays the same, so runs
    are a grouping.  Lines are shuffled twice: by order for their place, then by customer
    and product, which serves all later steps.  So only the purchases of one product by
    one customer meet in a task, and the orders of a customer are spread over many.
    """
    bucket = F.floor(F.col("order_number") / CLOCK_BUCKET)
    placed = running_totals(orders.select("user_id", "order_id", "order_number"), bucket, [F.col("order_number"), F.col("order_id")], {"place": F.lit(1)}, ("user_id",))
    bought = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").join(placed.select("order_id", "user_id", "place"), "order_id")
    bought = bought.select("user_id", "product_id", "place").repartition("user_id", "product_id").distinct()
    nth = F.row_number().over(Window.partitionBy("user_id", "product_id").orderBy("place"))
    runs = bought.withColumn("run", F.col("place") - nth).groupBy("user_id", "product_id", "run").agg(F.count(F.lit(1)).alias("streak"))
    return runs.groupBy("user_id", "product_id").agg(F.max("streak").alias("longest_streak"))


def purchase_intervals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer and product bought twice or more: how many days lie between purchases
    on average, how many have passed since the last one, and whether it is due again.

    Days are those of the customer's own clock (see :func:`order_clock`); the time since
    the last purchase runs up to the customer's latest order, also if its lines are unknown.
    """
    clock = materialize(order_clock(orders).select("order_id", "user_id", F.col("cumulative_days").alias("day")))
    bought = known_lines(lines).select("order_id", "product_id").distinct().join(clock, "order_id")
    span = bought.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("purchases"), F.min("day").alias("_first"), F.max("day").alias("_last"))
    today = clock.groupBy("user_id").agg(F.max("day").alias("_today"))
    mean, since = (F.col("_last") - F.col("_first")) / (F.col("purchases") - 1), F.col("_today") - F.col("_last")
    repeated = span.where("purchases > 1").join(today, "user_id")
    return repeated.select("user_id", "product_id", "purchases", mean.alias("mean_interval_days"), since.alias("days_since_last"), (since >= mean).alias("is_due"))
