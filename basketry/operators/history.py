"""Turning orders that arrived on the stream into order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.events import decode_messages, explode_pairs
from basketry.operators.ranking import running_totals
from basketry.schemas import LINE_COLUMNS, SHOP_ORDERS


def new_orders(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """The orders among the messages that the history lacks, each once, as the stream's
    first delivery has it.

    Columns: order_id, user_id, order_number, products, order_dow, order_hour_of_day.  An
    order needs an id, a customer and a product.  A customer's new orders are numbered as
    they arrived, on from the largest number in ``orders``.
    """
    arrival = F.struct("received_at", "event_partition", "event_offset")
    usable = decode_messages(messages).where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull() & F.exists("products", lambda p: p.isNotNull()))
    fields = F.struct(arrival.alias("arrival"), "user_id", "products", "order_dow", "order_hour_of_day")
    first = usable.groupBy("order_id").agg(F.min_by(fields, arrival).alias("e")).select("order_id", "e.*")
    first = first.join(orders.select("order_id"), "order_id", "left_anti")
    # Hours are the buckets of a customer's running number.
    hour = F.floor(F.unix_micros("arrival.received_at") / 3_600_000_000)
    numbered = running_totals(first, hour, [F.col("arrival"), F.col("order_id")], {"nth": F.lit(1)}, partition_by=("user_id",))
    before = orders.groupBy("user_id").agg(F.max("order_number").alias("_last"))
    return numbered.join(before, "user_id", "left").select(
        "order_id", "user_id", (F.coalesce("_last", F.lit(0)) + F.col("nth")).cast("int").alias("order_number"), "products", "order_dow", "order_hour_of_day"
    )


def new_lines(accepted: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """History lines of the accepted orders: each product at its first position, and
    ``reordered`` if the customer has it in an earlier one or in ``lines``."""
    bought = explode_pairs(accepted).where(F.col("product_id").isNotNull())
    bought = bought.groupBy("order_id", "user_id", "order_number", "product_id").agg(F.min("position").cast("int").alias("add_to_cart_order"))
    users = accepted.select("user_id").distinct()
    known = lines.where("product_id is not null").join(orders.join(users, "user_id", "left_semi").select("order_id", "user_id"), "order_id")
    owned = known.select("user_id", "product_id", F.lit(-1).alias("_first")).distinct()
    earlier = bought.select("user_id", "product_id", F.col("order_number").alias("_first")).union(owned)
    earlier = earlier.groupBy("user_id", "product_id").agg(F.min("_first").alias("_first"))
    reordered = (F.col("_first") < F.col("order_number")).cast("int")
    return bought.join(earlier, ["user_id", "product_id"]).select(
        "order_id", "user_id", "order_number", "product_id", "add_to_cart_order", reordered.alias("reordered")
    )


def as_history(accepted: DataFrame) -> DataFrame:
    """Accepted orders as rows of the order table: prior orders without a known gap."""
    fixed = {"eval_set": F.lit("prior"), "days_since_prior_order": F.lit(None)}
    return accepted.withColumns(fixed).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SHOP_ORDERS.fields])


def as_lines(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLUMNS)
