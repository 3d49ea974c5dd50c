"""Jobs that carry streamed orders back into the batch layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import history
from basketry.plans.batch import feature_store, publish_features
from basketry.plans.pipeline import FeaturePipeline
from basketry.session import work_path
from basketry.sources.tables import Sources, source_path
from basketry.sources.versions import Versions, fingerprint

HISTORY_TABLES = ("shop_orders", "order_products_prior", "order_products_train")


def history_additions(spark: SparkSession, base: str) -> Versions:
    """What was appended to the history tables below ``base``: orders and lines, a version
    for each run that found new ones."""
    tag = fingerprint(spark, *[source_path(base, name) for name in (*HISTORY_TABLES, "order_stream")])
    return Versions(spark, work_path(spark, "history", tag))


def with_additions(src: Sources, additions: Versions) -> Sources:
    """The sources with everything that was appended to their history."""
    versions = additions.committed()
    if not versions:
        return src
    orders, lines = (reduce(DataFrame.unionByName, [additions.read(name, v) for v in versions]) for name in ("orders", "lines"))
    return src.replaced(orders=src.orders.unionByName(history.as_history(orders)), prior=src.prior.unionByName(history.as_lines(lines)))


def absorb(src: Sources, messages: DataFrame, additions: Versions) -> None:
    """Appends the orders among the messages that the history lacks, with their lines.

    Orders and lines of a run count from one commit on.  A run that is repeated, or that
    gets messages again, finds their orders in the history and appends nothing.
    """
    known = with_additions(src, additions)
    folder = additions.new_folder()
    history.new_orders(messages, known.orders).write.parquet(f"{folder}/orders")
    accepted = additions.read("orders", folder)
    if accepted.isEmpty():
        return
    lines = known.prior.unionByName(src.train)
    history.new_lines(accepted, known.orders, lines).write.parquet(f"{folder}/lines")
    additions.commit(folder)


def absorb_stream_orders(spark: SparkSession, base: str) -> DataFrame:
    """Append the stream's orders to the history; returns all lines appended so far."""
    src, additions = Sources(spark, base), history_additions(spark, base)
    absorb(src, src.order_stream, additions)
    versions = additions.committed()
    if not versions:
        schema = "order_id long, user_id long, order_number int, product_id long, add_to_cart_order int, reordered int"
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [additions.read("lines", v) for v in versions])


ABSORB_STREAM_ORDERS_SQL = """
WITH events AS (
  SELECT received_at, event_partition, event_offset, (body ->> 'order_id')::BIGINT AS order_id, (body ->> 'user_id')::BIGINT AS user_id,
         (body -> 'products')::BIGINT[] AS products
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS body FROM order_stream) WHERE json_type(body) = 'OBJECT'),
first AS (
  SELECT * FROM events
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND len(list_filter(products, lambda p: p IS NOT NULL)) > 0
    AND order_id NOT IN (SELECT order_id FROM shop_orders)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, event_partition, event_offset) = 1),
accepted AS (
  SELECT f.*, coalesce((SELECT max(order_number) FROM shop_orders o WHERE o.user_id = f.user_id), 0)
              + row_number() OVER (PARTITION BY user_id ORDER BY received_at, event_partition, event_offset) AS order_number
  FROM first f),
lines AS (
  SELECT order_id, user_id, order_number, product_id, min(position) AS add_to_cart_order
  FROM (SELECT order_id, user_id, order_number, unnest(products) AS product_id, generate_subscripts(products, 1) AS position FROM accepted)
  WHERE product_id IS NOT NULL GROUP BY ALL),
owned AS (
  SELECT DISTINCT user_id, product_id FROM shop_orders
  JOIN (SELECT order_id, product_id FROM order_products_prior UNION ALL SELECT order_id, product_id FROM order_products_train) USING (order_id))
SELECT order_id, user_id, order_number::INTEGER AS order_number, product_id, add_to_cart_order::INTEGER AS add_to_cart_order,
       (EXISTS (SELECT 1 FROM owned o WHERE o.user_id = l.user_id AND o.product_id = l.product_id)
        OR EXISTS (SELECT 1 FROM lines e WHERE e.user_id = l.user_id AND e.product_id = l.product_id AND e.order_number < l.order_number))::INTEGER AS reordered
FROM lines l
"""


def refresh_features_after_stream(spark: SparkSession, base: str) -> DataFrame:
    """Republish the feature stores once streamed orders have joined the history, and show
    the pair features of those customers before and after.

    The old version is published and opened first; it stays readable beside the new one.
    """
    src, store = Sources(spark, base), feature_store(spark)
    before = store.read("up_features", publish_features(FeaturePipeline(src)))
    lines = absorb_stream_orders(spark, base)
    after = store.read("up_features", publish_features(FeaturePipeline(with_additions(src, history_additions(spark, base)))))
    users = lines.select("user_id").distinct()
    old = before.select("user_id", "product_id", F.col("up_times_bought").alias("old_times_bought"), F.col("up_order_rate").alias("old_order_rate"))
    changed = after.join(users, "user_id", "left_semi").join(old, ["user_id", "product_id"], "left")
    return changed.select(
        "user_id", "product_id", "old_times_bought", F.col("up_times_bought").alias("times_bought"), "old_order_rate", F.col("up_order_rate").alias("order_rate")
    )
