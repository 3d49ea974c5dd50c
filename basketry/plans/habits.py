"""Jobs on shopping habits: candidate features of the reorder model and basket rules.

Each ``*_SQL`` constant states in plain SQL (DuckDB dialect, one view per
source table) what the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import habits
from basketry.plans.stream import ORDER_CLOCK_SQL
from basketry.sources.tables import Sources


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs in at least 0.1% of baskets, with support, confidence and lift."""
    return habits.pairs_in_baskets(Sources(spark, base).prior)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL AND order_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM held),
single AS (SELECT product_id, count(*) AS c FROM held GROUP BY 1),
pair AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together
         FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets_together, baskets_together / n AS support, baskets_together / a.c AS confidence_ab,
       baskets_together / b.c AS confidence_ba, (baskets_together / n) / ((a.c / n) * (b.c / n)) AS lift
FROM pair, total JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
WHERE 1000 * baskets_together >= n
"""


def user_product_streaks(spark: SparkSession, base: str) -> DataFrame:
    """The longest run of consecutive orders with each product, per customer."""
    src = Sources(spark, base)
    return habits.product_streaks(src.orders, src.prior)


USER_PRODUCT_STREAKS_SQL = """
WITH placed AS (SELECT order_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place FROM shop_orders),
bought AS (SELECT DISTINCT user_id, product_id, place FROM order_products_prior JOIN placed USING (order_id) WHERE product_id IS NOT NULL),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY user_id, product_id ORDER BY place) AS run FROM bought)
SELECT user_id, product_id, max(n) AS longest_streak
FROM (SELECT user_id, product_id, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY 1, 2
"""


def repurchase_intervals(spark: SparkSession, base: str) -> DataFrame:
    """How often each customer buys a product again, and whether it is due."""
    src = Sources(spark, base)
    return habits.purchase_intervals(src.orders, src.prior)


REPURCHASE_INTERVALS_SQL = f"""
WITH clock AS ({ORDER_CLOCK_SQL}),
bought AS (SELECT DISTINCT user_id, product_id, order_id, cumulative_days FROM order_products_prior JOIN clock USING (order_id) WHERE product_id IS NOT NULL),
span AS (SELECT user_id, product_id, count(*) AS purchases, min(cumulative_days) AS a, max(cumulative_days) AS b FROM bought GROUP BY 1, 2),
today AS (SELECT user_id, max(cumulative_days) AS t FROM clock GROUP BY 1)
SELECT user_id, product_id, purchases, (b - a) / (purchases - 1) AS mean_interval_days, t - b AS days_since_last,
       t - b >= (b - a) / (purchases - 1) AS is_due
FROM span JOIN today USING (user_id) WHERE purchases > 1
"""
