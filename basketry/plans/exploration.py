"""Profiling jobs over the source tables, with reference SQL for each.

Each ``*_SQL`` constant states in plain SQL (DuckDB dialect, one view per
source table) what the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import explore
from basketry.schemas import BATCH_SOURCES
from basketry.sources.tables import Sources


def table_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of each of the six batch source tables."""
    src = Sources(spark, base)
    return explore.table_shapes({name: src.table(name) for name in BATCH_SOURCES})


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER AS column_count"
    for t in BATCH_SOURCES
)


def describe_orders(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric order columns."""
    cols = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]
    return explore.describe(Sources(spark, base).orders, cols)


DESCRIBE_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM shop_orders"
    for c in ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]
)


def distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct customers in the orders table."""
    return explore.distinct_users(Sources(spark, base).orders)


DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS users FROM shop_orders"


def global_reorder_rate(spark: SparkSession, base: str) -> DataFrame:
    """Line count and reorder share over the history lines as delivered."""
    return explore.global_reorder_rate(Sources(spark, base).prior)


GLOBAL_REORDER_RATE_SQL = "SELECT count(*) AS lines, avg(reordered) AS reorder_rate FROM order_products_prior"


def mean_orders_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Mean number of orders per customer, all evaluation sets."""
    return explore.mean_orders_per_user(Sources(spark, base).orders)


MEAN_ORDERS_PER_USER_SQL = "SELECT avg(n) AS mean_orders FROM (SELECT user_id, count(*) AS n FROM shop_orders GROUP BY user_id)"


def mean_basket_size(spark: SparkSession, base: str) -> DataFrame:
    """Mean number of lines per history order that has lines (rows as delivered)."""
    return explore.mean_basket_size(Sources(spark, base).prior)


MEAN_BASKET_SIZE_SQL = "SELECT avg(n) AS mean_basket FROM (SELECT order_id, count(*) AS n FROM order_products_prior GROUP BY order_id)"


def orders_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Orders per weekday with the weekday's name, Sunday first."""
    return explore.orders_by_weekday(Sources(spark, base).orders)


ORDERS_BY_WEEKDAY_SQL = """
SELECT order_dow,
       (['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'])[order_dow + 1] AS day_name,
       count(*) AS orders
FROM shop_orders GROUP BY order_dow ORDER BY order_dow
"""


def orders_by_gap(spark: SparkSession, base: str) -> DataFrame:
    """Orders per value of days since the previous order (first orders dropped)."""
    return explore.orders_by_gap(Sources(spark, base).orders)


ORDERS_BY_GAP_SQL = """
SELECT days_since_prior_order, count(*) AS orders FROM shop_orders
WHERE days_since_prior_order IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def orders_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Orders per hour of the day."""
    return explore.orders_by_hour(Sources(spark, base).orders)


ORDERS_BY_HOUR_SQL = "SELECT order_hour_of_day, count(*) AS orders FROM shop_orders GROUP BY 1 ORDER BY 1"


def peak_hour(spark: SparkSession, base: str) -> DataFrame:
    """The busiest ordering hour and its order count (earliest hour on ties)."""
    return explore.peak_hour(Sources(spark, base).orders)


PEAK_HOUR_SQL = """
SELECT order_hour_of_day AS peak_hour, count(*) AS orders FROM shop_orders
GROUP BY 1 ORDER BY orders DESC, peak_hour ASC LIMIT 1
"""


def eval_set_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders per evaluation set (prior, train, test)."""
    return explore.eval_set_counts(Sources(spark, base).orders)


EVAL_SET_COUNTS_SQL = "SELECT eval_set, count(*) AS orders FROM shop_orders GROUP BY eval_set"


def reordered_counts(spark: SparkSession, base: str) -> DataFrame:
    """History and train lines counted by their reordered flag."""
    src = Sources(spark, base)
    return explore.reordered_counts({"order_products_prior": src.prior, "order_products_train": src.train})


REORDERED_COUNTS_SQL = """
SELECT 'order_products_prior' AS table_name, reordered, count(*) AS lines FROM order_products_prior GROUP BY reordered
UNION ALL
SELECT 'order_products_train' AS table_name, reordered, count(*) AS lines FROM order_products_train GROUP BY reordered
"""


def frequent_user_count(spark: SparkSession, base: str, more_than: int = 20) -> DataFrame:
    """Customers with more than ``more_than`` orders."""
    return explore.frequent_user_count(Sources(spark, base).orders, more_than)


FREQUENT_USER_COUNT_SQL = """
SELECT count(*) AS users FROM (SELECT user_id FROM shop_orders GROUP BY user_id HAVING count(*) > 20)
"""


def department_reorder_rates(spark: SparkSession, base: str) -> DataFrame:
    """Departments ranked by the reorder share of their history lines."""
    src = Sources(spark, base)
    return explore.department_reorder_rates(src.prior, src.products, src.departments)


# Integer parsing of the catalogue's text ids, shared by several queries.
PARSED_PRODUCTS_SQL = r"""
parsed_products AS (
  SELECT product_id, product_name,
         TRY_CAST(NULLIF(regexp_extract(aisle_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS aisle_id,
         TRY_CAST(NULLIF(regexp_extract(department_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS department_id
  FROM products)
"""

DEPARTMENT_REORDER_RATES_SQL = f"""
WITH {PARSED_PRODUCTS_SQL},
lines AS (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL)
SELECT d.department, count(*) AS lines, avg(l.reordered) AS reorder_rate
FROM lines l JOIN parsed_products p USING (product_id) JOIN departments d ON d.department_id = p.department_id
GROUP BY d.department ORDER BY reorder_rate DESC, d.department
"""


def hot_products_topk(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most bought products with name and share of all history lines."""
    src = Sources(spark, base)
    return explore.hot_products_topk(src.prior, src.products, k)


HOT_PRODUCTS_TOPK_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS lines FROM lines GROUP BY product_id),
top AS (SELECT *, row_number() OVER (ORDER BY lines DESC, product_id) AS rank FROM counts)
SELECT rank::INTEGER AS rank, t.product_id, p.product_name, t.lines, t.lines / (SELECT count(*) FROM lines) AS line_share
FROM top t LEFT JOIN products p USING (product_id) WHERE rank <= 10
"""


def approx_basket_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of basket size within 1% rank error."""
    return explore.approx_basket_size_quantiles(Sources(spark, base).prior)


def approx_product_unique_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers per product from HyperLogLog sketches (for very large data)."""
    src = Sources(spark, base)
    return explore.approx_product_unique_users(src.orders, src.prior)


def reorder_rate_by_cart_position(spark: SparkSession, base: str) -> DataFrame:
    """Reorder share of history lines per position in the cart."""
    return explore.reorder_rate_by_cart_position(Sources(spark, base).prior)


REORDER_RATE_BY_CART_POSITION_SQL = """
SELECT add_to_cart_order, count(*) AS lines, avg(reordered) AS reorder_rate
FROM (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL)
WHERE add_to_cart_order IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def reorder_rate_by_order_gap(spark: SparkSession, base: str) -> DataFrame:
    """Reorder share of history lines by days since the customer's previous order."""
    src = Sources(spark, base)
    return explore.reorder_rate_by_order_gap(src.orders, src.prior)


REORDER_RATE_BY_ORDER_GAP_SQL = """
SELECT o.days_since_prior_order, count(*) AS lines, avg(l.reordered) AS reorder_rate
FROM (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL) l JOIN shop_orders o USING (order_id)
WHERE o.days_since_prior_order IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def aisle_reorder_rates(spark: SparkSession, base: str) -> DataFrame:
    """Aisles ranked by the reorder share of their history lines."""
    src = Sources(spark, base)
    return explore.aisle_reorder_rates(src.prior, src.products, src.aisles)


AISLE_REORDER_RATES_SQL = f"""
WITH {PARSED_PRODUCTS_SQL},
lines AS (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL)
SELECT a.aisle, count(*) AS lines, avg(l.reordered) AS reorder_rate
FROM lines l JOIN parsed_products p USING (product_id) JOIN aisles a ON a.aisle_id = p.aisle_id
GROUP BY a.aisle ORDER BY reorder_rate DESC, a.aisle
"""
