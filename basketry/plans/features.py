"""Feature jobs: history joins, per-user/product/pair features, the labelled
training set, and the publishing of the feature tables.

Each ``*_SQL`` constant states in plain SQL (DuckDB dialect, one view per
source table) what the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, joins
from basketry.operators import features as feat
from basketry.plans.exploration import PARSED_PRODUCTS_SQL
from basketry.plans.pipeline import FeaturePipeline
from basketry.schemas import CATEGORY_FEATURES, FEATURE_TYPES, FEATURES
from basketry.session import stored
from basketry.sources.tables import Sources, publish_table, read_table

log = logging.getLogger(__name__)

ORDER_COLUMNS = (
    "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
)

# Distinct known lines of a line table, with the user and order attributes.
LINES_SQL = """
lines AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.eval_set, o.order_number
  FROM order_products_prior l JOIN shop_orders o USING (order_id) WHERE l.product_id IS NOT NULL)
"""
TRAIN_LINES_SQL = LINES_SQL.replace("lines AS", "train_lines AS").replace("order_products_prior", "order_products_train")

# Every order with its distinct known lines; empty orders keep one NULL row.
HISTORY_SQL = """
hist AS (
  SELECT o.*, l.product_id, l.add_to_cart_order, l.reordered
  FROM shop_orders o
  LEFT JOIN (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL) l USING (order_id))
"""


def _favorite_sql(name: str, source: str, value: str) -> str:
    """CTE with the most frequent value per user; ties smallest, NULL last."""
    return f"""
{name} AS (
  SELECT user_id, v AS {name} FROM (
    SELECT user_id, v, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, v ASC NULLS LAST) AS rn
    FROM (SELECT user_id, {value} AS v, count(*) AS n FROM {source} GROUP BY 1, 2))
  WHERE rn = 1)
"""


HISTORY_WITH_CATALOG_SQL = f"""
{PARSED_PRODUCTS_SQL}, {HISTORY_SQL},
hc AS (SELECT h.user_id, h.order_id, h.product_id, h.reordered, p.aisle_id, p.department_id
       FROM hist h LEFT JOIN parsed_products p USING (product_id))
"""

USER_FEATURES_SQL = f"""
WITH {HISTORY_WITH_CATALOG_SQL},
{_favorite_sql("favorite_hour", "shop_orders", "order_hour_of_day")},
{_favorite_sql("favorite_day", "shop_orders", "order_dow")},
{_favorite_sql("favorite_department", "hc", "department_id")},
{_favorite_sql("favorite_aisles", "hc", "aisle_id")},
ostats AS (SELECT user_id, count(*) AS total_orders, avg(days_since_prior_order) AS avg_days_between_orders
           FROM shop_orders GROUP BY 1),
lstats AS (SELECT user_id, count(product_id) AS n_lines, avg(reordered) AS overall_reorder_rate FROM hc GROUP BY 1)
SELECT o.user_id, o.total_orders, o.avg_days_between_orders, l.n_lines / o.total_orders AS avg_basket_size,
       l.overall_reorder_rate, favorite_hour, favorite_day, favorite_department, favorite_aisles
FROM ostats o JOIN lstats l USING (user_id) JOIN favorite_hour USING (user_id) JOIN favorite_day USING (user_id)
JOIN favorite_department USING (user_id) JOIN favorite_aisles USING (user_id)
"""

PRODUCT_FEATURES_SQL = f"""
WITH {LINES_SQL}
SELECT product_id, count(*) AS product_total_orders, avg(reordered) AS product_reorder_rate,
       count(DISTINCT user_id) AS product_unique_users
FROM lines GROUP BY product_id
"""

UP_FEATURES_SQL = f"""
WITH {LINES_SQL},
tot AS (SELECT user_id, count(*) AS total_orders FROM shop_orders GROUP BY 1),
s AS (SELECT user_id, product_id, count(*) AS up_times_bought, avg(reordered) AS up_reorder_rate,
             avg(add_to_cart_order) AS up_avg_cart_pos, max(order_number) AS up_last_order
      FROM lines GROUP BY 1, 2)
SELECT s.user_id, s.product_id, s.up_times_bought, s.up_reorder_rate, s.up_avg_cart_pos, s.up_last_order,
       t.total_orders - s.up_last_order AS orders_since_last_buy, s.up_times_bought / t.total_orders AS up_order_rate
FROM s LEFT JOIN tot t USING (user_id)
"""

LABELS_SQL = f"""
WITH {LINES_SQL}, {TRAIN_LINES_SQL},
cands AS (SELECT DISTINCT user_id, product_id FROM lines),
nxt AS (SELECT DISTINCT user_id, product_id FROM train_lines)
SELECT c.user_id, c.product_id, (CASE WHEN n.user_id IS NULL THEN 0 ELSE 1 END)::INTEGER AS label
FROM cands c LEFT JOIN nxt n USING (user_id, product_id)
"""

_FEATURE_LIST = ", ".join(FEATURES)

TRAINING_SET_SQL = f"""
SELECT lab.user_id, lab.product_id, lab.label, {_FEATURE_LIST}
FROM ({LABELS_SQL}) lab
LEFT JOIN ({UP_FEATURES_SQL}) up USING (user_id, product_id)
LEFT JOIN ({USER_FEATURES_SQL}) uf USING (user_id)
LEFT JOIN ({PRODUCT_FEATURES_SQL}) pf USING (product_id)
"""


def _filled_sql(name: str) -> str:
    default = -1 if name in CATEGORY_FEATURES else 0
    value = f"(CASE WHEN isnan({name}) THEN NULL ELSE {name} END)" if FEATURE_TYPES[name].typeName() == "double" else name
    return f"coalesce({value}, {default}) AS {name}"


MODEL_READY_SQL = f"""
SELECT user_id, product_id, label, {", ".join(_filled_sql(f) for f in FEATURES)}
FROM ({TRAINING_SET_SQL}) WHERE product_id IS NOT NULL
"""

NEXT_BASKET_FEATURES_SQL = f"""
WITH {TRAIN_LINES_SQL}
SELECT t.user_id, t.product_id, t.reordered, {_FEATURE_LIST}
FROM train_lines t
LEFT JOIN ({UP_FEATURES_SQL}) up USING (user_id, product_id)
LEFT JOIN ({USER_FEATURES_SQL}) uf USING (user_id)
LEFT JOIN ({PRODUCT_FEATURES_SQL}) pf USING (product_id)
"""


# ---------------------------------------------------------------- history joins


def order_history(spark: SparkSession, base: str) -> DataFrame:
    """Every order joined to its distinct lines; empty orders keep one row."""
    src = Sources(spark, base)
    return cleaning.order_history(src.orders, src.prior).select(
        *ORDER_COLUMNS, "product_id", "add_to_cart_order", "reordered"
    )


ORDER_HISTORY_SQL = f"WITH {HISTORY_SQL} SELECT * FROM hist"


def prior_lines_with_user(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lines of prior orders with the customer and order number."""
    src = Sources(spark, base)
    return joins.prior_lines(src.orders, src.prior)


PRIOR_LINES_WITH_USER_SQL = """
SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.order_number
FROM order_products_prior l JOIN shop_orders o USING (order_id)
WHERE l.product_id IS NOT NULL AND o.eval_set = 'prior'
"""


def next_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct train lines with their order's attributes (NULL for unknown orders)."""
    src = Sources(spark, base)
    return joins.next_order_lines(src.orders, src.train).select(
        "order_id", "product_id", "add_to_cart_order", "reordered", *ORDER_COLUMNS[1:]
    )


NEXT_ORDER_LINES_SQL = """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.eval_set, o.order_number,
       o.order_dow, o.order_hour_of_day, o.days_since_prior_order
FROM (SELECT DISTINCT * FROM order_products_train WHERE product_id IS NOT NULL) l LEFT JOIN shop_orders o USING (order_id)
"""


def lines_with_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Distinct history lines with integer aisle and department ids and the department name."""
    src = Sources(spark, base)
    lines = cleaning.known_lines(src.prior)
    return joins.with_catalog(lines, src.products, src.departments).select(
        "order_id", "product_id", "reordered", "aisle_id", "department_id", "department"
    )


LINES_WITH_CATALOG_SQL = f"""
WITH {PARSED_PRODUCTS_SQL}
SELECT l.order_id, l.product_id, l.reordered, p.aisle_id, p.department_id, d.department
FROM (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL) l
LEFT JOIN parsed_products p USING (product_id)
LEFT JOIN departments d ON d.department_id = p.department_id
"""


def lines_of_selected_users(spark: SparkSession, base: str) -> DataFrame:
    """History lines, as stored, of customers who asked for predictions."""
    src = Sources(spark, base)
    return joins.lines_of_users(src.orders, src.prior, src.requests)


LINES_OF_SELECTED_USERS_SQL = """
SELECT l.* FROM order_products_prior l
WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE user_id IN (SELECT user_id FROM prediction_requests))
"""


def candidate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (customer, product) pairs of the history: the reorder candidates."""
    return FeaturePipeline.at(spark, base).candidates


CANDIDATE_PAIRS_SQL = f"WITH {LINES_SQL} SELECT DISTINCT user_id, product_id FROM lines"


def label_candidates(spark: SparkSession, base: str, labelled_users_only: bool = False) -> DataFrame:
    """Candidates labelled 1 when bought again in the customer's train order, else 0."""
    pipe = FeaturePipeline.at(spark, base)
    if not labelled_users_only:
        return pipe.labels
    bought_next = pipe.train_lines.select("user_id", "product_id").distinct()
    return joins.label_candidates(pipe.candidates, bought_next, pipe.src.orders, labelled_users_only=True)


# ---------------------------------------------------------------- user features


def user_order_stats(spark: SparkSession, base: str) -> DataFrame:
    """Orders per customer and their mean gap in days."""
    return feat.user_order_stats(Sources(spark, base).orders)


USER_ORDER_STATS_SQL = """
SELECT user_id, count(*) AS total_orders, avg(days_since_prior_order) AS avg_days_between_orders
FROM shop_orders GROUP BY user_id
"""


def basket_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct known lines of every order, 0 for orders without history lines."""
    src = Sources(spark, base)
    return feat.basket_sizes(src.orders, src.prior)


BASKET_SIZES_SQL = f"WITH {HISTORY_SQL} SELECT user_id, order_id, count(product_id) AS basket_size FROM hist GROUP BY 1, 2"


def user_basket_size(spark: SparkSession, base: str) -> DataFrame:
    """Mean basket size per customer, held-out orders counted as empty."""
    src = Sources(spark, base)
    return feat.user_basket_size(src.orders, src.prior)


USER_BASKET_SIZE_SQL = f"""
WITH {HISTORY_SQL}
SELECT user_id, avg(n) AS avg_basket_size FROM (SELECT user_id, order_id, count(product_id) AS n FROM hist GROUP BY 1, 2)
GROUP BY user_id
"""


def user_reorder_rate(spark: SparkSession, base: str) -> DataFrame:
    """Reorder share of each customer's history lines (NULL without lines)."""
    src = Sources(spark, base)
    return feat.user_reorder_rate(src.orders, src.prior)


USER_REORDER_RATE_SQL = f"WITH {HISTORY_SQL} SELECT user_id, avg(reordered) AS overall_reorder_rate FROM hist GROUP BY user_id"


def favorite_hour(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's most frequent ordering hour (smallest on ties)."""
    return feat.favorite_hour(Sources(spark, base).orders)


FAVORITE_HOUR_SQL = f"WITH {_favorite_sql('favorite_hour', 'shop_orders', 'order_hour_of_day')} SELECT * FROM favorite_hour"


def favorite_day(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's most frequent ordering weekday (smallest on ties)."""
    return feat.favorite_day(Sources(spark, base).orders)


FAVORITE_DAY_SQL = f"WITH {_favorite_sql('favorite_day', 'shop_orders', 'order_dow')} SELECT * FROM favorite_day"


def favorite_department(spark: SparkSession, base: str) -> DataFrame:
    """Department holding most of each customer's lines; empty orders vote NULL."""
    src = Sources(spark, base)
    return feat.favorite_department(src.orders, src.prior, src.products)


FAVORITE_DEPARTMENT_SQL = (
    f"WITH {HISTORY_WITH_CATALOG_SQL}, {_favorite_sql('favorite_department', 'hc', 'department_id')} "
    "SELECT * FROM favorite_department"
)


def favorite_aisle(spark: SparkSession, base: str) -> DataFrame:
    """Aisle holding most of each customer's lines; empty orders vote NULL."""
    src = Sources(spark, base)
    return feat.favorite_aisle(src.orders, src.prior, src.products)


FAVORITE_AISLE_SQL = (
    f"WITH {HISTORY_WITH_CATALOG_SQL}, {_favorite_sql('favorite_aisles', 'hc', 'aisle_id')} SELECT * FROM favorite_aisles"
)


def user_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per customer over prior orders with lines: count, mean and median gap, basket, modes."""
    src = Sources(spark, base)
    return feat.user_profile(src.orders, src.prior)


USER_PROFILE_SQL = f"""
WITH {LINES_SQL},
po AS (SELECT o.*, b.basket FROM shop_orders o
       JOIN (SELECT order_id, count(*) AS basket FROM lines WHERE eval_set = 'prior' GROUP BY 1) b USING (order_id)
       WHERE o.eval_set = 'prior'),
{_favorite_sql("favourite_hour", "po", "order_hour_of_day")},
{_favorite_sql("favourite_dow", "po", "order_dow")}
SELECT user_id, count(*) AS total_orders, avg(days_since_prior_order) AS avg_days_between_order,
       median(days_since_prior_order) AS median_days_between_order, avg(basket) AS avg_basket_size,
       any_value(favourite_hour) AS favourite_hour, any_value(favourite_dow) AS favourite_dow
FROM po JOIN favourite_hour USING (user_id) JOIN favourite_dow USING (user_id) GROUP BY user_id
"""


def product_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per product over prior-order lines: count, reorder share, buyers, cart position."""
    src = Sources(spark, base)
    return feat.product_profile(src.orders, src.prior)


PRODUCT_PROFILE_SQL = f"""
WITH {LINES_SQL}
SELECT product_id, count(*) AS product_total_orders, avg(reordered) AS product_reorder_rate,
       count(DISTINCT user_id) AS product_unique_users, avg(add_to_cart_order) AS product_avg_cart_position
FROM lines WHERE eval_set = 'prior' GROUP BY product_id
"""


def normalize_products(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue with integer aisle and department ids (bad text becomes NULL)."""
    return cleaning.normalize_products(Sources(spark, base).products)


NORMALIZE_PRODUCTS_SQL = f"WITH {PARSED_PRODUCTS_SQL} SELECT * FROM parsed_products"


# ---------------------------------------------------------------- feature tables


def _publish(df: DataFrame, name: str, bucket_by: tuple[str, ...] = ()) -> DataFrame:
    qualified = publish_table(df, name, bucket_by=bucket_by)
    table = read_table(df.sparkSession, qualified)
    log.info("published %s with %d rows", qualified, table.count())
    return table


def build_user_features(spark: SparkSession, base: str) -> DataFrame:
    """Compute the eight per-user features and replace the user_features table."""
    return _publish(FeaturePipeline.at(spark, base).user_features, "user_features")


def build_product_features(spark: SparkSession, base: str) -> DataFrame:
    """Compute product popularity and replace the product_features table."""
    return _publish(FeaturePipeline.at(spark, base).product_features, "product_features")


def build_user_product_features(spark: SparkSession, base: str) -> DataFrame:
    """Compute the six pair features and replace the up_features table."""
    return _publish(FeaturePipeline.at(spark, base).up_features, "up_features")


def publish_feature_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Write the three feature tables and the labelled final_dataset.

    The (user, product) aggregate is checkpointed once and feeds both the
    pair and the product features; the training set is joined from the
    published tables, so each aggregate runs once.  User and pair features
    are bucketed alike by user, so their join reads matching buckets without
    shuffling the pair table.
    """
    pipe = FeaturePipeline.at(spark, base).with_materialized_pairs()
    user_f = _publish(pipe.user_features, "user_features", bucket_by=("user_id",))
    product_f = _publish(pipe.product_features, "product_features")
    up_f = _publish(pipe.up_features, "up_features", bucket_by=("user_id",))
    final = joins.training_set_from_pairs(up_f, pipe.bought_next, user_f, product_f)
    final_t = _publish(final, "final_dataset")
    return {"user_features": user_f, "product_features": product_f, "up_features": up_f, "final_dataset": final_t}


def build_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Labelled candidates with all 17 features; writes all four tables."""
    return publish_feature_tables(spark, base)["final_dataset"]


def next_basket_features(spark: SparkSession, base: str) -> DataFrame:
    """Features of what each customer actually bought next, first-time products too."""
    return FeaturePipeline.at(spark, base).next_basket


def fill_feature_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Model-ready labelled set: no NULL or NaN feature left."""
    return FeaturePipeline.at(spark, base).model_ready


IMPUTED_COLUMNS = ("up_avg_cart_pos", "product_total_orders", "product_reorder_rate", "product_unique_users")


def impute_medians(spark: SparkSession, base: str) -> DataFrame:
    """Next-basket rows with missing cart position and product features
    filled by the exact median of each column."""
    rows = FeaturePipeline.at(spark, base).next_basket.select("user_id", "product_id", *IMPUTED_COLUMNS)
    return cleaning.impute_median(stored(rows), IMPUTED_COLUMNS)


IMPUTE_MEDIANS_SQL = f"""
WITH nb AS ({NEXT_BASKET_FEATURES_SQL})
SELECT user_id, product_id,
{", ".join(f"coalesce({c}::DOUBLE, (SELECT median({c}::DOUBLE) FROM nb)) AS {c}" for c in IMPUTED_COLUMNS)}
FROM nb
"""


def top_reorder_candidates(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each customer's three likeliest reorders by history order rate."""
    return feat.top_reorder_candidates(FeaturePipeline.at(spark, base).up_features, k)


TOP_REORDER_CANDIDATES_SQL = f"""
SELECT user_id, rank::INTEGER AS rank, product_id, up_order_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY up_order_rate DESC NULLS LAST,
                               up_last_order DESC NULLS LAST, product_id) AS rank
  FROM ({UP_FEATURES_SQL})) WHERE rank <= 3
"""
