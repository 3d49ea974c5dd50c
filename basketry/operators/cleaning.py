"""Cleaning, projection and default filling of order lines and features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import parse_int_id
from basketry.schemas import CATEGORY_FEATURES, FEATURE_TYPES, FEATURES, LINE_COLUMNS

ORDER_KEYS = ("order_id", "user_id", "eval_set", "order_number")


def known_lines(lines: DataFrame) -> DataFrame:
    """Lines that name a product, each distinct line once.

    The de-duplication hashes whole lines, so one huge order is spread over
    many tasks, and partial aggregation drops repeats before the shuffle.
    The explicit order-id test equals the filter an inner join infers, so the
    plans built on these lines share one reusable exchange.
    """
    keep = F.col("product_id").isNotNull() & F.col("order_id").isNotNull()
    return lines.where(keep).dropDuplicates(list(LINE_COLUMNS))


def history_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct lines with a product whose order is known, with its user.

    Orphan lines (order not in ``orders``) and lines without a product are
    dropped; exact repeats count once.  The inner join lets adaptive
    execution split a hot order's partition.  Columns: the four line columns
    plus user_id, eval_set and order_number.
    """
    return orders.join(known_lines(lines), "order_id", "inner").select(*LINE_COLUMNS, *ORDER_KEYS[1:])


def order_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with each of its distinct product lines.

    An order without lines keeps one row whose line columns are NULL; lines
    of unknown orders do not appear.  This is the base of the user features:
    an empty held-out order counts as a basket of size zero.

    Built as an inner join (whose hot orders adaptive execution can split)
    plus the orders missing from the distinct order ids of the lines (an
    anti join against an aggregate with one row per order), rather than one
    outer join whose line side cannot be split.
    """
    known = known_lines(lines)
    with_lines = orders.join(known, "order_id", "inner")
    ordered = known.select("order_id").distinct()
    empty = orders.join(ordered, "order_id", "left_anti").select(
        *orders.columns,
        *[F.lit(None).cast(known.schema[c].dataType).alias(c) for c in LINE_COLUMNS if c != "order_id"],
    )
    line_cols = [c for c in LINE_COLUMNS if c != "order_id"]
    return with_lines.select(*orders.columns, *line_cols).unionByName(empty)


def packed_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order once, with its distinct known lines as one array for each line column.

    Arrays are NULL for orders without lines.  Lines are shuffled once, by order; from
    there on a basket travels as one row, so its keys are not repeated for each line.
    Lines are in cart order: positions are then alike in all baskets and compress well.
    """
    columns = ["add_to_cart_order", "product_id", "reordered"]
    known = lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
    baskets = known.repartition("order_id").groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct(*columns))).alias("_lines"))
    return orders.join(baskets.select("order_id", *[F.col(f"_lines.{c}").alias(c) for c in columns]), "order_id", "left")


def normalize_products(products: DataFrame) -> DataFrame:
    """Catalogue with integer aisle and department ids; bad text becomes NULL."""
    return products.select(
        "product_id",
        "product_name",
        parse_int_id("aisle_id").alias("aisle_id"),
        parse_int_id("department_id").alias("department_id"),
    )


def orders_in(orders: DataFrame, eval_set: str) -> DataFrame:
    """Orders of one evaluation set: 'prior', 'train' or 'test'."""
    return orders.where(F.col("eval_set") == F.lit(eval_set))


def drop_null_products(df: DataFrame) -> DataFrame:
    return df.where(F.col("product_id").isNotNull())


def select_features(df: DataFrame, keep: Iterable[str] = FEATURES, keys: Iterable[str] = ("user_id", "product_id", "label"), drop: Iterable[str] = ()) -> DataFrame:
    """Keys followed by model features in their fixed order, minus ``drop``."""
    dropped = set(drop)
    return df.select(*keys, *[c for c in keep if c not in dropped])


def fill_defaults(df: DataFrame, features: Iterable[str] = FEATURES) -> DataFrame:
    """Model-ready features: NULL or NaN ids become -1, other gaps 0.

    Categorical ids (favourite department and aisle) get -1 so that
    "unknown" stays apart from a real id; counts and rates get 0.
    """
    filled = {}
    for name in features:
        kind = FEATURE_TYPES[name].simpleString()
        value = f"IF(isnan({name}), NULL, {name})" if kind == "double" else name
        default = -1 if name in CATEGORY_FEATURES else 0
        filled[name] = f"coalesce({value}, CAST({default} AS {kind})) AS {name}"
    return df.selectExpr(*[filled.get(c, f"`{c}`") for c in df.columns])


def model_ready(training_set: DataFrame) -> DataFrame:
    """Drop rows without a product, then fill feature defaults."""
    return fill_defaults(drop_null_products(training_set))


def impute_median(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULLs with the exact median of each column's non-NULL values.

    The median of an even count is the mean of the two middle values.  The
    medians come from one aggregate row, attached as one scalar subquery, so no
    rows travel to the driver.  Output columns become doubles.
    """
    cols = list(columns)
    medians = df.agg(F.struct(*[F.median(F.col(c).cast("double")).alias(c) for c in cols]).alias("m")).scalar()
    filled = {c: F.coalesce(F.col(c).cast("double"), medians[c]).alias(c) for c in cols}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])
