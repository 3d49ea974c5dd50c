"""Declared schemas of the source tables, messages and model features."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TIMESTAMP = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _struct(
    ("order_id", LONG),
    ("user_id", LONG),
    ("eval_set", STRING),
    ("order_number", INT),
    ("order_dow", INT),
    ("order_hour_of_day", INT),
    ("days_since_prior_order", DOUBLE),
)

ORDER_LINES = _struct(
    ("order_id", LONG),
    ("product_id", LONG),
    ("add_to_cart_order", INT),
    ("reordered", INT),
)

# The catalogue arrives as exported from CSV with type inference: the two
# foreign keys are text and need normalising before they can be joined.
PRODUCTS_RAW = _struct(
    ("product_id", LONG),
    ("product_name", STRING),
    ("aisle_id", STRING),
    ("department_id", STRING),
)

PRODUCTS = _struct(
    ("product_id", LONG),
    ("product_name", STRING),
    ("aisle_id", INT),
    ("department_id", INT),
)

AISLES = _struct(("aisle_id", LONG), ("aisle", STRING))
DEPARTMENTS = _struct(("department_id", LONG), ("department", STRING))

ORDER_STREAM = _struct(
    ("event_partition", INT),
    ("event_offset", LONG),
    ("received_at", TIMESTAMP),
    ("value", STRING),
)

PREDICTION_REQUESTS = _struct(
    ("request_id", LONG),
    ("user_id", LONG),
    ("requested_at", TIMESTAMP),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_products_prior": ORDER_LINES,
    "order_products_train": ORDER_LINES,
    "products": PRODUCTS_RAW,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "order_stream": ORDER_STREAM,
    "prediction_requests": PREDICTION_REQUESTS,
}

# The six tables of the batch layer, in load order.
BATCH_SOURCES = (
    "shop_orders",
    "order_products_prior",
    "order_products_train",
    "products",
    "aisles",
    "departments",
)

LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")

# Six-field order event carried on the order topic.
ORDER_EVENT = _struct(
    ("order_id", LONG),
    ("user_id", LONG),
    ("products", T.ArrayType(LONG, True)),
    ("order_dow", INT),
    ("order_hour_of_day", INT),
    ("timestamp_hour", DOUBLE),
)

PREDICTION = T.StructType(
    [
        T.StructField("product_id", LONG, True),
        T.StructField("reorder_probability", DOUBLE, True),
    ]
)
PREDICTION_LIST = T.ArrayType(PREDICTION, True)

# Model features in the fixed order every model and the stream rely on.
USER_FEATURES = (
    "total_orders",
    "avg_days_between_orders",
    "avg_basket_size",
    "overall_reorder_rate",
    "favorite_hour",
    "favorite_day",
    "favorite_department",
    "favorite_aisles",
)
PRODUCT_FEATURES = ("product_total_orders", "product_reorder_rate", "product_unique_users")
PAIR_FEATURES = (
    "up_times_bought",
    "up_reorder_rate",
    "up_avg_cart_pos",
    "up_last_order",
    "orders_since_last_buy",
    "up_order_rate",
)
FEATURES = USER_FEATURES + PRODUCT_FEATURES + PAIR_FEATURES

# Categorical ids whose missing value is -1 rather than 0.
CATEGORY_FEATURES = ("favorite_department", "favorite_aisles")

FEATURE_TYPES: dict[str, T.DataType] = {
    "total_orders": LONG,
    "avg_days_between_orders": DOUBLE,
    "avg_basket_size": DOUBLE,
    "overall_reorder_rate": DOUBLE,
    "favorite_hour": INT,
    "favorite_day": INT,
    "favorite_department": INT,
    "favorite_aisles": INT,
    "product_total_orders": LONG,
    "product_reorder_rate": DOUBLE,
    "product_unique_users": LONG,
    "up_times_bought": LONG,
    "up_reorder_rate": DOUBLE,
    "up_avg_cart_pos": DOUBLE,
    "up_last_order": INT,
    "orders_since_last_buy": LONG,
    "up_order_rate": DOUBLE,
}
