"""Hand-worked fixture of seven orders that pins the feature semantics.

Two customers: user 1 has a train order, user 2 a test order.  User 1 ties
on hour and weekday; user 2 ties on department and aisle with NULL among
the tied values; product 30 is bought only in the train order.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import features as feat
from basketry.plans.pipeline import FeaturePipeline
from basketry.schemas import ORDER_LINES, PRODUCTS_RAW, SHOP_ORDERS
from basketry.sources.tables import Sources

ORDERS = [
    (1, 1, "prior", 1, 0, 8, None),
    (2, 1, "prior", 2, 0, 9, 7.0),
    (3, 1, "prior", 3, 3, 8, 3.0),
    (4, 1, "train", 4, 3, 9, 14.0),
    (5, 2, "prior", 1, 6, 20, None),
    (6, 2, "prior", 2, 6, 10, 0.0),
    (7, 2, "test", 3, 1, 10, 30.0),
]
PRIOR = [(1, 10, 1, 0), (1, 20, 2, 0), (2, 10, 1, 1), (2, 11, 2, 0), (2, 20, 3, 1), (3, 10, 1, 1), (5, 20, 1, 0), (6, 11, 1, 0)]
TRAIN = [(4, 10, 1, 1), (4, 30, 2, 0)]
PRODUCTS = [(10, "Milk", "1", "1"), (11, "Yogurt", "2", "1"), (20, "Apple", "3", "2"), (30, "Tea", "4", "3")]


class _Fixture(Sources):
    def __init__(self, spark):
        super().__init__(spark, "")
        self.frames = {
            "shop_orders": spark.createDataFrame(ORDERS, SHOP_ORDERS),
            "order_products_prior": spark.createDataFrame(PRIOR, ORDER_LINES),
            "order_products_train": spark.createDataFrame(TRAIN, ORDER_LINES),
            "products": spark.createDataFrame(PRODUCTS, PRODUCTS_RAW),
        }

    def table(self, name):
        return self.frames[name]


@pytest.fixture(scope="module")
def pipe(spark):
    return FeaturePipeline(_Fixture(spark))


def _rounded(df, key):
    return {r[key]: tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_user_features(pipe):
    got = _rounded(pipe.user_features, "user_id")
    assert got[1] == (1, 4, 8.0, 1.5, 0.5, 8, 0, 1, 1)
    assert got[2] == (2, 3, 15.0, 0.6667, 0.0, 10, 6, 1, 2)


def test_user_profile(pipe):
    got = _rounded(feat.user_profile(pipe.src.orders, pipe.src.prior), "user_id")
    assert got[1] == (1, 3, 5.0, 5.0, 2.0, 8, 0)
    assert got[2] == (2, 2, 0.0, 0.0, 1.0, 10, 6)


def test_product_features(pipe):
    got = _rounded(pipe.product_features, "product_id")
    assert got == {10: (10, 3, 0.6667, 1), 11: (11, 2, 0.0, 2), 20: (20, 3, 0.3333, 2)}


def test_pairs_and_labels(pipe):
    df = pipe.up_features.join(pipe.labels, ["user_id", "product_id"])
    got = {(r[0], r[1]): tuple(round(v, 4) if isinstance(v, float) else v for v in r[2:]) for r in df.collect()}
    assert got == {
        (1, 10): (3, 0.6667, 1.0, 3, 1, 0.75, 1),
        (1, 11): (1, 0.0, 2.0, 2, 2, 0.25, 0),
        (1, 20): (2, 0.5, 2.5, 2, 2, 0.5, 0),
        (2, 11): (1, 0.0, 1.0, 2, 1, 0.3333, 0),
        (2, 20): (1, 0.0, 1.0, 1, 2, 0.3333, 0),
    }


def test_training_set_is_filled_without_nulls(pipe):
    ready = pipe.model_ready
    nulls = ready.select(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in ready.columns]).first()
    assert sum(nulls) == 0
    assert ready.count() == 5
