"""Versions, streamed orders in the history, the scoring log and forecasts."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from basketry.plans import batch, habits, training, updates
from basketry.plans import stream as st
from basketry.plans.pipeline import FeaturePipeline
from basketry.schemas import ORDER_LINES, ORDER_STREAM, SHOP_ORDERS
from basketry.sources.tables import Sources
from basketry.sources.versions import Versions, fingerprint
from tests.oracle import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

T0 = datetime(2026, 6, 1, 6, 0, tzinfo=timezone.utc)

SQL_CASES = [
    (habits.products_bought_together, habits.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (habits.user_product_streaks, habits.USER_PRODUCT_STREAKS_SQL),
    (habits.repurchase_intervals, habits.REPURCHASE_INTERVALS_SQL),
    (updates.absorb_stream_orders, updates.ABSORB_STREAM_ORDERS_SQL),
    (st.speed_layer_hourly, st.SPEED_LAYER_HOURLY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[job.__name__ for job, _ in SQL_CASES])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(duck(base), sql))


def test_streaks_skip_numbers_and_break_on_empty_orders(spark, tmp_path):
    # Made-up customer whose order numbers skip 3 and whose order 14 has no lines.
    orders = [(10 + n, 1, "prior", n, 0, 9, 1.0) for n in (1, 2, 4, 5, 6)]
    lines = [(o, 7, 1, 0) for o in (11, 12, 14, 16)] + [(11, 7, 1, 0), (12, 8, 2, 0), (15, None, 1, 0)]
    spark.createDataFrame(orders, SHOP_ORDERS).write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.createDataFrame(lines, ORDER_LINES).write.parquet(f"{tmp_path}/order_products_prior.parquet")
    found = habits.user_product_streaks(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 3), (1, 8, 1)]


def test_failed_publish_leaves_the_old_version(spark, tmp_path):
    store = Versions(spark, str(tmp_path / "store"))
    keys = {"a": ("k",), "b": ("k",)}
    one = spark.createDataFrame([(1, "old")], "k long, v string")
    store.publish({"a": one, "b": one}, keys)
    opened = store.read("a")
    new = spark.createDataFrame([(1, "new"), (2, "new")], "k long, v string")
    with pytest.raises(ValueError):
        store.publish({"a": new, "b": new.union(new)}, keys)
    assert [r.v for r in store.read("a").collect()] == ["old"]
    store.publish({"a": new, "b": new}, keys)
    assert store.read("a").count() == store.read("b").count() == 2
    assert [r.v for r in opened.collect()] == ["old"]


def test_second_absorption_appends_nothing_and_later_orders_go_on(spark, tmp_path):
    # Made-up messages: a redelivery, a known order, and one that arrives in a later run.
    src = Sources(spark, data_dir("sf0.001"))
    known = src.orders.first()
    last = src.orders.where(F.col("user_id") == known.user_id).agg(F.max("order_number")).first()[0]

    def messages(*orders):
        rows = [(0, i, T0 + timedelta(minutes=i), json.dumps({"order_id": o, "user_id": known.user_id, "products": p})) for i, (o, p) in enumerate(orders)]
        return spark.createDataFrame(rows, ORDER_STREAM)

    additions = Versions(spark, str(tmp_path / "history"))
    first = messages((-1, [None, 10**9, 10**9]), (known.order_id, [1]), (-2, [10**9, 5]), (-1, [6]))
    for _ in range(2):
        updates.absorb(src, first, additions)
    assert len(additions.committed()) == 1
    lines = {(r.order_id, r.product_id): (r.order_number, r.add_to_cart_order, r.reordered) for r in additions.read("lines").collect()}
    assert lines[-1, 10**9] == (last + 1, 2, 0) and lines[-2, 10**9] == (last + 2, 1, 1) and len(lines) == 3
    updates.absorb(src, messages((-1, [6]), (-3, [10**9])), additions)
    assert [tuple(r)[:4] for r in additions.read("lines").collect()] == [(-3, known.user_id, last + 3, 10**9)]
    grown = updates.with_additions(src, additions)
    assert grown.orders.count() == src.orders.count() + 3 and grown.prior.count() == src.prior.count() + 4


def test_refreshed_features_follow_the_absorbed_orders(spark):
    base = data_dir("sf0.001")
    rows = {(r.user_id, r.product_id): r for r in updates.refresh_features_after_stream(spark, base).collect()}
    lines = updates.absorb_stream_orders(spark, base).groupBy("user_id", "product_id").count().collect()
    old = {(r.user_id, r.product_id): r for r in FeaturePipeline.at(spark, base).up_features.collect()}
    assert lines
    for r in lines:
        before = old.get((r.user_id, r.product_id))
        row = rows[r.user_id, r.product_id]
        assert row.old_times_bought == (before and before.up_times_bought)
        assert row.times_bought == (before.up_times_bought if before else 0) + r["count"]
    assert set(rows) == {k for k in set(old) | {(r.user_id, r.product_id) for r in lines} if k[0] in {r.user_id for r in lines}}


def test_scoring_log_resumes_and_repeats_nothing(spark):
    base = data_dir("sf0.001")
    log = st.score_stream_from_store(spark, base, run="nightly")
    rows = log.collect()
    pairs = st.valid_pairs(spark, base).select("event_partition", "event_offset", "position").collect()
    assert sorted(tuple(r)[:3] for r in rows) == sorted(map(tuple, pairs))
    assert all(0 <= r.reorder_probability <= 1 for r in rows)
    assert all(r.user_found and r.product_found for r in rows if r.pair_found)
    scores = {}
    assert all(scores.setdefault((r.user_id, r.product_id), r.reorder_probability) == r.reorder_probability for r in rows)
    stores = st.published_snapshot(spark)
    known = {r[0] for r in stores.users.select("user_id").collect()}
    assert all(r.user_found == (r.user_id in known) for r in rows) and not all(r.user_found for r in rows)
    again = st.score_stream_from_store(spark, base, run="nightly")
    assert again.count() == len(rows)


def test_stream_store_equals_batch_lists(spark):
    rows = st.stream_batch_equivalence(spark, data_dir("sf0.001")).collect()
    assert rows and all(r.is_equal for r in rows)


def test_changed_table_needs_a_new_model(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    before = fingerprint(spark, path)
    assert fingerprint(spark, path) == before
    spark.range(4).write.mode("overwrite").parquet(path)
    assert fingerprint(spark, path) != before
    assert training.reorder_models(spark, data_dir("sf0.001")).root != training.reorder_models(spark, data_dir("odd")).root


def test_published_stores_have_unique_keys(spark):
    rows = batch.publish_feature_store(spark, data_dir("sf0.001")).collect()
    assert {r.store_name for r in rows} == set(batch.STORE_KEYS) and all(r.row_count == r.distinct_keys > 0 for r in rows)
