"""Plan properties: pruning and pushdown reach the scans, no Python runs in
the hot path, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from basketry.operators import features as feat
from basketry.operators import habits
from basketry.operators import sampling as smp
from basketry.plans import exploration as ex
from basketry.plans import features as fe
from basketry.plans import training as tr
from basketry.plans.pipeline import FeaturePipeline
from tests.oracle import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_projection_reaches_the_scan(spark):
    plan = _plan(ex.orders_by_hour(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_hour_of_day:int>" in plan


def test_filters_are_pushed_down(spark):
    plan = _plan(fe.prior_lines_with_user(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(product_id)" in plan
    assert "EqualTo(eval_set,prior)" in plan


def test_training_set_has_no_python_and_broadcasts_only_dimensions(spark):
    plan = _plan(FeaturePipeline.at(spark, data_dir("sf0.001")).model_ready)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_splits_ignore_partitioning(spark):
    ts = FeaturePipeline.at(spark, data_dir("sf0.001")).training_set.select("user_id", "product_id", "label").cache()
    shuffled = ts.repartition(7, F.rand(5)).cache()
    for make in (smp.random_split, smp.stratified_split):
        a = {(r.user_id, r.product_id): r.split for r in make(ts).collect()}
        b = {(r.user_id, r.product_id): r.split for r in make(shuffled).collect()}
        assert a == b
    def kept(df):
        return sorted((r.user_id, r.product_id) for r in smp.balance_classes(df).collect())

    assert kept(ts) == kept(shuffled)


def test_history_is_shuffled_by_order_and_user_only(spark):
    orders = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (3, 7, 3), (4, 8, 1)], "order_id long, user_id long, order_number int")
    rows = [(1, 5, 1, 0), (1, 5, 1, 0), (2, 5, 3, 1), (2, 6, 1, None), (9, 5, 1, 1), (3, None, 1, 1)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long, add_to_cart_order int, reordered int")
    stats = feat.history_stats(orders, lines)
    assert _plan(stats).count("Arguments: hashpartitioning") == 3  # lines and orders by order, baskets by user
    found = {(r.user_id, r.product_id): (r.up_times_bought, r.up_reorders, r.up_flagged, r.up_avg_cart_pos) for r in stats.collect()}
    assert found == {(7, 5): (2, 1, 2, 2.0), (7, 6): (1, None, 0, 1.0), (7, None): (1, None, 0, None), (8, None): (1, None, 0, None)}


def test_streaks_shuffle_lines_by_order_and_by_pair_only(spark):
    orders = spark.createDataFrame([(k, 7, k) for k in range(1, 7)], "order_id long, user_id long, order_number int")
    rows = [(1, 5, 1), (1, 5, 2), (2, 5, 1), (4, 5, 1), (5, 5, 1), (6, 5, 1), (6, 8, 2), (9, 5, 1), (3, None, 1), (None, 5, 1)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long, add_to_cart_order int").withColumn("reordered", F.lit(0))
    streaks = habits.product_streaks(orders, lines)
    moved = [line for line in _plan(streaks).splitlines() if "Arguments: hashpartitioning" in line]
    assert len([line for line in moved if "product_id#" in line]) == 1
    assert len([line for line in moved if "hashpartitioning(order_id" in line]) == 2  # lines and orders
    assert {tuple(r) for r in streaks.collect()} == {(7, 5, 3), (7, 8, 1)}


def test_standardized_features_read_stored_rows(spark):
    plan = _plan(tr.standardize_features(spark, data_dir("sf0.001")))
    assert "Join" not in plan


def test_pair_aggregate_is_not_shuffled_again_by_user(spark, small_dir, capsys):
    pipe = FeaturePipeline.at(spark, small_dir)
    before = sorted(map(tuple, pipe.history_stats.collect()), key=repr)
    per_user = pipe.with_materialized_pairs().history_stats.groupBy("user_id").count()
    per_user.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(map(tuple, pipe.history_stats.collect()), key=repr) == before
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("stored_")]
