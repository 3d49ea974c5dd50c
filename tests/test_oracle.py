"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from basketry.plans import exploration as ex
from basketry.plans import features as fe
from basketry.plans import stream as st
from basketry.plans import training as tr
from tests.oracle import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (ex.table_shapes, ex.TABLE_SHAPES_SQL),
    (ex.describe_orders, ex.DESCRIBE_ORDERS_SQL),
    (ex.distinct_users, ex.DISTINCT_USERS_SQL),
    (ex.global_reorder_rate, ex.GLOBAL_REORDER_RATE_SQL),
    (ex.mean_orders_per_user, ex.MEAN_ORDERS_PER_USER_SQL),
    (ex.mean_basket_size, ex.MEAN_BASKET_SIZE_SQL),
    (ex.orders_by_weekday, ex.ORDERS_BY_WEEKDAY_SQL),
    (ex.orders_by_gap, ex.ORDERS_BY_GAP_SQL),
    (ex.orders_by_hour, ex.ORDERS_BY_HOUR_SQL),
    (ex.peak_hour, ex.PEAK_HOUR_SQL),
    (ex.department_reorder_rates, ex.DEPARTMENT_REORDER_RATES_SQL),
    (ex.eval_set_counts, ex.EVAL_SET_COUNTS_SQL),
    (ex.reordered_counts, ex.REORDERED_COUNTS_SQL),
    (ex.frequent_user_count, ex.FREQUENT_USER_COUNT_SQL),
    (ex.hot_products_topk, ex.HOT_PRODUCTS_TOPK_SQL),
    (ex.reorder_rate_by_cart_position, ex.REORDER_RATE_BY_CART_POSITION_SQL),
    (ex.reorder_rate_by_order_gap, ex.REORDER_RATE_BY_ORDER_GAP_SQL),
    (ex.aisle_reorder_rates, ex.AISLE_REORDER_RATES_SQL),
    (fe.order_history, fe.ORDER_HISTORY_SQL),
    (fe.prior_lines_with_user, fe.PRIOR_LINES_WITH_USER_SQL),
    (fe.next_order_lines, fe.NEXT_ORDER_LINES_SQL),
    (fe.lines_with_catalog, fe.LINES_WITH_CATALOG_SQL),
    (fe.lines_of_selected_users, fe.LINES_OF_SELECTED_USERS_SQL),
    (fe.candidate_pairs, fe.CANDIDATE_PAIRS_SQL),
    (fe.label_candidates, fe.LABELS_SQL),
    (fe.user_order_stats, fe.USER_ORDER_STATS_SQL),
    (fe.basket_sizes, fe.BASKET_SIZES_SQL),
    (fe.user_basket_size, fe.USER_BASKET_SIZE_SQL),
    (fe.user_reorder_rate, fe.USER_REORDER_RATE_SQL),
    (fe.user_profile, fe.USER_PROFILE_SQL),
    (fe.product_profile, fe.PRODUCT_PROFILE_SQL),
    (fe.favorite_hour, fe.FAVORITE_HOUR_SQL),
    (fe.favorite_day, fe.FAVORITE_DAY_SQL),
    (fe.favorite_department, fe.FAVORITE_DEPARTMENT_SQL),
    (fe.favorite_aisle, fe.FAVORITE_AISLE_SQL),
    (fe.next_basket_features, fe.NEXT_BASKET_FEATURES_SQL),
    (fe.normalize_products, fe.NORMALIZE_PRODUCTS_SQL),
    (fe.fill_feature_defaults, fe.MODEL_READY_SQL),
    (fe.impute_medians, fe.IMPUTE_MEDIANS_SQL),
    (fe.build_user_features, fe.USER_FEATURES_SQL),
    (fe.build_product_features, fe.PRODUCT_FEATURES_SQL),
    (fe.build_user_product_features, fe.UP_FEATURES_SQL),
    (fe.build_training_set, fe.TRAINING_SET_SQL),
    (fe.top_reorder_candidates, fe.TOP_REORDER_CANDIDATES_SQL),
    (tr.sample_lines_fraction, tr.SAMPLE_LINES_FRACTION_SQL),
    (tr.users_without_history, tr.USERS_WITHOUT_HISTORY_SQL),
    (tr.sample_rows_fixed, tr.SAMPLE_ROWS_FIXED_SQL),
    (tr.balance_classes, tr.BALANCE_CLASSES_SQL),
    (tr.random_split, tr.RANDOM_SPLIT_SQL),
    (tr.stratified_split, tr.STRATIFIED_SPLIT_SQL),
    (tr.label_balance, tr.LABEL_BALANCE_SQL),
    (tr.null_counts, tr.NULL_COUNTS_SQL),
    (tr.duplicate_keys, tr.DUPLICATE_KEYS_SQL),
    (tr.dirty_line_audit, tr.DIRTY_LINE_AUDIT_SQL),
    (tr.distinct_feature_rows, tr.DISTINCT_FEATURE_ROWS_SQL),
    (tr.split_audit, tr.SPLIT_AUDIT_SQL),
    (tr.constant_baseline, tr.CONSTANT_BASELINE_SQL),
    (tr.classification_metrics, tr.CLASSIFICATION_METRICS_SQL),
    (tr.classification_report, tr.CLASSIFICATION_REPORT_SQL),
    (tr.confusion_matrix, tr.CONFUSION_MATRIX_SQL),
    (tr.roc_auc, tr.ROC_AUC_SQL),
    (tr.assemble_features, tr.ASSEMBLE_FEATURES_SQL),
    (tr.standardize_features, tr.STANDARDIZE_FEATURES_SQL),
    (tr.feature_correlations, tr.FEATURE_CORRELATIONS_SQL),
    (st.order_clock, st.ORDER_CLOCK_SQL),
    (st.replay_order_events, st.REPLAY_ORDER_EVENTS_SQL),
    (st.event_users, st.EVENT_USERS_SQL),
]

# Jobs whose inputs carry most of the data defects, also run on the copy of
# the tables with extra NULLs, repeated rows and repeated keys.
ODD_CASES = {
    "order_history", "lines_with_catalog", "label_candidates", "user_profile", "favorite_department",
    "build_user_features", "build_training_set", "fill_feature_defaults", "dirty_line_audit", "duplicate_keys",
    "normalize_products", "department_reorder_rates", "aisle_reorder_rates", "reorder_rate_by_order_gap", "stratified_split", "roc_auc", "replay_order_events",
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, job, sql):
    base = data_dir("sf0.001")
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(duck(base), sql))


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__name__ in ODD_CASES], ids=lambda c: getattr(c, "__name__", "sql"))
def test_matches_sql_odd(spark, job, sql):
    base = data_dir("odd")
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(duck(base), sql))
