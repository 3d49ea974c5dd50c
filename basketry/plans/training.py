"""Sampling, splitting, data-quality and model jobs over the labelled set.

Each ``*_SQL`` constant states in plain SQL (DuckDB dialect, one view per
source table) what the job beside it returns; the tests compare the two.
Model jobs have no SQL: they are checked by laws (probabilities in [0, 1],
AUC above chance, identical scores after a save and reload).
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import metrics as met
from basketry.operators import modeling as mdl
from basketry.operators import quality as qa
from basketry.operators import sampling as smp
from basketry.operators.cleaning import fill_defaults, impute_median, known_lines
from basketry.plans.features import (
    IMPUTED_COLUMNS,
    LABELS_SQL,
    MODEL_READY_SQL,
    PRODUCT_FEATURES_SQL,
    TRAINING_SET_SQL,
    UP_FEATURES_SQL,
    USER_FEATURES_SQL,
)
from basketry.plans.pipeline import FeaturePipeline
from basketry.schemas import FEATURE_TYPES, FEATURES
from basketry.session import materialize, stored, work_path
from basketry.sources.tables import Sources, read_parquet, source_path, write_parquet
from basketry.sources.versions import Versions, fingerprint

log = logging.getLogger(__name__)


def _hash_sql(purpose: str, *keys: str) -> str:
    """SQL twin of ``key_hash``: md5 prefix of 'purpose:42:k1:k2' / 2**32."""
    text = " || ':' || ".join([f"'{purpose}:42'", *keys])
    return f"(('0x' || substr(md5({text}), 1, 8))::BIGINT / 4294967296)"


# ---------------------------------------------------------------- samples


def sample_lines_fraction(spark: SparkSession, base: str, fraction: float = 0.1) -> DataFrame:
    """Reproducible ten percent sample of the distinct known history lines."""
    lines = known_lines(Sources(spark, base).prior)
    return smp.sample_fraction(lines, ("order_id", "product_id"), fraction, seed=42, purpose="sample")


SAMPLE_LINES_FRACTION_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM order_products_prior WHERE product_id IS NOT NULL)
WHERE {_hash_sql("sample", "order_id", "product_id")} < 0.1
"""


def users_without_history(spark: SparkSession, base: str) -> DataFrame:
    """Customers left with no line in the ten percent line sample."""
    src = Sources(spark, base)
    kept = sample_lines_fraction(spark, base).select("order_id")
    users_with_lines = src.orders.select("order_id", "user_id").join(kept, "order_id", "left_semi").select("user_id")
    return src.orders.select("user_id").distinct().join(users_with_lines, "user_id", "left_anti")


USERS_WITHOUT_HISTORY_SQL = f"""
SELECT DISTINCT user_id FROM shop_orders WHERE user_id NOT IN (
  SELECT o.user_id FROM shop_orders o JOIN ({SAMPLE_LINES_FRACTION_SQL}) s USING (order_id))
"""


def sample_rows_fixed(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """The 1000 candidates with the smallest key hash, with that hash."""
    ts = FeaturePipeline.at(spark, base).labels
    return smp.sample_n(ts, ("user_id", "product_id"), n, seed=42, purpose="pick")


SAMPLE_ROWS_FIXED_SQL = f"""
SELECT user_id, product_id, label, {_hash_sql("pick", "user_id", "product_id")} AS sample_key
FROM ({LABELS_SQL}) ORDER BY sample_key, user_id, product_id LIMIT 1000
"""


def balance_classes(spark: SparkSession, base: str, negative_fraction: float = 0.065) -> DataFrame:
    """All positive candidates and a reproducible 6.5% of the negatives."""
    ts = FeaturePipeline.at(spark, base).labels.where(F.col("product_id").isNotNull())
    return smp.balance_classes(ts.select("user_id", "product_id", "label"), negative_fraction)


BALANCE_CLASSES_SQL = f"""
SELECT user_id, product_id, label FROM ({LABELS_SQL})
WHERE label = 1 OR {_hash_sql("balance", "user_id", "product_id")} < 0.065
"""


def random_split(spark: SparkSession, base: str) -> DataFrame:
    """Candidates split 80/20 into train and test by key hash."""
    ts = FeaturePipeline.at(spark, base).labels
    return smp.random_split(ts)


RANDOM_SPLIT_SQL = f"""
SELECT user_id, product_id, label,
       CASE WHEN {_hash_sql("split", "user_id", "product_id")} < 0.2 THEN 'test' ELSE 'train' END AS split
FROM ({LABELS_SQL})
"""


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Candidates split 80/20 keeping each label's share exactly."""
    ts = FeaturePipeline.at(spark, base).labels
    return smp.stratified_split(ts)


STRATIFIED_SPLIT_SQL = f"""
WITH c AS (SELECT *, {_hash_sql("strat", "user_id", "product_id")} AS h FROM ({LABELS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, user_id, product_id) AS rk,
             count(*) OVER (PARTITION BY label) AS n FROM c)
SELECT user_id, product_id, label, CASE WHEN rk <= floor(n * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split FROM r
"""


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Label counts of the candidates before and after class balancing."""
    ts = FeaturePipeline.at(spark, base).labels
    balanced = smp.balance_classes(ts.where(F.col("product_id").isNotNull()))
    parts = [
        frame.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "label", "rows")
        for stage, frame in (("all", ts), ("balanced", balanced))
    ]
    return mdl.union_all(parts)


LABEL_BALANCE_SQL = f"""
SELECT 'all' AS stage, label, count(*) AS rows FROM ({LABELS_SQL}) GROUP BY label
UNION ALL
SELECT 'balanced' AS stage, label, count(*) AS rows FROM ({BALANCE_CLASSES_SQL}) GROUP BY label
"""


# ---------------------------------------------------------------- audits


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the unfilled training set, plus a total."""
    return qa.null_counts(FeaturePipeline.at(spark, base).training_set)


def _null_sql(c: str) -> str:
    double = c in FEATURE_TYPES and FEATURE_TYPES[c].typeName() == "double"
    cond = f"{c} IS NULL OR isnan({c})" if double else f"{c} IS NULL"
    return f"count(*) FILTER (WHERE {cond})"


_TS_COLUMNS = ("user_id", "product_id", "label", *FEATURES)
NULL_COUNTS_SQL = f"""
WITH ts AS ({TRAINING_SET_SQL}),
w AS (SELECT {", ".join(f"{_null_sql(c)} AS {c}" for c in _TS_COLUMNS)} FROM ts)
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS nulls FROM w" for c in _TS_COLUMNS)}
UNION ALL SELECT 'total' AS column_name, {" + ".join(_TS_COLUMNS)} AS nulls FROM w
"""

# Tables and keys whose uniqueness the feature stores rely on.
CHECKED_KEYS = (
    ("shop_orders", ("order_id",)),
    ("order_products_prior", ("order_id", "product_id")),
    ("order_products_train", ("order_id", "product_id")),
    ("products", ("product_id",)),
    ("aisles", ("aisle_id",)),
    ("departments", ("department_id",)),
    ("user_features", ("user_id",)),
    ("product_features", ("product_id",)),
    ("up_features", ("user_id", "product_id")),
)


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct keys and repeats of each source and feature table."""
    pipe = FeaturePipeline.at(spark, base)
    frames = {
        "user_features": pipe.user_features,
        "product_features": pipe.product_features,
        "up_features": pipe.up_features,
    }
    parts = [qa.duplicate_keys(frames.get(name) or pipe.src.table(name), keys, name) for name, keys in CHECKED_KEYS]
    return mdl.union_all(parts)


def _dup_sql(name: str, keys: tuple[str, ...]) -> str:
    source = {
        "user_features": f"({USER_FEATURES_SQL})",
        "product_features": f"({PRODUCT_FEATURES_SQL})",
        "up_features": f"({UP_FEATURES_SQL})",
    }.get(name, name)
    k = ", ".join(keys)
    return (
        f"SELECT table_name, row_count, distinct_keys, row_count - distinct_keys AS duplicates FROM ("
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {source}) AS row_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM {source})) AS distinct_keys)"
    )


DUPLICATE_KEYS_SQL = " UNION ALL ".join(_dup_sql(n, k) for n, k in CHECKED_KEYS)


def dirty_line_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each defect of the two line tables, rows as delivered."""
    src = Sources(spark, base)
    return mdl.union_all(
        [
            qa.dirty_lines(src.prior, src.orders, src.products, "order_products_prior", "prior"),
            qa.dirty_lines(src.train, src.orders, src.products, "order_products_train", "train"),
        ]
    )


def _dirty_sql(table: str, expected: str) -> str:
    checks = {
        "repeated_rows": f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
        "null_product": f"(SELECT count(*) FROM {table} WHERE product_id IS NULL)",
        "null_cart_position": f"(SELECT count(*) FROM {table} WHERE add_to_cart_order IS NULL)",
        "orphan_order": f"(SELECT count(*) FROM {table} WHERE order_id NOT IN (SELECT order_id FROM shop_orders))",
        "unknown_product": f"(SELECT count(*) FROM {table} WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))",
        "wrong_eval_set": f"(SELECT count(*) FROM {table} l JOIN shop_orders o USING (order_id) WHERE o.eval_set <> '{expected}')",
    }
    return " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{k}' AS check_name, {v} AS rows" for k, v in checks.items())


DIRTY_LINE_AUDIT_SQL = _dirty_sql("order_products_prior", "prior") + " UNION ALL " + _dirty_sql("order_products_train", "train")


def distinct_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """Total rows against distinct feature combinations, with and without label."""
    return qa.distinct_feature_rows(FeaturePipeline.at(spark, base).model_ready, FEATURES)


DISTINCT_FEATURE_ROWS_SQL = f"""
WITH m AS ({MODEL_READY_SQL})
SELECT (SELECT count(*) FROM m) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(FEATURES)} FROM m)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(FEATURES)}, label FROM m)) AS distinct_with_label
"""


def split_audit(spark: SparkSession, base: str) -> DataFrame:
    """Sizes, overlap and coverage of the random split of the candidates."""
    pipe = FeaturePipeline.at(spark, base)
    split = smp.random_split(pipe.labels)
    return qa.split_audit(split, pipe.candidates)


SPLIT_AUDIT_SQL = f"""
WITH s AS ({RANDOM_SPLIT_SQL})
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
       0::BIGINT AS overlap, 0::BIGINT AS missing, avg(label) FILTER (WHERE split = 'test') AS test_positive_rate
FROM s
"""


def constant_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of always predicting a reorder on the held-out candidates."""
    ts = FeaturePipeline.at(spark, base).labels
    return mdl.constant_baseline(smp.random_split(ts).where(F.col("split") == "test"))


CONSTANT_BASELINE_SQL = f"SELECT count(*) AS test_rows, avg(label) AS accuracy FROM ({RANDOM_SPLIT_SQL}) WHERE split = 'test'"


# ---------------------------------------------------------------- metrics of a fixed score


def held_out_standin(spark: SparkSession, base: str) -> DataFrame:
    """Held-out candidates scored by their history order rate (no model).

    A fixed, formula-based score lets the metric jobs be checked exactly.
    """
    test = smp.random_split(FeaturePipeline.at(spark, base).model_ready).where(F.col("split") == "test")
    s = F.col("up_order_rate")
    return test.select("user_id", "product_id", "label", s.alias("score"), (s >= 0.5).cast("int").alias("prediction"))


_STANDIN_SQL = f"""
SELECT user_id, product_id, label, up_order_rate AS score, (up_order_rate >= 0.5)::INTEGER AS prediction
FROM ({MODEL_READY_SQL}) WHERE {_hash_sql("split", "user_id", "product_id")} < 0.2
"""


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, per-class precision and recall and F1 of the order-rate stand-in score."""
    return met.classification_metrics(held_out_standin(spark, base))


_COUNTS_SQL = f"""
c AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn
      FROM ({_STANDIN_SQL})),
r AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1 FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM r)
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_COUNTS_SQL}
SELECT rows, coalesce((tp + tn) / nullif(rows, 0), 0) AS accuracy, p0 AS precision_0, r0 AS recall_0,
       p1 AS precision_1, r1 AS recall_1, f1 AS f1_1,
       coalesce((f0 * (tn + fp) + f1 * (tp + fn)) / nullif(rows, 0), 0) AS f1_weighted
FROM f
"""


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stand-in score."""
    return met.classification_report(held_out_standin(spark, base))


CLASSIFICATION_REPORT_SQL = f"""
WITH {_COUNTS_SQL}
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * (tn + fp) + p1 * (tp + fn)) / nullif(rows, 0), 0),
       coalesce((r0 * (tn + fp) + r1 * (tp + fn)) / nullif(rows, 0), 0),
       coalesce((f0 * (tn + fp) + f1 * (tp + fn)) / nullif(rows, 0), 0), rows FROM f
"""


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Held-out candidates counted by true and predicted label (stand-in score)."""
    return met.confusion_matrix(held_out_standin(spark, base))


CONFUSION_MATRIX_SQL = f"SELECT label, prediction, count(*) AS rows FROM ({_STANDIN_SQL}) GROUP BY ALL"


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score and of its hard predictions."""
    return met.roc_auc(held_out_standin(spark, base), "score")


def _auc_sql(score: str) -> str:
    return f"""(SELECT sum(CASE WHEN p.{score} > n.{score} THEN 1.0 WHEN p.{score} = n.{score} THEN 0.5 ELSE 0 END)
        / nullif((SELECT count(*) FROM s WHERE label = 1) * (SELECT count(*) FROM s WHERE label = 0), 0)
        FROM (SELECT {score} FROM s WHERE label = 1) p, (SELECT {score} FROM s WHERE label = 0) n)"""


ROC_AUC_SQL = f"WITH s AS ({_STANDIN_SQL}) SELECT {_auc_sql('score')} AS auc, {_auc_sql('prediction')} AS auc_hard"


# ---------------------------------------------------------------- features for models


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """The 17 model features of each candidate as one array in model order."""
    return mdl.assemble(FeaturePipeline.at(spark, base).model_ready)


ASSEMBLE_FEATURES_SQL = f"""
SELECT user_id, product_id, label, [{", ".join(f"{c}::DOUBLE" for c in FEATURES)}] AS features FROM ({MODEL_READY_SQL})
"""


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Z-scores of every feature from train-side mean and population deviation."""
    split = stored(smp.random_split(FeaturePipeline.at(spark, base).model_ready))
    return mdl.standardize(split)


STANDARDIZE_FEATURES_SQL = f"""
WITH s AS (SELECT *, CASE WHEN {_hash_sql("split", "user_id", "product_id")} < 0.2 THEN 'test' ELSE 'train' END AS split
           FROM ({MODEL_READY_SQL})),
st AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS {c}__m, stddev_pop({c}::DOUBLE) AS {c}__s" for c in FEATURES)}
       FROM s WHERE split = 'train')
{" UNION ALL ".join(f"SELECT user_id, product_id, split, '{c}' AS feature, ({c} - {c}__m) / nullif({c}__s, 0) AS z FROM s, st" for c in FEATURES)}
"""


def feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Features ranked by absolute Pearson correlation with the label."""
    return mdl.feature_correlations(FeaturePipeline.at(spark, base).model_ready)


FEATURE_CORRELATIONS_SQL = f"""
WITH m AS ({MODEL_READY_SQL}),
c AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, abs(covar_pop({c}, label) / nullif(stddev_pop({c}) * stddev_pop(label), 0)) AS abs_correlation FROM m"
    for c in FEATURES)})
SELECT feature, abs_correlation, row_number() OVER (ORDER BY abs_correlation DESC NULLS LAST, feature)::INTEGER AS rank FROM c
"""


# ---------------------------------------------------------------- fitted models


def split_sets(spark: SparkSession, base: str, negative_fraction: float = 0.065) -> tuple[DataFrame, DataFrame]:
    """Model-ready candidates split before balancing: (balanced train, test).

    The split frame is stored once, so every boosting round and the scoring
    pass read its rows instead of re-running the joins.  The balanced side is
    stored again: it is much smaller, and each boosting round reads it in as few
    tasks as its own size asks for.
    """
    split = stored(smp.random_split(FeaturePipeline.at(spark, base).model_ready))
    train = stored(smp.balance_classes(split.where(F.col("split") == "train"), negative_fraction))
    test = split.where(F.col("split") == "test")
    return train, test


def _fit_and_score(spark: SparkSession, base: str, spec: mdl.ModelSpec) -> DataFrame:
    train, test = split_sets(spark, base)
    model = mdl.fit(spec, train)
    return mdl.predict(model, test)


def fit_gbt(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted trees, 50 rounds, scored on the held-out fifth."""
    return _fit_and_score(spark, base, mdl.GBT)


def fit_forest(spark: SparkSession, base: str) -> DataFrame:
    """Random forest of 100 trees, scored on the held-out fifth."""
    return _fit_and_score(spark, base, mdl.FOREST)


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression on standardised features."""
    return _fit_and_score(spark, base, mdl.LOGISTIC)


def fit_boosted_presets(spark: SparkSession, base: str) -> DataFrame:
    """The three boosted-tree presets, each scored on the same test rows."""
    train, test = split_sets(spark, base)
    parts = []
    for spec in mdl.BOOSTED_PRESETS:
        scored = mdl.predict(mdl.fit(spec, train), test)
        parts.append(scored.select(F.lit(spec.name).alias("preset"), *scored.columns))
    return mdl.union_all(parts)


def _quality(scored: DataFrame, name: str, fit_seconds: float) -> DataFrame:
    m = met.classification_metrics(scored).select("accuracy", "f1_1")
    auc = met.roc_auc_frame(scored, "probability").scalar()
    auc_hard = met.roc_auc_frame(scored, "prediction").scalar()
    return m.select(
        F.lit(name).alias("model"), "accuracy", "f1_1", auc.alias("auc"), auc_hard.alias("auc_hard"),
        F.lit(float(fit_seconds)).alias("fit_seconds"),
    )


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Fits every configuration on one split; quality and fit time of each."""
    train, test = split_sets(spark, base)
    specs = (mdl.GBT, mdl.FOREST, mdl.LOGISTIC, *mdl.BOOSTED_PRESETS)
    parts = []
    for spec in specs:
        model, seconds = mdl.timed_fit(spec, train)
        parts.append(_quality(materialize(mdl.predict(model, test)), spec.name, seconds))
    return mdl.union_all(parts)


ABLATED = ("up_times_bought", "up_reorder_rate", "up_order_rate")


def feature_ablation(spark: SparkSession, base: str) -> DataFrame:
    """Logistic refits without, or with only, each suspect feature.

    Input is what users actually bought next (label = reordered), where a
    pair feature restates the label; a large gap between 'all' and
    'without_<f>', or a near-perfect 'only_<f>', exposes the leak.
    """
    rows = stored(FeaturePipeline.at(spark, base).next_basket)
    ready = fill_defaults(impute_median(rows, IMPUTED_COLUMNS).select(
        "user_id", "product_id", F.col("reordered").alias("label"),
        *[F.col(c).cast(FEATURE_TYPES[c]).alias(c) for c in FEATURES],
    ))
    split = stored(smp.random_split(ready))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    sets = [("all", list(FEATURES))]
    sets += [(f"without_{f}", [c for c in FEATURES if c != f]) for f in ABLATED]
    sets += [(f"only_{f}", [f]) for f in ABLATED]
    parts = []
    for name, cols in sets:
        scored = materialize(mdl.predict(mdl.fit(mdl.LOGISTIC, train, cols), test))
        acc = met.classification_metrics(scored).select("accuracy")
        auc = met.roc_auc_frame(scored, "probability").scalar()
        parts.append(acc.select(F.lit(name).alias("feature_set"), F.lit(len(cols)).alias("n_features"), "accuracy", auc.alias("auc")))
    return mdl.union_all(parts)


def reorder_models(spark: SparkSession, base: str) -> Versions:
    """The reorder models trained on the tables below ``base`` as they are now.

    A changed table has no model yet, so an old one never scores with new features.
    """
    tables = [source_path(base, name) for name in ("shop_orders", "order_products_prior", "order_products_train", "products")]
    return Versions(spark, work_path(spark, "models", f"reorder_gbt_{fingerprint(spark, *tables)}"))


def save_reorder_model(spark: SparkSession, base: str, model) -> str:
    """Save a fitted model for the stream, which sees it only once it is complete."""
    models = reorder_models(spark, base)
    path = models.new_folder()
    mdl.save_model(model, path)
    models.commit(path)
    return path


def train_reorder_model(spark: SparkSession, base: str) -> DataFrame:
    """Fill defaults, split before balancing, fit boosted trees, report
    accuracy, F1 and ROC AUC, and save the model for the stream."""
    train, test = split_sets(spark, base)
    model = mdl.fit(mdl.GBT, train)
    save_reorder_model(spark, base, model)
    scored = materialize(mdl.predict(model, test))
    quality = _quality(scored, "gbt", 0.0).first()
    log.info("reorder model: accuracy %.4f, f1 %.4f, auc %.4f", quality["accuracy"], quality["f1_1"], quality["auc"])
    return scored


def reorder_model(spark: SparkSession, base: str):
    """The saved reorder model for ``base``; trains and saves one if absent."""
    models = reorder_models(spark, base)
    if not models.committed():
        train_reorder_model(spark, base)
    return mdl.load_model(models.committed()[-1])


def model_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the fitted model beside those of its saved and reloaded copy."""
    train, test = split_sets(spark, base)
    model = mdl.fit(mdl.GBT, train)
    reloaded = mdl.load_model(save_reorder_model(spark, base, model))
    before = mdl.predict(model, test).select("user_id", "product_id", F.col("probability").alias("probability_before"))
    after = mdl.predict(reloaded, test).select("user_id", "product_id", F.col("probability").alias("probability_after"))
    return before.join(after, ["user_id", "product_id"], "inner")


def score_candidates_batch(spark: SparkSession, base: str) -> DataFrame:
    """Score every candidate with the reorder model and rank per customer.

    The scored table is written to the shared work folder and read back.
    """
    from pyspark.sql import Window

    model = reorder_model(spark, base)
    scored = mdl.predict(model, FeaturePipeline.at(spark, base).model_ready, keys=("user_id", "product_id"))
    w = Window.partitionBy("user_id").orderBy(F.col("probability").desc(), F.col("product_id"))
    ranked = scored.select("user_id", "product_id", "probability", F.row_number().over(w).alias("rank"))
    tag = hashlib.md5(base.rstrip("/").encode()).hexdigest()[:12]
    path = work_path(spark, "scored_candidates", tag)
    write_parquet(ranked, path)
    return read_parquet(spark, path)

