"""Batch-layer jobs that write: ingest, feature stores, copies, inventory."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import normalize_products
from basketry.operators.explore import column_profile
from basketry.plans.features import publish_feature_tables
from basketry.plans.pipeline import FeaturePipeline
from basketry.schemas import BATCH_SOURCES, SOURCE_SCHEMAS
from basketry.session import DEFAULT_NAMESPACE, ensure_namespace, work_path
from basketry.sources.tables import (
    Sources,
    copy_datasets,
    publish_table,
    read_csv,
    read_table,
    row_counts,
    table_location,
)
from basketry.sources.tables import catalog_inventory as list_catalog
from basketry.sources.versions import Versions

# Keys of the feature stores read by the scoring stream.
STORE_KEYS = {
    "user_features": ("user_id",),
    "product_features": ("product_id",),
    "up_features": ("user_id", "product_id"),
}


def ingest_source_tables(spark: SparkSession, base: str) -> DataFrame:
    """Load the six source tables with declared types into catalog tables.

    Rows are copied as they are; only the catalogue's text aisle and
    department ids become integers (bad text NULL).  Returns the row count of
    each written table, read back after the write.
    """
    src = Sources(spark, base)
    written = {}
    for name in BATCH_SOURCES:
        df = src.table(name)
        if name == "products":
            df = normalize_products(df)
        written[name] = read_table(spark, publish_table(df, name))
    return row_counts(written)


def ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load headered CSV exports of the six source tables into catalog tables.

    ``folder`` holds a file or folder ``<table>.csv`` for each.  Types are those of
    :func:`ingest_source_tables`.  Returns, for each column of each loaded table, its type
    and how many rows and values there are.
    """
    parts = []
    for name in BATCH_SOURCES:
        df = read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", SOURCE_SCHEMAS[name])
        loaded = read_table(spark, publish_table(normalize_products(df) if name == "products" else df, name))
        parts.append(column_profile(loaded).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def feature_store(spark: SparkSession) -> Versions:
    """The user, product and pair features that the scoring stream reads."""
    return Versions(spark, work_path(spark, "feature_store"))


def publish_features(pipe: FeaturePipeline) -> str:
    """Replaces the three feature stores at once and returns the new version's folder.

    A repeated key in any of them leaves all old stores in place.
    """
    pipe = pipe.with_materialized_pairs()
    frames = {"user_features": pipe.user_features, "product_features": pipe.product_features, "up_features": pipe.up_features}
    return feature_store(pipe.src.spark).publish(frames, STORE_KEYS)


def publish_feature_store(spark: SparkSession, base: str) -> DataFrame:
    """Replace the three keyed feature stores used by stream scoring."""
    version = publish_features(FeaturePipeline.at(spark, base))
    parts = []
    for name, keys in STORE_KEYS.items():
        counted = feature_store(spark).read(name, version).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        counted = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_keys"))
        parts.append(counted.select(F.lit(name).alias("store_name"), "row_count", "distinct_keys"))
    return reduce(DataFrame.unionByName, parts)


def copy_feature_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Copy the feature tables and the training set to a second location.

    Each dataset is rewritten whole at the target (replacing an earlier
    copy), then read back and counted beside its source.
    """
    tables = publish_feature_tables(spark, base)
    tag = hashlib.md5(base.rstrip("/").encode()).hexdigest()[:12]
    target_root = work_path(spark, "copies", tag)
    paths = {name: table_location(spark, name) for name in tables}
    targets = copy_datasets(spark, paths, target_root)
    parts = []
    for name, df in tables.items():
        copied = spark.read.parquet(targets[name]).agg(F.count(F.lit(1)).alias("n")).scalar()
        parts.append(df.agg(F.count(F.lit(1)).alias("source_rows")).select(F.lit(name).alias("dataset"), "source_rows", copied.alias("copied_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Ingest, build the training set, then list the namespace with counts."""
    ingest_source_tables(spark, base)
    publish_feature_tables(spark, base)
    ensure_namespace(spark, DEFAULT_NAMESPACE)
    return list_catalog(spark, DEFAULT_NAMESPACE)
