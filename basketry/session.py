"""Session helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Catalog namespace that holds the ingested and derived tables.
DEFAULT_NAMESPACE = "basket"


def build_session(master: str | None = "local[*]", app_name: str = "basketry", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions split at run time.  Timestamps are handled in UTC.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when
    the cluster names one.  Only when none is set does it fall back to a
    folder below the catalog warehouse, which is shared storage as well, and
    registers it as the checkpoint folder of the context.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context appends a folder of its own, new in every session.
        return posixpath.dirname(current.rstrip("/"))
    root = posixpath.join(_warehouse(spark).rstrip("/"), "_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder (see :func:`checkpoint_root`)."""
    return posixpath.join(checkpoint_root(spark), "basketry", *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that later steps read many times.

    A reliable checkpoint writes the rows to the shared checkpoint folder, so
    a lost executor costs a re-read, not a re-run of the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """The rows of a wide or long table that later steps read many times, as Parquet files
    in the shared work folder.

    Unlike a checkpoint the columns are compressed, and each reader fetches only those it
    needs; the rows' partitioning is not kept.
    """
    path = work_path(df.sparkSession, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`stored`, but in buckets by ``key``: later groups and joins by it don't
    shuffle the rows again.

    Only a catalog table can tell Spark of buckets.  Its entry goes at once; the frame and
    the files stay.
    """
    spark = df.sparkSession
    name = f"stored_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).sortBy(key).option("path", work_path(spark, "stored", name)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def ensure_namespace(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    return namespace
