"""Typed reads of the source tables and writes of tables and datasets."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schemas import SOURCE_SCHEMAS
from basketry.session import DEFAULT_NAMESPACE, ensure_namespace


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference pass)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(base, name))


@dataclass
class Sources:
    """Lazy handles on the source tables stored below one folder."""

    spark: SparkSession
    base: str

    def replaced(self, **tables: DataFrame) -> Sources:
        """The same sources with other rows for some tables, by property name."""
        other = Sources(self.spark, self.base)
        other.__dict__.update(tables)
        return other

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def prior(self) -> DataFrame:
        return self.table("order_products_prior")

    @cached_property
    def train(self) -> DataFrame:
        return self.table("order_products_train")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def aisles(self) -> DataFrame:
        return self.table("aisles")

    @cached_property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @cached_property
    def order_stream(self) -> DataFrame:
        return self.table("order_stream")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("prediction_requests")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV export.

    Quotes inside quoted fields are doubled in these exports, so the escape
    character is the quote itself; with Spark's default backslash escape a
    name such as ``"Scissors 5"", Blunt"`` would shift the later columns.
    Quoted fields may hold line breaks, so one task reads a whole file: large
    tables should come as a folder of files.  An empty field is NULL, and ``""``
    is empty text.  Without a schema the types are inferred (an extra pass).
    """
    # The null value is a text that no export holds: with an empty one, "" would be NULL too.
    reader = spark.read.options(header=True, escape='"', multiLine=True, lineSep="\n", nullValue="\x00", emptyValue="")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_name(name: str, namespace: str = DEFAULT_NAMESPACE) -> str:
    return name if "." in name else f"{namespace}.{name}"


def publish_table(
    df: DataFrame,
    name: str,
    namespace: str = DEFAULT_NAMESPACE,
    partition_by: tuple[str, ...] = (),
    bucket_by: tuple[str, ...] = (),
    buckets: int | None = None,
) -> str:
    """Create or replace a catalog table and return its qualified name.

    With ``bucket_by`` the table is bucketed (and sorted) by those columns
    into ``buckets`` buckets (default: the session's shuffle partitions), so
    later joins of tables bucketed alike on those keys need no shuffle.
    Every version is written to a folder of its own and the table is switched to
    it at the end, so results that still read the old version stay valid.  Old
    versions are left for the storage's retention rules to remove.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    qualified = table_name(name, namespace)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if bucket_by:
        # Hash-partitioning by the bucket key first gives each write task
        # exactly one bucket, so the table has one file per bucket.
        df = df.repartition(n, *bucket_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(n, *bucket_by).sortBy(*bucket_by)
    version = uuid.uuid4().hex
    namespace_root, short = _namespace_location(spark, qualified), qualified.rpartition(".")[2]
    staged = f"{qualified}_{version}"
    writer.option("path", f"{namespace_root}/{short}/{version}").saveAsTable(staged)
    if spark.catalog.tableExists(qualified) and not partition_by and _layout(spark, qualified) == _layout(spark, staged):
        # One change of the catalog: at no time is there no table.
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{table_location(spark, staged)}'")
        spark.sql(f"DROP TABLE {staged}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"ALTER TABLE {staged} RENAME TO {qualified}")
    return qualified


def _layout(spark: SparkSession, qualified: str) -> list[tuple]:
    """Columns, partitions and buckets of a table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    names = [r["col_name"] for r in rows]
    end = names.index("# Detailed Table Information")
    return [tuple(r) for r in rows[:end]] + [tuple(r) for r in rows[end:] if r["col_name"] in ("Num Buckets", "Bucket Columns", "Sort Columns")]


def _namespace_location(spark: SparkSession, qualified: str) -> str:
    return spark.catalog.getDatabase(qualified.rpartition(".")[0]).locationUri.rstrip("/")


def table_location(spark: SparkSession, name: str, namespace: str = DEFAULT_NAMESPACE) -> str:
    """Folder of the current version of a table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(name, namespace)}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def read_table(spark: SparkSession, name: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    return spark.table(table_name(name, namespace))


def row_counts(frames: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per frame with its row count, as a single lazy union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def copy_datasets(spark: SparkSession, sources: dict[str, str], target_root: str) -> dict[str, str]:
    """Copy Parquet datasets to another file system or version path.

    Each dataset is rewritten whole below ``target_root`` (replacing an
    earlier copy); schema and rows are kept.  Returns the target paths.
    """
    targets = {}
    for name, path in sources.items():
        target = f"{target_root.rstrip('/')}/{name}"
        write_parquet(spark.read.parquet(path), target)
        targets[name] = target
    return targets


def catalog_inventory(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Tables of a catalog namespace with their row counts."""
    names = sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)
    frames = {n: spark.table(f"{namespace}.{n}") for n in names}
    if not frames:
        schema = "table_name string, row_count bigint"
        return spark.createDataFrame([], schema)
    return row_counts(frames)
