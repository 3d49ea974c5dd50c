"""Datasets that are replaced or extended in one step.

A version is a folder of its own.  It counts only once its name is in the log of
commits, a single small file written last.  So readers see all tables of a version or
none, a failed run changes nothing, and results that are open on an old version stay
readable.  The storage's retention rules remove old folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a dataset was written to ``path``, on any storage that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file of the Parquet datasets changes."""
    files = spark.read.parquet(paths[0]).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    for path in paths[1:]:
        files = files.unionByName(spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"))
    total = files.distinct().agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return f"{int(total or 0) % (1 << 64):016x}"


def check_keys(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raises ValueError if a key occurs twice."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(F.sum(F.col("n") - 1)).first()[0]
    if repeated:
        raise ValueError(f"{name}: {repeated} rows repeat a key; nothing was published")


@dataclass
class Versions:
    """Versions of a dataset of several tables below one folder."""

    spark: SparkSession
    root: str

    def committed(self) -> list[str]:
        """Folders of all versions that count, oldest first."""
        log = f"{self.root}/commits"
        if not has_files(self.spark, log):
            return []
        rows = self.spark.read.schema("number long, version string").parquet(log).orderBy("number", "version").collect()
        return [f"{self.root}/{row.version}" for row in rows]

    def commit(self, folder: str) -> None:
        row = [(len(self.committed()), folder.rpartition("/")[2])]
        self.spark.createDataFrame(row, "number long, version string").coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def new_folder(self) -> str:
        return f"{self.root}/{uuid.uuid4().hex}"

    def publish(self, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] | None = None) -> str:
        """Writes the tables as a new version and returns its folder.

        Tables with ``keys`` are sorted by them, so that a filter on the first key skips
        most of a file, and no key may occur twice.  All are written and checked before
        the new version counts.
        """
        folder = self.new_folder()
        for name, df in tables.items():
            key = (keys or {}).get(name, ())
            if key:
                df = df.repartitionByRange(*key).sortWithinPartitions(*key)
            df.write.option("parquet.block.size", 16 << 20).parquet(f"{folder}/{name}")
            if key:
                check_keys(self.spark.read.parquet(f"{folder}/{name}"), key, name)
        self.commit(folder)
        return folder

    def read(self, name: str, folder: str | None = None) -> DataFrame:
        """A table of the given version, or of the newest one."""
        return self.spark.read.parquet(f"{folder or self.committed()[-1]}/{name}")
