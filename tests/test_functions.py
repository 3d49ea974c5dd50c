"""Column functions against plain-Python versions of the same rules."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from basketry.functions.columns import day_name, key_hash, parse_int_id


def test_key_hash_matches_python_md5(spark):
    keys = [(u, p) for u in (1, 7, 123456789012) for p in (0, 24, 49999)]
    df = spark.createDataFrame(keys, "user_id long, product_id long")
    got = {(r[0], r[1]): r[2] for r in df.select("user_id", "product_id", key_hash("split", 42, "user_id", "product_id")).collect()}
    for u, p in keys:
        want = int(hashlib.md5(f"split:42:{u}:{p}".encode()).hexdigest()[:8], 16) / 2**32
        assert got[(u, p)] == want


def test_parse_int_id_never_raises(spark):
    # Made-up catalogue texts covering the defects of CSV-inferred ids.
    texts = ["12", " 80", "20 ", "n/a", ' Value" Pack', None, "", "7.5", "99999999999", "-3", "+4", "\t5\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_id("t")).collect()]
    assert got == [12, 80, 20, None, None, None, None, None, None, -3, 4, 5]


def test_day_name(spark):
    df = spark.range(-1, 8).select(F.col("id").cast("int").alias("d"))
    got = [r[0] for r in df.select(day_name("d")).orderBy(F.col("d")).collect()]
    assert got == [None, "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", None]
