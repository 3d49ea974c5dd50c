"""Splits, ranks, metrics and models checked against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import tempfile
from basketry.operators import modeling as mdl
from basketry.operators import sampling as smp
from basketry.operators.cleaning import impute_median


def _h(purpose, u, p):
    return int(hashlib.md5(f"{purpose}:42:{u}:{p}".encode()).hexdigest()[:8], 16) / 2**32


def test_stratified_split_is_exact(spark):
    rnd = random.Random(7)
    rows = [(u, p, int(rnd.random() < 0.3)) for u in range(40) for p in range(rnd.randint(1, 30))]
    df = spark.createDataFrame(rows, "user_id long, product_id long, label int")
    got = {(r.user_id, r.product_id): r.split for r in smp.stratified_split(df, buckets=8).collect()}
    for label in (0, 1):
        mine = sorted((_h("strat", u, p), u, p) for u, p, y in rows if y == label)
        take = int(len(mine) * 0.2 + 0.5)
        for i, (_, u, p) in enumerate(mine):
            assert got[(u, p)] == ("test" if i < take else "train")


def test_median_of_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (3.0,), (3.0,), (None,)], "x double")
    assert sorted(r.x for r in impute_median(df, ["x"]).collect()) == [1.0, 1.0, 2.0, 3.0, 3.0]


def test_constant_feature_correlates_as_null(spark):
    df = spark.createDataFrame([(1, 5.0, 0.0), (0, 5.0, 1.0), (1, 5.0, 2.0)], "label int, a double, b double")
    got = {r.feature: (r.abs_correlation, r["rank"]) for r in mdl.feature_correlations(df, ["a", "b"]).collect()}
    assert got["a"] == (None, 2) and got["b"][1] == 1
