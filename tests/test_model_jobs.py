"""Laws of the model jobs on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from basketry.plans import training as tr
from tests.oracle import data_dir


def test_round_trip_is_exact_and_scores_rank(spark):
    base = data_dir("sf0.001")
    pairs = tr.model_round_trip(spark, base)
    assert pairs.count() > 0
    assert pairs.where(F.col("probability_before") != F.col("probability_after")).count() == 0
    ranked = tr.score_candidates_batch(spark, base)
    gaps = ranked.groupBy("user_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert gaps.where(F.col("m") != F.col("n")).count() == 0
