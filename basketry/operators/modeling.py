"""MLlib models of reorder probability and the statistics around them."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.schemas import FEATURES


def assembler(cols: Sequence[str] = FEATURES, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="keep")


def assemble(df: DataFrame, cols: Sequence[str] = FEATURES, keys: Sequence[str] = ("user_id", "product_id", "label")) -> DataFrame:
    """Keys and the features packed, in model order, as an array of doubles."""
    vec = assembler(cols).transform(df.select(*keys, *cols))
    return vec.select(*keys, vector_to_array("features").alias("features"))


@dataclass(frozen=True)
class ModelSpec:
    """A named classifier configuration."""

    name: str
    kind: str  # 'gbt', 'forest' or 'logistic'
    rounds: int = 50
    max_depth: int = 5
    step_size: float = 0.1
    min_instances: int = 1
    reg_param: float = 0.0
    seed: int = 42

    def estimator(self):
        if self.kind == "gbt":
            return GBTClassifier(
                featuresCol="features", labelCol="label", maxIter=self.rounds, maxDepth=self.max_depth,
                stepSize=self.step_size, minInstancesPerNode=self.min_instances, seed=self.seed,
            )
        if self.kind == "forest":
            return RandomForestClassifier(
                featuresCol="features", labelCol="label", numTrees=self.rounds, maxDepth=self.max_depth,
                minInstancesPerNode=self.min_instances, seed=self.seed,
            )
        if self.kind == "logistic":
            return LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=self.rounds, regParam=self.reg_param)
        raise ValueError(f"unknown model kind {self.kind!r}")

    def pipeline(self, cols: Sequence[str] = FEATURES) -> Pipeline:
        stages = [assembler(cols)]
        if self.kind == "logistic":
            stages.append(StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True))
        stages.append(self.estimator())
        return Pipeline(stages=stages)


# The model configurations compared: gradient-boosted trees with 50 rounds, three
# boosted presets (200 rounds; 100 rounds grown deep as leaf-wise boosters
# do; 100 rounds depth-wise with a larger step), a 100-tree forest and a
# logistic regression on standardised features.
GBT = ModelSpec("gbt", "gbt", rounds=50, max_depth=5, step_size=0.1)
BOOSTED_PRESETS = (
    ModelSpec("trees_200", "gbt", rounds=200, max_depth=5, step_size=0.1),
    ModelSpec("trees_100_leafwise", "gbt", rounds=100, max_depth=8, step_size=0.1, min_instances=20),
    ModelSpec("trees_100_depthwise", "gbt", rounds=100, max_depth=6, step_size=0.3),
)
FOREST = ModelSpec("forest", "forest", rounds=100, max_depth=8)
LOGISTIC = ModelSpec("logistic", "logistic", rounds=100)


def fit(spec: ModelSpec, train: DataFrame, cols: Sequence[str] = FEATURES) -> PipelineModel:
    return spec.pipeline(cols).fit(train)


def predict(model: PipelineModel, df: DataFrame, keys: Sequence[str] = ("user_id", "product_id", "label")) -> DataFrame:
    """Probability of label 1 and the hard prediction (probability > 0.5)."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select(*keys, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def timed_fit(spec: ModelSpec, train: DataFrame, cols: Sequence[str] = FEATURES) -> tuple[PipelineModel, float]:
    start = time.perf_counter()
    model = fit(spec, train, cols)
    return model, time.perf_counter() - start


def standardize(df: DataFrame, cols: Sequence[str] = FEATURES, split: str = "split", keys: Sequence[str] = ("user_id", "product_id")) -> DataFrame:
    """Long-format z-scores of every feature using 'train'-side statistics.

    Means and population deviations come from one aggregate over the train
    rows, attached as a single scalar subquery.  z is NULL when the deviation
    is 0.
    """
    train = df.where(F.col(split) == "train")
    stats = train.agg(
        F.struct(
            *[F.avg(F.col(c).cast("double")).alias(f"{c}__mean") for c in cols],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd") for c in cols],
        ).alias("s")
    ).scalar()
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.try_divide(F.col(c).cast("double") - stats[f"{c}__mean"], F.when(stats[f"{c}__sd"] != 0, stats[f"{c}__sd"])).alias("z"),
            )
            for c in cols
        ]
    )
    return df.select(*keys, split, F.inline(rows))


def feature_correlations(df: DataFrame, cols: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    """Absolute Pearson correlation of each feature with the label, ranked.

    Population formulas; NULL without error when either side is constant.
    Rank 1 is the strongest; NULLs rank last; ties go by feature name.
    """
    y = F.col(label).cast("double")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        den = F.stddev_pop(x) * F.stddev_pop(y)
        aggs.append(F.abs(F.try_divide(F.covar_pop(x, y), F.when(den != 0, den))).alias(c))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("abs_correlation")) for c in cols])
    long = wide.select(F.inline(rows))
    w = Window.orderBy(F.col("abs_correlation").desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w))


def constant_baseline(test: DataFrame, label: str = "label") -> DataFrame:
    """Accuracy of always predicting a reorder: the positive share."""
    return test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.col(label).cast("double")).alias("accuracy"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
