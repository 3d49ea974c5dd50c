"""The feature pipeline as lazy frames over one set of source tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import features as feat
from basketry.operators import joins
from basketry.operators.cleaning import history_lines, model_ready
from basketry.session import stored, stored_by
from basketry.sources.tables import Sources


@dataclass
class FeaturePipeline:
    """User, product and pair features, candidates, labels and training set.

    Each property is one lazy plan, so a job that needs only the product
    features never touches the others.  Only those that join several features
    first store the (user, product) aggregate behind all of them.
    """

    src: Sources
    materialized: bool = False

    @classmethod
    def at(cls, spark: SparkSession, base: str) -> FeaturePipeline:
        return cls(Sources(spark, base))

    def with_materialized_pairs(self) -> FeaturePipeline:
        """Store the (user, product) aggregate that several outputs share, once."""
        if not self.materialized:
            self.__dict__["history_stats"] = stored_by(self.history_stats, "user_id")
            self.materialized = True
        return self

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct known prior lines with user, eval_set and order number."""
        return history_lines(self.src.orders, self.src.prior)

    @cached_property
    def train_lines(self) -> DataFrame:
        return history_lines(self.src.orders, self.src.train)

    @cached_property
    def user_features(self) -> DataFrame:
        return feat.user_features(self.src.orders, self.history_stats, self.src.products)

    @cached_property
    def history_stats(self) -> DataFrame:
        return feat.history_stats(self.src.orders, self.src.prior)

    @property
    def pair_stats(self) -> DataFrame:
        return self.history_stats.where("product_id is not null")

    @cached_property
    def product_features(self) -> DataFrame:
        return feat.product_features_from_pairs(self.pair_stats)

    @cached_property
    def product_table(self) -> DataFrame:
        """The product features, stored: the planner then knows how small they are, and
        sends them to the pairs instead of shuffling all pairs by product."""
        return stored(self.with_materialized_pairs().product_features)

    @cached_property
    def up_features(self) -> DataFrame:
        return feat.user_product_features(self.pair_stats, feat.user_order_stats(self.src.orders))

    @cached_property
    def candidates(self) -> DataFrame:
        return joins.candidate_pairs(self.lines)

    @cached_property
    def bought_next(self) -> DataFrame:
        return self.train_lines.select("user_id", "product_id").distinct()

    @cached_property
    def labels(self) -> DataFrame:
        """Keys and label of every training candidate, without the features.

        The pair aggregate has one row per candidate, so jobs that need only
        keys and labels skip the feature joins.
        """
        return joins.label_candidates(self.pair_stats.select("user_id", "product_id"), self.bought_next)

    @cached_property
    def training_set(self) -> DataFrame:
        pipe = self.with_materialized_pairs()
        return joins.training_set_from_pairs(pipe.up_features, pipe.bought_next, pipe.user_features, pipe.product_table)

    @cached_property
    def model_ready(self) -> DataFrame:
        return model_ready(self.training_set)

    @cached_property
    def next_basket(self) -> DataFrame:
        pipe = self.with_materialized_pairs()
        return joins.next_basket_features(pipe.train_lines, pipe.user_features, pipe.product_table, pipe.up_features)
