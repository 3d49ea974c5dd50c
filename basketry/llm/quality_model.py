"""Document quality by gradient-boosted trees over document statistics.

The trees are grown on histograms: every statistic is cut into at most 64 bins,
and a split is chosen from the gradient sums of the bins.  All trees are complete
and have the same depth, so they are stored as flat arrays and a batch of
documents walks down all of them with numpy indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is fitted on at most: it bounds what is sent
# to the driver (about 3 MB) and broadcast (the sample's ids).
MAX_TRAINING_DOCS = 20_000

STATISTICS = (
    "log_bytes", "lower", "upper", "digit", "space", "line_end", "markup", "stop", "call", "other", "non_ascii",
    "log_words", "mean_word", "long_words", "distinct_words", "echoes", "distinct_lines", "mean_line", "short_lines",
)

# Class of each byte: the ten shares of STATISTICS from "lower" to "non_ascii".
_KIND = np.full(256, 8, np.uint8)
for _n, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b"#*$%&|<>", b".,;:", b"!?")):
    _KIND[list(_chars)] = _n
_KIND[128:] = 9


def statistics(text: str | None) -> list[float]:
    """The numbers a document is judged by; an empty or null text gives zeros."""
    data = (text or "").encode()
    if not data:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=10) / len(data)
    words, lines = data.split(), data.split(b"\n")
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    n = max(1, len(words))
    return [
        np.log1p(len(data)), *shares, np.log1p(len(words)), lengths.mean(), (lengths > 15).mean(),
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)), sum(len(line) < 20 for line in lines) / len(lines),
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees as arrays: node k has its children at 2k + 1 and 2k + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # as feature; a larger value goes right
    leaf: np.ndarray  # trees x leaves
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(x), self.base)
        rows, depth = np.arange(len(x)), int(np.log2(self.leaf.shape[1])) if len(self.leaf) else 0
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, l2: float = 2.0) -> BoostedTrees:
    """Boosts trees for the logistic loss.  With one class only, or no rows, the
    model has no trees and gives the (smoothed) share of ones."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner, n_features = 2**depth - 1, x.shape[1]
    if len(set(y.tolist())) < 2:
        return BoostedTrees(np.empty((0, inner), np.int64), np.empty((0, inner)), np.empty((0, inner + 1)), base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T, strict=True)])
    score = np.full(len(y), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            slot = (node - first) * bins
            best = np.full(width, 1e-6)
            cut_at = np.full(width, bins)
            for f in range(n_features):
                g = np.bincount(slot + binned[f], gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(slot + binned[f], weight, width * bins).reshape(width, bins).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
                gain[:, len(cuts[f]) :] = 0
                gain[(h < 1) | (all_h - h < 1)] = 0
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[better, at[better]]
                feature[first : first + width][better] = f
                cut_at[better] = at[better]
                threshold[first : first + width][better] = cuts[f][at[better]]
            own = node - first
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(y))] > cut_at[own])
        end = node - inner
        leaf = rate * np.bincount(end, gradient, inner + 1) / (np.bincount(end, weight, inner + 1) + l2)
        score += leaf[end]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(leaves), base)


def _statistics_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measure(text)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_docs: int = MAX_TRAINING_DOCS) -> BoostedTrees:
    """Learns ``label`` (0 or 1) of labelled documents (``doc_id`` and the label).

    At most ``max_docs`` of them are used, picked by a hash of the id.  Null
    labels and ids are left out; ids with both labels count by the majority.  Of
    documents with one id, that of the smallest text hash is used.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("double").alias("_y"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    measured = found.select("doc_id", F.xxhash64("text").alias("hash"), _statistics_column(F.col("text")).alias("x"), "_y")
    single = measured.groupBy("doc_id").agg(F.min(F.struct("hash", "x", "_y")).alias("d")).select("doc_id", "d.x", "d._y")
    rows = single.toPandas().sort_values("doc_id", kind="stable")
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(x, rows["_y"].to_numpy(float))


def score(text: Column, model: BoostedTrees) -> Column:
    """Column expression: the probability that a text has label 1 (null: as empty)."""

    @F.arrow_udf("double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.array([statistics(t.as_py()) for t in texts], float).reshape(-1, len(STATISTICS))
            yield pa.array(model.predict(x))

    return judge(text)
