"""Gradient-boosted trees for binary classification, trained and scored with Spark built-ins only.

Uses second-order boosting on histograms of binned features, following Chen and Guestrin, "XGBoost"
(2016). Each tree level takes one aggregation, and only its result, bounded by the depth and bin
count, is collected. The model is embedded as an array literal, so query plans don't grow with it.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.sources.workspace import cached, materialize

_TREE_SCHEMA = "array<struct<value:double,feature:int,threshold:double,lower:int>>"
_QUANTILE_ACCURACY = 1_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. A split's gain must exceed ``min_gain``; ``l2`` regularizes leaf weights."""

    n_trees: int = 12
    depth: int = 4
    n_bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0

    def __post_init__(self) -> None:
        if self.depth < 1 or self.n_bins < 2 or min(self.learning_rate, self.l2) <= 0:
            raise ValueError(
                "trees need a level, two bins, and a positive learning_rate and l2"
            )


class Node(NamedTuple):
    """A tree node: a split if ``feature`` is set, otherwise a leaf that predicts ``value``.

    Rows at or below ``threshold`` go to the child at index ``lower``, the rest to ``lower + 1``.
    """

    value: float = 0.0
    feature: int | None = None
    threshold: float | None = None
    lower: int | None = None


Tree = Sequence[Node]


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _trees_to_column(trees: Sequence[Tree]) -> Column:
    return _json_literal(
        [[node._asdict() for node in tree] for tree in trees], f"array<{_TREE_SCHEMA}>"
    )


def _find_leaf_index(tree: Column, features: Column, depth: int) -> Column:
    """Return the index of the leaf that the feature vector falls into."""

    def descend(node_index: Column, _: Column) -> Column:
        node = tree[node_index]
        is_above = features[node["feature"]] > node["threshold"]
        return F.coalesce(node["lower"] + is_above.cast("int"), node_index)

    return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(0), descend)


@dataclass(frozen=True)
class Forest:
    """A boosted ensemble: the base log odds (``bias``) and trees of at most ``depth`` levels."""

    bias: float
    depth: int
    trees: tuple[Tree, ...] = ()

    def probability(self, features: Column) -> Column:
        """Return the probability of class 1 for an array of non-null doubles."""

        def log_odds(values: Column) -> Column:
            return F.aggregate(
                _trees_to_column(self.trees),
                F.lit(self.bias),
                lambda acc, tree: acc
                + tree[_find_leaf_index(tree, values, self.depth)]["value"],
            )

        # Bind the features to a lambda argument so Spark evaluates them once, not at every node.
        return 1 / (1 + F.exp(-F.transform(F.array(features), log_odds)[0]))


class _Split(NamedTuple):
    gain: float
    feature: int
    threshold: float
    lower_step: float
    upper_step: float


def _iter_candidate_splits(
    feature: int, bins: list[tuple[float, float, float]], l2: float
) -> Iterator[_Split]:
    """Yield a feature's candidate splits from its (edge, residual sum, Hessian sum) bins."""
    total_residual, total_hessian = (math.fsum(sums) for sums in list(zip(*bins))[1:])
    left_residual = left_hessian = 0.0
    for edge, bin_residual, bin_hessian in bins[:-1]:
        left_residual = left_residual + bin_residual
        left_hessian = left_hessian + bin_hessian
        weights = left_residual / (left_hessian + l2), (
            total_residual - left_residual
        ) / (total_hessian - left_hessian + l2)
        gain = (
            left_residual * weights[0]
            + (total_residual - left_residual) * weights[1]
            - total_residual**2 / (total_hessian + l2)
        )
        # Round so that Spark's floating-point summation order can't break ties between splits.
        yield _Split(round(gain, 6), feature, edge, *weights)


def _find_best_splits(
    residuals: DataFrame, tree: Tree, settings: BoostingSettings
) -> dict[int, _Split]:
    """Return each leaf's best split if its gain exceeds ``min_gain``. Ties keep the first split."""
    leaf = _find_leaf_index(
        _trees_to_column([tree])[0], F.col("features"), settings.depth
    ).alias("leaf")
    bin_stats = (
        residuals.select(leaf, "*")
        .select(
            "leaf",
            F.posexplode("features").alias("feature", "edge"),
            "residual",
            "curvature",
        )
        .groupBy("leaf", "feature", "edge")
        .sum("residual", "curvature")
    )
    histograms, best_splits = defaultdict(list), {}
    for leaf_index, feature, *stats in sorted(bin_stats.coalesce(1).collect()):
        histograms[leaf_index, feature].append(stats)
    for (leaf_index, feature), bins in histograms.items():
        for split in _iter_candidate_splits(feature, bins, settings.l2):
            if split.gain > (
                best_splits[leaf_index].gain
                if leaf_index in best_splits
                else settings.min_gain
            ):
                best_splits[leaf_index] = split
    return best_splits


def _grow_tree(residuals: DataFrame, settings: BoostingSettings) -> Tree:
    tree = [Node()]
    for _ in range(settings.depth):
        splits = _find_best_splits(residuals, tree, settings)
        if not splits:
            break
        for leaf_index, split in splits.items():
            tree[leaf_index] = Node(0.0, split.feature, split.threshold, len(tree))
            weights = split.lower_step, split.upper_step
            tree += [Node(settings.learning_rate * weight) for weight in weights]
    return tree


def _bin_features(examples: DataFrame, n_bins: int) -> DataFrame:
    """Round features up to quantile bin edges and count ``n`` and ``positive`` per distinct row."""
    percentiles = [(i + 1) / n_bins for i in range(n_bins)]
    quantiles = F.array_distinct(
        F.percentile_approx("col", percentiles, _QUANTILE_ACCURACY)
    )
    feature_quantiles = (
        examples.select(F.posexplode("features")).groupBy("pos").agg(quantiles)
    )
    edges = [
        feature_edges
        for _, feature_edges in sorted(feature_quantiles.coalesce(1).collect())
    ]
    binned_features = F.zip_with(
        "features",
        _json_literal(edges, "array<array<double>>"),
        lambda value, feature_edges: F.array_min(
            F.filter(feature_edges, lambda edge: edge >= value)
        ),
    )
    counts = F.count("*").alias("n"), F.sum("label").alias("positive")
    return materialize(examples.groupBy(binned_features.alias("features")).agg(*counts))


def fit_forest(
    examples: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> Forest:
    """Train on materialized ``features`` (equal-length arrays of finite doubles) and 0/1 ``label``.

    Stops early when no split exceeds ``min_gain``. With empty input, the model always predicts 0.5.
    """
    with cached(_bin_features(examples, settings.n_bins)) as binned:
        n_rows, n_positive = (
            total or 0 for total in binned.agg(F.sum("n"), F.sum("positive")).first()
        )
        forest = Forest(
            math.log((n_positive + 1) / (n_rows - n_positive + 1)), settings.depth
        )
        probability = F.col("chance")
        for _ in range(settings.n_trees):
            residuals = binned.withColumn(
                "chance", forest.probability(F.col("features"))
            ).select(
                "features",
                (F.col("positive") - F.col("n") * probability).alias("residual"),
                (F.col("n") * probability * (1 - probability)).alias("curvature"),
            )
            tree = _grow_tree(residuals, settings)
            if len(tree) == 1:
                break
            forest = Forest(forest.bias, forest.depth, (*forest.trees, tree))
    return forest
