"""Tests that model fitting warns when it reaches the iteration limit."""

import pytest
from pyspark.sql import functions as F

from playtally.plans.models.fitting import fit_logistic_probability
from playtally.plans.models.play_styles import cluster_players
from playtally.sources.telemetry import read_tables


def test_logistic_regression_warns_only_at_iteration_limit(spark, recwarn):
    df = spark.range(200)
    features = {"size": F.col("id"), "parity": F.col("id") % 2}
    label = F.col("id") + F.col("id") % 7 * 20 > 150
    fit_logistic_probability(df, features, label)
    assert not [warning for warning in recwarn if "iterations" in str(warning.message)]
    with pytest.warns(UserWarning, match="limit of 2 iterations"):
        fit_logistic_probability(df, features, label, max_iterations=2)


def test_kmeans_warns_at_iteration_limit(spark, tiny_dir):
    with pytest.warns(UserWarning, match="k-means stopped"):
        cluster_players(
            *read_tables(spark, tiny_dir, "rounds"), starts=1, max_iterations=1
        )
