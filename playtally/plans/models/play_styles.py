"""Cluster players by play frequency, intensity, win rate and payer status."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ROUND_DATE_COL,
    PLAYER_KEYS,
    distinct_rounds,
    filter_signed_in,
)
from playtally.functions.rounds import is_win
from playtally.functions.segments import is_payer
from playtally.plans.models.fitting import standardize_features
from playtally.sources.workspace import materialize


def player_habits(rounds: DataFrame) -> DataFrame:
    """Return each player's active days, rounds per day, win rate and share of rounds as a payer."""
    deduped_rounds = distinct_rounds(
        filter_signed_in(rounds),
        *PLAYER_KEYS,
        ROUND_DATE_COL,
        is_win().alias("won"),
        is_payer().alias("paying"),
    )
    return deduped_rounds.groupBy(*PLAYER_KEYS).agg(
        F.count_distinct(ROUND_DATE_COL).alias("active_days"),
        (F.count("*") / F.count_distinct(ROUND_DATE_COL)).alias("rounds_per_day"),
        (F.count_if("won") / F.count("*")).alias("win_rate"),
        (F.count_if("paying") / F.count("*")).alias("payer_share"),
    )


def cluster_players(
    rounds: DataFrame, num_segments: int = 5, starts: int = 2, max_iterations: int = 50
) -> DataFrame:
    """Assign each player a ``segment`` using the lowest-cost model from ``starts`` k-means runs.

    Active days and rounds per day are log-transformed, and all four features are standardized so
    they have equal weight. Warn if the best run reaches ``max_iterations``.
    """
    players = materialize(player_habits(rounds))
    if players.isEmpty():
        return players.withColumn("segment", F.lit(0))
    features = {
        "frequency": F.log("active_days"),
        "intensity": F.log("rounds_per_day"),
        "success": F.col("win_rate"),
        "paying": F.col("payer_share"),
    }
    feature_vector = array_to_vector(
        F.array(*standardize_features(players, features).values())
    )
    assembled_df = players.withColumn("features", feature_vector)
    k_means = KMeans(
        k=num_segments, predictionCol="segment", maxIter=max_iterations, tol=0.005
    )
    models = [k_means.setSeed(seed).fit(assembled_df) for seed in range(starts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        warnings.warn(f"k-means stopped at its limit of {max_iterations} iterations")
    return best_model.transform(assembled_df).drop("features")
