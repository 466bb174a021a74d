"""Rate players and levels jointly, so that skilled players don't make late levels look easy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    APP,
    LEVEL_KEYS,
    PLAYER_KEYS,
    ROOM_KEYS,
    distinct_rounds,
    filter_named_levels,
    filter_signed_in,
)
from playtally.functions.rounds import is_win
from playtally.operators.joins import union_by_name
from playtally.sources.workspace import IterativeMaterializer, cached, materialize

# Regularization strength: shrinks each effect towards 0, like adding this many average-outcome rounds.
PRIOR_ROUNDS = 10


def _init_level_ratings(player_level_stats: DataFrame) -> DataFrame:
    app_window = Window.partitionBy(APP)
    return (
        player_level_stats.groupBy(*LEVEL_KEYS)
        .agg(F.sum("played").alias("total_rounds"), F.sum("wins").alias("wins"))
        .select(
            *LEVEL_KEYS,
            (
                F.sum("wins").over(app_window) / F.sum("total_rounds").over(app_window)
            ).alias("app_win_rate"),
            F.lit(0.0).alias("effect"),
        )
    )


def _with_player_effects(
    player_level_stats: DataFrame, level_ratings: DataFrame
) -> DataFrame:
    """Add the best-fit ``player_effect``, holding each level's ``effect`` fixed."""
    player_window = Window.partitionBy(*PLAYER_KEYS)
    residual = F.col("wins") - F.col("played") * (
        F.col("app_win_rate") + F.col("effect")
    )
    return (
        player_level_stats.join(
            level_ratings.select(*LEVEL_KEYS, "app_win_rate", "effect"),
            list(LEVEL_KEYS),
        )
        .withColumn("player_rounds", F.sum("played").over(player_window))
        .withColumn(
            "player_effect",
            F.sum(residual).over(player_window)
            / (F.col("player_rounds") + PRIOR_ROUNDS),
        )
    )


def _refit_levels(player_level_stats: DataFrame, level_ratings: DataFrame) -> DataFrame:
    """Run one ALS iteration: fit the player effects, then solve for each level's ``best_effect``."""
    round_count = F.col("played")
    residual = F.col("wins") - round_count * (
        F.col("app_win_rate") + F.col("player_effect")
    )
    return (
        _with_player_effects(player_level_stats, level_ratings)
        .groupBy(*LEVEL_KEYS, "app_win_rate", "effect")
        .agg(
            F.sum(round_count).alias("total_rounds"),
            (F.sum(residual) / (F.sum(round_count) + PRIOR_ROUNDS)).alias(
                "best_effect"
            ),
        )
    )


def fit_level_skill_ratings(
    rounds: DataFrame, tolerance: float = 0.001, max_iterations: int = 200
) -> DataFrame:
    """Model wins as the app's win rate plus a player ``effect`` and a level ``effect``.

    A positive effect indicates a strong player or an easy level. The model is a ridge regression
    fitted by alternating least squares (ALS) until no effect changes by more than ``tolerance``.
    Rounds are aggregated to one row per player and level and partitioned by player once, so each
    iteration shuffles only the per-level aggregates.
    """
    valid_rounds = filter_named_levels(filter_signed_in(rounds))
    player_level_stats = materialize(
        distinct_rounds(valid_rounds, *PLAYER_KEYS, *ROOM_KEYS, is_win().alias("won"))
        .groupBy(*PLAYER_KEYS, *ROOM_KEYS)
        .agg(F.count("*").alias("played"), F.count_if("won").alias("wins"))
    )
    materializer = IterativeMaterializer()
    level_ratings = materializer.store(_init_level_ratings(player_level_stats))
    # Spark doesn't resize cached partitions, so reuse the file count it chose when materializing.
    num_partitions = max(len(player_level_stats.inputFiles()), 1)
    with cached(
        player_level_stats.repartition(
            num_partitions, *PLAYER_KEYS
        ).sortWithinPartitions(*PLAYER_KEYS)
    ) as partitioned_stats:
        for _ in range(max_iterations):
            level_ratings = materializer.store(
                _refit_levels(partitioned_stats, level_ratings)
            )
            if level_ratings.filter(
                F.abs(F.col("best_effect") - F.col("effect")) > tolerance
            ).isEmpty():
                break
            level_ratings = level_ratings.withColumn("effect", F.col("best_effect"))
        else:
            raise RuntimeError(
                f"the ratings haven't settled after {max_iterations} sweeps"
            )

    player_ratings = (
        _with_player_effects(player_level_stats, level_ratings)
        .groupBy(*PLAYER_KEYS, "app_win_rate")
        .agg(
            F.sum("played").alias("total_rounds"),
            F.max("player_effect").alias("effect"),
        )
        .withColumn("kind", F.lit("player"))
    )
    return union_by_name(
        player_ratings, level_ratings.withColumn("kind", F.lit("level"))
    ).select("kind", *PLAYER_KEYS, *ROOM_KEYS, "total_rounds", "app_win_rate", "effect")
