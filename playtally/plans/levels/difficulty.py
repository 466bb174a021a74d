"""Level difficulty metrics, both absolute and relative to nearby levels."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.lookups import with_lookup_order
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    LEVEL_KEYS,
    distinct_rounds,
    filter_named_levels,
)
from playtally.functions.conditions import holds, ratio, sum_if, to_wide_decimal
from playtally.functions.rounds import ATTEMPT_LIMIT, is_win, is_on_main_path
from playtally.operators.quantiles import (
    lower_quantile,
    build_ranked_histogram,
    weighted_mean,
)

# A win is close if at most this many moves were left.
CLOSE_WIN_MOVES = 2


def level_difficulty(rounds: DataFrame) -> DataFrame:
    """Compute the player count, win rate, attempts to win and close wins per level."""
    named_level_rounds = filter_named_levels(rounds)
    is_plausible_win = is_win() & (F.col("attempt_num") < ATTEMPT_LIMIT)
    is_close_win = is_win() & holds(
        F.col("round_moves_stc.remaining").between(0, CLOSE_WIN_MOVES)
    )
    outcomes = distinct_rounds(
        named_level_rounds,
        *LEVEL_KEYS,
        F.when(is_plausible_win, F.col("attempt_num")).alias("attempts"),
        is_win().alias("won"),
        is_close_win.alias("close"),
    )
    player_counts = named_level_rounds.groupBy(*LEVEL_KEYS).agg(
        F.count_distinct(ACCOUNT_COL).alias("players")
    )
    return (
        build_ranked_histogram(
            outcomes, LEVEL_KEYS, "attempts", also_by=["won", "close"]
        )
        .groupBy(*LEVEL_KEYS)
        .agg(
            F.sum("weight").alias("total_rounds"),
            sum_if(F.col("won"), "weight").alias("wins"),
            weighted_mean("attempts").alias("mean_attempts_to_win"),
            lower_quantile("attempts").alias("median_attempts_to_win"),
            sum_if(F.col("close"), "weight").alias("close_wins"),
        )
        .join(player_counts, list(LEVEL_KEYS))
        .select(
            *LEVEL_KEYS,
            "total_rounds",
            "players",
            "wins",
            ratio("wins", "total_rounds").alias("win_rate"),
            "mean_attempts_to_win",
            "median_attempts_to_win",
            "close_wins",
        )
    )


def difficulty_spikes(
    rounds: DataFrame,
    levels: DataFrame,
    window_radius: int = 5,
    min_rounds: int = 20,
    threshold: Fraction = Fraction(2, 3),
) -> DataFrame:
    """Flag main-path levels whose win rate is below ``threshold`` times that of nearby levels.

    Nearby levels are those within ``window_radius`` positions on either side.
    """
    main_path_rounds = with_lookup_order(rounds, levels).filter(
        is_on_main_path(F.col("lookup_order"))
    )
    outcomes = distinct_rounds(
        main_path_rounds,
        APP,
        F.col("lookup_order").alias("room_order"),
        is_win().alias("won"),
    )
    nearby_window = (
        Window.partitionBy(APP)
        .orderBy("room_order")
        .rangeBetween(-window_radius, window_radius)
    )
    has_min_rounds = F.least("total_rounds", "nearby_rounds") >= min_rounds
    is_below_threshold = (
        to_wide_decimal("wins") * F.col("nearby_rounds") * threshold.denominator
        < to_wide_decimal("nearby_wins") * F.col("total_rounds") * threshold.numerator
    )
    return (
        outcomes.groupBy(APP, "room_order")
        .agg(F.count("*").alias("total_rounds"), F.count_if("won").alias("wins"))
        .withColumn(
            "nearby_rounds",
            F.sum("total_rounds").over(nearby_window) - F.col("total_rounds"),
        )
        .withColumn("nearby_wins", F.sum("wins").over(nearby_window) - F.col("wins"))
        .select(
            APP,
            "room_order",
            "total_rounds",
            ratio("wins", "total_rounds").alias("win_rate"),
            "nearby_rounds",
            ratio("nearby_wins", "nearby_rounds").alias("nearby_win_rate"),
            (has_min_rounds & is_below_threshold).alias("is_spike"),
        )
    )
