"""Churn analysis over the full round history, observed through the latest date in the data.

Each analysis first aggregates rounds to about one row per player and day. This bounds per-player
window partitions by the number of calendar days, regardless of how many rounds an account plays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    LEVEL_KEYS,
    ROUND_ORDER_COLS,
    PLAYER_KEYS,
    ROOM_KEYS,
    ROUND_START_COL,
    distinct_rounds,
    is_churn_observable,
    last_round,
    player_days,
    filter_signed_in,
    with_level_keys,
    with_churn_flag,
)
from playtally.functions.conditions import coalesce_zero, ratio
from playtally.functions.rounds import is_win
from playtally.functions.text import short_version
from playtally.operators.calendar import daily_window, last_day
from playtally.operators.joins import join_aggregate
from playtally.operators.ordered import time_slice
from playtally.settings import CHURN_DAYS

HORIZON_DAYS = (1, 3, 7, 14, 28)


def player_day_churn(rounds: DataFrame) -> DataFrame:
    """Return the last round, subsequent inactivity gap and churn flag per player and active day."""
    observation_end = last_day(rounds, ROUND_DATE_COL)
    room_name = F.col("room_stc.name").alias("room_name")
    player_days_df = (
        distinct_rounds(
            filter_signed_in(rounds),
            *PLAYER_KEYS,
            ROUND_DATE_COL,
            ROUND_START_COL,
            room_name,
            "round_result_cd",
        )
        .groupBy(*PLAYER_KEYS, ROUND_DATE_COL)
        .agg(
            F.count("*").alias("total_rounds"),
            last_round("room_name", "round_result_cd").alias("last"),
        )
    )
    return with_churn_flag(player_days_df, observation_end).select(
        *PLAYER_KEYS,
        ROUND_DATE_COL,
        "total_rounds",
        F.col("last.round_uuid").alias("last_round_uuid"),
        "last.room_name",
        "last.round_result_cd",
        "next_dt",
        "days_between",
        F.col("churns").cast("int").alias("churned_d07"),
        is_churn_observable(observation_end).alias("observable"),
    )


def churn_hotspot_levels(rounds: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each app's ``top_n`` levels by how often they were the last played before churn."""
    observation_end = last_day(rounds, ROUND_DATE_COL)
    level_rounds_df = with_level_keys(filter_signed_in(rounds))
    player_days_df = level_rounds_df.groupBy(*PLAYER_KEYS, ROUND_DATE_COL).agg(
        last_round(*ROOM_KEYS, is_win().alias("won")).alias("last")
    )
    rank_window = Window.partitionBy(APP).orderBy(F.desc("churned"), *ROOM_KEYS)
    hotspots_df = (
        with_churn_flag(player_days_df, observation_end)
        .filter(F.col("churns") & F.col("last.room_name").isNotNull())
        .select(APP, "last.*")
        .groupBy(*LEVEL_KEYS)
        .agg(
            F.count("*").alias("churned"), F.count_if("won").alias("churned_after_win")
        )
        .withColumn("level_rank", F.row_number().over(rank_window))
        .filter(F.col("level_rank") <= top_n)
    )
    # Join first so the distinct count only processes rounds from the top-ranked levels.
    return (
        join_aggregate(
            level_rounds_df.filter(is_churn_observable(observation_end)),
            hotspots_df,
            LEVEL_KEYS,
        )
        .groupBy(*hotspots_df.columns)
        .agg(F.count_distinct(ACCOUNT_COL, ROUND_DATE_COL).alias("player_days"))
        .select(
            *LEVEL_KEYS, "level_rank", "player_days", "churned", "churned_after_win"
        )
        .withColumn("churn_rate", ratio("churned", "player_days"))
    )


def churn_horizons(
    rounds: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute daily churn for each inactivity threshold, on the dates where it is observable."""
    observation_end = last_day(rounds, ROUND_DATE_COL)
    horizon_metrics = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            F.count_if(F.col("days_between") > days).alias("churned"),
        )
        for days in horizons
    ]
    return (
        with_churn_flag(player_days(rounds), observation_end)
        .groupBy(APP, ROUND_DATE_COL)
        .agg(F.count("*").alias("dau"), F.array(*horizon_metrics).alias("horizons"))
        .select(APP, ROUND_DATE_COL, "dau", F.inline("horizons"))
        .filter(F.date_add(ROUND_DATE_COL, "horizon_days") <= observation_end)
        .select(APP, ROUND_DATE_COL, "horizon_days", "dau", "churned")
        .withColumn("churn_rate", ratio("churned", "dau"))
    )


def churn_segment_cube(rounds: DataFrame) -> DataFrame:
    """Build a cube of churn and distinct accounts by app, market, payer flag and version.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up dimension, with the app as the
    most significant. Days are pre-aggregated per account because the cube expands rows 16x.
    """
    observation_end = last_day(rounds, ROUND_DATE_COL)
    dimensions = [APP, "market_cd", "payer_ind", "short_app_version_val"]
    version = short_version("application_version_val").alias("short_app_version_val")
    player_days_df = (
        filter_signed_in(rounds)
        .groupBy(*PLAYER_KEYS, ROUND_DATE_COL)
        .agg(last_round("market_cd", "payer_ind", version).alias("last"))
        .select(*PLAYER_KEYS, ROUND_DATE_COL, "last.*")
    )
    return (
        with_churn_flag(player_days_df, observation_end)
        .filter(is_churn_observable(observation_end))
        .groupBy(*dimensions, ACCOUNT_COL)
        .agg(F.count("*").alias("player_days"), F.count_if("churns").alias("churned"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("player_days").alias("player_days"),
            F.count_distinct(ACCOUNT_COL).alias("accounts"),
            F.sum("churned").alias("churned"),
        )
        .select("rolled_up", *dimensions, "player_days", "accounts", "churned")
        .withColumn("churn_rate", ratio("churned", "player_days"))
    )


def end_of_day_losing_streaks(rounds: DataFrame) -> DataFrame:
    """Compute each player's end-of-day losing streak, including losses carried over from prior days.

    Rounds are pre-aggregated per player and time bucket into a round count and a count of losses
    after the bucket's last win. Streaks are then computed from those partial aggregates alone.
    """
    bucket_keys = [*PLAYER_KEYS, ROUND_DATE_COL, "slice"]
    latest_first_window = Window.partitionBy(*bucket_keys).orderBy(
        *map(F.desc, ROUND_ORDER_COLS)
    )
    buckets_df = (
        distinct_rounds(
            filter_signed_in(rounds),
            *PLAYER_KEYS,
            ROUND_DATE_COL,
            ROUND_START_COL,
            is_win().alias("won"),
        )
        .withColumn("slice", time_slice(rounds.sparkSession, ROUND_START_COL))
        .withColumn("up_to_a_win", F.bool_or("won").over(latest_first_window))
        .groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("played"),
            F.count_if(~F.col("up_to_a_win")).alias("trailing"),
        )
    )
    player_window = Window.partitionBy(*PLAYER_KEYS).orderBy(ROUND_DATE_COL, "slice")
    last_win_position = F.when(
        F.col("trailing") < F.col("played"), F.col("so_far") - F.col("trailing")
    )
    return (
        buckets_df.withColumn("so_far", F.sum("played").over(player_window))
        .withColumn(
            "streak",
            F.col("so_far")
            - coalesce_zero(F.max(last_win_position).over(player_window)),
        )
        .groupBy(*PLAYER_KEYS, ROUND_DATE_COL)
        .agg(F.max_by("streak", "slice").alias("losing_streak"))
    )


def churn_by_losing_streak(rounds: DataFrame) -> DataFrame:
    """Compute churn rate by app and end-of-day losing streak length."""
    observation_end = last_day(rounds, ROUND_DATE_COL)
    return (
        with_churn_flag(end_of_day_losing_streaks(rounds), observation_end)
        .filter(is_churn_observable(observation_end))
        .groupBy(APP, "losing_streak")
        .agg(F.count("*").alias("player_days"), F.count_if("churns").alias("churned"))
        .withColumn("churn_rate", ratio("churned", "player_days"))
    )


def cross_game_migration(rounds: DataFrame) -> DataFrame:
    """Compute how often churn from one app is followed by activity in another within a week.

    Each active date is exploded into candidate churn dates back to the player's previous active
    date, capped at a week. An equi-join then matches a churn event exactly once per destination
    app, on the first active date after the churn.
    """
    player_days_df = player_days(rounds)
    churn_events_df = (
        with_churn_flag(player_days_df, last_day(rounds, ROUND_DATE_COL))
        .filter("churns")
        .select(
            ACCOUNT_COL,
            F.col(APP).alias("from_application_cd"),
            F.col(ROUND_DATE_COL).alias("churn_dt"),
        )
    )
    candidate_churn_dates = F.sequence(
        F.greatest("previous_dt", F.date_sub(ROUND_DATE_COL, CHURN_DAYS)),
        F.date_sub(ROUND_DATE_COL, 1),
    )
    destinations_df = player_days_df.withColumn(
        "previous_dt",
        F.lag(ROUND_DATE_COL).over(daily_window(PLAYER_KEYS, ROUND_DATE_COL)),
    ).select(
        ACCOUNT_COL,
        F.col(APP).alias("to_application_cd"),
        F.col("previous_dt").isNull().alias("first_time"),
        F.explode(candidate_churn_dates).alias("churn_dt"),
    )
    churn_counts_df = churn_events_df.groupBy("from_application_cd").agg(
        F.count("*").alias("churned")
    )
    return (
        churn_events_df.join(destinations_df, [ACCOUNT_COL, "churn_dt"])
        .groupBy("from_application_cd", "to_application_cd")
        .agg(
            F.count("*").alias("moves"),
            F.count_if("first_time").alias("first_time_moves"),
        )
        .join(churn_counts_df, "from_application_cd")
        .withColumn("move_share", ratio("moves", "churned"))
    )
