"""The daily churn table: active and churned players by each day's last round."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.lookups import with_lookup_order
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    PLAYER_KEYS,
    inactivity_gap,
    last_round,
    filter_signed_in,
    with_churn_flag,
)
from playtally.functions.conditions import ratio
from playtally.functions.rounds import content_class, resolve_level_order, moves_bucket
from playtally.functions.text import is_one_of, short_version
from playtally.functions.timestamps import timestamp_literal
from playtally.operators.calendar import daily_window
from playtally.settings import CHURN_DAYS, CHURN_FAMILIES, CHURN_LOOKBACK_DAYS


def filter_to_lookback(
    rounds: DataFrame, process_date: date, lookback_days: int = CHURN_LOOKBACK_DAYS
) -> DataFrame:
    """Filter rounds to the process date and the preceding ``lookback_days`` days."""
    return rounds.filter(
        F.col(ROUND_DATE_COL).between(
            process_date - timedelta(days=lookback_days), process_date
        )
    )


def filter_to_families(
    rounds: DataFrame, families: Sequence[str] = CHURN_FAMILIES
) -> DataFrame:
    """Filter to rounds whose own ``application_family_name`` matches one of ``families``."""
    return rounds.filter(is_one_of("application_family_name", families))


def last_round_per_day(rounds: DataFrame) -> DataFrame:
    """Return the last round per account, app and day. Rounds with no account ID group as one."""
    last_round_struct = last_round(
        "application_family_name",
        "market_cd",
        "room_stc",
        "application_version_val",
        "round_result_cd",
        F.col("round_moves_stc.remaining").alias("moves_remaining"),
        "payer_ind",
    )
    return (
        rounds.groupBy(*PLAYER_KEYS, ROUND_DATE_COL)
        .agg(last_round_struct.alias("last"))
        .select(*PLAYER_KEYS, ROUND_DATE_COL, "last.*")
    )


def churn_by_dimensions(
    player_days: DataFrame, levels: DataFrame, process_date: date
) -> DataFrame:
    """Aggregate player-days with a ``churns`` flag by their last round's level and segment."""
    lookup_order = F.col("lookup_order")
    return (
        with_lookup_order(player_days, levels).groupBy(
            F.lit(process_date).alias("date_to_process"),
            ROUND_DATE_COL,
            APP,
            F.col("application_family_name").alias("application_family"),
            "market_cd",
            F.col("room_stc.location").alias("room_location"),
            F.col("room_stc.name").alias("room_name"),
            resolve_level_order(lookup_order, F.col("room_stc.order")).alias(
                "room_order"
            ),
            content_class(lookup_order).alias("main_content_ind"),
            short_version("application_version_val").alias("short_app_version_val"),
            "round_result_cd",
            moves_bucket(F.col("moves_remaining")).alias("moves_remaining_group"),
            "payer_ind",
        )
        # An account has one row per app and date, so a plain count is already distinct.
        .agg(
            F.count(ACCOUNT_COL).alias("dau"), F.count_if("churns").alias("d7_churned")
        )
    )


def churn_report(
    rounds: DataFrame,
    levels: DataFrame,
    process_date: date,
    families: Sequence[str] = CHURN_FAMILIES,
    lookback_days: int = CHURN_LOOKBACK_DAYS,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Count active and churned players per day by the last round's level, result and segment.

    The last ``churn_days`` dates always show zero churn because their inactivity window is still
    open. Rounds are reduced to one per player-day before the first shuffle and the level lookup.
    """
    recent_rounds = filter_to_families(
        filter_to_lookback(rounds, process_date, lookback_days), families
    )
    player_days = with_churn_flag(
        last_round_per_day(recent_rounds), F.lit(process_date), churn_days=churn_days
    )
    return churn_by_dimensions(player_days, levels, process_date)


def without_levels(report: DataFrame) -> DataFrame:
    """Roll up a churn report to the legacy schema, which has no level columns."""
    measures = "dau", "d7_churned"
    group_keys = report.drop(
        "room_location", "room_name", "room_order", *measures
    ).columns
    return report.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def daily_churn_rate(report: DataFrame) -> DataFrame:
    """Compute daily control totals for a churn report: DAU, churned players and churn rate."""
    return (
        report.groupBy("date_to_process", ROUND_DATE_COL)
        .agg(F.sum("dau").alias("dau"), F.sum("d7_churned").alias("d7_churned"))
        .withColumn("churn_rate", ratio("d7_churned", "dau"))
    )


def churn_restatement(
    rounds: DataFrame,
    process_date: date,
    first_run: datetime,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compare churn as of ``first_run`` with a rerun that includes late-arriving rounds.

    ``false_churns`` counts players who looked inactive only because their rounds hadn't arrived.
    """
    arrived_on_time = F.col("received_dttm") < timestamp_literal(first_run)
    player_days = (
        filter_signed_in(filter_to_families(filter_to_lookback(rounds, process_date)))
        .groupBy(*PLAYER_KEYS, ROUND_DATE_COL)
        .agg(F.bool_or(arrived_on_time).alias("seen_first"))
    )
    in_first_run = F.col("seen_first")
    following_window = daily_window(PLAYER_KEYS, ROUND_DATE_COL).rowsBetween(
        1, Window.unboundedFollowing
    )
    next_seen_date = F.min(F.when(in_first_run, F.col(ROUND_DATE_COL))).over(
        following_window
    )
    first_run_gap = inactivity_gap(
        F.col(ROUND_DATE_COL), next_seen_date, F.lit(process_date)
    )
    return (
        with_churn_flag(player_days, F.lit(process_date), churn_days=churn_days)
        .withColumn("churned_first", in_first_run & (first_run_gap > churn_days))
        .groupBy(APP, ROUND_DATE_COL)
        .agg(
            F.count_if(in_first_run).alias("first_dau"),
            F.count("*").alias("final_dau"),
            F.count_if("churned_first").alias("first_churned"),
            F.count_if("churns").alias("final_churned"),
            F.count_if(F.col("churned_first") & ~F.col("churns")).alias("false_churns"),
        )
    )
