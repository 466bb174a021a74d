"""Intermediate steps of the level dashboard, for debugging where a round is changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.entities.lookups import get_family_apps, filter_by_apps
from playtally.entities.rounds import (
    APP,
    ROUND_DATE_COL,
    ROUND_END_COL,
    ROUND_ORDER_COLS,
    PLAYER_KEYS,
    ROUND_START_COL,
    distinct_rounds,
)
from playtally.functions.rounds import content_class, moves_bucket
from playtally.functions.text import short_version
from playtally.operators.ordered import timeline
from playtally.plans.gameplay import attribution, dashboard, facts, queries
from playtally.plans.gameplay.inputs import DashboardInputs
from playtally.settings import PINNED_PROCESS_DATE
from playtally.sources.telemetry import read_table, read_tables
from playtally.sources.workspace import materialize

_SESSION_COLUMNS = (
    *PLAYER_KEYS,
    ROUND_DATE_COL,
    "application_family_name",
    "session_uuid",
)


def join_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw rounds to the apps that the dashboard covers."""
    rounds, games = read_tables(spark, data_dir, "rounds", "games")
    return filter_by_apps(rounds, get_family_apps(games)).select(
        "round_uuid", APP, ROUND_DATE_COL
    )


def join_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw round's level and its content class in the dashboard and churn report."""
    rounds_with_level = facts.with_dashboard_level(
        *read_tables(spark, data_dir, "rounds", "levels")
    )
    churn_content_class = content_class(F.col("lookup_order")).alias(
        "churn_content_ind"
    )
    return rounds_with_level.select(
        "round_uuid", "lookup_order", *facts.LEVEL_COLUMNS, churn_content_class
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report measures, moves label and app version from each raw round."""
    return facts.with_measures(read_table(spark, data_dir, "rounds")).select(
        "round_uuid",
        *facts.MEASURE_COLUMNS,
        moves_bucket(F.col("moves_remaining_group")).alias("moves_label"),
        short_version("application_version_val").alias("short_app_version_val"),
    )


def number_rounds_in_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's sequence number within its session and date, and its delivery count."""
    numbered_rounds = facts.distinct_round_facts(
        *read_tables(spark, data_dir, "rounds", "levels")
    )
    return numbered_rounds.select(
        "round_uuid", "session_uuid", "daily_round_number", "deliveries"
    )


def previous_round_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous round's start and end within each account and date, across sessions."""
    rounds = distinct_rounds(
        read_table(spark, data_dir, "rounds"),
        *PLAYER_KEYS,
        ROUND_DATE_COL,
        ROUND_START_COL,
        ROUND_END_COL,
    )
    previous_round = attribution.adjacent_round_measure(
        F.struct(*ROUND_ORDER_COLS, ROUND_END_COL)
    )
    return timeline(
        rounds,
        [*PLAYER_KEYS, ROUND_DATE_COL],
        ROUND_ORDER_COLS,
        previous=previous_round,
    ).select(
        "round_uuid",
        *(
            F.col("previous")[name].alias(f"previous_{name}")
            for name in (ROUND_START_COL, ROUND_END_COL)
        ),
    )


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session records that one day's rounds can match."""
    sessions = DashboardInputs(spark, data_dir, [PINNED_PROCESS_DATE]).sessions()
    return sessions.select(*PLAYER_KEYS, *sessions.drop(*PLAYER_KEYS).columns)


def _load_matched_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = DashboardInputs(spark, data_dir)
    deduped_rounds = materialize(
        distinct_rounds(
            inputs.rounds(), *_SESSION_COLUMNS, ROUND_START_COL, ROUND_END_COL
        )
    )
    return attribution.match_rounds(deduped_rounds, inputs.sessions(), inputs.usage())


def join_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched dashboard round with its session's latest interval as of round start."""
    return _load_matched_rounds(spark, data_dir).select(
        "round_uuid", "opened", "closed"
    )


def join_usage_in_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest in-session item use before and after each matched round's start."""
    return _load_matched_rounds(spark, data_dir).select(
        "round_uuid", "use_before", "use_after"
    )


def level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one day's dashboard rows before the player counts are joined."""
    return dashboard.aggregate_level_metrics(
        queries.round_item_attribution(spark, data_dir)
    )
