"""Intermediate steps of the churn report, for tracing a published metric back to its rounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ROUND_DATE_COL,
    ROUND_ORDER_COLS,
    PLAYER_KEYS,
    ROUND_START_COL,
    distinct_rounds,
    with_churn_flag,
)
from playtally.operators.calendar import last_day
from playtally.operators.ordered import from_here, timeline
from playtally.plans.churn import report
from playtally.settings import PINNED_PROCESS_DATE
from playtally.sources.telemetry import read_table
from playtally.views import run_sql


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rounds in the churn report's 22-day window."""
    rounds = read_table(spark, data_dir, "rounds")
    return report.filter_to_lookback(rounds, PINNED_PROCESS_DATE).select(
        "round_uuid", *PLAYER_KEYS, ROUND_DATE_COL
    )


def filter_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rounds whose family name, as spelled, passes the churn report's filter."""
    rounds = read_table(spark, data_dir, "rounds")
    return report.filter_to_families(rounds).select(
        "round_uuid", "application_family_name"
    )


def rank_rounds_in_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rounds within each player-day, latest first."""
    rounds = distinct_rounds(
        read_table(spark, data_dir, "rounds"),
        *PLAYER_KEYS,
        ROUND_DATE_COL,
        ROUND_START_COL
    )
    return timeline(
        rounds,
        [*PLAYER_KEYS, ROUND_DATE_COL],
        ROUND_ORDER_COLS,
        rank_from_last=from_here(F.sum, F.lit(1)),
    )


def last_round_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last round of each player-day, as used by the churn report."""
    last_rounds = report.last_round_per_day(
        report.filter_to_families(read_table(spark, data_dir, "rounds"))
    )
    return last_rounds.select(
        *PLAYER_KEYS, ROUND_DATE_COL, "round_uuid", "round_result_cd", "moves_remaining"
    )


def next_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active player-day with the next active date, inactivity gap and churn flag."""
    rounds = read_table(spark, data_dir, "rounds")
    return with_churn_flag(
        rounds.select(*PLAYER_KEYS, ROUND_DATE_COL).distinct(),
        last_day(rounds, ROUND_DATE_COL),
    )


def sql_to_dataframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for churn by the last round's result and remaining moves."""
    query = """
        WITH observable AS (
            SELECT * FROM churn_report WHERE round_start_dt <= date_sub(:process_date, 7)
        )
        SELECT round_result_cd, moves_remaining_group, sum(dau) AS dau,
               try_divide(sum(d7_churned), sum(dau)) AS churn_rate
        FROM observable
        GROUP BY round_result_cd, moves_remaining_group
    """
    return run_sql(spark, data_dir, query, PINNED_PROCESS_DATE)
