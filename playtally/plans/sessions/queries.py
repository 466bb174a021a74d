"""Run the session reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.sessions import behaviour, coverage
from playtally.sources.telemetry import read_table, read_tables


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's duration, round counts and last result."""
    return behaviour.session_summary(
        *read_tables(spark, data_dir, "sessions", "rounds")
    )


def round_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often players retry, change level or end the session after each round result."""
    return behaviour.round_pacing(read_table(spark, data_dir, "rounds"))


def daily_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's daily play time, merging overlapping sessions."""
    return coverage.daily_play_time(read_table(spark, data_dir, "sessions"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent sessions per app and hour."""
    return coverage.peak_concurrency(read_table(spark, data_dir, "sessions"))
