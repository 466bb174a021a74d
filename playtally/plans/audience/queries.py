"""Run the audience reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.audience import activity, retention, segments
from playtally.sources.telemetry import read_table, read_tables


def game_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active players per app."""
    return activity.game_dau(*read_tables(spark, data_dir, "rounds", "games"))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's share of an app's daily players."""
    return activity.version_adoption(read_table(spark, data_dir, "rounds"))


def player_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returned and lost players per app and day."""
    return activity.player_lifecycle(read_table(spark, data_dir, "rounds"))


def rolling_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU and 28-day MAU per game."""
    return activity.rolling_active_players(
        read_table(spark, data_dir, "account_activity")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 1 to day 30 retention per game, with cohorts defined by first active date."""
    return retention.retention_cohorts(read_table(spark, data_dir, "account_activity"))


def player_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's survival curve for time to first churn (a week of inactivity)."""
    return retention.player_survival(read_table(spark, data_dir, "account_activity"))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each account's payer, VIP and level segments."""
    return segments.segment_history(read_table(spark, data_dir, "account_activity"))
