"""Run the approximate queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.sketches import audiences, distributions, jobs
from playtally.sources.telemetry import read_table
from playtally.sources.workspace import new_temp_path


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per game and day, then estimate 1, 7 and 28-day active players from them."""
    sketches = jobs.store_audience_sketches(
        spark, data_dir, new_temp_path(spark, "sketches")
    )
    return audiences.estimate_rolling_audiences(sketches)


def approx_level_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct players per level, location and app."""
    return audiences.estimate_weekly_level_players(
        read_table(spark, data_dir, "rounds")
    )


def approx_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each week's players return in each later week."""
    return audiences.estimate_weekly_retention(
        read_table(spark, data_dir, "account_activity")
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's balance quantiles for payers and non-payers."""
    return distributions.estimate_balance_quantiles(
        read_table(spark, data_dir, "account_activity")
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts in each app's round feed, such as shared logins and bots."""
    return distributions.find_heavy_hitters(read_table(spark, data_dir, "rounds"))
