"""Run the balance and revenue reports on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.joins import union_with_source_index
from playtally.plans.balances import holdings, jobs, lifetime, report, revenue
from playtally.settings import PINNED_TODAY
from playtally.sources.snapshots import build_table_name
from playtally.sources.telemetry import read_table, read_tables
from playtally.sources.workspace import new_temp_path

# Run dates for the archive job; one date is repeated as a rerun.
ARCHIVE_RUN_DATES = (date(2022, 7, 27), PINNED_TODAY, PINNED_TODAY, date(2022, 8, 11))


def item_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily item balances per account, with payer, VIP, level and country segments."""
    return jobs.report_balances(spark, data_dir, PINNED_TODAY)


def balance_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the balance archive job four times and return the table's totals after each run."""
    path = new_temp_path(spark, "balance-archive")
    table = build_table_name(spark, "balance_archive", path)
    jobs.create_balance_archive(spark, table, path)
    totals_per_run = [
        jobs.archive_balances(spark, data_dir, table, run_date)
        for run_date in ARCHIVE_RUN_DATES
    ]
    return union_with_source_index("run_no", totals_per_run)


def balance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily balance statistics for each item by payer, VIP and level segment."""
    return report.balance_by_segment(item_balance_report(spark, data_dir))


def daily_item_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's total daily balance across accounts, to detect inflation."""
    return holdings.daily_item_supply(read_table(spark, data_dir, "account_activity"))


def item_hoarders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose balance of an item far exceeds the median for the same game."""
    return holdings.item_hoarders(
        *read_tables(spark, data_dir, "account_activity", "blacklist")
    )


def coins_before_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round with the latest known coin balance as of its start time."""
    return holdings.coins_before_round(
        *read_tables(spark, data_dir, "rounds", "account_activity")
    )


def daily_item_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily credits, debits and closing balance per account and item."""
    tables = read_tables(spark, data_dir, "account_activity", "game_activity", "games")
    return holdings.daily_item_statement(*tables)


def first_purchase_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-purchase conversion and mean days to first purchase by level bucket."""
    return revenue.first_purchase_levels(
        read_table(spark, data_dir, "account_activity")
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, refunds and paying accounts per game."""
    return revenue.daily_revenue(read_table(spark, data_dir, "account_activity"))


def lapsed_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying accounts that have been inactive for at least a week, for a win-back campaign."""
    return revenue.lapsed_payers(
        *read_tables(spark, data_dir, "account_activity", "blacklist")
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per account, payers and VIPs by daily cohort and cohort age."""
    return lifetime.cohort_lifetime_value(
        read_table(spark, data_dir, "account_activity")
    )
