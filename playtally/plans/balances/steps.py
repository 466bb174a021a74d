"""Individual balance report steps, for debugging why a balance is included or excluded."""

from pyspark.sql import DataFrame, SparkSession

from playtally.entities.lookups import without_blacklisted
from playtally.plans.balances import report
from playtally.settings import BALANCE_BLACKLIST_FAMILY, PINNED_TODAY
from playtally.sources.telemetry import read_table, read_tables

_SNAPSHOT_KEYS = ("activity_dt", "account_id", "application_family_name")


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of account snapshots that pass the balance report's lookback filter."""
    account_activity = read_table(spark, data_dir, "account_activity")
    return report.since(account_activity, PINNED_TODAY).select(*_SNAPSHOT_KEYS)


def exclude_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of account snapshots that pass the balance report's blacklist filter."""
    account_activity, blacklist = read_tables(
        spark, data_dir, "account_activity", "blacklist"
    )
    return without_blacklisted(
        account_activity, blacklist, BALANCE_BLACKLIST_FAMILY
    ).select(*_SNAPSHOT_KEYS)


def explode_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per balance entry, with its account's segments and its balance date."""
    return report.segmented_balances(read_table(spark, data_dir, "account_activity"))


def filter_same_day_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance entries updated on their snapshot date, across all families."""
    return report.same_day_balances(read_table(spark, data_dir, "account_activity"))
