"""Run the abuse reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.abuse import accounts, reconciliation
from playtally.settings import LEDGER_START
from playtally.sources.telemetry import read_tables


def suspected_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player-days with implausibly fast play or overlapping rounds."""
    return accounts.suspected_bots(*read_tables(spark, data_dir, "rounds", "blacklist"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts that share sessions, with the number blacklisted per group."""
    sessions, rounds, blacklist = read_tables(
        spark, data_dir, "sessions", "rounds", "blacklist"
    )
    return accounts.linked_accounts(sessions, rounds, blacklist)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance changes that don't match the ledger, indicating lost telemetry or cheating."""
    tables = read_tables(spark, data_dir, "account_activity", "game_activity", "games")
    return reconciliation.balance_reconciliation(*tables, LEDGER_START)
