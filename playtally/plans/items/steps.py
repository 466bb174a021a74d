"""Intermediate steps from nested activity to item usage, for debugging dropped transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.entities import transactions
from playtally.plans.items import catalog
from playtally.sources.telemetry import read_table


def explode_resource_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw transaction with its leg count."""
    raw_transactions = transactions.build_transactions(
        read_table(spark, data_dir, "game_activity")
    )
    return raw_transactions.withColumn("legs", F.array_size("legs"))


def filter_spend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend transactions with their leg counts."""
    spends = transactions.spends(read_table(spark, data_dir, "game_activity"))
    return spends.withColumn("legs", F.array_size("legs"))


def explode_consumed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumed legs of spend transactions, including coins and missing item codes."""
    return transactions.get_consumed_legs(read_table(spark, data_dir, "game_activity"))


def exclude_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumed legs, excluding coins and missing item codes."""
    return transactions.item_uses(read_table(spark, data_dir, "game_activity"))


def join_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join item uses for all apps and dates to the catalog to add the item class."""
    item_classes = catalog.item_catalog(read_table(spark, data_dir, "game_resources"))
    return catalog.with_item_class(exclude_currency(spark, data_dir), item_classes)
