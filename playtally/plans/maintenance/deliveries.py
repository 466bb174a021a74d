"""Catalog tables for feeds with no unique key: sessions, transactions and snapshots.

Two devices can send identical rows, so replays can't be detected at the row level. Instead, loads are
idempotent per delivery: each has a name and its own subpartition within each date. Reloading a
delivery, corrected or not, overwrites only those partitions. The tables retain the feed's columns,
so reports can use them as inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from playtally.entities.rounds import ACCOUNT_COL
from playtally.entities.sessions import SESSION_DATE_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.sources.catalog import CatalogTable
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.schemas import TABLE_SCHEMAS
from playtally.sources.telemetry import read_validated_table

DELIVERY = "delivery"
FEED_DATE_COLUMNS = {
    "sessions": SESSION_DATE_COL,
    "game_activity": ACTIVITY_DATE_COL,
    "account_activity": ACTIVITY_DATE_COL,
}


def _history_schema(feed: str) -> StructType:
    if feed not in FEED_DATE_COLUMNS:
        raise ValueError(
            f"the feed must be one of {', '.join(FEED_DATE_COLUMNS)}, got {feed}"
        )
    return StructType.fromDDL(TABLE_SCHEMAS[feed]).add(DELIVERY, StringType())


def create_feed_history(
    spark: SparkSession,
    feed: str,
    table: str,
    location: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Create an empty catalog table for a feed, partitioned by date and delivery."""
    schema = _history_schema(feed)
    definition = TableDefinition(
        location, schema, file_format, FEED_DATE_COLUMNS[feed], divided_by=[DELIVERY]
    )
    Entry(spark, table).create(definition)
    return spark.table(table)


def delivery_totals(history_df: DataFrame, feed: str) -> DataFrame:
    """Count rows and distinct accounts per date and delivery."""
    return history_df.groupBy(FEED_DATE_COLUMNS[feed], DELIVERY).agg(
        F.count("*").alias("delivered_rows"),
        F.count_distinct(ACCOUNT_COL).alias("accounts"),
    )


def write_delivery(df: DataFrame, feed: str, table: str, delivery: str) -> DataFrame:
    """Write or overwrite a delivery and return its totals. Columns not in the feed schema are dropped."""
    schema = _history_schema(feed)
    history_table = CatalogTable(
        df.sparkSession, table, FEED_DATE_COLUMNS[feed], schema
    )
    history_table.append_batch(df.select(*schema.names[:-1]), DELIVERY, delivery)
    return delivery_totals(
        history_table.read().filter(F.col(DELIVERY) == delivery), feed
    )


def land_delivery(
    spark: SparkSession, data_dir: str, feed: str, table: str, delivery: str
) -> DataFrame:
    """Load a feed into its catalog table as a named delivery, replacing any with the same name."""
    return write_delivery(
        read_validated_table(spark, data_dir, feed), feed, table, delivery
    )


def withdraw_delivery(
    spark: SparkSession, feed: str, table: str, delivery: str
) -> DataFrame:
    """Delete a bad delivery from a feed's catalog table and return totals for the remaining ones."""
    write_delivery(
        spark.createDataFrame([], _history_schema(feed)).limit(0), feed, table, delivery
    )
    return delivery_totals(spark.table(table), feed)
