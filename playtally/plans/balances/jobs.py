"""Scheduled jobs that build the item balance report and archive it beyond its lookback window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.dates import DateArgument, resolve_today
from playtally.entities.rounds import ACCOUNT_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import coalesce_zero
from playtally.plans.balances.report import item_balance_report
from playtally.settings import BALANCE_LOOKBACK_DAYS
from playtally.sources.catalog import CatalogTable
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.telemetry import read_validated_table
from playtally.sources.workspace import materialize

ARCHIVE_SCHEMA = """
    activity_dt date, account_id bigint, payer_desc string, vip_nd int, application_family string,
    application_version_val string, market_cd string, country_name string,
    level_bucket_desc string, resource_group_name string, resource_group_type_name string,
    usage_desc string, balance_qty bigint, loaded_dt date
"""


def report_balances(
    spark: SparkSession, data_dir: str, today: DateArgument = None
) -> DataFrame:
    """Build the item balance report as of ``today``, which defaults to the current date."""
    account_activity = read_validated_table(spark, data_dir, "account_activity")
    blacklist = read_validated_table(spark, data_dir, "blacklist")
    return item_balance_report(account_activity, blacklist, resolve_today(today))


def create_balance_archive(
    spark: SparkSession, table: str, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Create an empty, date-partitioned catalog table for the balance report archive."""
    schema = StructType.fromDDL(ARCHIVE_SCHEMA)
    Entry(spark, table).create(
        TableDefinition(location, schema, file_format, ACTIVITY_DATE_COL)
    )
    return spark.table(table)


def archive_balances(
    spark: SparkSession, data_dir: str, table: str, today: DateArgument = None
) -> DataFrame:
    """Append missing balance report partitions to a catalog table and return its totals by date.

    Only complete days before ``today`` (default: the current date) are archived, with ``loaded_dt``
    set to ``today``. Existing partitions never change, so the job is idempotent and safe to rerun
    after an interruption. Nothing is written unless the columns match the archive schema exactly.
    """
    today = resolve_today(today)
    archive = CatalogTable(
        spark, table, ACTIVITY_DATE_COL, StructType.fromDDL(ARCHIVE_SCHEMA)
    )
    report_df = report_balances(spark, data_dir, today).withColumn(
        "loaded_dt", F.lit(today)
    )
    partition_dates = [
        today - timedelta(days=days_ago)
        for days_ago in range(1, BALANCE_LOOKBACK_DAYS + 1)
    ]
    archive.append_missing(report_df, partition_dates)
    totals_df = (
        archive.read()
        .groupBy(ACTIVITY_DATE_COL, "loaded_dt")
        .agg(
            F.count("*").alias("report_rows"),
            F.count_distinct(ACCOUNT_COL).alias("accounts"),
            coalesce_zero(F.sum("balance_qty")).alias("balance_total"),
        )
    )
    return materialize(totals_df)
