"""Scheduled maintenance jobs for the tables in an output directory."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally.entities.rounds import ROUND_DATE_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.plans.maintenance import mart, purge, reload, upserts
from playtally.sources import retention
from playtally.sources.files import join_path
from playtally.sources.migration import SchemaConversion, TableMigration
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.telemetry import read_validated_table


def reload_daily_levels(
    spark: SparkSession, data_dir: str, output_dir: str, received_since: str
) -> DataFrame:
    """Rebuild the daily level partitions that have received rounds since an ISO timestamp."""
    rounds_df = read_validated_table(spark, data_dir, "rounds")
    cutoff = datetime.fromisoformat(received_since)
    return reload.reload_late_dates(
        rounds_df, join_path(output_dir, "daily_levels"), cutoff
    )


def upsert_profiles(
    spark: SparkSession, data_dir: str, output_dir: str, compact: bool = False
) -> DataFrame:
    """Upsert a delivery of daily account activity into the profile table, with optional compaction."""
    activity_df = read_validated_table(spark, data_dir, "account_activity")
    return upserts.merge_profiles(
        activity_df, join_path(output_dir, "account_profiles"), compact
    )


def upsert_sessions(
    spark: SparkSession, data_dir: str, output_dir: str, compact: bool = False
) -> DataFrame:
    """Upsert a delivery of session records into the session table, with optional compaction."""
    sessions_df = read_validated_table(spark, data_dir, "sessions")
    return upserts.merge_sessions(
        sessions_df, join_path(output_dir, "merged_sessions"), compact
    )


def build_account_days(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Rebuild and return the data mart with one row per account, game and day."""
    input_tables = "rounds", "sessions", "game_activity", "account_activity", "games"
    mart_df = mart.account_days(
        *(read_validated_table(spark, data_dir, name) for name in input_tables)
    )
    table = PartitionedTable.like(
        mart_df, join_path(output_dir, "account_days"), ACTIVITY_DATE_COL
    )
    table.overwrite(mart_df)
    return table.read()


def list_superseded(
    spark: SparkSession,
    table_dir: str,
    retention_days: int = retention.DEFAULT_RETENTION.days,
) -> DataFrame:
    """List the stale files of a snapshot or merged table, flagging those past the retention period."""
    stale_files = retention.find_stale_files(
        spark, table_dir, timedelta(days=retention_days)
    )
    return spark.createDataFrame(
        stale_files, "path string, stale_seconds double, expired boolean"
    )


def migrate_table(
    spark: SparkSession,
    table: str,
    location: str,
    file_format: str | None = None,
    types: Mapping[str, str] | None = None,
    names: Mapping[str, str] | None = None,
    dates_per_step: int = TableMigration.dates_per_step,
    copy_only: bool = False,
) -> DataFrame:
    """Migrate a catalog table by date to a new location, optionally changing its schema or format.

    The table points to the old files until all dates are copied and verified; those files are not
    deleted. With ``copy_only``, the cutover is skipped and loads need not pause. A rerun copies and
    reports only the dates that differ.
    """
    conversion = SchemaConversion(types or {}, names or {})
    migration = TableMigration(
        spark, table, location, file_format, conversion, dates_per_step
    )
    copied_row_counts = migration.copy() if copy_only else migration.finish()
    return spark.createDataFrame(
        list(copied_row_counts.items()), "copied_dt date, copied_rows bigint"
    )


def purge_history(spark: SparkSession, data_dir: str, history_dir: str) -> DataFrame:
    """Purge blacklisted accounts from a date-partitioned rounds table."""
    history_df = spark.read.option("mergeSchema", "true").parquet(history_dir)
    history_table = PartitionedTable.like(history_df, history_dir, ROUND_DATE_COL)
    if not history_table.partitions():
        raise ValueError(
            f"{history_dir} has no folders by {ROUND_DATE_COL}; compact it first"
        )
    return purge.purge_barred_rounds(
        history_table, read_validated_table(spark, data_dir, "blacklist")
    )
