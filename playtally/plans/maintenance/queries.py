"""Run each maintenance job on temporary copies of the input tables, leaving the originals unchanged."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.entities.rounds import ROUND_DATE_COL
from playtally.entities.sessions import SESSION_END_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import holds, coalesce_zero
from playtally.functions.timestamps import timestamp_literal
from playtally.operators.joins import union_with_source_index, union_by_name
from playtally.plans.churn.jobs import ChurnTable
from playtally.plans.maintenance import (
    compaction,
    deliveries,
    jobs,
    landing,
    purge,
    reload,
    upserts,
)
from playtally.settings import PINNED_PROCESS_DATE, PINNED_RUN_TIME
from playtally.sources.files import join_path
from playtally.sources.migration import SchemaConversion, TableMigration
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.retention import DEFAULT_RETENTION, expire_stale_files
from playtally.sources.snapshots import build_table_name
from playtally.sources.telemetry import read_table, read_tables
from playtally.sources.workspace import materialize, new_temp_path

# Date boundaries of the monthly upsert batches.
JULY = date(2022, 7, 1)
AUGUST = date(2022, 8, 1)

# Minimum file count and maximum rows per file for the temporary compaction input.
MIN_ARRIVAL_FILES = 32
MAX_ROWS_PER_ARRIVAL_FILE = 250_000


def compact_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rounds as small files, compact them, and return control totals."""
    rounds_df = read_table(spark, data_dir, "rounds")
    temp_dir = new_temp_path(spark, "compaction")
    arrivals_path = join_path(temp_dir, "arrivals")
    compacted_path = join_path(temp_dir, "compacted")
    rows_per_file = min(
        max(rounds_df.count() // MIN_ARRIVAL_FILES, 1), MAX_ROWS_PER_ARRIVAL_FILE
    )
    rounds_df.write.option("maxRecordsPerFile", rows_per_file).parquet(arrivals_path)
    return compaction.control_totals(
        compaction.compact(spark, arrivals_path, compacted_path)
    )


def _create_landed_history(spark: SparkSession, data_dir: str) -> str:
    """Create a round history table loaded up to two days before the process date and return its name."""
    path = new_temp_path(spark, "round-history")
    table_name = build_table_name(spark, "round_history", path)
    landing.create_round_history(spark, table_name, path)
    initial_load_date = PINNED_PROCESS_DATE - timedelta(days=2)
    landing.land_rounds(
        spark, data_dir, table_name, initial_load_date, all_arrivals=True
    )
    return table_name


def nightly_round_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rounds into a catalog table, catch up after a missed run, and return totals per run."""
    table_name = _create_landed_history(spark, data_dir)
    landing.land_rounds(spark, data_dir, table_name, PINNED_PROCESS_DATE)
    return landing.landing_totals(spark.table(table_name))


def round_history_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the round history to ORC and a new schema as loads continue, and return daily totals."""
    table_name = _create_landed_history(spark, data_dir)
    conversion = SchemaConversion(
        {"attempt_num": "bigint"}, {"round_seconds_qty": "duration_ms"}
    )
    location = new_temp_path(spark, "round-history")
    migration = TableMigration(
        spark, table_name, location, "orc", conversion, dates_per_step=31
    )
    migration.copy()
    landing.land_rounds(spark, data_dir, table_name, PINNED_PROCESS_DATE)
    migration.finish()
    history_df = spark.table(table_name)
    return history_df.groupBy(ROUND_DATE_COL).agg(
        F.count("*").alias("total_rounds"),
        F.max("attempt_num").alias("max_attempt"),
        F.max("duration_ms").alias("max_duration_ms"),
    )


def _ends_after_july() -> Column:
    august_start = timestamp_literal(datetime.combine(AUGUST, datetime.min.time()))
    return holds(F.col(SESSION_END_COL) >= august_start)


def session_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two deliveries of session records, correct the first, and return the table's totals.

    The July delivery initially omits sessions with no end time, and is then reloaded in full.
    """
    sessions_df = read_table(spark, data_dir, "sessions")
    path = new_temp_path(spark, "session-history")
    table_name = build_table_name(spark, "session_history", path)
    deliveries.create_feed_history(spark, "sessions", table_name, path)
    july_df = sessions_df.filter(~_ends_after_july())
    deliveries.write_delivery(
        july_df.dropna(subset=[SESSION_END_COL]), "sessions", table_name, "july"
    )
    deliveries.write_delivery(
        sessions_df.filter(_ends_after_july()), "sessions", table_name, "august"
    )
    deliveries.write_delivery(july_df, "sessions", table_name, "july")
    return deliveries.delivery_totals(spark.table(table_name), "sessions")


def late_day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a daily level table, reload partitions with late-arriving rounds, and return the table."""
    rounds_df = read_table(spark, data_dir, "rounds")
    path = new_temp_path(spark, "daily-levels")
    reload.run_initial_load(rounds_df, path, PINNED_RUN_TIME)
    return reload.reload_late_dates(rounds_df, path, PINNED_RUN_TIME)


def _merge_monthly(
    activity_df: DataFrame, path: str, compact: bool = False
) -> DataFrame:
    activity_date = F.col(ACTIVITY_DATE_COL)
    upserts.merge_profiles(activity_df.filter(activity_date < JULY), path)
    upserts.merge_profiles(activity_df.filter(activity_date >= AUGUST), path)
    return upserts.merge_profiles(
        activity_df.filter((activity_date >= JULY) & (activity_date < AUGUST)),
        path,
        compact,
    )


def account_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per account and game from out-of-order monthly batches, with July last."""
    activity_df = read_table(spark, data_dir, "account_activity")
    return _merge_monthly(activity_df, new_temp_path(spark, "profiles"))


def session_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per session from two batches, upserting records that end after July last."""
    sessions_df = read_table(spark, data_dir, "sessions")
    path = new_temp_path(spark, "sessions")
    ends_after_july = _ends_after_july()
    upserts.merge_sessions(sessions_df.filter(~ends_after_july), path)
    return upserts.merge_sessions(sessions_df.filter(ends_after_july), path)


def purge_blacklisted_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rounds partitioned by date, purge blacklisted accounts, and return the purge counts."""
    rounds_df, blacklist_df = read_tables(spark, data_dir, "rounds", "blacklist")
    history_table = PartitionedTable.like(
        rounds_df, new_temp_path(spark, "round-history"), ROUND_DATE_COL
    )
    history_table.overwrite(rounds_df)
    return purge.purge_barred_rounds(history_table, blacklist_df)


def expire_superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish churn and merge profiles, then expire their stale files and return stats per pass.

    Each table gets one pass with the default retention, under which no files have expired yet, and
    two with zero retention, the second of which is a no-op.
    """
    churn_table = ChurnTable.in_folder(spark, new_temp_path(spark, "churn"))
    for process_date in (PINNED_PROCESS_DATE - timedelta(days=1), PINNED_PROCESS_DATE):
        churn_table.publish(
            *read_tables(spark, data_dir, "rounds", "levels"), process_date
        )
    profiles_path = new_temp_path(spark, "profiles")
    _merge_monthly(
        read_table(spark, data_dir, "account_activity"), profiles_path, compact=True
    )

    def run_expiry_passes(
        table_name: str, path: str, read_fn: Callable[[], DataFrame], measure_col: str
    ) -> DataFrame:
        pass_results = []
        for retention in (DEFAULT_RETENTION, timedelta(0), timedelta(0)):
            expiry_counts = expire_stale_files(spark, path, retention)._asdict()
            totals_df = read_fn().agg(
                F.count("*").alias("table_rows"),
                coalesce_zero(F.sum(measure_col)).alias("control_total"),
                *(
                    F.lit(count).cast("long").alias(metric)
                    for metric, count in expiry_counts.items()
                ),
            )
            pass_results.append(materialize(totals_df))
        return union_with_source_index("pass_no", pass_results).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return union_by_name(
        run_expiry_passes(
            "churn", churn_table.path, lambda: spark.table(churn_table.name), "dau"
        ),
        run_expiry_passes(
            "profiles",
            profiles_path,
            lambda: upserts.read_profiles(spark, profiles_path),
            "active_days",
        ),
    )


def account_day_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data mart with one row per account, game and day from all four feeds."""
    return jobs.build_account_days(spark, data_dir, new_temp_path(spark, "mart"))
