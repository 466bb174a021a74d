"""Entry points for running the level dashboard and its stages on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.entities.rounds import ROUND_DATE_COL
from playtally.plans.gameplay import attribution, dashboard, facts, jobs
from playtally.plans.gameplay.inputs import DashboardInputs
from playtally.settings import PINNED_PROCESS_DATE
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.snapshots import build_table_name
from playtally.sources.workspace import materialize, new_temp_path


def item_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one day's consumed items, excluding coins, with timestamp and item class."""
    return DashboardInputs(spark, data_dir, [PINNED_PROCESS_DATE]).usage()


def daily_level_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one day's distinct players per level, market and payer flag."""
    inputs = DashboardInputs(spark, data_dir, [PINNED_PROCESS_DATE])
    return dashboard.level_players(
        facts.with_dashboard_level(inputs.rounds(), inputs.levels())
    )


def round_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one day's round facts, one enriched row per raw round record, and read them back."""
    return jobs.stage_round_facts(
        spark, data_dir, new_temp_path(spark, "facts"), PINNED_PROCESS_DATE
    )


def round_item_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label one day's rounds by whether an item was used during or just before them."""
    inputs = DashboardInputs(spark, data_dir, [PINNED_PROCESS_DATE])
    staged_facts = materialize(inputs.facts())
    return attribution.attribute_item_use(
        staged_facts, inputs.sessions(), inputs.usage()
    )


def gameplay_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one day into a level dashboard table, and read that day back."""
    output_dir = new_temp_path(spark, "dashboard")
    return jobs.load_dashboard_day(spark, data_dir, output_dir, PINNED_PROCESS_DATE)


def gameplay_level_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce one day of the legacy dashboard, with its two known bugs, for reconciliation."""
    inputs = DashboardInputs(spark, data_dir, [PINNED_PROCESS_DATE])
    staged_facts = materialize(inputs.facts())
    return dashboard.build_level_report(
        staged_facts, inputs.sessions(), inputs.usage(), as_written=True
    )


def gameplay_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a level dashboard table with the full history, and read it back."""
    return jobs.backfill_dashboard(spark, data_dir, new_temp_path(spark, "dashboard"))


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a catalog dashboard table with the full history, and return its control totals."""
    table_path = new_temp_path(spark, "warehouse-dashboard")
    table_name = build_table_name(spark, "level_dashboard", table_path)
    schema = StructType.fromDDL(jobs.DASHBOARD_SCHEMA)
    Entry(spark, table_name).create(
        TableDefinition(table_path, schema, partition_column=ROUND_DATE_COL)
    )
    progress_dir = new_temp_path(spark, "progress")
    return jobs.backfill_warehouse(
        spark, table_name, {}, progress_dir, data_dir=data_dir
    )
