"""Run the churn reports against a data directory."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.joins import union_with_source_index
from playtally.plans.churn import changes, history, jobs, report
from playtally.settings import PINNED_PROCESS_DATE, PINNED_RUN_TIME
from playtally.sources.telemetry import read_table, read_tables
from playtally.sources.workspace import new_temp_path


def d7_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish DAU and D7 churn, grouped by each day's last round, and read the table back."""
    return jobs.publish_churn(
        spark, data_dir, new_temp_path(spark, "churn"), PINNED_PROCESS_DATE
    )


def daily_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily control totals for the published churn table."""
    return report.daily_churn_rate(d7_churn_report(spark, data_dir))


def churn_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate migrating the churn table to a new schema and Parquet, logging its state per run.

    Run 1 publishes the coarser legacy schema as ORC. Run 2 writes the full report, but registration
    fails because it sets a reserved table property. Run 3 retries without that property.
    """
    inputs = read_tables(spark, data_dir, "rounds", "levels")
    table = jobs.ChurnTable.in_folder(spark, new_temp_path(spark, "churn"))
    legacy = replace(table, file_format="orc")
    invalid = replace(table, properties={"provider": "orc"})
    runs = (
        partial(
            legacy.publish,
            *inputs,
            PINNED_PROCESS_DATE - timedelta(1),
            report.without_levels
        ),
        partial(invalid.publish, *inputs, PINNED_PROCESS_DATE),
        partial(table.publish, *inputs, PINNED_PROCESS_DATE),
    )
    return union_with_source_index(
        "run_no", [table.attempt(spark, run) for run in runs]
    )


def churn_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving rounds change published churn when a process date is rerun."""
    rounds = read_table(spark, data_dir, "rounds")
    return report.churn_restatement(rounds, PINNED_PROCESS_DATE, PINNED_RUN_TIME)


def churn_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn week over week by segment, separating rate changes from segment growth."""
    report_df = report.churn_report(
        *read_tables(spark, data_dir, "rounds", "levels"), PINNED_PROCESS_DATE
    )
    return changes.churn_change_by_segment(report_df, PINNED_PROCESS_DATE)


def player_day_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active player-day with its last round, following inactivity and churn flag."""
    return history.player_day_churn(read_table(spark, data_dir, "rounds"))


def churn_hotspot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 levels per app by D7 churned players."""
    return history.churn_hotspot_levels(read_table(spark, data_dir, "rounds"))


def churn_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily churn for inactivity thresholds from one day to four weeks."""
    return history.churn_horizons(read_table(spark, data_dir, "rounds"))


def churn_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn by app, market, payer flag and version, with all subtotals."""
    return history.churn_segment_cube(read_table(spark, data_dir, "rounds"))


def churn_by_losing_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn by the number of consecutive losses at the end of a day."""
    return history.churn_by_losing_streak(read_table(spark, data_dir, "rounds"))


def cross_game_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of an app's churn is migration to another of the studio's apps."""
    return history.cross_game_migration(read_table(spark, data_dir, "rounds"))
