"""Run the data quality reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.entities.rounds import APP, ROUND_DATE_COL
from playtally.plans.quality import jobs, lookups, profiles
from playtally.sources.telemetry import read_table, read_tables
from playtally.sources.workspace import new_temp_path


def round_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid rounds separately; return the invalid ones with failure reasons."""
    quarantine = jobs.validate_rounds(
        spark, data_dir, new_temp_path(spark, "validation")
    )
    return quarantine.select("round_uuid", APP, ROUND_DATE_COL, "reasons", "deliveries")


def level_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report levels missing from or duplicated in the lookup, and level order mismatches."""
    return lookups.level_lookup_audit(*read_tables(spark, data_dir, "rounds", "levels"))


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rounds with no matching session, which the level dashboard excludes."""
    return lookups.session_coverage(*read_tables(spark, data_dir, "rounds", "sessions"))


def uncatalogued_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item codes missing from their app's catalog, which usage reports exclude."""
    game_activity, resources = read_tables(
        spark, data_dir, "game_activity", "game_resources"
    )
    return lookups.uncatalogued_items(game_activity, resources)


def end_map_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which statistics each app version sends and whether their values parse."""
    return profiles.end_map_profile(read_table(spark, data_dir, "rounds"))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative completeness of each date's rounds by days of arrival lag."""
    return profiles.arrival_lag_profile(read_table(spark, data_dir, "rounds"))


def attempt_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outlier attempt counters with the number of attempts actually recorded."""
    return profiles.attempt_outlier_audit(read_table(spark, data_dir, "rounds"))
