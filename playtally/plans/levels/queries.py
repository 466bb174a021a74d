"""Run the level design reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.churn.report import churn_report
from playtally.plans.gameplay.attribution import attribute_item_use
from playtally.plans.gameplay.dashboard import aggregate_level_metrics
from playtally.plans.gameplay.inputs import DashboardInputs
from playtally.plans.levels import difficulty, play, progression, quadrants
from playtally.settings import PINNED_PROCESS_DATE
from playtally.sources.telemetry import read_table, read_tables
from playtally.sources.workspace import materialize


def level_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate, attempts needed and close wins for each level."""
    return difficulty.level_difficulty(read_table(spark, data_dir, "rounds"))


def difficulty_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find main-path levels that are much harder than neighboring levels."""
    return difficulty.difficulty_spikes(
        *read_tables(spark, data_dir, "rounds", "levels")
    )


def level_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main-path progression funnel, showing where players stall or drop off."""
    return progression.level_funnel(*read_tables(spark, data_dir, "rounds", "levels"))


def level_first_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effort each player needed to clear each level for the first time."""
    return progression.level_first_clear(read_table(spark, data_dir, "rounds"))


def level_churn_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a player on each level churns within ten rounds."""
    return progression.level_churn_reach(read_table(spark, data_dir, "rounds"))


def level_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify main-path levels into quadrants by churn rate and item usage rate."""
    churn_df = churn_report(
        *read_tables(spark, data_dir, "rounds", "levels"), PINNED_PROCESS_DATE
    )
    inputs = DashboardInputs(
        spark, data_dir, quadrants.observable_dates(PINNED_PROCESS_DATE)
    )
    attributed_df = attribute_item_use(
        materialize(inputs.facts()), inputs.sessions(), inputs.usage()
    )
    return quadrants.level_quadrants(
        churn_df, aggregate_level_metrics(attributed_df), PINNED_PROCESS_DATE
    )


def fps_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's frame rate with that of the previous release."""
    return play.fps_by_version(read_table(spark, data_dir, "rounds"))


def move_clear_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile board-clearing progress per move for won and lost rounds."""
    return play.move_clear_profile(read_table(spark, data_dir, "rounds"))
