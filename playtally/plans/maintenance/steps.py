"""Run each table write operation on a temporary copy of the daily level table.

Use these to check the result of each operation on a storage system before running real jobs on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.entities.rounds import ROUND_DATE_COL
from playtally.plans.maintenance.reload import daily_levels, run_initial_load
from playtally.settings import PINNED_PROCESS_DATE, PINNED_RUN_TIME
from playtally.sources.catalog import CatalogTable
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.snapshots import publish_snapshot, build_table_name
from playtally.sources.telemetry import read_table
from playtally.sources.workspace import materialize, new_temp_path


def _create_overnight_table(rounds_df: DataFrame) -> PartitionedTable:
    return run_initial_load(
        rounds_df,
        new_temp_path(rounds_df.sparkSession, "daily-levels"),
        PINNED_RUN_TIME,
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an ORC snapshot, republish it with a different schema, and return the table."""
    daily_levels_df = daily_levels(
        read_table(spark, data_dir, "rounds"), reloaded=False
    )
    path = new_temp_path(spark, "snapshot")
    table_name = build_table_name(spark, "daily_levels", path)
    publish_snapshot(daily_levels_df, path, table_name, "orc")
    return publish_snapshot(daily_levels_df.drop("reloaded"), path, table_name, "orc")


def delete_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete one date partition and return the remaining rows."""
    table = _create_overnight_table(read_table(spark, data_dir, "rounds"))
    table.clear(PINNED_PROCESS_DATE)
    return table.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches, split at the process date, to a catalog table and return the table."""
    daily_levels_df = daily_levels(
        read_table(spark, data_dir, "rounds"), reloaded=False
    )
    path = new_temp_path(spark, "daily-levels")
    table_name = build_table_name(spark, "daily_levels", path)
    Entry(spark, table_name).create(
        TableDefinition(path, daily_levels_df.schema, partition_column=ROUND_DATE_COL)
    )
    table = CatalogTable(spark, table_name, ROUND_DATE_COL, daily_levels_df.schema)
    table.append(daily_levels_df.filter(F.col(ROUND_DATE_COL) <= PINNED_PROCESS_DATE))
    table.append(daily_levels_df.filter(F.col(ROUND_DATE_COL) > PINNED_PROCESS_DATE))
    return spark.table(table_name).select(*daily_levels_df.columns)


def replace_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload one date partition to include late rounds, and read the table through the catalog."""
    rounds_df = read_table(spark, data_dir, "rounds")
    table = _create_overnight_table(rounds_df)
    table.replace(daily_levels(rounds_df, reloaded=True), [PINNED_PROCESS_DATE])
    table_name = build_table_name(spark, "daily_levels", table.path)
    table.register(table_name)
    return spark.table(table_name).select(*table.schema.names)


def evolve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one column and drop another in later partitions, and read the table through the catalog."""
    daily_levels_df = materialize(
        daily_levels(read_table(spark, data_dir, "rounds"), reloaded=False)
    )
    path = new_temp_path(spark, "daily-levels")
    table_name = build_table_name(spark, "daily_levels", path)
    for batch_df in (
        daily_levels_df.filter(F.col(ROUND_DATE_COL) < PINNED_PROCESS_DATE).drop(
            "players"
        ),
        daily_levels_df.filter(F.col(ROUND_DATE_COL) == PINNED_PROCESS_DATE),
        daily_levels_df.filter(F.col(ROUND_DATE_COL) > PINNED_PROCESS_DATE).drop(
            "reloaded"
        ),
    ):
        table = PartitionedTable.like(batch_df, path, ROUND_DATE_COL)
        table.append(batch_df)
        table.register(table_name)
    return spark.table(table_name).select(*table.schema.names)
