"""Validate an input batch before running reports on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.entities.rounds import ROUND_DATE_COL
from playtally.operators.joins import union_by_name
from playtally.plans.quality.validation import check_rounds
from playtally.sources.files import join_path
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import TABLE_SCHEMAS, require_schema
from playtally.sources.snapshots import write_snapshot
from playtally.sources.telemetry import read_raw_table
from playtally.sources.workspace import cached


def check_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count, raising if a column is missing or has the wrong type.

    Publishing jobs run the same schema validation; named queries read missing columns as nulls.
    """
    row_counts = []
    for table in TABLE_SCHEMAS:
        raw_df = read_raw_table(spark, data_dir, table)
        require_schema(raw_df, table)
        row_counts.append(
            raw_df.agg(F.lit(table).alias("table"), F.count("*").alias("row_count"))
        )
    return union_by_name(*row_counts)


def validate_rounds(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each distinct round to ``clean_rounds`` or ``quarantine``, and return the quarantined rows.

    Both tables are overwritten. Nothing is written if an input column is missing or has the wrong type.
    """
    rounds, games = (
        read_raw_table(spark, data_dir, table) for table in ("rounds", "games")
    )
    require_schema(rounds, "rounds")
    require_schema(games, "games")
    with cached(check_rounds(rounds, games)) as checked_rounds:
        valid_rounds = checked_rounds.filter(F.col("reasons").isNull()).select(
            *rounds.columns
        )
        PartitionedTable.like(
            valid_rounds, join_path(output_dir, "clean_rounds"), ROUND_DATE_COL
        ).overwrite(valid_rounds)
        invalid_rounds = checked_rounds.filter(F.col("reasons").isNotNull()).hint(
            "rebalance"
        )
        quarantine_path = write_snapshot(
            invalid_rounds, join_path(output_dir, "quarantine")
        )
    return spark.read.schema(checked_rounds.schema).parquet(quarantine_path)
