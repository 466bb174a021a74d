"""Nightly ingestion into an append-only, deduplicated catalog table of rounds.

Rounds can arrive late or more than once, so a nightly batch spans many dates and may include rows
that are already stored. Each run reads several days of arrivals to recover from failed runs, and
appends only new rounds. ``landed_dt`` lets readers query the history as of any nightly run.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from playtally.dates import DateArgument, resolve_process_date
from playtally.entities.rounds import ACCOUNT_COL, ROUND_DATE_COL
from playtally.functions.timestamps import timestamp_literal
from playtally.sources.catalog import CatalogTable
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.schemas import TABLE_SCHEMAS
from playtally.sources.telemetry import read_validated_table

LANDED_DATE = "landed_dt"


def _history_schema() -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS["rounds"]).add(LANDED_DATE, DateType())


def _received_before(cutoff_date: date) -> Column:
    return F.col("received_dttm") < timestamp_literal(
        datetime.combine(cutoff_date, time.min)
    )


def create_round_history(
    spark: SparkSession, table: str, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Create an empty catalog table for the round history, partitioned by date."""
    Entry(spark, table).create(
        TableDefinition(location, _history_schema(), file_format, ROUND_DATE_COL)
    )
    return spark.table(table)


def landing_totals(history_df: DataFrame) -> DataFrame:
    """Count rounds and distinct accounts per round date and landing date."""
    return history_df.groupBy(ROUND_DATE_COL, LANDED_DATE).agg(
        F.count("*").alias("total_rounds"),
        F.count_distinct(ACCOUNT_COL).alias("accounts"),
    )


def land_rounds(
    spark: SparkSession,
    data_dir: str,
    table: str,
    process_date: DateArgument = None,
    overlap_days: int = 2,
    all_arrivals: bool = False,
) -> DataFrame:
    """Append new rounds to a catalog table and return the landing totals for the process date.

    Reads rounds received on the process date (yesterday by default) and the preceding ``overlap_days``.
    With ``all_arrivals``, reads everything received through that date, as an initial load requires.
    Runs are idempotent, even after an interruption. Nothing is written if the table is incompatible.
    """
    if overlap_days < 0:
        raise ValueError(f"the overlap must not be negative, got {overlap_days}")
    run_date = resolve_process_date(process_date)
    history_table = CatalogTable(spark, table, ROUND_DATE_COL, _history_schema())
    received_df = read_validated_table(spark, data_dir, "rounds").filter(
        _received_before(run_date + timedelta(1))
    )
    if not all_arrivals:
        received_df = received_df.filter(
            ~_received_before(run_date - timedelta(overlap_days))
        )
    history_table.append_new(
        received_df.withColumn(LANDED_DATE, F.lit(run_date)), ["round_uuid"]
    )
    return landing_totals(history_table.read().filter(F.col(LANDED_DATE) == run_date))
