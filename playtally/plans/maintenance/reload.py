"""Handle late-arriving rounds in the daily level table by overwriting only the affected partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ACCOUNT_COL,
    ROUND_DATE_COL,
    LEVEL_KEYS,
    distinct_rounds,
    filter_named_levels,
)
from playtally.functions.rounds import is_win
from playtally.functions.timestamps import timestamp_literal
from playtally.sources.partitioned import PartitionedTable


def daily_levels(rounds_df: DataFrame, reloaded: bool) -> DataFrame:
    """Count rounds, wins and players per date and level, flagged as an initial load or a reload."""
    return (
        distinct_rounds(
            filter_named_levels(rounds_df),
            ROUND_DATE_COL,
            *LEVEL_KEYS,
            ACCOUNT_COL,
            is_win().alias("won")
        )
        .groupBy(ROUND_DATE_COL, *LEVEL_KEYS)
        .agg(
            F.count("*").alias("total_rounds"),
            F.count_if("won").alias("wins"),
            F.count_distinct(ACCOUNT_COL).alias("players"),
        )
        .withColumn("reloaded", F.lit(reloaded))
    )


def run_initial_load(
    rounds_df: DataFrame, path: str, received_before: datetime
) -> PartitionedTable:
    """Build the table from the rounds received before the cutoff."""
    received_df = rounds_df.filter(
        F.col("received_dttm") < timestamp_literal(received_before)
    )
    daily_levels_df = daily_levels(received_df, reloaded=False)
    table = PartitionedTable.like(daily_levels_df, path, ROUND_DATE_COL)
    table.overwrite(daily_levels_df)
    return table


def reload_late_dates(
    rounds_df: DataFrame, path: str, received_since: datetime
) -> DataFrame:
    """Fully recompute the partitions with rounds received since the cutoff and return the table."""
    late_rounds_df = rounds_df.filter(
        F.col("received_dttm") >= timestamp_literal(received_since)
    )
    daily_levels_df = daily_levels(rounds_df, reloaded=True)
    table = PartitionedTable.like(daily_levels_df, path, ROUND_DATE_COL)
    table.replace(daily_levels_df, table.partitions_of(late_rounds_df))
    return table.read()
