"""Compact small files into fewer, larger files per date partition."""

from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.entities.rounds import ACCOUNT_COL, ROUND_DATE_COL
from playtally.operators.joins import join_null_safe
from playtally.sources import files

# About 150 MB of round data per file.
ROWS_PER_FILE = 2_000_000


def _require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    source_prefix, target_prefix = (
        files.qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(
            f"the compacted copy at {target} must lie apart from its source {source}"
        )


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    day: str = ROUND_DATE_COL,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write a compacted, date-partitioned copy of a Parquet table to a new location and return it.

    Each date gets one write task per output file, based on its row count. Rows are assigned to tasks
    by hashing their source file path, so large dates are split and no date's file count increases.
    """
    _require_disjoint_paths(spark, source, target)
    source_df = spark.read.option("mergeSchema", "true").parquet(source)
    rows_per_date = dict(source_df.groupBy(day).count().collect())
    file_counts = [ceil(count / rows_per_file) for count in rows_per_date.values()]
    *file_offsets, total_files = accumulate(file_counts, initial=0)
    layout_df = spark.createDataFrame(
        pa.table(
            {
                day: list(rows_per_date),
                "_first_file": file_offsets,
                "_files": file_counts,
            }
        ),
        f"{day} date, _first_file int, _files int",
    )
    hashed_df = source_df.withColumn("_source_file", F.hash("_metadata.file_path"))
    partition_id = F.col("_first_file") + F.pmod("_source_file", "_files")
    repartitioned_df = join_null_safe(hashed_df, layout_df, [day]).repartitionById(
        max(total_files, 1), partition_id
    )
    repartitioned_df.select(*source_df.columns).write.partitionBy(day).parquet(target)

    compacted_df = spark.read.schema(source_df.schema).parquet(target)
    source_count = sum(rows_per_date.values())
    target_count = compacted_df.count()
    if source_count != target_count:
        raise RuntimeError(
            f"{source} has {source_count} rows, but its copy at {target} has {target_count}"
        )
    return compacted_df.select(*source_df.columns)


def control_totals(stored_rounds_df: DataFrame) -> DataFrame:
    """Compute per-date control totals and file counts for reconciling copies of the round history."""
    return stored_rounds_df.groupBy(ROUND_DATE_COL).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("round_uuid").alias("distinct_rounds"),
        F.count_distinct(ACCOUNT_COL).alias("accounts"),
        F.sum(F.greatest(F.size("round_end_map"), F.lit(0))).alias("map_entries"),
        F.max("received_dttm").alias("last_received_dttm"),
        F.count_distinct("_metadata.file_name").alias("file_count"),
    )
