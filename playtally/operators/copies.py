"""Deduplicate redelivered rows by key or by content."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from playtally.operators.joins import union_by_name
from playtally.operators.sizing import repartition_by_row_count, get_rows_per_task

_INCOMING_FLAG = "_offered"

# Hash buckets used to detect skew; an oversized bucket indicates a heavily duplicated key.
_BUCKETS = 64


def row_digest(df: DataFrame) -> Column:
    """Return a SHA-256 digest of the whole row."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*df.columns), json_options), 256))


def _collect_partition_stats(
    df: DataFrame, partition_col: str, key_hash: Column
) -> list[Row]:
    """Collect row counts and skew for each partition.

    ``total`` counts all rows, ``offered`` counts incoming rows, and ``excess`` is the size of the
    largest hash bucket minus the mean bucket size.
    """
    return (
        df.groupBy(F.col(partition_col).alias("value"), F.pmod(key_hash, _BUCKETS))
        .agg(F.count("*").alias("rows"), F.count(_INCOMING_FLAG).alias("offered"))
        .groupBy("value")
        .agg(
            F.sum("rows").alias("total"),
            F.sum("offered").alias("offered"),
            (F.max("rows") - F.sum("rows") / _BUCKETS).alias("excess"),
        )
        .collect()
    )


def deduplicate_new_rows(
    df: DataFrame,
    partition_col: str,
    keys: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per partition and key not in ``existing_df``, ready for a partitioned write.

    A single shuffle drops duplicates, excludes existing keys and sets the file layout: a small
    partition goes to one task, and a large one is split by key hash. Hashing cannot split a heavily
    duplicated key, so only that case gets an extra deduplication pass first. Null keys compare
    equal. Counting the keys takes an extra scan, so the input should be materialized or cached.
    """
    dedup_keys = list(dict.fromkeys([partition_col, *keys]))
    rows_per_task = get_rows_per_task(df.sparkSession)
    key_hash = F.xxhash64(*dedup_keys)
    existing_key_dfs = [] if existing_df is None else [existing_df.select(*dedup_keys)]
    combined_df = union_by_name(
        df.withColumn(_INCOMING_FLAG, F.lit(True)), *existing_key_dfs
    )
    stats = _collect_partition_stats(combined_df, partition_col, key_hash)
    if any(stat.excess > rows_per_task / 4 for stat in stats):
        combined_df = combined_df.dropDuplicates([*dedup_keys, _INCOMING_FLAG])

    n_splits = F.lit(1)
    if large_partitions := [
        (stat.value, ceil(stat.total / rows_per_task))
        for stat in stats
        if stat.total > rows_per_task
    ]:
        split_counts = F.create_map(
            *(F.lit(item) for entry in large_partitions for item in entry)
        )
        n_splits = F.coalesce(
            F.try_element_at(split_counts, F.col(partition_col)), n_splits
        )
    total_rows = sum(stat.total for stat in stats)
    dedup_window = Window.partitionBy(*dedup_keys, "_piece").orderBy(
        F.asc_nulls_first(_INCOMING_FLAG)
    )
    deduplicated_df = (
        repartition_by_row_count(
            combined_df.withColumn("_piece", F.pmod(key_hash, n_splits)),
            [partition_col, "_piece"],
            total_rows,
        )
        .withColumn("_copy", F.row_number().over(dedup_window))
        .filter((F.col("_copy") == 1) & F.col(_INCOMING_FLAG))
        .select(*df.columns)
    )
    # Rebalance when splits hold mostly existing keys, or each would write a tiny file.
    is_sparse = (
        large_partitions and 8 * sum(stat.offered for stat in stats) < total_rows
    )
    return (
        deduplicated_df.hint("rebalance", partition_col)
        if is_sparse
        else deduplicated_df
    )
