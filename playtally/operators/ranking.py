"""Row numbering for large groups whose order has no natural slices, such as a revenue ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.joins import join_null_safe
from playtally.sources.workspace import materialize


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group using a distributed sort; ``order`` must have no ties.

    The sorted rows are materialized with their partition ID and position, so recomputation cannot
    change the sampled range boundaries. Each partition is then offset by the preceding row count.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = sorted_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = partition_stats_df.select(
        *keys, "_range", (cumulative_rows - F.col("_last_place")).alias("_shift")
    )
    return join_null_safe(sorted_df, offsets_df, [*keys, "_range"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
