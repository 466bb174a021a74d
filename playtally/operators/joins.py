"""Join helpers.

This library uses no broadcast hints. Spark broadcasts a side when its size, estimated from the
files or measured at runtime, is below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it
otherwise. A lookup table that outgrows memory therefore slows the job down instead of failing it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.sources.workspace import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join keys.

    Spark splits a skewed join only if both inputs come directly from a shuffle, which an aggregate
    on the join keys does not. Materializing the aggregate fixes this, and lets Spark choose a
    broadcast join from its actual size before ``df`` is shuffled.
    """
    return df.join(materialize(aggregate_df), list(keys), how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_index(index_col: str, dfs: Sequence[DataFrame]) -> DataFrame:
    """Apply ``union_by_name``, prepending a column with each row's 1-based source index."""
    return union_by_name(
        *(df.select(F.lit(i).alias(index_col), "*") for i, df in enumerate(dfs, 1))
    )
