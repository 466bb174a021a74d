"""Scale shuffle partitions with the row count to keep memory per task bounded."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.playtally.taskRows"
DEFAULT_TASK_ROWS = 200_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort task."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if rows_per_task < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1, got {rows_per_task}")
    return rows_per_task


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Shuffle ``n_rows`` rows by their keys, with ``spark.playtally.taskRows`` a task on average.

    Spark itself never goes beyond ``spark.sql.shuffle.partitions``, and merges those by their
    compressed size, which says little about the memory that several sorts of the rows take.
    """
    spark = df.sparkSession
    n_partitions = ceil(n_rows / get_rows_per_task(spark))
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def sized_shuffles(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Size every shuffle executed within the context for about ``n_rows`` rows.

    Unlike ``repartition_by_row_count``, this covers the shuffles Spark plans for joins, windows and
    aggregates, and preserves the partial aggregation that protects them from hot keys. The session
    config is overridden until the context exits, unless one task per core is enough.
    """
    n_partitions, overrides = ceil(n_rows / get_rows_per_task(spark)), {}
    if n_partitions > spark.sparkContext.defaultParallelism:
        overrides = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
