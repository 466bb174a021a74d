"""Column and DataFrame helpers shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, block_size: int
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Copies are generated in blocks of ``block_size``, which are distributed across partitions.
    """
    last_index = F.col(count_col) - 1
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn(
            index_col, F.explode(F.sequence(F.lit(0), last_index, F.lit(block_size)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            index_col,
            F.explode(
                F.sequence(
                    index_col, F.least(F.col(index_col) + block_size - 1, last_index)
                )
            ),
        )
    )
