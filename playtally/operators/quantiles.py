"""Exact quantiles from a distributed histogram.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module
computes cumulative counts in parallel over narrow value ranges instead.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.ordered import overall, with_window_measures, so_far

MEDIAN = Fraction(1, 2)

# Ranges are about 0.4% wide, so fewer than 25,000 of them cover all 64-bit integers.
_RANGES_PER_LOG_UNIT = 256


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, also_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group and value as ``weight``, with running totals for ``lower_quantile``.

    ``also_by`` adds grouping columns so that other measures can be computed in the same aggregation
    as the quantile. Rows with a null value are counted but not ranked.
    """
    value = F.col(value_col)
    histogram = df.groupBy(*keys, value_col, *also_by).agg(F.count("*").alias("weight"))
    non_null_weight = F.when(value.isNotNull(), F.col("weight"))
    log_magnitude = F.log1p(F.abs(value.cast("double")))
    return with_window_measures(
        histogram,
        keys,
        [value_col],
        [F.rint(F.signum(value) * log_magnitude * _RANGES_PER_LOG_UNIT)],
        _ranked_so_far=so_far(F.sum, non_null_weight),
        _ranked=overall(F.sum, non_null_weight),
    )


def lower_quantile(value_col: str, quantile: Fraction = MEDIAN) -> Column:
    """Aggregate a ranked histogram to the smallest value with cumulative share >= ``quantile``."""
    reaches_quantile = (
        F.col("_ranked_so_far") * quantile.denominator
        >= F.col("_ranked") * quantile.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))


def weighted_mean(value_col: str) -> Column:
    """Aggregate a ranked histogram to the weighted mean of its values, ignoring nulls."""
    return F.sum(F.col(value_col).cast("double") * F.col("weight")) / F.max("_ranked")
