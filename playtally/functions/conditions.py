"""Small conditional and arithmetic helpers shared by the reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN that returns the first matching rule's value, or ``default``."""
    (condition, value), *remaining_rules = rules
    result = F.when(condition, value)
    for condition, value in remaining_rules:
        result = result.when(condition, value)
    return result.otherwise(default)


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows that match the condition, returning 0 if there are none."""
    return coalesce_zero(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null when the denominator is 0."""
    return F.try_divide(numerator, denominator)


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)``, for exact products that could overflow 64 bits."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")
