"""Date dimension helpers: date ranges, filling missing dates and gaps between active days.

The work is bounded by the number of dates rather than the number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def first_day(df: DataFrame, date_col: str) -> Column:
    """Return the earliest date in ``df`` as a scalar subquery."""
    return df.agg(F.min(date_col)).scalar()


def last_day(df: DataFrame, date_col: str) -> Column:
    """Return the latest date in ``df`` as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def fill_calendar(
    daily_df: DataFrame, keys: Sequence[str], reference_df: DataFrame, date_col: str
) -> DataFrame:
    """Fill missing dates so each group has exactly one row per date in ``reference_df``'s range.

    ``daily_df`` must be unique on ``keys`` and ``calendar_dt``, with additive measures. Each row is
    exploded to cover the missing dates after it, with measures set to 0. Dates outside the range
    are dropped.
    """
    measures = [name for name in daily_df.columns if name not in (*keys, "calendar_dt")]
    row_date = F.col("calendar_dt")
    window = daily_window(keys, "calendar_dt")
    date_range = reference_df.agg(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    has_previous = F.lag(row_date).over(window).isNotNull()
    return (
        daily_df.withColumn("_span", date_range)
        .withColumn("_from", F.greatest(F.when(has_previous, row_date), "_span.first"))
        .withColumn(
            "_to", F.least(F.date_sub(F.lead(row_date).over(window), 1), "_span.last")
        )
        .filter(F.col("_from") <= F.col("_to"))
        .withColumn("_day", F.explode(F.sequence("_from", "_to")))
        .select(
            *keys,
            F.col("_day").alias("calendar_dt"),
            *(
                F.when(F.col("_day") == row_date, F.col(m)).otherwise(0).alias(m)
                for m in measures
            ),
        )
    )


def daily_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a date-ordered window for data already aggregated to one row per group and date."""
    return Window.partitionBy(*keys).orderBy(date_col)


def trailing_days_window(
    keys: Sequence[str], date_col: str, max_lag: int, min_lag: int = 0
) -> WindowSpec:
    """Like ``daily_window``, with a frame from ``max_lag`` to ``min_lag`` days before each row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-max_lag, -min_lag)
    )


def with_day_gaps(daily_df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add ``gap_before`` and ``gap_after``: days to the group's previous and next dates, if any."""
    window = daily_window(keys, date_col)
    return daily_df.withColumns(
        {
            "gap_before": F.datediff(date_col, F.lag(date_col).over(window)),
            "gap_after": F.datediff(F.lead(date_col).over(window), date_col),
        }
    )
