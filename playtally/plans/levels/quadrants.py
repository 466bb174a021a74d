"""Classify levels into quadrants by churn rate and item usage rate."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import APP, ROUND_DATE_COL
from playtally.functions.conditions import first_match, to_wide_decimal
from playtally.functions.rounds import MAIN_CONTENT
from playtally.settings import CHURN_DAYS, CHURN_LOOKBACK_DAYS

_LEVEL_KEYS = [APP, "room_order"]


def observable_dates(process_date: date) -> list[date]:
    """Return the churn report dates that are old enough for churn to be observed."""
    day_offsets = range(CHURN_LOOKBACK_DAYS, CHURN_DAYS - 1, -1)
    return [process_date - timedelta(days=offset) for offset in day_offsets]


def _exceeds_app_ratio(numerator: str, denominator: str) -> Column:
    """Check whether a level's ratio exceeds the app-wide ratio, cross-multiplying to avoid rounding."""
    app_window = Window.partitionBy(APP)
    return to_wide_decimal(numerator) * F.sum(denominator).over(
        app_window
    ) > to_wide_decimal(denominator) * F.sum(numerator).over(app_window)


def level_quadrants(
    churn_df: DataFrame, dashboard_df: DataFrame, process_date: date
) -> DataFrame:
    """Classify each main-path level present in both reports by churn rate and item usage rate.

    A level is a ``paywall`` if both rates exceed the app-wide rates, a ``blocker`` if only churn does,
    an ``earner`` if only item usage does, and ``quiet`` otherwise. Levels are keyed by their order,
    so the row count per app is bounded by the length of its main path.
    """
    in_scope = (F.col("main_content_ind") == MAIN_CONTENT) & F.col(ROUND_DATE_COL).isin(
        observable_dates(process_date)
    )

    def sum_by_level(report_df: DataFrame, **measures: Column | str) -> DataFrame:
        sum_exprs = (F.sum(value).alias(name) for name, value in measures.items())
        return report_df.filter(in_scope).groupBy(*_LEVEL_KEYS).agg(*sum_exprs)

    player_totals_df = sum_by_level(
        churn_df, dau="dau", d7_churned="d7_churned"
    ).filter(F.col("dau") > 0)
    item_rounds = F.col("in_level_rounds") + F.col("pre_level_rounds")
    round_totals_df = sum_by_level(
        dashboard_df, total_rounds="total_rounds", item_rounds=item_rounds
    )
    high_churn = _exceeds_app_ratio("d7_churned", "dau")
    high_item_usage = _exceeds_app_ratio("item_rounds", "total_rounds")
    return player_totals_df.join(round_totals_df, _LEVEL_KEYS).withColumns(
        {
            "churn_rate": F.col("d7_churned") / F.col("dau"),
            "item_rate": F.col("item_rounds") / F.col("total_rounds"),
            "quadrant": first_match(
                [
                    (high_churn & high_item_usage, "paywall"),
                    (high_churn, "blocker"),
                    (high_item_usage, "earner"),
                ],
                "quiet",
            ),
        }
    )
