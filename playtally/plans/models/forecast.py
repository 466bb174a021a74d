"""Forecast each game's daily active accounts a week ahead."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, get_member_activity
from playtally.entities.rounds import ACCOUNT_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import coalesce_zero, ratio

# Fraction of the recent trend that is extrapolated into the forecast.
TREND_DAMPING = 0.5


def forecast_dau(
    account_activity: DataFrame, train_end_date: date, half_life_weeks: float = 1.5
) -> DataFrame:
    """Return forecast and actual DAU per family for the seven days after ``train_end_date``.

    The forecast is the last week's mean plus a damped linear trend, scaled by a day-of-week
    seasonal factor. Trend and seasonality are fitted on all training dates, with weights that halve
    every ``half_life_weeks``. The model uses only daily counts, so it stays small at any data volume.
    """
    member_activity = get_member_activity(account_activity)
    forecast_end_date = train_end_date + timedelta(days=7)
    daily_counts = (
        member_activity.filter(F.col(ACTIVITY_DATE_COL) <= forecast_end_date)
        .groupBy(FAMILY_COL, ACTIVITY_DATE_COL)
        .agg(F.count_distinct(ACCOUNT_COL).alias("actual_dau"))
    )
    date_spine = (
        member_activity.filter(F.col(ACTIVITY_DATE_COL) <= train_end_date)
        .groupBy(FAMILY_COL)
        .agg(F.min(ACTIVITY_DATE_COL).alias("since"))
        .select(
            FAMILY_COL,
            F.explode(F.sequence("since", F.lit(forecast_end_date))).alias(
                ACTIVITY_DATE_COL
            ),
        )
    )
    day_offset = F.datediff(ACTIVITY_DATE_COL, F.lit(train_end_date))
    train_dau = F.when(day_offset <= 0, F.col("actual_dau"))
    week = F.ceil(day_offset / 7)
    family_window = Window.partitionBy(FAMILY_COL)
    weekday_window = Window.partitionBy(FAMILY_COL, F.weekday(ACTIVITY_DATE_COL))
    weight = F.when(day_offset <= 0, F.pow(2.0, week / half_life_weeks))

    def ewma(value: Column, window: WindowSpec = family_window) -> Column:
        return ratio(F.sum(weight * value).over(window), F.sum(weight).over(window))

    trend = ratio(
        ewma(week * train_dau) - ewma(week) * ewma(train_dau),
        ewma(week**2) - ewma(week) ** 2,
    )
    # Extrapolate from the midpoint of the last training week, three days before its end.
    level = (
        F.col("last_week")
        + TREND_DAMPING * F.col("weekly_trend") * (day_offset + 3) / 7
    )
    return (
        date_spine.join(daily_counts, [FAMILY_COL, ACTIVITY_DATE_COL], "left")
        .fillna(0, subset=["actual_dau"])
        .withColumns(
            {
                "last_week": F.avg(F.when(week == 0, train_dau)).over(family_window),
                "weekly_trend": coalesce_zero(trend),
                "overall": ewma(train_dau),
            }
        )
        .withColumn(
            "season",
            F.coalesce(ratio(ewma(train_dau, weekday_window), "overall"), F.lit(1.0)),
        )
        .filter(day_offset > 0)
        .select(
            FAMILY_COL,
            F.col(ACTIVITY_DATE_COL).alias("forecast_dt"),
            "actual_dau",
            (F.greatest(level, F.lit(0.0)) * F.col("season")).alias("forecast_dau"),
        )
    )
