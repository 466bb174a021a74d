"""Predict each recently active account's spend over the coming weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.accounts import MEMBER_KEYS, get_member_activity
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import coalesce_zero, ratio
from playtally.operators.calendar import daily_window
from playtally.plans.models.fitting import fit_logistic_probability
from playtally.sources.workspace import materialize


def _aggregate_by_period(
    account_activity: DataFrame, train_end_date: date, period_days: int
) -> DataFrame:
    """Return one row per member and active period, labelled with the next period's spend.

    Period 0 is the latest and ends on ``train_end_date``.
    """
    date_window = daily_window(MEMBER_KEYS, ACTIVITY_DATE_COL)
    period_window = Window.partitionBy(*MEMBER_KEYS).orderBy("period")
    day_offset = F.datediff(ACTIVITY_DATE_COL, F.lit(train_end_date))
    revenue = F.col("revenue_to_date")
    is_active_next_period = F.lead("period").over(period_window) == F.col("period") + 1
    return (
        get_member_activity(account_activity)
        .filter(day_offset <= period_days)
        .groupBy(*MEMBER_KEYS, ACTIVITY_DATE_COL)
        .agg(
            F.max(F.max("lifetime_gross_revenue"))
            .over(date_window)
            .alias("revenue_to_date")
        )
        .withColumn("paid", revenue - F.lag(revenue).over(date_window))
        .groupBy(*MEMBER_KEYS, F.ceil(day_offset / period_days).alias("period"))
        .agg(
            F.max(revenue).alias("revenue_to_date"),
            F.count_if(F.col("paid") > 0).alias("paying_days"),
            F.count("*").alias("active_days"),
            F.min(F.pmod(-day_offset, F.lit(period_days))).alias("idle_days"),
        )
        .withColumn(
            "spend",
            coalesce_zero(
                F.when(
                    is_active_next_period, F.lead(revenue).over(period_window) - revenue
                )
            ),
        )
        .filter(revenue.isNotNull() & (F.col("period") <= 0))
    )


def _build_features() -> dict[str, Column]:
    return {
        "has_paid": F.col("revenue_to_date") > 0,
        "revenue": F.log1p(F.greatest("revenue_to_date", F.lit(0))),
        "paying_days": F.log1p("paying_days"),
        "active_days": F.log("active_days"),
        "idle_days": F.col("idle_days"),
    }


def predict_spend(
    account_activity: DataFrame, train_end_date: date, period_days: int = 14
) -> DataFrame:
    """Predict next-period spend for each member active in the period ending on ``train_end_date``.

    The history is split into periods of ``period_days``, and all earlier periods are used for
    training. The prediction is the purchase probability times a square-root function of revenue to
    date, calibrated to total spend in the training set. ``actual_spend`` is the observed value.
    """
    member_periods = materialize(
        _aggregate_by_period(account_activity, train_end_date, period_days)
    )
    train_df = member_periods.filter(F.col("period") < 0)
    purchase_probability = fit_logistic_probability(
        train_df, _build_features(), F.col("spend") > 0
    )
    unscaled_spend = purchase_probability * F.sqrt(
        1 + F.greatest("revenue_to_date", F.lit(0))
    )
    scale_factor = (
        train_df.agg(ratio(F.sum("spend"), F.sum(unscaled_spend))).first()[0] or 0.0
    )
    return member_periods.filter(F.col("period") == 0).select(
        *MEMBER_KEYS,
        "revenue_to_date",
        F.col("spend").cast("decimal(28,4)").alias("actual_spend"),
        (scale_factor * unscaled_spend).alias("predicted_spend"),
    )
