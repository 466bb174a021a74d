"""Cohort retention and survival analysis of time to first churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, MEMBER_KEYS, get_member_active_days
from playtally.entities.rounds import with_churn_flag
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import ratio
from playtally.operators.calendar import last_day

RETENTION_DAYS = (1, 3, 7, 14, 30)


def retention_cohorts(
    account_activity: DataFrame, day_offsets: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute day-N and rolling (day N or later) retention for cohorts by first active date."""
    member_window = Window.partitionBy(*MEMBER_KEYS)
    age_days = F.datediff(ACTIVITY_DATE_COL, "cohort_dt")
    is_last_active_day = F.col(ACTIVITY_DATE_COL) == F.col("last_dt")
    offset_metrics = [
        F.struct(
            F.lit(days).alias("day_offset"),
            F.count_if(age_days == 0).alias("cohort_size"),
            F.count_if(age_days == days).alias("retained"),
            F.count_if(is_last_active_day & (age_days >= days)).alias("retained_later"),
        )
        for days in day_offsets
    ]
    return (
        get_member_active_days(account_activity)
        .withColumn("cohort_dt", F.min(ACTIVITY_DATE_COL).over(member_window))
        .withColumn("last_dt", F.max(ACTIVITY_DATE_COL).over(member_window))
        .groupBy(FAMILY_COL, "cohort_dt")
        .agg(F.array(*offset_metrics).alias("offsets"))
        .select(FAMILY_COL, "cohort_dt", F.inline("offsets"))
        .filter(
            F.date_add("cohort_dt", "day_offset")
            <= last_day(account_activity, ACTIVITY_DATE_COL)
        )
        .withColumn("retention_rate", ratio("retained", "cohort_size"))
    )


def player_survival(account_activity: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from an account's first activity to its first churn.

    Accounts that haven't churned are censored at their last active date.
    """
    observation_end = last_day(account_activity, ACTIVITY_DATE_COL)
    first_churn_date = F.min(F.when(F.col("churns"), F.col(ACTIVITY_DATE_COL)))
    lifetime_days = F.datediff(
        F.coalesce(first_churn_date, F.max(ACTIVITY_DATE_COL)), F.min(ACTIVITY_DATE_COL)
    )
    family_window = Window.partitionBy(FAMILY_COL)
    at_risk = F.sum(F.col("churned") + F.col("censored"))
    survival = F.product(1 - F.col("churned") / F.col("at_risk"))
    return (
        with_churn_flag(
            get_member_active_days(account_activity),
            observation_end,
            MEMBER_KEYS,
            ACTIVITY_DATE_COL,
        )
        .groupBy(*MEMBER_KEYS)
        .agg(
            lifetime_days.alias("lifetime_days"),
            first_churn_date.isNotNull().alias("ended"),
        )
        .groupBy(FAMILY_COL, "lifetime_days")
        .agg(
            F.count_if("ended").alias("churned"),
            F.count_if(~F.col("ended")).alias("censored"),
        )
        .withColumn(
            "at_risk", at_risk.over(family_window.orderBy(F.desc("lifetime_days")))
        )
        .select(FAMILY_COL, "lifetime_days", "at_risk", "churned", "censored")
        .withColumn("survival", survival.over(family_window.orderBy("lifetime_days")))
    )
