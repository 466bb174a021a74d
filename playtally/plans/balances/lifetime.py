"""Player lifetime value (LTV): cumulative revenue by daily cohort and cohort age."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, MEMBER_KEYS, get_member_activity
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import coalesce_zero
from playtally.functions.segments import is_vip
from playtally.operators.calendar import daily_window, last_day

_MONEY_TYPE = "decimal(28,4)"


def cohort_lifetime_value(account_activity: DataFrame) -> DataFrame:
    """Compute cumulative revenue, payers and VIPs per family and cohort at every observed age.

    An account's value is its running maximum lifetime revenue, so inactivity and refunds never
    lower it. Only active days are aggregated; missing dates are forward-filled per cohort.
    """
    member_window = daily_window(MEMBER_KEYS, ACTIVITY_DATE_COL)
    cohort_keys = [FAMILY_COL, "cohort_dt"]
    cohort_window = daily_window(cohort_keys, ACTIVITY_DATE_COL)
    lifetime_value = F.col("value")
    measures = {
        "cohort_size": F.lit(1),
        "payers": (lifetime_value > 0).cast("int"),
        "vips": is_vip(lifetime_value).cast("int"),
        "revenue": lifetime_value,
    }

    def compute_delta(measure: Column) -> Column:
        return measure - coalesce_zero(F.lag(measure).over(member_window))

    totals_df = (
        get_member_activity(account_activity)
        .groupBy(*MEMBER_KEYS, ACTIVITY_DATE_COL)
        .agg(F.greatest(F.max("lifetime_gross_revenue"), F.lit(0)).alias("value"))
        .withColumn("value", F.max("value").over(member_window))
        .withColumn("cohort_dt", F.min(ACTIVITY_DATE_COL).over(member_window))
        .withColumns(
            {name: compute_delta(measure) for name, measure in measures.items()}
        )
        .groupBy(*cohort_keys, ACTIVITY_DATE_COL)
        .agg(*(F.sum(F.sum(name)).over(cohort_window).alias(name) for name in measures))
    )
    fill_end_date = F.coalesce(
        F.date_sub("next_dt", 1), last_day(account_activity, ACTIVITY_DATE_COL)
    )
    cohort_ages = F.sequence(
        F.datediff(ACTIVITY_DATE_COL, "cohort_dt"),
        F.datediff("quiet_until", "cohort_dt"),
    )
    revenue = F.col("revenue").cast(_MONEY_TYPE)
    return (
        totals_df.withColumn("next_dt", F.lead(ACTIVITY_DATE_COL).over(cohort_window))
        .withColumns(
            {
                "at_first": F.first(revenue).over(cohort_window),
                "quiet_until": fill_end_date,
            }
        )
        .select(
            *cohort_keys,
            F.explode(cohort_ages).alias("age_days"),
            "cohort_size",
            "payers",
            "vips",
            revenue.alias("revenue"),
            (revenue - F.col("at_first")).cast(_MONEY_TYPE).alias("added_revenue"),
            (revenue.cast("double") / F.col("cohort_size")).alias("value_per_account"),
        )
    )
