"""Revenue metrics derived from the lifetime totals in account snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, MEMBER_KEYS, get_member_activity
from playtally.entities.lookups import normalize_blacklist
from playtally.entities.rounds import ACCOUNT_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import ratio, sum_if
from playtally.functions.items import CURRENCY
from playtally.functions.segments import is_vip, level_bucket, round_to_cents
from playtally.functions.text import normalize_code
from playtally.operators.calendar import daily_window, last_day
from playtally.operators.ranking import with_row_number
from playtally.settings import CHURN_DAYS


def derive_payments(account_activity: DataFrame) -> DataFrame:
    """Derive the revenue ``change`` and a ``first_payment`` flag per member and active date.

    A payment or refund is the delta from the account's previous non-null lifetime total. The first
    observed total has no baseline, so its delta is null.
    """
    prior_days_window = daily_window(MEMBER_KEYS, ACTIVITY_DATE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    revenue_delta = F.col("total") - F.last("total", ignorenulls=True).over(
        prior_days_window
    )
    return (
        get_member_activity(account_activity)
        .groupBy(*MEMBER_KEYS, ACTIVITY_DATE_COL)
        .agg(
            F.max("lifetime_gross_revenue").alias("total"),
            F.max("max_level_cd").alias("level"),
        )
        .withColumns(
            {
                "change": revenue_delta,
                "never_paid": F.max("total").over(prior_days_window) <= 0,
                "age_days": F.datediff(
                    ACTIVITY_DATE_COL, F.min(ACTIVITY_DATE_COL).over(prior_days_window)
                ),
            }
        )
        .withColumn("first_payment", (F.col("change") > 0) & F.col("never_paid"))
    )


def daily_revenue(account_activity: DataFrame) -> DataFrame:
    """Compute daily revenue, refunds and paying accounts per family."""
    revenue_delta = F.col("change")
    return (
        derive_payments(account_activity)
        .groupBy(FAMILY_COL, ACTIVITY_DATE_COL)
        .agg(
            F.count("*").alias("active_accounts"),
            F.count_if(revenue_delta > 0).alias("paying_accounts"),
            F.count_if("first_payment").alias("first_time_payers"),
            sum_if(revenue_delta > 0, revenue_delta)
            .cast("decimal(28,4)")
            .alias("revenue"),
            sum_if(revenue_delta < 0, -revenue_delta)
            .cast("decimal(28,4)")
            .alias("refunds"),
        )
        .withColumn(
            "revenue_per_active",
            ratio(F.col("revenue").cast("double"), "active_accounts"),
        )
    )


def first_purchase_levels(account_activity: DataFrame) -> DataFrame:
    """Compute the first-purchase conversion rate per non-payer day, by family and level bucket."""
    is_first_payment = F.col("first_payment")
    return (
        derive_payments(account_activity)
        .filter(F.col("never_paid") & F.col("change").isNotNull())
        .groupBy(FAMILY_COL, level_bucket(F.col("level")).alias("level_bucket_desc"))
        .agg(
            F.count("*").alias("non_payer_days"),
            F.count_if(is_first_payment).alias("first_purchases"),
            F.avg(F.when(is_first_payment, F.col("age_days"))).alias("mean_age_days"),
            F.avg(F.when(is_first_payment, F.col("change").cast("double"))).alias(
                "mean_amount"
            ),
        )
        .withColumn("conversion_rate", ratio("first_purchases", "non_payer_days"))
    )


def lapsed_payers(
    account_activity: DataFrame,
    blacklist: DataFrame,
    min_inactive_days: int = CHURN_DAYS,
) -> DataFrame:
    """Rank inactive, non-blacklisted paying accounts by revenue within each family."""
    coin_balances = F.transform(
        "balance_lst",
        lambda entry: F.when(
            (normalize_code(entry["group"]["name"]) == CURRENCY)
            & entry["dateTime"].isNotNull()
            & entry["balance"].isNotNull(),
            F.struct(
                entry["dateTime"].alias("time"), entry["balance"].alias("balance")
            ),
        ),
    )
    lapsed_df = (
        get_member_activity(account_activity)
        .groupBy(*MEMBER_KEYS)
        .agg(
            F.max(ACTIVITY_DATE_COL).alias("last_dt"),
            round_to_cents(F.max("lifetime_gross_revenue"))
            .cast("decimal(18,2)")
            .alias("revenue"),
            F.max(F.array_max(coin_balances))["balance"].alias("coins"),
        )
        .select(
            *MEMBER_KEYS,
            "last_dt",
            F.datediff(last_day(account_activity, ACTIVITY_DATE_COL), "last_dt").alias(
                "silent_days"
            ),
            "revenue",
            is_vip(F.col("revenue")).cast("int").alias("vip_nd"),
            "coins",
        )
        .filter((F.col("silent_days") >= min_inactive_days) & (F.col("revenue") > 0))
        .join(normalize_blacklist(blacklist), list(MEMBER_KEYS), "left_anti")
    )
    return with_row_number(
        lapsed_df, [FAMILY_COL], [F.desc("revenue"), F.asc(ACCOUNT_COL)], "revenue_rank"
    )
