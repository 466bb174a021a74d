"""The item balance report: daily account balances by player segment."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.lookups import without_blacklisted
from playtally.entities.rounds import ACCOUNT_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL, ITEM_COL
from playtally.functions.segments import is_vip, level_bucket, payer_label
from playtally.functions.text import is_one_of, normalize_code
from playtally.operators.quantiles import lower_quantile, build_ranked_histogram
from playtally.settings import (
    BALANCE_BLACKLIST_FAMILY,
    BALANCE_FAMILY,
    BALANCE_LOOKBACK_DAYS,
)


def since(
    account_activity: DataFrame, today: date, lookback_days: int = BALANCE_LOOKBACK_DAYS
) -> DataFrame:
    """Filter to rows on or after ``today`` minus ``lookback_days``, including future dates."""
    return account_activity.filter(
        F.col(ACTIVITY_DATE_COL) >= today - timedelta(days=lookback_days)
    )


def segmented_balances(account_activity: DataFrame) -> DataFrame:
    """Explode snapshots into one row per raw balance entry, with its segments and balance date."""
    segments_df = account_activity.select(
        ACTIVITY_DATE_COL,
        ACCOUNT_COL,
        payer_label(F.col("payer_ind")).alias("payer_desc"),
        is_vip(F.col("lifetime_gross_revenue")).cast("int").alias("vip_nd"),
        F.col("application_family_name").alias("application_family"),
        "application_version_val",
        "market_cd",
        F.col("country_stc.name").alias("country_name"),
        level_bucket(F.col("max_level_cd")).alias("level_bucket_desc"),
        "balance_lst",
    )
    return (
        segments_df.withColumn("entry", F.explode("balance_lst"))
        .withColumns(
            {
                "resource_group_name": F.col("entry.group.name"),
                "resource_group_type_name": F.col("entry.group.type"),
                "usage_desc": F.col("entry.group.usage"),
                "balance_qty": F.col("entry.balance"),
                "balance_dt": F.col("entry.dateTime").cast("date"),
            }
        )
        .drop("balance_lst", "entry")
    )


def same_day_balances(account_activity: DataFrame) -> DataFrame:
    """Return balances updated on their snapshot date, excluding those carried forward."""
    is_same_day = F.col("balance_dt") == F.col(ACTIVITY_DATE_COL)
    return segmented_balances(account_activity).filter(is_same_day).drop("balance_dt")


def item_balance_report(
    account_activity: DataFrame,
    blacklist: DataFrame,
    today: date,
    family: str = BALANCE_FAMILY,
    blacklist_family: str = BALANCE_BLACKLIST_FAMILY,
    lookback_days: int = BALANCE_LOOKBACK_DAYS,
) -> DataFrame:
    """Return a family's recent same-day balances, applying the ``blacklist_family`` blacklist.

    No shuffle is needed as long as the blacklist is small enough to broadcast.
    """
    recent_df = since(account_activity, today, lookback_days)
    family_df = recent_df.filter(is_one_of("application_family_name", [family]))
    return same_day_balances(
        without_blacklisted(family_df, blacklist, blacklist_family)
    )


def balance_by_segment(report_df: DataFrame) -> DataFrame:
    """Compute daily statistics per item and segment, using each account's maximum balance."""
    group_cols = [
        ACTIVITY_DATE_COL,
        ITEM_COL,
        "payer_desc",
        "vip_nd",
        "level_bucket_desc",
    ]
    balances_df = (
        report_df.dropna(subset=[ACCOUNT_COL, "resource_group_name", "balance_qty"])
        .withColumn(ITEM_COL, normalize_code("resource_group_name"))
        .groupBy(*group_cols, ACCOUNT_COL)
        .agg(F.max("balance_qty").alias("balance_qty"))
    )
    account_count = F.sum("weight")
    total_qty = F.sum(F.col("balance_qty") * F.col("weight"))
    return (
        build_ranked_histogram(balances_df, group_cols, "balance_qty")
        .groupBy(*group_cols)
        .agg(
            account_count.alias("accounts"),
            total_qty.alias("total_qty"),
            (total_qty / account_count).alias("mean_qty"),
            F.max("balance_qty").alias("max_qty"),
            lower_quantile("balance_qty").alias("median_qty"),
        )
    )
