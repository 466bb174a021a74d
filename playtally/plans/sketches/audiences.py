"""Approximate distinct account counts: HyperLogLog for unions, theta sketches for intersections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, get_member_activity
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    LEVEL_KEYS,
    filter_named_levels,
    filter_signed_in,
)
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import first_match
from playtally.functions.timestamps import week_start

WINDOW_DAYS = (1, 7, 28)

# A sketch has 2 ** 14 buckets, for a standard error of about 0.8%.
LG_CONFIG_K = 14


def build_daily_audience_sketches(account_activity: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of at most 16 kB per game family and date."""
    return (
        get_member_activity(account_activity)
        .groupBy(FAMILY_COL, ACTIVITY_DATE_COL)
        .agg(F.hll_sketch_agg(ACCOUNT_COL, LG_CONFIG_K).alias("sketch"))
    )


def estimate_rolling_audiences(
    sketches: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Estimate active accounts over trailing windows, per family and overall (null family)."""
    group_keys = [ACTIVITY_DATE_COL, "window_days"]
    return (
        sketches.withColumn("window_days", F.explode(F.lit(list(windows))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .withColumn(ACTIVITY_DATE_COL, F.date_add(ACTIVITY_DATE_COL, "age"))
        .groupingSets([[FAMILY_COL, *group_keys], group_keys], FAMILY_COL, *group_keys)
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_accounts"),
            F.min("age").alias("youngest"),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def estimate_weekly_level_players(rounds: DataFrame) -> DataFrame:
    """Estimate weekly distinct players per level, rolling the sketches up to location and app."""
    grain = first_match(
        [
            (F.col("room_location").isNull(), "app"),
            (F.col("room_name").isNull(), "location"),
        ],
        "level",
    )
    group_keys = [*LEVEL_KEYS, "week_start"]
    return (
        filter_named_levels(filter_signed_in(rounds))
        .withColumn("week_start", week_start(ROUND_DATE_COL))
        .groupBy(*group_keys)
        .agg(F.hll_sketch_agg(ACCOUNT_COL, LG_CONFIG_K).alias("sketch"))
        .groupingSets(
            [group_keys, [APP, "room_location", "week_start"], [APP, "week_start"]],
            *group_keys
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_players"))
        .select(grain.alias("grain"), *group_keys, "approx_players")
    )


def estimate_weekly_retention(account_activity: DataFrame) -> DataFrame:
    """Estimate each week's returning accounts in each later week by intersecting their sketches."""
    weekly_sketches = (
        get_member_activity(account_activity)
        .groupBy(FAMILY_COL, week_start(ACTIVITY_DATE_COL).alias("week_start"))
        .agg(F.theta_sketch_agg(ACCOUNT_COL, LG_CONFIG_K).alias("sketch"))
    )
    later_weeks = F.sequence(
        F.date_add("week_start", 7), "last_week", F.expr("INTERVAL 7 DAYS")
    )
    account_count = F.theta_sketch_estimate("sketch")
    returning_count = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "later_sketch")
    )
    return (
        weekly_sketches.withColumn(
            "last_week", F.max("week_start").over(Window.partitionBy(FAMILY_COL))
        )
        .filter(F.col("week_start") < F.col("last_week"))
        .withColumn("later_week_start", F.explode(later_weeks))
        .join(
            weekly_sketches.toDF(FAMILY_COL, "later_week_start", "later_sketch"),
            [FAMILY_COL, "later_week_start"],
        )
        .select(
            FAMILY_COL,
            "week_start",
            "later_week_start",
            account_count.alias("approx_accounts"),
            F.least(returning_count, account_count).alias("approx_returning"),
        )
    )
