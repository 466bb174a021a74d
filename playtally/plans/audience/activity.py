"""Exact daily and rolling active user counts.

Rolling counts are cumulative sums of daily window entries and exits. This takes two events per
active day and avoids exploding each active day into one row per day of the window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, MEMBER_KEYS, get_member_active_days
from playtally.entities.lookups import get_family_apps, filter_by_apps
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    PLAYER_KEYS,
    last_round,
    player_days,
    filter_signed_in,
)
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.conditions import holds, ratio
from playtally.functions.text import short_version
from playtally.operators.calendar import daily_window, fill_calendar, with_day_gaps
from playtally.settings import CHURN_DAYS

ACTIVE_USER_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}


def _gap_exceeds(gap_col: str, days: int) -> Column:
    """Check whether the gap exceeds ``days`` or is null (no previous or next active day)."""
    return ~holds(F.col(gap_col) <= days)


def game_dau(rounds: DataFrame, games: DataFrame) -> DataFrame:
    """Count distinct accounts per dashboard app and day, across all levels."""
    return (
        filter_by_apps(rounds, get_family_apps(games))
        .groupBy(APP, ROUND_DATE_COL)
        .agg(F.count_distinct(ACCOUNT_COL).alias("dau"))
    )


def version_adoption(rounds: DataFrame) -> DataFrame:
    """Compute each version's share of an app's daily players, using their last round of the day."""
    version = short_version("application_version_val").alias("version")
    return (
        filter_signed_in(rounds)
        .groupBy(*PLAYER_KEYS, ROUND_DATE_COL)
        .agg(last_round(version)["version"].alias("short_app_version_val"))
        .groupBy(APP, ROUND_DATE_COL, "short_app_version_val")
        .agg(F.count("*").alias("players"))
        .withColumn(
            "share",
            ratio(
                "players",
                F.sum("players").over(Window.partitionBy(APP, ROUND_DATE_COL)),
            ),
        )
    )


def player_lifecycle(rounds: DataFrame) -> DataFrame:
    """Break down the daily change in weekly active users into new, returned and lost players."""
    daily_df = (
        with_day_gaps(player_days(rounds), PLAYER_KEYS, ROUND_DATE_COL)
        .groupBy(APP, F.col(ROUND_DATE_COL).alias("calendar_dt"))
        .agg(
            F.count_if(F.col("gap_before").isNull()).alias("new_players"),
            F.count_if(F.col("gap_before") <= CHURN_DAYS).alias("continuing_players"),
            F.count_if(F.col("gap_before") > CHURN_DAYS).alias("returned_players"),
            F.count_if(_gap_exceeds("gap_after", CHURN_DAYS)).alias("falling_silent"),
        )
    )
    app_window = daily_window([APP], "calendar_dt")
    net_change = (
        F.col("new_players") + F.col("returned_players") - F.col("lost_players")
    )
    return (
        fill_calendar(daily_df, [APP], rounds, ROUND_DATE_COL)
        .withColumn(
            "lost_players", F.lag("falling_silent", CHURN_DAYS, 0).over(app_window)
        )
        .withColumn("live_players", F.sum(net_change).over(app_window))
        .drop("falling_silent")
    )


def rolling_active_players(account_activity: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, 28-day MAU and stickiness (DAU/MAU) per family."""
    entry_exit_counts = [
        F.count_if(_gap_exceeds(gap_col, days)).alias(f"{metric}_{event}")
        for metric, days in ACTIVE_USER_WINDOW_DAYS.items()
        for gap_col, event in (("gap_before", "entering"), ("gap_after", "last_seen"))
    ]
    daily_df = (
        with_day_gaps(
            get_member_active_days(account_activity), MEMBER_KEYS, ACTIVITY_DATE_COL
        )
        .groupBy(FAMILY_COL, F.col(ACTIVITY_DATE_COL).alias("calendar_dt"))
        .agg(*entry_exit_counts)
    )
    family_window = daily_window([FAMILY_COL], "calendar_dt")
    net_changes = {
        metric: F.col(f"{metric}_entering")
        - F.lag(f"{metric}_last_seen", days, 0).over(family_window)
        for metric, days in ACTIVE_USER_WINDOW_DAYS.items()
    }
    return (
        fill_calendar(daily_df, [FAMILY_COL], account_activity, ACTIVITY_DATE_COL)
        .withColumns(net_changes)
        .withColumns(
            {
                metric: F.sum(metric).over(family_window)
                for metric in ACTIVE_USER_WINDOW_DAYS
            }
        )
        .select(
            FAMILY_COL,
            "calendar_dt",
            *ACTIVE_USER_WINDOW_DAYS,
            ratio("dau", "mau").alias("stickiness"),
        )
    )
