"""Accounts per game family and their item balances, derived from ``account_activity``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import ACCOUNT_COL, APP
from playtally.entities.transactions import (
    ACTIVITY_DATE_COL,
    ITEM_COL,
    OPERATION_TIME_COL,
    legs,
)
from playtally.functions.items import affects_inventory
from playtally.functions.text import normalize_code

FAMILY_COL = "application_family"

# A member is an account within one game family, across all of that family's apps.
MEMBER_KEYS = (FAMILY_COL, ACCOUNT_COL)


def with_family(df: DataFrame) -> DataFrame:
    """Add ``application_family``: the client-reported family name, upper-cased but not trimmed."""
    return df.withColumn(FAMILY_COL, F.upper("application_family_name"))


def get_member_activity(account_activity: DataFrame) -> DataFrame:
    """Return activity rows with a non-null family and account."""
    has_member_keys = (
        F.col("application_family_name").isNotNull() & F.col(ACCOUNT_COL).isNotNull()
    )
    return with_family(account_activity.filter(has_member_keys))


def get_member_active_days(account_activity: DataFrame) -> DataFrame:
    """Return one row per member and active date."""
    return (
        get_member_activity(account_activity)
        .select(*MEMBER_KEYS, ACTIVITY_DATE_COL)
        .distinct()
    )


def balance_entries(account_activity: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode member balances into rows of item, ``balance_qty`` and ``balance_dttm``.

    Incomplete entries are dropped. The source repeats an entry in later rows until the balance
    changes; these duplicates are preserved.
    """
    name, quantity, timestamp = (
        F.col(f"entry.{f}") for f in ("group.name", "balance", "dateTime")
    )
    return (
        get_member_activity(account_activity)
        .withColumn("entry", F.explode("balance_lst"))
        .filter(name.isNotNull() & quantity.isNotNull() & timestamp.isNotNull())
        .select(
            *MEMBER_KEYS,
            normalize_code(name).alias(ITEM_COL),
            quantity.alias("balance_qty"),
            timestamp.alias("balance_dttm"),
            *columns,
        )
    )


def balance_sort_key() -> Column:
    """Return a struct that orders balance entries by timestamp, breaking ties by quantity."""
    return F.struct("balance_dttm", "balance_qty")


def latest_balances(entries: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest balance entry per member, item and any ``also_by`` columns."""
    return (
        entries.groupBy(*MEMBER_KEYS, ITEM_COL, *also_by)
        .agg(F.max(balance_sort_key()).alias("latest"))
        .select(
            *MEMBER_KEYS,
            ITEM_COL,
            "latest.balance_qty",
            "latest.balance_dttm",
            *also_by,
        )
    )


def get_inventory_legs(game_activity: DataFrame, games: DataFrame) -> DataFrame:
    """Return timestamped legs that affect member balances, once per family that lists the app."""
    app_families = with_family(games).select(APP, FAMILY_COL).distinct()
    return (
        legs(game_activity.distinct())
        .filter(affects_inventory("usage"))
        .join(app_families, APP)
        .select(*MEMBER_KEYS, ITEM_COL, OPERATION_TIME_COL, "credits", "debits")
        .dropna()
    )
