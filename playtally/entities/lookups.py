"""Joins to the games, levels and blacklist tables. Duplicate lookup rows never cause fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL
from playtally.entities.rounds import ACCOUNT_COL, APP, normalize_location
from playtally.functions.conditions import holds
from playtally.functions.text import is_one_of
from playtally.settings import DASHBOARD_FAMILIES


def get_family_apps(
    games: DataFrame, families: Sequence[str] = DASHBOARD_FAMILIES
) -> DataFrame:
    """Return the apps listed under any of the given families, without deduplicating."""
    return games.filter(is_one_of("application_family_name", families)).select(APP)


def filter_by_apps(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Keep only rows that belong to the given apps."""
    return df.join(apps, APP, "left_semi")


def deduplicate_levels(levels: DataFrame) -> DataFrame:
    """Return one row per named level, with its minimum order and lookup row count."""
    return (
        levels.filter(F.col("room_name").isNotNull())
        .groupBy(
            APP,
            normalize_location("location_name").alias("room_location"),
            F.upper("room_name").alias("room_name"),
        )
        .agg(
            F.min("order_num").alias("lookup_order"), F.count("*").alias("lookup_rows")
        )
    )


def with_lookup_order(rounds: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``lookup_order``, the order of ``room_stc`` in the levels table; null if unmatched."""
    level_orders = deduplicate_levels(levels).select(
        F.col(APP).alias("_app"),
        F.col("room_location").alias("_location"),
        F.col("room_name").alias("_name"),
        "lookup_order",
    )
    join_condition = [
        F.col(APP) == F.col("_app"),
        normalize_location("room_stc.location") == F.col("_location"),
        F.upper("room_stc.name") == F.col("_name"),
    ]
    return rounds.join(level_orders, join_condition, "left").drop(
        "_app", "_location", "_name"
    )


def normalize_blacklist(blacklist: DataFrame) -> DataFrame:
    """Return the blacklist with upper-cased family names.

    Duplicates are preserved: they don't affect a semi or anti join, and an aggregation below the
    join would prevent Spark from splitting skewed account partitions on the other side.
    """
    return blacklist.select(F.upper(FAMILY_COL).alias(FAMILY_COL), ACCOUNT_COL)


def without_blacklisted(
    df: DataFrame, blacklist: DataFrame, family: str | None = None
) -> DataFrame:
    """Drop accounts blacklisted in ``family`` (default: any). Rows with a null account are kept."""
    blacklisted = (
        blacklist
        if family is None
        else blacklist.filter(is_one_of(FAMILY_COL, [family]))
    )
    return df.join(blacklisted.select(ACCOUNT_COL), ACCOUNT_COL, "left_anti")


def with_blacklist_flag(accounts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add a ``blacklisted`` flag that is true if the account is blacklisted in any family."""
    blacklisted = blacklist.select(
        ACCOUNT_COL, F.lit(True).alias("blacklisted")
    ).distinct()
    return accounts.join(blacklisted, ACCOUNT_COL, "left").select(
        *accounts.columns, holds(F.col("blacklisted")).alias("blacklisted")
    )
