"""Audit the dashboard's joins for rows with no matching level, session or item."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, with_family
from playtally.entities.lookups import deduplicate_levels
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    LEVEL_KEYS,
    distinct_rounds,
    filter_named_levels,
)
from playtally.entities.sessions import SESSION_DATE_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL, ITEM_COL, legs
from playtally.functions.conditions import first_match, coalesce_zero, sum_if
from playtally.functions.text import normalize_code
from playtally.operators.joins import union_by_name


def level_lookup_audit(rounds: DataFrame, levels: DataFrame) -> DataFrame:
    """Flag missing, duplicate and unplayed lookup levels, and count rounds with a mismatched order."""
    round_counts = (
        distinct_rounds(filter_named_levels(rounds), *LEVEL_KEYS, "room_stc.order")
        .groupBy(*LEVEL_KEYS, "order")
        .agg(F.count("*").alias("played"))
    )
    status = first_match(
        [
            (F.col("lookup_rows") == 0, "missing"),
            (F.col("lookup_rows") > 1, "repeated"),
            (F.col("total_rounds") == 0, "unplayed"),
        ],
        "ok",
    )
    return (
        round_counts.join(deduplicate_levels(levels), list(LEVEL_KEYS), "full")
        .groupBy(*LEVEL_KEYS)
        .agg(
            coalesce_zero(F.max("lookup_rows")).alias("lookup_rows"),
            F.max("lookup_order").alias("order_num"),
            coalesce_zero(F.sum("played")).alias("total_rounds"),
            sum_if(F.col("order") != F.col("lookup_order"), "played").alias(
                "order_mismatches"
            ),
        )
        .withColumn("status", status)
    )


def session_coverage(rounds: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count rounds per app and day by whether the dashboard's session join matches, or why it fails.

    Both sides are first reduced to one row per session, family and date, so sessions with many
    rounds or session records don't cause skew.
    """
    session_keys = [ACCOUNT_COL, "session_uuid"]
    round_counts = (
        distinct_rounds(
            with_family(rounds), APP, *session_keys, FAMILY_COL, ROUND_DATE_COL
        )
        .groupBy(APP, *session_keys, FAMILY_COL, ROUND_DATE_COL)
        .agg(F.count("*").alias("played"))
    )
    session_records = with_family(sessions).select(
        *session_keys, FAMILY_COL, F.col(SESSION_DATE_COL).alias(ROUND_DATE_COL)
    )

    def has_session_record(*extra_keys: str) -> Column:
        return F.bool_or(F.col("played").isNull()).over(
            Window.partitionBy(*session_keys, *extra_keys)
        )

    has_null_key = (
        F.col(ACCOUNT_COL).isNull()
        | F.col("session_uuid").isNull()
        | F.col(FAMILY_COL).isNull()
    )
    status = first_match(
        [
            (has_null_key, "no_key"),
            (~F.col("reported"), "no_session"),
            (~has_session_record(FAMILY_COL), "other_family"),
            (~has_session_record(FAMILY_COL, ROUND_DATE_COL), "other_date"),
        ],
        "matched",
    )
    daily_total = F.sum("total_rounds").over(Window.partitionBy(APP, ROUND_DATE_COL))
    return (
        union_by_name(round_counts, session_records.distinct())
        .withColumn("reported", has_session_record())
        .withColumn("status", status)
        .filter(F.col("played").isNotNull())
        .groupBy(APP, ROUND_DATE_COL, "status")
        .agg(F.sum("played").alias("total_rounds"))
        .withColumn("round_share", F.col("total_rounds") / daily_total)
    )


def uncatalogued_items(game_activity: DataFrame, resources: DataFrame) -> DataFrame:
    """Return item codes that appear in an app's transactions but not in its item catalogue."""
    catalogue_items = resources.select(APP, normalize_code(ITEM_COL).alias(ITEM_COL))
    return (
        legs(game_activity.distinct())
        .join(catalogue_items, [APP, ITEM_COL], "left_anti")
        .groupBy(APP, ITEM_COL)
        .agg(
            F.count("*").alias("legs"),
            F.count_distinct(ACCOUNT_COL).alias("accounts"),
            F.min(ACTIVITY_DATE_COL).alias("first_dt"),
            F.max(ACTIVITY_DATE_COL).alias("last_dt"),
        )
    )
