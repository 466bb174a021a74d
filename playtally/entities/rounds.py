"""Rounds, their player and level keys, and inactivity gaps between active dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.calendar import daily_window
from playtally.settings import CHURN_DAYS

APP = "application_cd"
ACCOUNT_COL = "account_id"
ROUND_DATE_COL = "round_start_dt"
ROUND_START_COL = "round_start_dttm"
ROUND_END_COL = "round_end_dttm"

# A player is an account in one app. "Room" is the games' term for a level.
PLAYER_KEYS = (APP, ACCOUNT_COL)
ROOM_KEYS = ("room_location", "room_name")
LEVEL_KEYS = (APP, *ROOM_KEYS)

# The round id breaks ties between equal start times.
ROUND_ORDER_COLS = (ROUND_START_COL, "round_uuid")


def filter_signed_in(df: DataFrame) -> DataFrame:
    """Keep only rows with a non-null account id."""
    return df.filter(F.col(ACCOUNT_COL).isNotNull())


def distinct_rounds(rounds: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate rounds, selecting only the round id and the given columns.

    Rows that share an id are exact duplicates, so ``distinct`` on the projection is sufficient. It
    drops duplicates before the shuffle and avoids shuffling the statistics map.
    """
    return rounds.select("round_uuid", *columns).distinct()


def deduplicate_full_rounds(rounds: DataFrame) -> DataFrame:
    """Deduplicate rounds, keeping all columns and adding each id's row count as ``deliveries``."""
    return (
        rounds.groupBy("round_uuid")
        .agg(
            F.any_value(F.struct(*rounds.columns)).alias("row"),
            F.count("*").alias("deliveries"),
        )
        .select("row.*", "deliveries")
    )


def normalize_location(location: Column | str) -> Column:
    """Upper-case a location for level matching, without trimming. Null becomes an empty string."""
    return F.upper(F.coalesce(location, F.lit("")))


def with_level_keys(rounds: DataFrame) -> DataFrame:
    """Add the case-normalized level keys ``room_location`` and ``room_name``."""
    return rounds.withColumns(
        {
            "room_location": normalize_location("room_stc.location"),
            "room_name": F.upper("room_stc.name"),
        }
    )


def filter_named_levels(rounds: DataFrame) -> DataFrame:
    """Drop rounds with a null level name and apply ``with_level_keys``."""
    return with_level_keys(rounds.filter(F.col("room_stc.name").isNotNull()))


def last_round(*columns: Column | str) -> Column:
    """Aggregate to a struct of the latest round's start time, id and the given columns."""
    return F.max(F.struct(*ROUND_ORDER_COLS, *columns))


def player_days(rounds: DataFrame) -> DataFrame:
    """Return one row per player and active date."""
    return filter_signed_in(rounds).select(*PLAYER_KEYS, ROUND_DATE_COL).distinct()


def inactivity_gap(day: Column, next_day: Column, observed_until: Column) -> Column:
    """Count the days until the next active date, falling back to the first unobserved date."""
    return F.datediff(F.coalesce(next_day, F.date_add(observed_until, 1)), day)


def with_churn_flag(
    active_days: DataFrame,
    observed_until: Column,
    keys: Sequence[str] = PLAYER_KEYS,
    date_col: str = ROUND_DATE_COL,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Add ``next_dt``, ``days_between`` and ``churns``. Expects one row per key and active date.

    A date is flagged as churn when the inactivity gap after it exceeds ``churn_days``, even if the
    player later returns.
    """
    gap = inactivity_gap(F.col(date_col), F.col("next_dt"), observed_until)
    return (
        active_days.withColumn(
            "next_dt", F.lead(date_col).over(daily_window(keys, date_col))
        )
        .withColumn("days_between", gap)
        .withColumn("churns", F.col("days_between") > churn_days)
    )


def is_churn_observable(
    observed_until: Column, date_col: str = ROUND_DATE_COL, churn_days: int = CHURN_DAYS
) -> Column:
    """Check whether the full churn window after a date has been observed."""
    return F.col(date_col) <= F.date_sub(observed_until, churn_days)
