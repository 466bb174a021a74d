"""Upsert batches into tables with one row per key.

Every column is merged with a min, max or set union, so upserts are idempotent and order-independent:
batches can be replayed after a failure or arrive out of order. Each upsert writes only the keys in
its batch and does not read the existing table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.entities.accounts import MEMBER_KEYS, get_member_activity
from playtally.entities.sessions import (
    SESSION_KEYS,
    SESSION_DATE_COL,
    SESSION_END_COL,
    SESSION_START_COL,
)
from playtally.entities.transactions import ACTIVITY_DATE_COL
from playtally.functions.segments import is_payer
from playtally.sources.incremental import IncrementalTable

_PROFILE_SCHEMA = """
    application_family string, account_id bigint, active_dates array<date>, max_level_cd int,
    ever_payer boolean, revenue struct<seen_dt:date, value:decimal(18,4)>,
    country struct<seen_dt:date, value:string>
"""


def _upsert(table: IncrementalTable, updates_df: DataFrame, compact: bool) -> None:
    table.upsert(updates_df)
    if compact:
        table.compact()


def _dated(value_col: str) -> Column:
    """Pair a value with its activity date so that ``max`` selects the latest non-null value."""
    dated_value = F.struct(
        F.col(ACTIVITY_DATE_COL).alias("seen_dt"), F.col(value_col).alias("value")
    )
    return F.when(F.col(value_col).isNotNull(), dated_value)


def _combine_profiles(profiles: DataFrame) -> DataFrame:
    max_cols = ("max_level_cd", "ever_payer", "revenue", "country")
    active_dates = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("active_dates")))
    )
    return profiles.groupBy(*MEMBER_KEYS).agg(
        active_dates.alias("active_dates"),
        *(F.max(name).alias(name) for name in max_cols),
    )


def _profile_table(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(
        spark, path, StructType.fromDDL(_PROFILE_SCHEMA), _combine_profiles
    )


def merge_profiles(
    account_activity: DataFrame, path: str, compact: bool = False
) -> DataFrame:
    """Upsert a batch of daily activity into the profile table and return all profiles.

    The table stores each account's distinct active dates, at most one per calendar day, rather than
    a count, so replayed or overlapping batches are not double-counted.
    """
    updates_df = get_member_activity(account_activity).select(
        *MEMBER_KEYS,
        F.array(ACTIVITY_DATE_COL).alias("active_dates"),
        "max_level_cd",
        is_payer().alias("ever_payer"),
        _dated("lifetime_gross_revenue").alias("revenue"),
        _dated("country_stc.name").alias("country"),
    )
    _upsert(_profile_table(updates_df.sparkSession, path), updates_df, compact)
    return read_profiles(updates_df.sparkSession, path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the current profile for each account and game from a profile table."""
    profiles_df = _profile_table(spark, path).read()
    return profiles_df.select(
        *MEMBER_KEYS,
        F.array_min("active_dates").alias("first_dt"),
        F.array_max("active_dates").alias("last_dt"),
        F.size("active_dates").cast("long").alias("active_days"),
        "max_level_cd",
        "ever_payer",
        F.col("revenue.value").alias("lifetime_gross_revenue"),
        F.col("country.value").alias("country_name"),
    )


def _combine_sessions(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*SESSION_KEYS).agg(
        F.min(SESSION_DATE_COL).alias(SESSION_DATE_COL),
        F.min(SESSION_START_COL).alias(SESSION_START_COL),
        F.max(SESSION_END_COL).alias(SESSION_END_COL),
        F.max(SESSION_END_COL).isNull().alias("is_open"),
    )


def merge_sessions(sessions: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Upsert a batch of session records into the session table and return all sessions.

    An end time earlier than the same record's start time is treated as null.
    """
    valid_end = F.when(
        F.col(SESSION_END_COL) >= F.col(SESSION_START_COL), F.col(SESSION_END_COL)
    )
    updates_df = sessions.select(
        *SESSION_KEYS,
        SESSION_DATE_COL,
        SESSION_START_COL,
        valid_end.alias(SESSION_END_COL),
        valid_end.isNull().alias("is_open"),
    )
    table = IncrementalTable.like(updates_df, path, _combine_sessions)
    _upsert(table, updates_df, compact)
    return table.read()
