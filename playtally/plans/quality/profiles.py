"""Data profiling of client telemetry: round statistics, arrival lag and attempt counters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    LEVEL_KEYS,
    ROUND_ORDER_COLS,
    ROUND_START_COL,
    distinct_rounds,
    filter_named_levels,
    filter_signed_in,
)
from playtally.functions.conditions import first_match, coalesce_zero
from playtally.functions.rounds import ATTEMPT_LIMIT, is_win
from playtally.functions.text import build_list_pattern, is_full_match, short_version
from playtally.operators.joins import join_aggregate
from playtally.operators.ordered import before, so_far, timeline

_VALUE_KINDS = ("null", "number", "list", "other")


def _describe_statistic(entry: Column) -> Column:
    value = entry["value"]
    kind = first_match(
        [
            (value.isNull(), "null"),
            (is_full_match(value, r"-?\d+(?:\.\d+)?"), "number"),
            (
                is_full_match(value, r"\[" + build_list_pattern(r"\d+", ", *") + r"\]"),
                "list",
            ),
        ],
        "other",
    )
    size = F.length(value)
    return F.struct(
        entry["key"].alias("map_key"), kind.alias("kind"), size.alias("size")
    )


def end_map_profile(rounds: DataFrame) -> DataFrame:
    """Profile the coverage and value types of each ``round_end_map`` key per app version.

    Values are reduced to their type and length before deduplication, so that multi-kilobyte crash
    traces are never shuffled.
    """
    release_keys = [APP, "short_app_version_val"]
    round_stats = distinct_rounds(
        rounds,
        APP,
        short_version("application_version_val").alias("short_app_version_val"),
        ROUND_DATE_COL,
        F.transform(F.map_entries("round_end_map"), _describe_statistic).alias(
            "statistics"
        ),
    )
    # Count each round once: at its first entry, or at the null row emitted when it has no entries.
    release_round_count = F.sum("first_entries").over(Window.partitionBy(*release_keys))
    return (
        round_stats.select(
            *release_keys,
            ROUND_DATE_COL,
            F.posexplode_outer("statistics").alias("index", "entry"),
        )
        .groupBy(*release_keys, F.col("entry.map_key").alias("map_key"))
        .agg(
            F.count("*").alias("entries"),
            *(
                F.count_if(F.col("entry.kind") == kind).alias(f"{kind}_values")
                for kind in _VALUE_KINDS
            ),
            F.max("entry.size").alias("max_length"),
            F.count_if(coalesce_zero("index") == 0).alias("first_entries"),
            F.min(ROUND_DATE_COL).alias("first_dt"),
        )
        .withColumn("first_entries", F.col("entries") / release_round_count)
        .withColumnRenamed("first_entries", "coverage")
        .filter(F.col("map_key").isNotNull())
    )


def arrival_lag_profile(rounds: DataFrame) -> DataFrame:
    """Compute cumulative completeness and duplicate counts per app, round date and days late."""
    days_late = F.greatest(
        F.datediff(F.col("received_dttm").cast("date"), ROUND_DATE_COL), F.lit(0)
    )
    app_date_window = Window.partitionBy(APP, ROUND_DATE_COL)
    cumulative_rounds = F.sum("total_rounds").over(app_date_window.orderBy("days_late"))
    return (
        rounds.groupBy(APP, ROUND_DATE_COL, days_late.alias("days_late"))
        .agg(
            F.count_distinct("round_uuid").alias("total_rounds"),
            (F.count("*") - F.count_distinct("round_uuid")).alias("extra_copies"),
        )
        .withColumn(
            "complete_share",
            cumulative_rounds / F.sum("total_rounds").over(app_date_window),
        )
    )


def attempt_outlier_audit(rounds: DataFrame, limit: int = ATTEMPT_LIMIT) -> DataFrame:
    """Compare each outlier attempt counter with the number of attempts actually recorded.

    Only the few (player, level) histories that contain an outlier are sorted.
    """
    player_level_keys = [ACCOUNT_COL, *LEVEL_KEYS]
    is_outlier = F.col("attempt_num") >= limit
    level_rounds = filter_named_levels(filter_signed_in(rounds))
    outlier_keys = level_rounds.filter(is_outlier).select(*player_level_keys).distinct()
    # Spark splits a skewed join only if nothing downstream relies on its output partitioning.
    affected_rounds = join_aggregate(
        level_rounds, outlier_keys, player_level_keys, "left_semi"
    ).repartition("round_uuid")
    return (
        timeline(
            distinct_rounds(
                affected_rounds,
                *player_level_keys,
                ROUND_START_COL,
                "attempt_num",
                is_win().alias("is_win"),
            ),
            player_level_keys,
            ROUND_ORDER_COLS,
            observed_attempt=so_far(F.sum, F.lit(1)),
            previous=before(F.max, F.struct(*ROUND_ORDER_COLS, "attempt_num")),
        )
        .filter(is_outlier)
        .select(
            "round_uuid",
            *player_level_keys,
            "attempt_num",
            "observed_attempt",
            F.col("previous.attempt_num").alias("previous_attempt_num"),
            "is_win",
        )
    )
