"""Aggregate round facts into the rows of the level dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import ACCOUNT_COL, APP, ROUND_DATE_COL
from playtally.functions.rounds import moves_bucket
from playtally.operators.joins import join_null_safe
from playtally.plans.gameplay.attribution import (
    IN_LEVEL,
    OTHER,
    PRE_LEVEL,
    attribute_item_use,
)
from playtally.plans.gameplay.facts import LEVEL_COLUMNS

SEGMENT_COLUMNS = (
    APP,
    "application_family_name",
    "market_cd",
    ROUND_DATE_COL,
    "payer_ind",
    *LEVEL_COLUMNS,
)

# The legacy dashboard joined player counts on these keys, mistakenly omitting family and market.
LEGACY_JOIN_KEYS = (APP, ROUND_DATE_COL, "payer_ind", *LEVEL_COLUMNS)


def level_players(visits: DataFrame) -> DataFrame:
    """Count exact distinct accounts per level, day and segment, with or without a session."""
    return visits.groupBy(*SEGMENT_COLUMNS).agg(
        F.count_distinct(ACCOUNT_COL).alias("daily_level_players")
    )


def aggregate_level_metrics(attributed_rounds: DataFrame) -> DataFrame:
    """Aggregate attributed rounds by level, day, segment, result and remaining-moves bucket."""
    moment = F.col("moment")
    return (
        attributed_rounds.withColumnRenamed("moves_remaining_group", "moves_remaining")
        .groupBy(
            *SEGMENT_COLUMNS,
            "round_result_cd",
            moves_bucket(F.col("moves_remaining")).alias("moves_remaining_group"),
        )
        .agg(
            F.count_if(moment == PRE_LEVEL).alias("pre_level_rounds"),
            F.count_if(moment == IN_LEVEL).alias("in_level_rounds"),
            F.count_if(moment == OTHER).alias("other_rounds"),
            F.count("*").alias("total_rounds"),
            F.sum("attempts_to_win").alias("attempts_to_win"),
            F.sum("moves_used").alias("moves_used"),
            F.sum("moves_remaining").alias("moves_remaining"),
            F.sum("items_cleared").alias("items_cleared"),
            F.sum("reshuffle").alias("reshuffle"),
            F.avg("mean_fps").alias("mean_fps"),
            F.avg("round_duration_min").alias("round_duration_min"),
        )
    )


def join_level_players(
    metrics: DataFrame, player_counts: DataFrame, as_written: bool = False
) -> DataFrame:
    """Join the player count, which repeats across a level's rows and must not be summed.

    ``as_written`` reproduces the legacy join: rows fan out across their level's markets and
    families, and rows with a null join key are dropped.
    """
    if as_written:
        legacy_counts = player_counts.select(*LEGACY_JOIN_KEYS, "daily_level_players")
        joined = metrics.join(legacy_counts, list(LEGACY_JOIN_KEYS))
    else:
        joined = join_null_safe(metrics, player_counts, SEGMENT_COLUMNS)
    return joined.select(*metrics.columns, "daily_level_players")


def build_level_report(
    facts: DataFrame,
    sessions: DataFrame,
    usage: DataFrame,
    as_written: bool = False,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Build dashboard rows for all dates in ``facts``, which is reused and should be materialized.

    ``as_written`` reproduces both legacy dashboard bugs, for reconciling historical figures.
    Players are counted from ``visits`` if given; rows whose segment has no visits are then dropped.
    """
    metrics = aggregate_level_metrics(
        attribute_item_use(facts, sessions, usage, as_written)
    )
    player_counts = level_players(facts if visits is None else visits)
    return join_level_players(metrics, player_counts, as_written)


def control_totals(report: DataFrame) -> DataFrame:
    """Compute totals per date and app to validate a load, counting each segment's players once."""
    count_cols = ("total_rounds", "in_level_rounds", "pre_level_rounds")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return (
        report.groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            *sum_exprs,
            F.max("daily_level_players").alias("players"),
        )
        .groupBy(ROUND_DATE_COL, APP)
        .agg(
            F.sum("rows").alias("report_rows"),
            *sum_exprs,
            F.count("*").alias("level_groups"),
            F.sum("players").alias("level_players"),
        )
    )
