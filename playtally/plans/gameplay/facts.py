"""Round facts: raw rounds with their level resolved and their per-game statistics parsed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.lookups import with_lookup_order
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    ROUND_END_COL,
    ROUND_ORDER_COLS,
    PLAYER_KEYS,
    ROUND_START_COL,
)
from playtally.functions import rounds as rules
from playtally.functions.conditions import coalesce_zero
from playtally.operators.crowding import Timeline, apply_with_skew_handling
from playtally.operators.ordered import before

LEVEL_COLUMNS = ("room_location", "room_name", "room_order", "main_content_ind")
MEASURE_COLUMNS = (
    "attempts_to_win",
    "moves_remaining_group",
    "moves_used",
    "items_cleared",
    "reshuffle",
    "mean_fps",
    "round_duration_min",
)
FACT_COLUMNS = (
    APP,
    "application_family_name",
    "market_cd",
    ROUND_DATE_COL,
    ROUND_START_COL,
    ROUND_END_COL,
    "daily_round_number",
    ACCOUNT_COL,
    "payer_ind",
    "round_uuid",
    "session_uuid",
    *LEVEL_COLUMNS,
    "round_result_cd",
    *MEASURE_COLUMNS,
)

# Maximum number of duplicates of one round that a single task explodes back into rows.
_DUPLICATES_PER_BLOCK = 10_000


def filter_to_dates(df: DataFrame, date_col: str, dates: Sequence[date]) -> DataFrame:
    """Filter to the given dates, using literals to enable partition and row group pruning."""
    return df.filter(F.col(date_col).isin(list(dates)))


def with_dashboard_level(rounds: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the dashboard's level columns: the client-reported level and its designed order."""
    lookup_order = F.col("lookup_order")
    return with_lookup_order(rounds, levels).withColumns(
        {
            "room_location": F.col("room_stc.location"),
            "room_name": F.col("room_stc.name"),
            "room_order": rules.resolve_level_order(
                lookup_order, F.col("room_stc.order")
            ),
            "main_content_ind": rules.dashboard_content_class(lookup_order),
        }
    )


def with_measures(rounds: DataFrame) -> DataFrame:
    """Add the dashboard's measures. ``moves_remaining_group`` is numeric, not yet bucketed."""
    end_map = F.col("round_end_map")
    measures = {
        "attempts_to_win": rules.attempts_to_win(
            F.col("round_result_cd"), F.col("attempt_num")
        ),
        "moves_remaining_group": F.col("round_moves_stc.remaining"),
        "moves_used": F.col("round_moves_stc.used"),
        "items_cleared": rules.items_cleared(F.col("application_family_name"), end_map),
        "reshuffle": rules.reshuffle_count(end_map),
        "mean_fps": rules.mean_fps(end_map),
        "round_duration_min": rules.duration_minutes(F.col("round_seconds_qty")),
    }
    return rounds.withColumns(measures)


def _deduplicate_and_number_rounds(
    delivered: DataFrame, timeline: Timeline
) -> DataFrame:
    return timeline(
        delivered.groupBy(*delivered.columns).agg(F.count("*").alias("deliveries")),
        [*PLAYER_KEYS, ROUND_DATE_COL, "session_uuid"],
        ROUND_ORDER_COLS,
        earlier=before(F.sum, F.col("deliveries")),
    ).withColumn("daily_round_number", (coalesce_zero("earlier") + 1).cast("int"))


def distinct_round_facts(rounds: DataFrame, levels: DataFrame) -> DataFrame:
    """Build deduplicated round facts, with each round's raw row count in ``deliveries``.

    Despite its name, ``daily_round_number`` restarts with every session. The numbering includes
    duplicates, and each round gets the number of its first occurrence.
    """
    parsed = with_measures(rounds)
    passthrough_cols = [name for name in FACT_COLUMNS if name in parsed.columns]
    projected = parsed.select(*passthrough_cols, "room_stc")
    numbered = apply_with_skew_handling(
        projected,
        [ACCOUNT_COL, ROUND_DATE_COL],
        _deduplicate_and_number_rounds,
        time=ROUND_START_COL,
    )
    return with_dashboard_level(numbered, levels).select(*FACT_COLUMNS, "deliveries")


def round_facts(rounds: DataFrame, levels: DataFrame) -> DataFrame:
    """Build one fact row per raw row, numbering a round's duplicates consecutively.

    Duplicates are collapsed to a count and exploded in blocks, which spreads a heavily duplicated
    round across many tasks. The same rebalance also evens out the staged table's file sizes.
    """
    first_number = F.col("daily_round_number")
    last_number = (first_number + F.col("deliveries") - 1).cast("int")
    block_end = F.least(F.col("block_start") + (_DUPLICATES_PER_BLOCK - 1), last_number)
    return (
        distinct_round_facts(rounds, levels)
        .withColumn(
            "block_start",
            F.explode(
                F.sequence(first_number, last_number, F.lit(_DUPLICATES_PER_BLOCK))
            ),
        )
        .hint("rebalance", "round_uuid", "block_start")
        .withColumn(
            "daily_round_number", F.explode(F.sequence("block_start", block_end))
        )
        .select(*FACT_COLUMNS)
    )
