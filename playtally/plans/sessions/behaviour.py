"""Player behaviour within a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    APP,
    ROUND_END_COL,
    ROUND_ORDER_COLS,
    ROOM_KEYS,
    ROUND_START_COL,
    distinct_rounds,
    last_round,
    filter_signed_in,
    with_level_keys,
)
from playtally.entities.sessions import (
    SESSION_KEYS,
    SESSION_END_COL,
    SESSION_START_COL,
    get_session_bounds,
)
from playtally.functions.conditions import first_match, coalesce_zero, sum_if
from playtally.functions.rounds import is_win
from playtally.functions.timestamps import seconds_between
from playtally.operators.ordered import after, timeline
from playtally.operators.quantiles import lower_quantile, build_ranked_histogram

_NEXT_ACTIONS = ("session_ends", "retries", "moves_on")


def session_summary(sessions: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return duration, rounds, wins, time to first round and last result per signed-in session."""
    round_stats = (
        distinct_rounds(rounds, *SESSION_KEYS, ROUND_START_COL, "round_result_cd")
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count("*").alias("total_rounds"),
            F.count_if(is_win()).alias("wins"),
            F.min(ROUND_START_COL).alias("first_start"),
            last_round("round_result_cd")["round_result_cd"].alias("last_result_cd"),
        )
    )
    start = F.col(SESSION_START_COL)
    end = F.col(SESSION_END_COL)
    return (
        get_session_bounds(filter_signed_in(sessions))
        .join(round_stats, list(SESSION_KEYS), "left")
        .select(
            *SESSION_KEYS,
            SESSION_START_COL,
            F.when(end >= start, seconds_between(start, end)).alias("session_seconds"),
            coalesce_zero("total_rounds").alias("total_rounds"),
            coalesce_zero("wins").alias("wins"),
            seconds_between(start, F.col("first_start")).alias(
                "seconds_to_first_round"
            ),
            "last_result_cd",
        )
    )


def round_pacing(rounds: DataFrame) -> DataFrame:
    """Count retries, level changes and session ends per app and result, with the median pause."""
    session_rounds = with_level_keys(rounds).dropna(subset=list(SESSION_KEYS))
    rounds_with_next = timeline(
        distinct_rounds(
            session_rounds,
            *SESSION_KEYS,
            ROUND_START_COL,
            ROUND_END_COL,
            *ROOM_KEYS,
            "round_result_cd",
        ),
        SESSION_KEYS,
        ROUND_ORDER_COLS,
        next=after(F.min, F.struct(*ROUND_ORDER_COLS, *ROOM_KEYS)),
    )
    is_same_level = (F.col("next.room_name") == F.col("room_name")) & (
        F.col("next.room_location") == F.col("room_location")
    )
    pause_seconds = seconds_between(
        F.col(ROUND_END_COL), F.col("next")[ROUND_START_COL]
    )
    next_action = first_match(
        [(F.col("next").isNull(), "session_ends"), (is_same_level, "retries")],
        "moves_on",
    )
    transitions = rounds_with_next.withColumns(
        {"sequel": next_action, "pause": F.when(pause_seconds >= 0, pause_seconds)}
    )
    return (
        build_ranked_histogram(
            transitions, [APP, "round_result_cd"], "pause", also_by=["sequel"]
        )
        .groupBy(APP, "round_result_cd")
        .agg(
            F.sum("weight").alias("total_rounds"),
            *(
                sum_if(F.col("sequel") == action, "weight").alias(action)
                for action in _NEXT_ACTIONS
            ),
            lower_quantile("pause").alias("median_pause_seconds"),
        )
    )
