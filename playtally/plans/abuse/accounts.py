"""Detect suspected bots and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.lookups import with_blacklist_flag
from playtally.entities.rounds import (
    ACCOUNT_COL,
    ROUND_DATE_COL,
    ROUND_END_COL,
    PLAYER_KEYS,
    ROUND_START_COL,
    distinct_rounds,
    filter_signed_in,
)
from playtally.functions.rounds import is_win
from playtally.functions.timestamps import seconds
from playtally.operators.graph import connected_components
from playtally.operators.joins import join_aggregate, union_by_name
from playtally.operators.ordered import (
    before,
    overall,
    with_salted_aggregates,
    so_far,
    timeline,
)

# Wins within this many milliseconds are too fast for a human player.
FAST_WIN_MS = 9999

# Length of the rolling window used to measure the rate of play.
PACE_WINDOW_SECONDS = 600


def suspected_bots(
    rounds: DataFrame,
    blacklist: DataFrame,
    min_fast_wins: int = 10,
    min_peak_rounds: int = 20,
    min_overlapping_rounds: int = 3,
) -> DataFrame:
    """Return player-days that reach the threshold for fast wins, peak pace or overlapping rounds.

    Pace is a running sum of +1 at each round's start and -1 ten minutes later, which avoids a
    sliding window over a high-volume account's entire day.
    """
    player_day_keys = [*PLAYER_KEYS, ROUND_DATE_COL]
    is_fast_win = is_win() & F.col("round_seconds_qty").between(0, FAST_WIN_MS)
    player_rounds = distinct_rounds(
        filter_signed_in(rounds),
        *player_day_keys,
        ROUND_START_COL,
        ROUND_END_COL,
        is_fast_win.alias("fast_win")
    )
    expiry_events = player_rounds.select(
        *player_day_keys,
        (F.col(ROUND_START_COL) + seconds(PACE_WINDOW_SECONDS)).alias(ROUND_START_COL)
    )
    events = union_by_name(
        player_rounds.withColumn("step", F.lit(1)),
        expiry_events.withColumn("step", F.lit(-1)),
    )
    suspects = (
        timeline(
            events,
            player_day_keys,
            [ROUND_START_COL, "step", "round_uuid"],
            pace=so_far(F.sum, F.col("step")),
            busy_until=before(F.max, F.col(ROUND_END_COL)),
        )
        .filter(F.col("step") == 1)
        .groupBy(*player_day_keys)
        .agg(
            F.count("*").alias("total_rounds"),
            F.count_if("fast_win").alias("fast_wins"),
            F.max("pace").alias("peak_rounds"),
            F.count_if(F.col(ROUND_START_COL) < F.col("busy_until")).alias(
                "overlapping_rounds"
            ),
        )
        .filter(
            (F.col("fast_wins") >= min_fast_wins)
            | (F.col("peak_rounds") >= min_peak_rounds)
            | (F.col("overlapping_rounds") >= min_overlapping_rounds)
        )
    )
    return with_blacklist_flag(suspects, blacklist)


def linked_accounts(
    sessions: DataFrame, rounds: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Group accounts that share sessions, directly or transitively.

    Each account is linked only to the session's smallest account ID, avoiding pairwise edges.
    """
    session_accounts = (
        sessions.select("session_uuid", ACCOUNT_COL)
        .union(rounds.select("session_uuid", ACCOUNT_COL))
        .dropna()
        .distinct()
    )
    shared_sessions = (
        session_accounts.groupBy("session_uuid")
        .agg(F.min(ACCOUNT_COL).alias("smallest"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = join_aggregate(session_accounts, shared_sessions, ["session_uuid"])
    account_groups = connected_components(edges, ACCOUNT_COL, "smallest").toDF(
        ACCOUNT_COL, "group_id"
    )
    return with_salted_aggregates(
        with_blacklist_flag(account_groups, blacklist),
        ["group_id"],
        ACCOUNT_COL,
        group_size=overall(F.sum, F.lit(1)),
        blacklisted_accounts=overall(F.sum, F.col("blacklisted").cast("int")),
    ).drop("blacklisted")
