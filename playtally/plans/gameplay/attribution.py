"""Classify each round by whether an item was used during it, just before it, or neither.

Joining rounds to their session's item uses or reports would be quadratic for the shared guest
account. Only two uses within the session matter: the last one at or before the round's start, and
the first one after it. Two window passes find them, each processing a round exactly once:

1. Partitioned by player, find the nearest uses for every round and for both boundaries of every
   session interval. This gives each interval's first and last use.
2. Partitioned by session, keep a round's nearest use if it falls in the round's own interval.
   Otherwise fall back to the last use of an earlier interval or the first of a later one.

Both windows are partitioned within an account-day, so they share one shuffle unless it is skewed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, with_family
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    ROUND_END_COL,
    ROUND_ORDER_COLS,
    PLAYER_KEYS,
    ROUND_START_COL,
    filter_signed_in,
)
from playtally.entities.sessions import (
    SESSION_DATE_COL,
    SESSION_END_COL,
    SESSION_START_COL,
)
from playtally.entities.transactions import ACTIVITY_DATE_COL, OPERATION_TIME_COL
from playtally.functions.conditions import first_match
from playtally.operators.crowding import Timeline, apply_with_skew_handling
from playtally.operators.intervals import union_intervals
from playtally.operators.joins import union_by_name
from playtally.operators.ordered import Measure, after, before, overall, so_far
from playtally.plans.gameplay.facts import LEVEL_COLUMNS, MEASURE_COLUMNS
from playtally.sources.workspace import materialize

# Item-use timing codes for the `moment` column; a round gets the lowest that applies.
IN_LEVEL = 1
PRE_LEVEL = 2
OTHER = 3

# Join keys between rounds and session reports. The app is excluded because it may differ.
SESSION_JOIN_KEYS = (FAMILY_COL, ROUND_DATE_COL, ACCOUNT_COL, "session_uuid")

# Event types, in tie-break order for equal timestamps.
_OPENING, _USE, _ROUND, _CLOSING = range(4)
_EVENT_ORDER = ("time", "kind", "round_uuid")


def merge_session_intervals(sessions: DataFrame) -> DataFrame:
    """Merge each session's reports into disjoint intervals from ``opened`` to ``closed``.

    Reports without a valid end yield one null interval, which matches rounds but no item uses.
    """
    has_valid_end = F.col(SESSION_END_COL) >= F.col(SESSION_START_COL)
    reports = with_family(sessions).select(
        FAMILY_COL,
        F.col(SESSION_DATE_COL).alias(ROUND_DATE_COL),
        ACCOUNT_COL,
        "session_uuid",
        F.when(has_valid_end, F.col(SESSION_START_COL)).alias("opened"),
        F.when(has_valid_end, F.col(SESSION_END_COL)).alias("closed"),
    )
    keyed_reports = reports.dropna(subset=list(SESSION_JOIN_KEYS))
    return union_intervals(keyed_reports, SESSION_JOIN_KEYS, "opened", "closed")


def adjacent_round_measure(bounds: Column, as_written: bool = False) -> Measure:
    """Select the previous round's ``bounds``, or the next one's if ``as_written`` (legacy bug)."""
    return after(F.min, bounds) if as_written else before(F.max, bounds)


def _when_kind(kind: int, value: Column) -> Column:
    return F.when(F.col("kind") == kind, value)


def _events(facts: DataFrame, sessions: DataFrame, usage: DataFrame) -> DataFrame:
    """Union rounds, item uses and interval boundaries (once per app with rounds in the session)."""
    rounds = with_family(filter_signed_in(facts))
    boundaries = [
        F.struct(F.col(time_col).alias("time"), F.lit(kind).alias("kind"))
        for time_col, kind in (("opened", _OPENING), ("closed", _CLOSING))
    ]
    intervals = merge_session_intervals(sessions).join(
        rounds.select(*SESSION_JOIN_KEYS, APP).distinct(), list(SESSION_JOIN_KEYS)
    )
    item_uses = usage.select(
        *PLAYER_KEYS,
        F.col(ACTIVITY_DATE_COL).alias(ROUND_DATE_COL),
        F.col(OPERATION_TIME_COL).alias("time"),
    )
    context_events = union_by_name(
        intervals.select("*", F.inline(F.array(*boundaries))),
        item_uses.dropna().distinct().withColumn("kind", F.lit(_USE)),
    )
    round_events = rounds.withColumns(
        {"time": F.col(ROUND_START_COL), "kind": F.lit(_ROUND)}
    )
    return union_by_name(round_events, materialize(context_events))


def _with_nearest_uses(
    events: DataFrame, timeline: Timeline, as_written: bool
) -> DataFrame:
    use_time = _when_kind(_USE, F.col("time"))
    bounds = _when_kind(
        _ROUND,
        F.struct(
            *ROUND_ORDER_COLS, F.coalesce(ROUND_END_COL, ROUND_START_COL).alias("over")
        ),
    )
    by_player = timeline(
        events,
        [*PLAYER_KEYS, ROUND_DATE_COL],
        _EVENT_ORDER,
        behind=so_far(F.max, use_time),
        ahead=after(F.min, use_time),
        neighbour=adjacent_round_measure(bounds, as_written),
    )

    def when_in_interval(time_col: str, interval: Column) -> Column:
        return F.when(
            F.col(time_col).between(interval["opened"], interval["closed"]),
            F.col(time_col),
        )

    row_interval = F.struct("opened", "closed")
    latest_interval = F.col("latest_stretch")
    by_session = timeline(
        by_player.filter(F.col("kind") != _USE),
        [*SESSION_JOIN_KEYS, APP],
        _EVENT_ORDER,
        latest_stretch=so_far(F.max, _when_kind(_OPENING, row_interval)),
        earlier_use=so_far(
            F.max, _when_kind(_CLOSING, when_in_interval("behind", row_interval))
        ),
        later_use=after(
            F.min, _when_kind(_OPENING, when_in_interval("ahead", row_interval))
        ),
        has_session=overall(F.max, _when_kind(_OPENING, F.lit(True))),
    )
    return by_session.filter((F.col("kind") == _ROUND) & F.col("has_session")).select(
        *events.drop("opened", "closed").columns,
        "latest_stretch.*",
        F.greatest(when_in_interval("behind", latest_interval), "earlier_use").alias(
            "use_before"
        ),
        F.least(when_in_interval("ahead", latest_interval), "later_use").alias(
            "use_after"
        ),
        F.col("neighbour.over").alias("neighbour_over"),
    )


def match_rounds(
    facts: DataFrame, sessions: DataFrame, usage: DataFrame, as_written: bool = False
) -> DataFrame:
    """Return each materialized round fact that has a session once, with its attribution inputs.

    ``opened`` and ``closed`` bound the latest session interval starting by the round's start.
    ``use_before`` and ``use_after`` are the nearest item uses in any interval of the session.
    ``neighbour_over`` is the end time of the adjacent round, whether or not that has a session.
    """
    add_nearest_uses = partial(_with_nearest_uses, as_written=as_written)
    return apply_with_skew_handling(
        _events(facts, sessions, usage), [ACCOUNT_COL, ROUND_DATE_COL], add_nearest_uses
    ).select(
        *facts.columns, "opened", "closed", "use_before", "use_after", "neighbour_over"
    )


def attribute_item_use(
    facts: DataFrame, sessions: DataFrame, usage: DataFrame, as_written: bool = False
) -> DataFrame:
    """Assign a ``moment`` to each round from ``distinct_round_facts`` that has a session.

    Only item uses within the round's session count. A use strictly between the round's start and
    end is in-level. A use at or before the start is pre-level if the round is first in its session
    or the previous round had already ended. An unfinished round is treated as ending at its start
    time. Each date is processed independently.
    """
    use_before = F.col("use_before")
    in_pre_level_window = (F.col("daily_round_number") == 1) | (
        use_before > F.col("neighbour_over")
    )
    moment = first_match(
        [
            (F.col("use_after") < F.col(ROUND_END_COL), IN_LEVEL),
            (use_before.isNotNull() & in_pre_level_window, PRE_LEVEL),
        ],
        OTHER,
    )
    return match_rounds(facts, sessions, usage, as_written).select(
        APP,
        "application_family_name",
        "market_cd",
        ROUND_DATE_COL,
        ACCOUNT_COL,
        "payer_ind",
        "round_uuid",
        *LEVEL_COLUMNS,
        "round_result_cd",
        moment.alias("moment"),
        *MEASURE_COLUMNS,
    )
