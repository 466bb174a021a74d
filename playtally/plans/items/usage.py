"""Item usage reports: timing, win rate lift and per-player usage spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    APP,
    ROUND_END_COL,
    LEVEL_KEYS,
    PLAYER_KEYS,
    ROOM_KEYS,
    ROUND_START_COL,
    distinct_rounds,
    filter_named_levels,
    filter_signed_in,
)
from playtally.entities.sessions import SESSION_END_COL, SESSION_START_COL
from playtally.entities.transactions import (
    ACTIVITY_DATE_COL,
    ITEM_COL,
    OPERATION_TIME_COL,
    item_uses,
)
from playtally.functions.conditions import holds, coalesce_zero, ratio, sum_if
from playtally.functions.rounds import is_win
from playtally.operators.calendar import trailing_days_window
from playtally.operators.intervals import collect_interval_labels
from playtally.operators.joins import union_by_name
from playtally.operators.ordered import so_far, timeline
from playtally.plans.items.catalog import ITEM_CLASS, with_item_class
from playtally.sources.workspace import materialize


def _rounds_with_uses(rounds: DataFrame, uses: DataFrame, label_col: str) -> DataFrame:
    """Return finished signed-in rounds on named levels, with the ``labels`` of any in-round uses."""
    finished_rounds = filter_named_levels(filter_signed_in(rounds)).filter(
        F.col(ROUND_END_COL).isNotNull()
    )
    deduped_rounds = materialize(
        distinct_rounds(
            finished_rounds,
            *PLAYER_KEYS,
            *ROOM_KEYS,
            ROUND_START_COL,
            ROUND_END_COL,
            is_win().alias("won")
        )
    )
    round_labels = collect_interval_labels(
        deduped_rounds,
        uses,
        PLAYER_KEYS,
        ROUND_START_COL,
        ROUND_END_COL,
        OPERATION_TIME_COL,
        label_col,
    )
    return deduped_rounds.join(
        round_labels, [*PLAYER_KEYS, ROUND_START_COL, ROUND_END_COL], "left"
    )


def item_win_lift(rounds: DataFrame, game_activity: DataFrame) -> DataFrame:
    """Compare the win rate of rounds in which an item was used with that of unaided rounds.

    The expected win rate is stratified by level, since players use more items on hard levels.
    Levels with no finished unaided rounds have no baseline and are excluded.
    """
    unaided_rate = F.when(F.col(ITEM_COL).isNull(), F.col("wins") / F.col("played"))
    return (
        _rounds_with_uses(rounds, item_uses(game_activity), ITEM_COL)
        .withColumn(ITEM_COL, F.explode_outer("labels"))
        .groupBy(*LEVEL_KEYS, ITEM_COL)
        .agg(F.count("*").alias("played"), F.count_if("won").alias("wins"))
        .withColumn(
            "base_rate", F.max(unaided_rate).over(Window.partitionBy(*LEVEL_KEYS))
        )
        .dropna(subset=[ITEM_COL, "base_rate"])
        .groupBy(APP, ITEM_COL)
        .agg(
            F.sum("played").alias("aided_rounds"),
            (F.sum("wins") / F.sum("played")).alias("win_rate"),
            (F.sum(F.col("base_rate") * F.col("played")) / F.sum("played")).alias(
                "expected_win_rate"
            ),
        )
        .withColumn("lift", ratio("win_rate", "expected_win_rate"))
    )


def level_item_classes(
    rounds: DataFrame, game_activity: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute aided rounds, aided wins and share of finished rounds per level and item class."""
    uses = with_item_class(item_uses(game_activity), catalog)
    # Count each round once after the explode: on its first class, or its null row if it has none.
    level_round_count = F.sum("first_rows").over(Window.partitionBy(*LEVEL_KEYS))
    return (
        _rounds_with_uses(rounds, uses, ITEM_CLASS)
        .select(
            *LEVEL_KEYS, "won", F.posexplode_outer("labels").alias("index", ITEM_CLASS)
        )
        .groupBy(*LEVEL_KEYS, ITEM_CLASS)
        .agg(
            F.count("*").alias("aided_rounds"),
            F.count_if("won").alias("aided_wins"),
            F.count_if(coalesce_zero("index") == 0).alias("first_rows"),
        )
        .withColumn("aided_share", F.col("aided_rounds") / level_round_count)
        .filter(F.col(ITEM_CLASS).isNotNull())
        .drop("first_rows")
    )


def item_class_by_moment(
    game_activity: DataFrame, catalog: DataFrame, rounds: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count each class's uses inside a round, elsewhere in a session, and outside any session.

    A timestamp is inside an interval exactly when it is covered by the running maximum end time of
    the intervals already started. One pass over each player's timeline is therefore enough, even
    when intervals overlap.
    """

    def build_start_events(
        intervals: DataFrame, start_col: str, end_col: str, rank: int
    ) -> DataFrame:
        return (
            filter_signed_in(intervals)
            .filter(F.col(end_col) >= F.col(start_col))
            .groupBy(*PLAYER_KEYS, F.col(start_col).alias("time"))
            .agg(F.max(end_col).alias(end_col))
            .withColumn("rank", F.lit(rank))
        )

    uses = (
        with_item_class(item_uses(game_activity.distinct()), catalog)
        .groupBy(
            *PLAYER_KEYS,
            F.col(OPERATION_TIME_COL).alias("time"),
            ACTIVITY_DATE_COL,
            ITEM_CLASS
        )
        .agg(F.count("*").alias("uses"))
    )
    # Rank breaks timestamp ties so that session starts are inclusive and round starts exclusive.
    events = union_by_name(
        build_start_events(sessions, SESSION_START_COL, SESSION_END_COL, rank=0),
        uses.withColumn("rank", F.lit(1)),
        build_start_events(rounds, ROUND_START_COL, ROUND_END_COL, rank=2),
    )
    in_level = holds(F.col("time") < F.col("rounds_reach"))
    in_session = holds(F.col("time") <= F.col("sessions_reach"))
    return (
        timeline(
            events,
            PLAYER_KEYS,
            ["time", "rank"],
            rounds_reach=so_far(F.max, F.col(ROUND_END_COL)),
            sessions_reach=so_far(F.max, F.col(SESSION_END_COL)),
        )
        .filter(F.col("uses").isNotNull())
        .groupBy(APP, ACTIVITY_DATE_COL, ITEM_CLASS)
        .agg(
            sum_if(in_level, "uses").alias("in_level_uses"),
            sum_if(~in_level & in_session, "uses").alias("in_session_uses"),
            sum_if(~in_level & ~in_session, "uses").alias("outside_uses"),
        )
    )


def excessive_item_use(
    game_activity: DataFrame,
    lookback_days: int = 14,
    min_uses: int = 3,
    min_baseline_days: int = 3,
    factor: int = 3,
) -> DataFrame:
    """Find days when a player's use of an item exceeded ``factor`` times their baseline.

    The baseline is the player's mean uses per active day over the previous ``lookback_days``.
    """
    activity = filter_signed_in(game_activity)
    player_window = trailing_days_window(
        PLAYER_KEYS, ACTIVITY_DATE_COL, lookback_days, 1
    )
    player_item_window = trailing_days_window(
        [*PLAYER_KEYS, ITEM_COL], ACTIVITY_DATE_COL, lookback_days, 1
    )
    active_days = (
        activity.select(*PLAYER_KEYS, ACTIVITY_DATE_COL)
        .distinct()
        .withColumn("baseline_days", F.count("*").over(player_window))
        .filter(F.col("baseline_days") >= min_baseline_days)
    )
    return (
        item_uses(activity.distinct())
        .groupBy(*PLAYER_KEYS, ACTIVITY_DATE_COL, ITEM_COL)
        .agg(F.count("*").alias("uses"))
        .withColumn(
            "baseline_uses", coalesce_zero(F.sum("uses").over(player_item_window))
        )
        .filter(F.col("uses") >= min_uses)
        .join(active_days, [*PLAYER_KEYS, ACTIVITY_DATE_COL])
        .filter(
            F.col("uses") * F.col("baseline_days") > factor * F.col("baseline_uses")
        )
        .select(
            *PLAYER_KEYS,
            ACTIVITY_DATE_COL,
            ITEM_COL,
            "uses",
            "baseline_days",
            "baseline_uses"
        )
    )
