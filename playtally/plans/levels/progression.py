"""Player progression reports: level funnel, effort to first clear, transitions and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.lookups import deduplicate_levels, with_lookup_order
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    LEVEL_KEYS,
    ROUND_ORDER_COLS,
    PLAYER_KEYS,
    ROOM_KEYS,
    ROUND_START_COL,
    distinct_rounds,
    inactivity_gap,
    is_churn_observable,
    filter_named_levels,
    filter_signed_in,
)
from playtally.functions.conditions import coalesce_zero, ratio, sum_if
from playtally.functions.rounds import is_win, is_on_main_path
from playtally.operators.calendar import last_day
from playtally.operators.ordered import after, with_window_measures, time_slice
from playtally.settings import CHURN_DAYS
from playtally.sources.workspace import materialize


def level_funnel(rounds: DataFrame, levels: DataFrame) -> DataFrame:
    """Count the players who reached, stopped at and lapsed at each main-path position."""
    level_order = F.col("lookup_order")
    max_level_counts = (
        with_lookup_order(filter_signed_in(rounds), levels)
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.max(F.when(is_on_main_path(level_order), level_order)).alias(
                "room_order"
            ),
            F.max(ROUND_DATE_COL).alias(ROUND_DATE_COL),
        )
        .withColumn("is_lapsed", is_churn_observable(last_day(rounds, ROUND_DATE_COL)))
        .groupBy(APP, "room_order")
        .agg(F.count("*").alias("stopped"), F.count_if("is_lapsed").alias("lapsed"))
    )
    main_path_levels = (
        deduplicate_levels(levels)
        .filter(is_on_main_path(level_order))
        .select(APP, level_order.alias("room_order"))
    )
    descending_window = Window.partitionBy(APP).orderBy(F.desc("room_order"))
    return (
        main_path_levels.distinct()
        .join(max_level_counts, [APP, "room_order"], "left")
        .fillna(0, subset=["stopped", "lapsed"])
        .withColumn("reached", F.sum("stopped").over(descending_window))
        .select(APP, "room_order", "reached", "stopped", "lapsed")
        .withColumn("stop_rate", ratio("stopped", "reached"))
    )


def _filter_through_first_win(
    df: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Keep each group's rows up to and including the first with a non-null ``cleared_dttm``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(
        "wins_before", F.count("cleared_dttm").over(preceding_window)
    ).filter(F.col("wins_before") == 0)


def level_first_clear(rounds: DataFrame) -> DataFrame:
    """Compute the rounds, days and play time each player spent on a level through their first win.

    Rounds are first truncated at the first win within each time slice and aggregated. The slices
    are then truncated at the first one containing a win, so no single task has to sort all of an
    account's rounds on a level.
    """
    player_level_keys = [*LEVEL_KEYS, ACCOUNT_COL]
    deduped_rounds = distinct_rounds(
        filter_named_levels(filter_signed_in(rounds)),
        *player_level_keys,
        ROUND_DATE_COL,
        ROUND_START_COL,
        F.when(is_win(), F.col(ROUND_START_COL)).alias("cleared_dttm"),
        F.greatest("round_seconds_qty", F.lit(0)).alias("play_ms"),
    ).withColumn("slice", time_slice(rounds.sparkSession, ROUND_START_COL))
    slice_totals = (
        _filter_through_first_win(
            deduped_rounds, [*player_level_keys, "slice"], list(ROUND_ORDER_COLS)
        )
        .groupBy(*player_level_keys, "slice")
        .agg(
            F.min(ROUND_START_COL).alias(ROUND_START_COL),
            F.min("cleared_dttm").alias("cleared_dttm"),
            F.count("*").alias("rounds_needed"),
            F.collect_set(ROUND_DATE_COL).alias("dates"),
            F.sum("play_ms").alias("play_ms"),
        )
    )
    return (
        _filter_through_first_win(slice_totals, player_level_keys, ["slice"])
        .groupBy(*player_level_keys)
        .agg(
            F.min(ROUND_START_COL).alias("first_start_dttm"),
            F.min("cleared_dttm").alias("cleared_dttm"),
            F.sum("rounds_needed").alias("rounds_needed"),
            F.size(F.array_distinct(F.flatten(F.collect_set("dates"))))
            .cast("long")
            .alias("days_needed"),
            F.sum("play_ms").alias("play_ms"),
        )
    )


def level_transitions(rounds: DataFrame) -> DataFrame:
    """Count transitions (``steps``) from each level to churn or to the next level played.

    The next level is identified by ``next_location`` and ``next_name``. A player's last round is
    not counted if it is too recent to determine churn, but its level still gets a row.
    """
    end_date = last_day(rounds, ROUND_DATE_COL)
    order_cols = [ROUND_DATE_COL, *ROUND_ORDER_COLS]
    rounds_with_next = with_window_measures(
        distinct_rounds(
            filter_named_levels(filter_signed_in(rounds)),
            *PLAYER_KEYS,
            *ROOM_KEYS,
            ROUND_DATE_COL,
            ROUND_START_COL,
        ),
        PLAYER_KEYS,
        order_cols,
        [F.col(ROUND_DATE_COL), time_slice(rounds.sparkSession, ROUND_START_COL)],
        next=after(F.min, F.struct(*order_cols, *ROOM_KEYS)),
    ).withColumn(
        "churns",
        inactivity_gap(F.col(ROUND_DATE_COL), F.col("next")[ROUND_DATE_COL], end_date)
        > CHURN_DAYS,
    )
    is_churn = F.col("churns")
    return rounds_with_next.groupBy(
        *LEVEL_KEYS,
        "churns",
        F.when(~is_churn, F.col("next.room_location")).alias("next_location"),
        F.when(~is_churn, F.col("next.room_name")).alias("next_name"),
    ).agg(F.count_if(is_churn | F.col("next").isNotNull()).alias("steps"))


def level_churn_reach(rounds: DataFrame, horizon: int = 10) -> DataFrame:
    """Compute the probability that a player on each level churns within ``horizon`` rounds.

    Transitions form a Markov chain over levels, with churn as the absorbing state. They are counted
    once; each additional round of the horizon costs one join on the much smaller transition table.
    """
    transitions = materialize(level_transitions(rounds))
    next_level_keys = [APP, "next_location", "next_name"]
    expected_churns = F.col("steps") * F.when(F.col("churns"), 1.0).otherwise(
        F.col("next_chance")
    )

    def aggregate_churn_probs(transitions_with_probs: DataFrame) -> DataFrame:
        return transitions_with_probs.groupBy(*LEVEL_KEYS).agg(
            F.sum("steps").alias("steps"),
            sum_if(F.col("churns"), "steps").alias("churn_steps"),
            coalesce_zero(ratio(F.sum(expected_churns), F.sum("steps"))).alias(
                "chance"
            ),
        )

    churn_probs = aggregate_churn_probs(
        transitions.withColumn("next_chance", F.lit(0.0))
    )
    for _ in range(horizon - 1):
        next_level_probs = churn_probs.select(*LEVEL_KEYS, "chance").toDF(
            *next_level_keys, "next_chance"
        )
        churn_probs = aggregate_churn_probs(
            transitions.join(next_level_probs, next_level_keys, "left")
        )
    return churn_probs.withColumnRenamed("chance", f"churn_within_{horizon}")
