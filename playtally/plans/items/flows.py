"""Item inflow, outflow and inventory holding time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import ACCOUNT_COL, APP, PLAYER_KEYS, filter_signed_in
from playtally.entities.transactions import (
    ACTIVITY_DATE_COL,
    ITEM_COL,
    OPERATION_TIME_COL,
    credit_debit_totals,
    legs,
)
from playtally.functions.conditions import ratio, sum_if, to_wide_decimal
from playtally.functions.items import affects_inventory
from playtally.functions.text import normalize_code
from playtally.functions.timestamps import MICROS_PER_HOUR, epoch_micros
from playtally.operators.calendar import daily_window
from playtally.operators.ordered import before, overall, so_far, timeline
from playtally.sources.workspace import materialize


def _clip_at_zero(quantity: Column | str) -> Column:
    return F.greatest(quantity, F.lit(0))


def item_net_flow(game_activity: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and net change per account and item, including coins."""
    return (
        legs(game_activity.distinct())
        .groupBy(*PLAYER_KEYS, ACTIVITY_DATE_COL, ITEM_COL)
        .agg(*credit_debit_totals())
        .withColumn("net_flow", F.col("credits") - F.col("debits"))
    )


def economy_sources_sinks(game_activity: DataFrame) -> DataFrame:
    """Compute daily credits, debits and cumulative net flow per app, item and action."""
    group_keys = [APP, ITEM_COL, "action"]
    net_to_date = F.sum(F.col("credits") - F.col("debits")).over(
        daily_window(group_keys, ACTIVITY_DATE_COL)
    )
    return (
        legs(game_activity.distinct())
        .withColumn("action", normalize_code("action"))
        .groupBy(*group_keys, ACTIVITY_DATE_COL)
        .agg(*credit_debit_totals(), F.count_distinct(ACCOUNT_COL).alias("accounts"))
        .withColumn("net_to_date", net_to_date)
    )


def live_event_item_lift(
    game_activity: DataFrame, live_events: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Compare each item's spending per player-day during an event with the pre-event baseline.

    Activity is pre-aggregated by day, so joining overlapping events never fans out transactions.
    """

    def aggregate_by_period(
        daily_totals: DataFrame, measure: str, *keys: str
    ) -> DataFrame:
        activity_date = F.col(ACTIVITY_DATE_COL)
        in_event = activity_date.between(F.col("start_dt"), F.col("end_dt"))
        in_baseline = F.datediff("start_dt", activity_date).between(1, baseline_days)
        return (
            daily_totals.join(live_events, APP)
            .filter(in_event | in_baseline)
            .groupBy("live_event_id", *keys)
            .agg(
                sum_if(in_event, measure).alias(f"event_{measure}"),
                sum_if(in_baseline, measure).alias(f"baseline_{measure}"),
            )
        )

    activity = filter_signed_in(game_activity)
    daily_players = activity.groupBy(APP, ACTIVITY_DATE_COL).agg(
        F.count_distinct(ACCOUNT_COL).alias("player_days")
    )
    daily_spending = (
        legs(activity.distinct())
        .groupBy(APP, ACTIVITY_DATE_COL, ITEM_COL)
        .agg(F.sum(_clip_at_zero("debits")).alias("debits"))
    )
    return (
        aggregate_by_period(daily_spending, "debits", ITEM_COL)
        .join(aggregate_by_period(daily_players, "player_days"), "live_event_id")
        .select(
            "live_event_id",
            ITEM_COL,
            "event_player_days",
            "baseline_player_days",
            "event_debits",
            "baseline_debits",
            ratio(
                ratio("event_debits", "event_player_days"),
                ratio("baseline_debits", "baseline_player_days"),
            ).alias("lift"),
        )
    )


def item_holding_time(game_activity: DataFrame) -> DataFrame:
    """Compute each item's mean inventory holding time from credit to debit, using FIFO matching.

    No queue is needed. The number of unmatched debited units is the running maximum of cumulative
    debits in excess of cumulative credits. The remaining debited units match the earliest credits.
    Total holding time is the sum of the matched debit timestamps minus the sum of the matched
    credit timestamps, regardless of how individual units are paired.
    """
    inventory_keys = [*PLAYER_KEYS, ITEM_COL]
    gained, spent = F.col("gained"), F.col("spent")
    movements = (
        legs(filter_signed_in(game_activity).distinct())
        .filter(F.col(OPERATION_TIME_COL).isNotNull() & affects_inventory("usage"))
        .filter((F.col("credits") > 0) | (F.col("debits") > 0))
        .groupBy(*inventory_keys, OPERATION_TIME_COL)
        .agg(
            F.sum(_clip_at_zero("credits")).alias("gained"),
            F.sum(_clip_at_zero("debits")).alias("spent"),
        )
    )
    running_totals = timeline(
        movements,
        inventory_keys,
        [OPERATION_TIME_COL],
        gained_so_far=so_far(F.sum, gained),
        overdraft=so_far(F.sum, spent - gained),
    )
    shortfalls = timeline(
        materialize(running_totals),
        inventory_keys,
        [OPERATION_TIME_COL],
        unmatched_before=before(F.max, F.col("overdraft")),
        unmatched_in_all=overall(F.max, F.col("overdraft")),
        spent_in_all=overall(F.sum, spent),
    )
    unmatched_units = _clip_at_zero(
        F.col("overdraft") - _clip_at_zero("unmatched_before")
    )
    total_matched_units = F.col("spent_in_all") - _clip_at_zero("unmatched_in_all")
    unspent_units = F.least(
        gained, _clip_at_zero(F.col("gained_so_far") - total_matched_units)
    )
    net_matched_outflow = (spent - unmatched_units) - (gained - unspent_units)
    micros_held = F.sum(
        to_wide_decimal(net_matched_outflow) * epoch_micros(F.col(OPERATION_TIME_COL))
    )
    return (
        shortfalls.groupBy(APP, ITEM_COL)
        .agg(
            F.sum(spent - unmatched_units).alias("matched_units"),
            F.sum(unmatched_units).alias("unmatched_units"),
            F.sum(unspent_units).alias("unspent_units"),
            (micros_held.cast("double") / MICROS_PER_HOUR).alias("hours_held"),
        )
        .withColumn("mean_hours_held", ratio("hours_held", "matched_units"))
        .drop("hours_held")
    )
