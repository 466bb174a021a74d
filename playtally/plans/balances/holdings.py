"""Reports on forward-filled balances: total supply, hoarders and coin balance at round start."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import (
    FAMILY_COL,
    MEMBER_KEYS,
    balance_entries,
    balance_sort_key,
    get_inventory_legs,
    latest_balances,
    with_family,
)
from playtally.entities.lookups import normalize_blacklist
from playtally.entities.rounds import PLAYER_KEYS, ROUND_START_COL
from playtally.entities.transactions import (
    ACTIVITY_DATE_COL,
    ITEM_COL,
    OPERATION_TIME_COL,
    credit_debit_totals,
)
from playtally.functions.conditions import coalesce_zero
from playtally.functions.items import CURRENCY
from playtally.operators.calendar import daily_window, fill_calendar, first_day
from playtally.operators.crowding import Timeline, apply_with_skew_handling
from playtally.operators.joins import join_aggregate, union_by_name
from playtally.operators.ordered import so_far
from playtally.operators.quantiles import lower_quantile, build_ranked_histogram
from playtally.sources.workspace import materialize


def daily_item_supply(account_activity: DataFrame) -> DataFrame:
    """Compute each item's total end-of-day balance across accounts, including inactive ones.

    Uses a cumulative sum of balance deltas to avoid generating account rows for inactive days.
    """
    effective_date = F.greatest(
        F.col("balance_dttm").cast("date"),
        first_day(account_activity, ACTIVITY_DATE_COL),
    )
    entries_df = balance_entries(account_activity).withColumn(
        "calendar_dt", effective_date
    )

    def compute_delta(value: Column) -> Column:
        return value - F.lag(value, default=0).over(
            daily_window([*MEMBER_KEYS, ITEM_COL], "calendar_dt")
        )

    deltas_df = (
        latest_balances(entries_df, ["calendar_dt"])
        .withColumns(
            {
                "supply_qty": compute_delta(F.col("balance_qty")),
                "holders": compute_delta((F.col("balance_qty") > 0).cast("long")),
            }
        )
        .groupBy(FAMILY_COL, ITEM_COL, "calendar_dt")
        .agg(F.sum("supply_qty").alias("supply_qty"), F.sum("holders").alias("holders"))
    )
    item_window = daily_window([FAMILY_COL, ITEM_COL], "calendar_dt")
    return fill_calendar(
        deltas_df, [FAMILY_COL, ITEM_COL], account_activity, ACTIVITY_DATE_COL
    ).withColumns(
        {name: F.sum(name).over(item_window) for name in ("supply_qty", "holders")}
    )


def item_hoarders(
    account_activity: DataFrame,
    blacklist: DataFrame,
    min_balance: int = 20,
    factor: int = 10,
) -> DataFrame:
    """Find non-blacklisted accounts with at least ``factor`` times the median positive balance."""
    holders_df = materialize(
        latest_balances(balance_entries(account_activity))
        .filter(F.col("balance_qty") > 0)
        .join(normalize_blacklist(blacklist), list(MEMBER_KEYS), "left_anti")
        .drop("balance_dttm")
    )
    item_stats_df = (
        build_ranked_histogram(holders_df, [FAMILY_COL, ITEM_COL], "balance_qty")
        .groupBy(FAMILY_COL, ITEM_COL)
        .agg(
            lower_quantile("balance_qty").alias("median_qty"),
            F.sum(F.col("balance_qty").cast("double") * F.col("weight")).alias(
                "supply"
            ),
        )
    )
    return (
        join_aggregate(
            holders_df.filter(F.col("balance_qty") >= min_balance),
            item_stats_df,
            [FAMILY_COL, ITEM_COL],
        )
        .filter(
            F.col("balance_qty") >= factor * F.col("median_qty").cast("decimal(20,0)")
        )
        .select(
            *MEMBER_KEYS,
            ITEM_COL,
            "balance_qty",
            "median_qty",
            (F.col("balance_qty") / F.col("supply")).alias("supply_share"),
        )
    )


def _with_latest_reading(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Deduplicate round and balance events, and forward-fill each member's latest balance."""
    # Balance events have a null round ID, so they sort before a round with the same timestamp.
    order_cols = [ROUND_START_COL, "round_uuid"]
    return timeline(
        events.distinct(),
        MEMBER_KEYS,
        order_cols,
        known=so_far(F.max, F.col("reading")),
    )


def coins_before_round(rounds: DataFrame, account_activity: DataFrame) -> DataFrame:
    """Add the latest known coin balance at each round's start, using an as-of join per member."""
    balances_df = (
        balance_entries(account_activity)
        .filter(F.col(ITEM_COL) == CURRENCY)
        .select(
            *MEMBER_KEYS,
            F.col("balance_dttm").alias(ROUND_START_COL),
            balance_sort_key().alias("reading"),
        )
    )
    member_rounds_df = with_family(rounds).select(
        "round_uuid", FAMILY_COL, *PLAYER_KEYS, ROUND_START_COL, "round_result_cd"
    )
    return (
        apply_with_skew_handling(
            union_by_name(member_rounds_df, balances_df),
            MEMBER_KEYS,
            _with_latest_reading,
            time=ROUND_START_COL,
        )
        .filter(F.col("round_uuid").isNotNull())
        .select(
            "round_uuid",
            *PLAYER_KEYS,
            ROUND_START_COL,
            "round_result_cd",
            F.col("known.balance_qty").alias("coins"),
            F.col("known.balance_dttm").alias("coins_dttm"),
        )
    )


def daily_item_statement(
    account_activity: DataFrame, game_activity: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute daily credits, debits and closing balance per member and item.

    Only dates with a transaction or balance update for the item have a row. The closing balance is
    the latest one reported by the end of that date, or null if none has been reported yet.
    """
    inventory_keys = [*MEMBER_KEYS, ITEM_COL]
    balances_df = balance_entries(account_activity).select(
        *inventory_keys,
        F.col("balance_dttm").alias(OPERATION_TIME_COL),
        balance_sort_key().alias("reading"),
    )
    latest_balance = F.max("reading").over(daily_window(inventory_keys, "calendar_dt"))
    return (
        union_by_name(balances_df, get_inventory_legs(game_activity, games))
        .groupBy(
            *inventory_keys, F.col(OPERATION_TIME_COL).cast("date").alias("calendar_dt")
        )
        .agg(*credit_debit_totals(), F.max("reading").alias("reading"))
        .select(
            *inventory_keys,
            "calendar_dt",
            coalesce_zero("credits").alias("credits"),
            coalesce_zero("debits").alias("debits"),
            latest_balance["balance_qty"].alias("closing_qty"),
        )
    )
