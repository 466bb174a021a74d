"""Reconcile reported balances against the transaction ledger."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import (
    MEMBER_KEYS,
    balance_entries,
    balance_sort_key,
    get_inventory_legs,
)
from playtally.entities.transactions import ITEM_COL, OPERATION_TIME_COL
from playtally.functions.conditions import coalesce_zero
from playtally.functions.timestamps import timestamp_literal
from playtally.operators.joins import union_by_name
from playtally.operators.ordered import before, from_here, timeline

_INVENTORY_KEYS = (*MEMBER_KEYS, ITEM_COL)


def balance_reconciliation(
    account_activity: DataFrame,
    game_activity: DataFrame,
    games: DataFrame,
    ledger_start: datetime,
) -> DataFrame:
    """Return balance changes since ``ledger_start`` that don't match the intervening transactions.

    Balance snapshots and transactions are unioned into one timeline per account and item. Each
    timestamp is assigned to the snapshot at or after it, which is compared with the previous one.
    """
    ledger = get_inventory_legs(game_activity, games).withColumns(
        {
            "balance_dttm": F.col(OPERATION_TIME_COL),
            "change": F.col("credits") - F.col("debits"),
        }
    )
    events = (
        union_by_name(balance_entries(account_activity), ledger)
        .filter(F.col("balance_dttm") >= timestamp_literal(ledger_start))
        .groupBy(*_INVENTORY_KEYS, "balance_dttm")
        .agg(F.max("balance_qty").alias("balance_qty"), F.sum("change").alias("change"))
    )
    is_snapshot = F.col("balance_qty").isNotNull()
    events_with_snapshots = timeline(
        events,
        _INVENTORY_KEYS,
        ["balance_dttm"],
        previous=before(F.max, F.when(is_snapshot, balance_sort_key())),
        closing_dttm=from_here(F.min, F.when(is_snapshot, F.col("balance_dttm"))),
    )
    return (
        events_with_snapshots.dropna(subset=["previous", "closing_dttm"])
        .groupBy(*_INVENTORY_KEYS, F.col("closing_dttm").alias("balance_dttm"))
        .agg(
            F.max("previous.balance_dttm").alias("previous_dttm"),
            (F.max("balance_qty") - F.max("previous.balance_qty")).alias(
                "balance_change"
            ),
            coalesce_zero(F.sum("change")).alias("ledger_change"),
        )
        .withColumn("unexplained_qty", F.col("balance_change") - F.col("ledger_change"))
        .filter(F.col("unexplained_qty") != 0)
    )
