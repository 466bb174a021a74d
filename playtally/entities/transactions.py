"""Flatten the nested transaction lists of ``game_activity``.

These functions do not deduplicate. Call ``distinct()`` on the activity first if redelivered rows
must be counted only once. A repeated entry within one list is a separate, valid transaction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import PLAYER_KEYS
from playtally.functions.conditions import coalesce_zero
from playtally.functions.items import CURRENCY, consumed_codes, is_spend
from playtally.functions.text import normalize_code

ACTIVITY_DATE_COL = "activity_dt"
ITEM_COL = "resource_cd"
OPERATION_TIME_COL = "operation_moment"

_TRANSACTION_KEYS = (*PLAYER_KEYS, ACTIVITY_DATE_COL, "action", OPERATION_TIME_COL)


def build_transactions(game_activity: DataFrame) -> DataFrame:
    """Return one row per transaction, with its ``action``, timestamp and ``legs`` array."""
    return game_activity.withColumn(
        "transaction", F.explode("resource_action_lst")
    ).select(
        *PLAYER_KEYS,
        ACTIVITY_DATE_COL,
        "transaction.action",
        F.col("transaction.dateTime").alias(OPERATION_TIME_COL),
        F.col("transaction.actions").alias("legs"),
    )


def spends(game_activity: DataFrame) -> DataFrame:
    """Return transactions that use an item or buy one with in-game currency."""
    return build_transactions(game_activity).filter(is_spend("action"))


def legs(game_activity: DataFrame) -> DataFrame:
    """Return one row per transaction leg with a non-null item code.

    Codes are normalized and null quantities are replaced with 0.
    """
    return (
        build_transactions(game_activity)
        .withColumn("leg", F.explode("legs"))
        .filter(F.col("leg.resourceId").isNotNull())
        .select(
            *_TRANSACTION_KEYS,
            normalize_code("leg.resourceId").alias(ITEM_COL),
            coalesce_zero("leg.credits").alias("credits"),
            coalesce_zero("leg.debits").alias("debits"),
            "leg.group.usage",
        )
    )


def credit_debit_totals() -> list[Column]:
    """Return aggregate expressions that sum ``credits`` and ``debits``."""
    return [F.sum("credits").alias("credits"), F.sum("debits").alias("debits")]


def get_consumed_legs(game_activity: DataFrame) -> DataFrame:
    """Return one row per leg consumed by a spend, regardless of quantity, with codes normalized."""
    return (
        spends(game_activity)
        .withColumn("code", F.explode(consumed_codes(F.col("legs"))))
        .select(*_TRANSACTION_KEYS, normalize_code("code").alias(ITEM_COL))
    )


def item_uses(game_activity: DataFrame) -> DataFrame:
    """Return consumed legs for items other than the in-game currency."""
    return get_consumed_legs(game_activity).filter(F.col(ITEM_COL) != CURRENCY)
