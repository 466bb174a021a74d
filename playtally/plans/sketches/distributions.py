"""Approximate quantiles and heavy hitters, computed in a single pass with bounded memory."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import FAMILY_COL, balance_entries
from playtally.entities.rounds import ACCOUNT_COL, APP, filter_signed_in
from playtally.entities.transactions import ACTIVITY_DATE_COL, ITEM_COL
from playtally.functions.segments import is_payer

PERCENTILES = (50, 90, 99)

# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# Capacity of the frequent-items sketch; keeps the count error under 0.03% of all rows.
MAX_TRACKED_ACCOUNTS = 10_000


def estimate_balance_quantiles(
    account_activity: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each item's same-day balances for payers and non-payers."""
    group_keys = [FAMILY_COL, ITEM_COL, "is_payer"]
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        balance_entries(
            account_activity, ACTIVITY_DATE_COL, is_payer().alias("is_payer")
        )
        .filter(F.col("balance_dttm").cast("date") == F.col(ACTIVITY_DATE_COL))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("entries"),
            F.percentile_approx("balance_qty", probabilities, RANK_ACCURACY).alias(
                "approx_qty"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select(*group_keys, "entries", F.inline(F.arrays_zip("pct", "approx_qty")))
        .select(*group_keys, "pct", "entries", "approx_qty")
    )


def find_heavy_hitters(rounds: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find accounts with more than ``min_share`` of an app's signed-in rows, including duplicates.

    The default allows for sketch error in both directions: every account above 0.5% is reported,
    and none below 0.4%.
    """
    top_accounts = F.call_function(
        "approx_top_k",
        F.col(ACCOUNT_COL),
        F.lit(ceil(1 / min_share)),
        F.lit(MAX_TRACKED_ACCOUNTS),
    )
    return (
        filter_signed_in(rounds)
        .groupBy(APP)
        .agg(top_accounts.alias("heaviest"), F.count("*").alias("app_rows"))
        .select(APP, F.inline("heaviest").alias(ACCOUNT_COL, "approx_rows"), "app_rows")
        .filter(F.col("approx_rows") > min_share * F.col("app_rows"))
    )
