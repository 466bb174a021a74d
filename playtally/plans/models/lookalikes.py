"""Train a cheat detection model on blacklist labels and score all accounts for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import MEMBER_KEYS, balance_entries
from playtally.entities.lookups import with_blacklist_flag
from playtally.entities.rounds import ACCOUNT_COL, filter_signed_in
from playtally.entities.transactions import ACTIVITY_DATE_COL, ITEM_COL, legs
from playtally.functions.conditions import coalesce_zero, ratio, sum_if
from playtally.functions.items import CURRENCY
from playtally.operators.calendar import daily_window
from playtally.plans.models.fitting import fit_logistic_probability, signed_log
from playtally.sources.workspace import materialize

# Hold out one in every N accounts from training for model evaluation.
HOLDOUT_MODULUS = 5


def _aggregate_account_totals(
    account_activity: DataFrame, game_activity: DataFrame
) -> DataFrame:
    """Aggregate activity, peak balances, largest balance increases and ledger metrics per account."""
    is_currency = F.col(ITEM_COL) == CURRENCY
    activity_stats = (
        filter_signed_in(account_activity)
        .groupBy(ACCOUNT_COL)
        .agg(
            F.count_distinct(ACTIVITY_DATE_COL).alias("active_days"),
            F.max("max_level_cd").alias("max_level"),
            F.max("lifetime_gross_revenue").alias("revenue"),
        )
    )
    balance_delta = F.col("held") - F.lag("held").over(
        daily_window([*MEMBER_KEYS, ITEM_COL], ACTIVITY_DATE_COL)
    )
    balance_stats = (
        balance_entries(account_activity, ACTIVITY_DATE_COL)
        .groupBy(*MEMBER_KEYS, ITEM_COL, ACTIVITY_DATE_COL)
        .agg(F.max("balance_qty").cast("double").alias("held"))
        .withColumn("rise", balance_delta)
        .groupBy(ACCOUNT_COL)
        .agg(
            F.max(F.when(is_currency, F.col("held"))).alias("most_coins"),
            F.max(F.when(~is_currency, F.col("held"))).alias("most_items"),
            F.max(F.when(is_currency, F.col("rise"))).alias("coin_jump"),
            F.max(F.when(~is_currency, F.col("rise"))).alias("item_jump"),
        )
    )
    ledger_stats = (
        legs(filter_signed_in(game_activity).distinct())
        .groupBy(ACCOUNT_COL, ACTIVITY_DATE_COL)
        .agg(
            sum_if(is_currency, "credits").alias("coins_gained"),
            sum_if(is_currency, "debits").alias("coins_spent"),
            sum_if(~is_currency, "debits").alias("items_spent"),
        )
        .groupBy(ACCOUNT_COL)
        .agg(
            F.max("coins_gained").alias("best_coin_day"),
            F.sum(F.col("coins_spent") - F.col("coins_gained")).alias("coin_deficit"),
            F.avg("coins_spent").alias("daily_coins_spent"),
            F.avg("items_spent").alias("daily_items_spent"),
        )
    )
    return activity_stats.join(balance_stats, ACCOUNT_COL, "left").join(
        ledger_stats, ACCOUNT_COL, "left"
    )


def _build_features(metric_cols: list[str]) -> dict[str, Column]:
    unexplained_increase = F.greatest(
        F.col("coin_jump") - coalesce_zero("best_coin_day"), F.lit(0)
    )
    return {name: signed_log(F.col(name)) for name in metric_cols} | {
        "unexplained_jump": signed_log(unexplained_increase),
        "coins_per_revenue": signed_log(
            ratio("most_coins", 1 + F.abs(coalesce_zero("revenue")))
        ),
        "no_ledger": F.col("coin_deficit").isNull(),
        "no_coins_seen": F.col("most_coins").isNull(),
    }


def score_blacklist_lookalikes(
    account_activity: DataFrame, game_activity: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Score each account by how closely its balances and spending resemble blacklisted accounts."""
    account_totals = _aggregate_account_totals(account_activity, game_activity)
    labelled_accounts = materialize(with_blacklist_flag(account_totals, blacklist))
    is_holdout = F.col(ACCOUNT_COL) % HOLDOUT_MODULUS == 0
    features = _build_features(account_totals.drop(ACCOUNT_COL).columns)
    risk_score = fit_logistic_probability(
        labelled_accounts.filter(~is_holdout),
        features,
        F.col("blacklisted"),
        ridge=0.01,
    )
    return labelled_accounts.select(
        ACCOUNT_COL,
        F.col("blacklisted").cast("int"),
        is_holdout.alias("held_out"),
        risk_score.alias("risk_score"),
    )
