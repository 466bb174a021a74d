"""Compute anomaly scores per account and day from gains, spending and balances."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import balance_entries, latest_balances
from playtally.entities.rounds import ACCOUNT_COL, filter_signed_in
from playtally.entities.transactions import ACTIVITY_DATE_COL, ITEM_COL, legs
from playtally.functions.items import CURRENCY
from playtally.operators.joins import union_by_name
from playtally.plans.models.fitting import signed_log, standardize_features
from playtally.sources.workspace import materialize

FLOW_COLUMNS = ("coins_gained", "items_gained", "coins_spent", "items_spent")
HOLDING_COLUMNS = ("coins_held", "items_held")

# Regularization added to each variance so constant or collinear features don't dominate the distance.
_RIDGE = 0.01


def build_daily_economy_features(
    game_activity_df: DataFrame, account_activity_df: DataFrame
) -> DataFrame:
    """Aggregate flows and balances per account and active date. Unreported balances are null."""
    group_keys = [ACCOUNT_COL, ACTIVITY_DATE_COL]

    def split_coins_and_items(quantity_col: str, suffix: str) -> list[Column]:
        is_coins = F.col(ITEM_COL) == CURRENCY
        amount = F.col(quantity_col).cast("double")
        return [
            F.when(is_coins, amount).alias(f"coins_{suffix}"),
            F.when(~is_coins, amount).alias(f"items_{suffix}"),
        ]

    flows_df = legs(game_activity_df.distinct())
    balances_df = latest_balances(
        balance_entries(account_activity_df, ACTIVITY_DATE_COL), [ACTIVITY_DATE_COL]
    )
    combined_df = union_by_name(
        flows_df.select(
            *group_keys,
            *split_coins_and_items("credits", "gained"),
            *split_coins_and_items("debits", "spent"),
        ),
        balances_df.select(*group_keys, *split_coins_and_items("balance_qty", "held")),
        game_activity_df.select(*group_keys),
        account_activity_df.select(*group_keys),
    )
    return (
        filter_signed_in(combined_df)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in (*FLOW_COLUMNS, *HOLDING_COLUMNS)))
        .fillna(0.0, subset=list(FLOW_COLUMNS))
    )


def _compute_whitening_matrix(
    features_df: DataFrame, feature_cols: list[str]
) -> np.ndarray:
    """Compute the symmetric (ZCA) whitening matrix that decorrelates standardized features."""
    moment_exprs = [
        F.avg(F.col(a) * F.col(b)) for a in feature_cols for b in feature_cols
    ]
    moments = [value or 0.0 for value in features_df.agg(*moment_exprs).first()]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(moments, (len(feature_cols), len(feature_cols)))
    )
    return (
        eigenvectors
        @ np.diag((np.maximum(eigenvalues, 0) + _RIDGE) ** -0.5)
        @ eigenvectors.T
    )


def economy_anomaly_scores(
    game_activity_df: DataFrame, account_activity_df: DataFrame
) -> DataFrame:
    """Score each account-day by its Mahalanobis distance from the mean of the log-scaled features.

    Scores are high for extreme amounts and for unusual combinations of ordinary amounts, such as many
    items gained with no coins spent. ``main_factor`` is the feature that contributes most to the score.
    """
    features_df = materialize(
        build_daily_economy_features(game_activity_df, account_activity_df)
    )
    feature_cols = [*FLOW_COLUMNS, *HOLDING_COLUMNS]
    z_scores = standardize_features(
        features_df, {f"z_{name}": signed_log(F.col(name)) for name in feature_cols}
    )
    standardized_df = features_df.withColumns(z_scores)
    contributions = {
        f"surprise_{name}": sum(
            float(weight) * F.col(z_col) for weight, z_col in zip(weights, z_scores)
        )
        ** 2
        for name, weights in zip(
            feature_cols, _compute_whitening_matrix(standardized_df, list(z_scores))
        )
    }
    factors = [
        F.struct(F.col(contribution_col).alias("size"), F.lit(name).alias("name"))
        for contribution_col, name in zip(contributions, feature_cols)
    ]
    return standardized_df.withColumns(contributions).select(
        *features_df.columns,
        F.sqrt(sum(map(F.col, contributions))).alias("anomaly_score"),
        F.greatest(*factors)["name"].alias("main_factor"),
    )
