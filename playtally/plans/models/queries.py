"""Fit and apply each model on a data directory. Predictions cover a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.models import (
    anomalies,
    churn_risk,
    forecast,
    lookalikes,
    play_styles,
    ratings,
    recommendations,
    retuning,
    spend,
    win_chance,
)
from playtally.sources.telemetry import read_table, read_tables

# Date boundaries of the training and holdout periods.
CHURN_TRAIN_END_DATE = date(2022, 7, 27)
CHURN_SCORE_END_DATE = date(2022, 8, 3)
FORECAST_TRAIN_END_DATE = date(2022, 8, 3)
SPEND_TRAIN_END_DATE = date(2022, 7, 27)
HOLDOUT_START_DATE = date(2022, 8, 1)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability for each player-day in the holdout week."""
    rounds = read_table(spark, data_dir, "rounds")
    return churn_risk.churn_prediction(
        rounds, CHURN_TRAIN_END_DATE, CHURN_SCORE_END_DATE
    )


def round_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout round's win probability from features available before it starts."""
    return win_chance.predict_win_probability(
        read_table(spark, data_dir, "rounds"), HOLDOUT_START_DATE
    )


def blacklist_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's similarity to blacklisted accounts."""
    tables = read_tables(
        spark, data_dir, "account_activity", "game_activity", "blacklist"
    )
    return lookalikes.score_blacklist_lookalikes(*tables)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's activity metrics and assignment to one of five play style segments."""
    return play_styles.cluster_players(read_table(spark, data_dir, "rounds"))


def level_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate player skill and level ease."""
    return ratings.fit_level_skill_ratings(read_table(spark, data_dir, "rounds"))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three previously unused items per player for shop offers."""
    game_activity = read_table(spark, data_dir, "game_activity")
    return recommendations.recommend_items(game_activity, HOLDOUT_START_DATE)


def dau_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each game's daily active accounts a week ahead, alongside actuals."""
    account_activity = read_table(spark, data_dir, "account_activity")
    return forecast.forecast_dau(account_activity, FORECAST_TRAIN_END_DATE)


def economy_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per account-day from its gains, spending and balances."""
    tables = read_tables(spark, data_dir, "game_activity", "account_activity")
    return anomalies.economy_anomaly_scores(*tables)


def level_retuning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how churn and item spending would change if each main-path level were easier."""
    tables = read_tables(spark, data_dir, "rounds", "levels", "game_activity")
    return retuning.estimate_retuning_effect(*tables)


def spend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active account's spend over the next two weeks, alongside actuals."""
    account_activity = read_table(spark, data_dir, "account_activity")
    return spend.predict_spend(account_activity, SPEND_TRAIN_END_DATE)
