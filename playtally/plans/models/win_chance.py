"""Predict a round's win probability before it starts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ROUND_DATE_COL,
    LEVEL_KEYS,
    PLAYER_KEYS,
    ROOM_KEYS,
    distinct_rounds,
    with_level_keys,
)
from playtally.functions.conditions import coalesce_zero
from playtally.functions.rounds import ATTEMPT_LIMIT, is_win
from playtally.functions.segments import is_payer
from playtally.operators.calendar import daily_window
from playtally.operators.joins import join_aggregate
from playtally.plans.models.fitting import (
    fit_logistic_probability,
    log_odds,
    smoothed_rate,
)
from playtally.sources.workspace import materialize


def _with_win_history(
    rounds: DataFrame, history_df: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Add cumulative round and win counts per level or player before each round's ``as_of`` date."""
    history_window = daily_window(keys, "as_of").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_totals = [
        F.sum(metric).over(history_window).alias(f"{prefix}_{metric}")
        for metric in ("rounds", "wins")
    ]
    win_history = (
        history_df.groupBy(*keys, "as_of")
        .agg(F.count("*").alias("rounds"), F.sum("won").alias("wins"))
        .select(*keys, "as_of", *running_totals)
    )
    return join_aggregate(rounds, win_history, [*keys, "as_of"], "left")


def _build_features() -> dict[str, Column]:
    def win_log_odds(prefix: str) -> Column:
        return log_odds(
            smoothed_rate(
                coalesce_zero(f"{prefix}_wins"),
                coalesce_zero(f"{prefix}_rounds"),
                0.5,
                10,
            )
        )

    attempt = F.when(
        F.col("attempt_num").between(1, ATTEMPT_LIMIT - 1), F.col("attempt_num")
    )
    return {
        "level_form": win_log_odds("level"),
        "level_is_new": coalesce_zero("level_rounds") == 0,
        "player_form": win_log_odds("player"),
        "player_is_new": coalesce_zero("player_rounds") == 0,
        "attempts": F.log(attempt),
        "first_attempt": attempt == 1,
        "attempts_unknown": attempt.isNull(),
        "paying": F.col("paying"),
    }


def predict_win_probability(rounds: DataFrame, holdout_start_date: date) -> DataFrame:
    """Train on rounds before ``holdout_start_date`` and predict win probabilities for the rest.

    Level and player history features use only earlier dates, to avoid target leakage. For holdout
    rounds, these features are frozen at the end of the training period.
    """
    deduped_rounds = materialize(
        distinct_rounds(
            with_level_keys(rounds),
            *PLAYER_KEYS,
            *ROOM_KEYS,
            F.least(ROUND_DATE_COL, F.lit(holdout_start_date)).alias("as_of"),
            "attempt_num",
            is_payer().alias("paying"),
            is_win().cast("int").alias("won"),
        )
    )
    enriched_rounds = _with_win_history(
        _with_win_history(deduped_rounds, deduped_rounds, LEVEL_KEYS, "level"),
        deduped_rounds,
        PLAYER_KEYS,
        "player",
    )
    is_train = F.col("as_of") < holdout_start_date
    probability = fit_logistic_probability(
        enriched_rounds.filter(is_train), _build_features(), F.col("won")
    )
    return enriched_rounds.filter(~is_train).select(
        "round_uuid", "won", probability.alias("win_probability")
    )
