"""Predict which of a day's active players will churn, i.e. be inactive for the next week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ROUND_DATE_COL,
    ROUND_END_COL,
    PLAYER_KEYS,
    ROUND_START_COL,
    distinct_rounds,
    last_round,
    filter_signed_in,
)
from playtally.functions.conditions import holds, ratio
from playtally.functions.rounds import is_win
from playtally.functions.segments import is_payer
from playtally.operators.calendar import trailing_days_window, first_day, with_day_gaps
from playtally.plans.models.fitting import fit_logistic_probability
from playtally.settings import CHURN_DAYS
from playtally.sources.workspace import materialize

_ACTIVITY_WINDOW_DAYS = (3, 7, 14)


def _build_labelled_player_days(rounds: DataFrame) -> DataFrame:
    """Return one row per player and date, with the churn label and activity metrics as of that date."""
    deduped_rounds = distinct_rounds(
        filter_signed_in(rounds),
        *PLAYER_KEYS,
        ROUND_DATE_COL,
        ROUND_START_COL,
        "attempt_num",
        is_win().alias("won"),
        is_payer().alias("paying"),
        F.col(ROUND_END_COL).isNull().alias("unfinished"),
    )
    player_days = deduped_rounds.groupBy(*PLAYER_KEYS, ROUND_DATE_COL).agg(
        F.count("*").alias("played"),
        F.count_if("won").alias("wins"),
        F.count_if("unfinished").alias("unfinished"),
        F.bool_or("paying").alias("paying"),
        last_round("won", "attempt_num").alias("last"),
    )
    return with_day_gaps(player_days, PLAYER_KEYS, ROUND_DATE_COL).withColumns(
        {
            "churned": (~holds(F.col("gap_after") <= CHURN_DAYS)).cast("int"),
            "days_observed": F.datediff(
                ROUND_DATE_COL, first_day(rounds, ROUND_DATE_COL)
            ),
            **{
                f"active_{n}": F.count("*").over(
                    trailing_days_window(PLAYER_KEYS, ROUND_DATE_COL, n, 1)
                )
                for n in _ACTIVITY_WINDOW_DAYS
            },
        }
    )


def _build_feature_columns() -> dict[str, Column]:
    # Normalize by observed days, since lookback windows are truncated at the start of the history.
    activity_rates = {
        f"habit_{n}": ratio(f"active_{n}", F.least("days_observed", F.lit(n)))
        for n in _ACTIVITY_WINDOW_DAYS
    }
    has_short_history = F.col("days_observed") < min(_ACTIVITY_WINDOW_DAYS)
    return activity_rates | {
        "no_history": F.col("days_observed") == 0,
        "short_history": has_short_history,
        "absent_last_week": (F.col("active_7") == 0) & ~has_short_history,
        "rounds": F.log("played"),
        "win_rate": ratio("wins", "played"),
        "unfinished_rate": ratio("unfinished", "played"),
        "ended_on_win": F.col("last.won"),
        "stuck": F.log1p(F.least(F.greatest("last.attempt_num", F.lit(0)), F.lit(50))),
        "paying": F.col("paying"),
    }


def churn_prediction(
    rounds: DataFrame, train_end_date: date, score_end_date: date
) -> DataFrame:
    """Train on rounds through ``train_end_date`` and score later player-days through ``score_end_date``.

    Training uses only player-days whose one-week label window ends by ``train_end_date``. Two
    features flag the start of the history, where every player appears new. ``churned`` is the
    observed label.
    """
    input_rounds = rounds.filter(
        F.col(ROUND_DATE_COL) <= score_end_date + timedelta(days=CHURN_DAYS)
    )
    player_days = materialize(_build_labelled_player_days(input_rounds))
    train_df = player_days.filter(
        F.col(ROUND_DATE_COL) <= train_end_date - timedelta(days=CHURN_DAYS)
    )
    probability = fit_logistic_probability(
        train_df, _build_feature_columns(), F.col("churned")
    )
    return player_days.filter(
        (F.col(ROUND_DATE_COL) > train_end_date)
        & (F.col(ROUND_DATE_COL) <= score_end_date)
    ).select(
        *PLAYER_KEYS, ROUND_DATE_COL, "churned", probability.alias("churn_probability")
    )
