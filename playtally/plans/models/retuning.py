"""Estimate the effect of reducing a level's difficulty on churn and item spending.

Players are modelled as retrying a level until they win or churn. Expected attempts and churn per
player are derived from the level's win rate and its post-win and post-loss churn rates, at both the
current and a higher win rate. This assumes that churn per outcome and item usage per attempt stay
constant, which only an experiment can confirm; use the results to choose levels to experiment on.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.lookups import with_lookup_order
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    ROUND_END_COL,
    ROUND_ORDER_COLS,
    PLAYER_KEYS,
    ROUND_START_COL,
    distinct_rounds,
    inactivity_gap,
    is_churn_observable,
    filter_signed_in,
)
from playtally.entities.transactions import OPERATION_TIME_COL, item_uses
from playtally.functions.conditions import coalesce_zero, ratio
from playtally.functions.rounds import is_win, is_on_main_path
from playtally.operators.calendar import last_day
from playtally.operators.joins import union_by_name
from playtally.operators.ordered import after, so_far, timeline
from playtally.plans.models.fitting import smoothed_rate
from playtally.settings import CHURN_DAYS

# Weight of the app-wide priors, in rounds. Churn is rare, so it needs stronger smoothing.
PRIOR_ROUNDS = 20
CHURN_PRIOR_ROUNDS = 200


def aggregate_level_outcomes(
    rounds: DataFrame, levels: DataFrame, game_activity: DataFrame
) -> DataFrame:
    """Aggregate round outcomes, subsequent churn and item usage per main-path level.

    Each item use is attributed to the player's most recently started round, if still in progress.
    Rounds too recent for churn to be observable are excluded.
    """
    end_date = last_day(rounds, ROUND_DATE_COL)
    deduped_rounds = distinct_rounds(
        with_lookup_order(filter_signed_in(rounds), levels),
        *PLAYER_KEYS,
        ROUND_DATE_COL,
        ROUND_START_COL,
        ROUND_END_COL,
        "lookup_order",
        is_win().alias("won"),
    ).withColumn(
        "round",
        F.struct(*ROUND_ORDER_COLS, ROUND_DATE_COL, ROUND_END_COL, "lookup_order"),
    )
    usage_counts = (
        item_uses(filter_signed_in(game_activity).distinct())
        .groupBy(*PLAYER_KEYS, F.col(OPERATION_TIME_COL).alias(ROUND_START_COL))
        .agg(F.count("*").alias("uses"))
    )
    events = timeline(
        union_by_name(deduped_rounds, usage_counts),
        PLAYER_KEYS,
        ROUND_ORDER_COLS,
        host=so_far(F.max, F.col("round")),
        next_dt=after(F.min, F.col(ROUND_DATE_COL)),
    )
    churned, won = F.col("churns"), F.col("won")
    return (
        events.withColumns(
            {
                name: F.col("host")[name]
                for name in (ROUND_DATE_COL, ROUND_END_COL, "lookup_order")
            }
        )
        .filter(won.isNotNull() | (F.col(ROUND_START_COL) < F.col(ROUND_END_COL)))
        .filter(is_churn_observable(end_date) & is_on_main_path(F.col("lookup_order")))
        .withColumn(
            "churns",
            inactivity_gap(F.col(ROUND_DATE_COL), F.col("next_dt"), end_date)
            > CHURN_DAYS,
        )
        .groupBy(APP, F.col("lookup_order").alias("room_order"))
        .agg(
            F.count_distinct(ACCOUNT_COL).alias("players"),
            F.count(won).alias("total_rounds"),
            F.count_if(won).alias("wins"),
            F.count_if(~won).alias("losses"),
            F.count_if(won & churned).alias("churned_after_win"),
            F.count_if(~won & churned).alias("churned_after_loss"),
            coalesce_zero(F.sum("uses")).alias("item_uses"),
        )
    )


def _estimate_attempts_and_churn(win_rate: Column) -> tuple[Column, Column]:
    """Return a player's expected attempts at a level and overall probability of churning there."""
    churn_per_attempt = win_rate * F.col("churn_after_win") + (1 - win_rate) * F.col(
        "churn_after_loss"
    )
    expected_attempts = 1 / (1 - (1 - win_rate) * (1 - F.col("churn_after_loss")))
    return expected_attempts, expected_attempts * churn_per_attempt


def estimate_retuning_effect(
    rounds: DataFrame,
    levels: DataFrame,
    game_activity: DataFrame,
    loss_reduction: float = 0.1,
) -> DataFrame:
    """Estimate the change in churned players and item usage from making each level easier.

    ``loss_reduction`` is the fraction of losses converted to wins. ``retune_rank`` ranks each app's
    levels by the number of additional players retained.
    """
    app_window = Window.partitionBy(APP)

    def smooth_level_rate(
        events_col: str, trials_col: str, prior_weight: int
    ) -> Column:
        app_rate = coalesce_zero(
            ratio(
                F.sum(events_col).over(app_window), F.sum(trials_col).over(app_window)
            )
        )
        return smoothed_rate(
            F.col(events_col), F.col(trials_col), app_rate, prior_weight
        )

    # A pseudocount of 0.5 wins keeps expected attempts finite for apps with no wins yet.
    app_win_rate = smoothed_rate(
        F.sum("wins").over(app_window), F.sum("total_rounds").over(app_window), 0.5, 1
    )
    rates = {
        "win_rate": smoothed_rate(
            F.col("wins"), F.col("total_rounds"), app_win_rate, PRIOR_ROUNDS
        ),
        "churn_after_win": smooth_level_rate(
            "churned_after_win", "wins", CHURN_PRIOR_ROUNDS
        ),
        "churn_after_loss": smooth_level_rate(
            "churned_after_loss", "losses", CHURN_PRIOR_ROUNDS
        ),
        "items_per_round": smooth_level_rate("item_uses", "total_rounds", PRIOR_ROUNDS),
    }
    baseline_attempts, baseline_churn = _estimate_attempts_and_churn(F.col("win_rate"))
    retuned_attempts, retuned_churn = _estimate_attempts_and_churn(
        F.col("eased_win_rate")
    )
    player_count = F.col("players")
    return (
        aggregate_level_outcomes(rounds, levels, game_activity)
        .withColumns(rates)
        .select(APP, "room_order", "players", "total_rounds", *rates)
        .withColumn(
            "eased_win_rate",
            F.col("win_rate") + loss_reduction * (1 - F.col("win_rate")),
        )
        .withColumns(
            {
                "churned_players_change": player_count
                * (retuned_churn - baseline_churn),
                "item_uses_change": player_count
                * (retuned_attempts - baseline_attempts)
                * F.col("items_per_round"),
            }
        )
        .withColumn(
            "retune_rank",
            F.row_number().over(
                app_window.orderBy("churned_players_change", "room_order")
            ),
        )
    )
