"""Churn alerts for players inactive for a week, updated incrementally as their rounds arrive.

Whether an active date raises an alert depends only on the following week. A batch therefore
evaluates its own players' dates in the week up to its rounds and, if it advances event time, all
players' dates whose churn window has just closed. It stores only the relevant statuses: alerts,
retractions and reactivations. An alert's return date is derived from the reactivations at read
time, so no batch has to scan old alerts.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import (
    ROUND_DATE_COL,
    ROUND_ORDER_COLS,
    PLAYER_KEYS,
    last_round,
    filter_signed_in,
)
from playtally.functions.conditions import holds
from playtally.operators.calendar import daily_window
from playtally.operators.joins import union_by_name
from playtally.settings import CHURN_DAYS
from playtally.sources.incremental import IncrementalTable
from playtally.sources.progress import ProgressTracker
from playtally.streaming.runs import BATCH_ID_COL, StreamRun


def _expand_dates(
    dates: Collection[date], days_before: int, days_after: int
) -> set[date]:
    offsets = range(-days_before, days_after + 1)
    return {day + timedelta(days=offset) for day in dates for offset in offsets}


def _get_last_daily_rounds(rounds: DataFrame, batch_id: int) -> DataFrame:
    last_rounds = rounds.groupBy(*PLAYER_KEYS, ROUND_DATE_COL).agg(
        last_round().alias("last")
    )
    return last_rounds.select(
        *PLAYER_KEYS,
        ROUND_DATE_COL,
        "last.*",
        F.lit(batch_id).cast("long").alias(BATCH_ID_COL),
    )


def _compute_churn_statuses(
    last_rounds: DataFrame,
    target_dates: Collection[date],
    observed_until: date,
    batch_id: int,
) -> DataFrame:
    """Compute the churn statuses that a batch must store for ``target_dates``.

    ``last_rounds`` must cover the week after each target date.
    """

    def is_churn_gap(earlier: Column | str, later: Column | str) -> Column:
        return ~holds(F.datediff(later, earlier) <= CHURN_DAYS)

    player_window = daily_window(PLAYER_KEYS, ROUND_DATE_COL)
    was_known = F.col("was_known")
    following_window = player_window.rowsBetween(1, Window.unboundedFollowing)
    next_known_date = F.min(F.when(was_known, F.col(ROUND_DATE_COL))).over(
        following_window
    )
    is_mature = F.col(ROUND_DATE_COL) <= observed_until - timedelta(days=CHURN_DAYS)
    is_alert = is_mature & is_churn_gap(
        ROUND_DATE_COL, F.lead(ROUND_DATE_COL).over(player_window)
    )
    was_alert = is_mature & was_known & is_churn_gap(ROUND_DATE_COL, next_known_date)
    is_reactivation = ~was_known & is_churn_gap(
        F.lag(ROUND_DATE_COL).over(player_window), ROUND_DATE_COL
    )
    return (
        filter_signed_in(last_rounds)
        .groupBy(*PLAYER_KEYS, ROUND_DATE_COL)
        .agg(
            last_round()["round_uuid"].alias("round_uuid"),
            (F.min(BATCH_ID_COL) < batch_id).alias("was_known"),
        )
        .withColumns(
            {"is_alert": is_alert, "matters": is_alert | was_alert | is_reactivation}
        )
        .filter(F.col("matters") & F.col(ROUND_DATE_COL).isin(list(target_dates)))
        .select(
            *PLAYER_KEYS,
            ROUND_DATE_COL,
            F.lit(batch_id).cast("long").alias(BATCH_ID_COL),
            "is_alert",
            "round_uuid",
        )
    )


def _get_latest_statuses(verdicts: DataFrame) -> DataFrame:
    latest = F.max(F.struct(BATCH_ID_COL, "is_alert", "round_uuid")).alias("latest")
    return (
        verdicts.groupBy(*PLAYER_KEYS, ROUND_DATE_COL)
        .agg(latest)
        .select(*PLAYER_KEYS, ROUND_DATE_COL, "latest.*")
    )


def build_churn_alerts(run: StreamRun, rounds: DataFrame) -> DataFrame:
    """Build one alert per player and active date followed by a week of inactivity.

    Each alert includes the player's return date, if any. Inactivity is measured in event time, up
    to the latest date of any round.
    """
    facts = rounds.select(*PLAYER_KEYS, ROUND_DATE_COL, *ROUND_ORDER_COLS)
    ledger = run.table(
        "closing_rounds", _get_last_daily_rounds(facts, 0), ROUND_DATE_COL
    )
    empty_statuses = _compute_churn_statuses(ledger.read([]), [], date.max, 0)
    status_table = IncrementalTable.like(
        empty_statuses, run.path("alerts"), _get_latest_statuses
    )
    progress = ProgressTracker(run.spark, run.path("told_dates"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dates = ledger.partitions_of(batch_df)
        if not batch_dates:
            return
        # Only the latest round of each day is read, so duplicate appends are harmless.
        ledger.append(_get_last_daily_rounds(batch_df, batch_id))
        active_dates = ledger.partitions()
        evaluated_dates = progress.done()
        nearby_rounds = ledger.read(_expand_dates(batch_dates, CHURN_DAYS, CHURN_DAYS))
        batch_player_rounds = nearby_rounds.join(
            batch_df.select(*PLAYER_KEYS).distinct(), list(PLAYER_KEYS), "left_semi"
        )
        updates = [
            _compute_churn_statuses(
                batch_player_rounds,
                _expand_dates(batch_dates, CHURN_DAYS, 0),
                active_dates[-1],
                batch_id,
            )
        ]
        last_mature_date = active_dates[-1] - timedelta(days=CHURN_DAYS)
        pending_dates = [
            day
            for day in active_dates
            if day <= last_mature_date and str(day) not in evaluated_dates
        ]
        if pending_dates:
            all_player_rounds = ledger.read(_expand_dates(pending_dates, 0, CHURN_DAYS))
            updates.append(
                _compute_churn_statuses(
                    all_player_rounds, pending_dates, active_dates[-1], batch_id
                ).filter("is_alert")
            )
        status_table.upsert(union_by_name(*updates), batch_id)
        for day in pending_dates:
            progress.record(str(day))

    run.consume(facts, process_batch, status_table)
    return (
        status_table.read()
        .withColumn(
            "returned_dt",
            F.lead(ROUND_DATE_COL).over(daily_window(PLAYER_KEYS, ROUND_DATE_COL)),
        )
        .filter("is_alert")
        .select(
            *PLAYER_KEYS,
            F.col(ROUND_DATE_COL).alias("last_active_dt"),
            F.date_add(ROUND_DATE_COL, CHURN_DAYS + 1).alias("alert_dt"),
            F.col("round_uuid").alias("last_round_uuid"),
            "returned_dt",
        )
    )
