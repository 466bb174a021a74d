"""Streaming jobs on the transaction and snapshot feeds: item flow, balances and in-level spend."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import balance_entries, latest_balances
from playtally.entities.lookups import without_blacklisted
from playtally.entities.rounds import (
    APP,
    ROUND_END_COL,
    PLAYER_KEYS,
    ROUND_START_COL,
    filter_signed_in,
)
from playtally.entities.transactions import (
    ACTIVITY_DATE_COL,
    ITEM_COL,
    OPERATION_TIME_COL,
    credit_debit_totals,
    legs,
    spends,
)
from playtally.functions.timestamps import hour_start, seconds, seconds_between
from playtally.operators.copies import row_digest
from playtally.operators.intervals import join_points_inside
from playtally.operators.joins import union_by_name
from playtally.sources.incremental import IncrementalTable
from playtally.sources.workspace import cached
from playtally.streaming.rollups import Rollup, make_sum_reducer
from playtally.streaming.runs import StreamRun

# Rounds longer than this are treated as having an invalid end timestamp.
MAX_ROUND_SECONDS = 6 * 3600

_EVENT_DATE_COL = "event_dt"


def aggregate_item_flow(
    run: StreamRun, game_activity: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Aggregate hourly inflow and outflow per item, excluding accounts blacklisted in any family."""

    def aggregate(activity: DataFrame) -> DataFrame:
        return (
            legs(activity)
            .filter(F.col(OPERATION_TIME_COL).isNotNull())
            .groupBy(
                APP, ITEM_COL, hour_start(F.col(OPERATION_TIME_COL)).alias("hour_start")
            )
            .agg(F.count("*").alias("legs"), *credit_debit_totals())
        )

    allowed_activity = without_blacklisted(game_activity, blacklist)
    facts = allowed_activity.withColumn("fingerprint", row_digest(allowed_activity))
    combine = make_sum_reducer(APP, ITEM_COL, "hour_start")
    rollup = Rollup(run, facts, ["fingerprint"], ACTIVITY_DATE_COL, aggregate, combine)
    run.consume(facts, rollup.absorb, rollup.totals)
    return rollup.totals.read()


def track_latest_balances(run: StreamRun, account_activity: DataFrame) -> DataFrame:
    """Track the latest balance per account and item. Older entries never overwrite newer ones."""
    entries = balance_entries(account_activity)
    table = IncrementalTable.like(entries, run.path("balances"), latest_balances)
    run.consume(entries, table.upsert, table)
    return table.read()


def _add_offset_dates(dates: Iterable[date], offset_days: int) -> set[date]:
    return {
        day + timedelta(days=offset) for day in dates for offset in (0, offset_days)
    }


def _join_spends_to_rounds(rounds: DataFrame, spend_events: DataFrame) -> DataFrame:
    joined_df = join_points_inside(
        rounds,
        spend_events.drop(_EVENT_DATE_COL),
        PLAYER_KEYS,
        ROUND_START_COL,
        ROUND_END_COL,
        OPERATION_TIME_COL,
    )
    seconds_into_round = seconds_between(
        F.col(ROUND_START_COL), F.col(OPERATION_TIME_COL)
    ).alias("seconds_into_round")
    return joined_df.select(
        "round_uuid",
        OPERATION_TIME_COL,
        "action",
        *PLAYER_KEYS,
        seconds_into_round,
        _EVENT_DATE_COL
    )


def attribute_in_level_spend(
    run: StreamRun, rounds: DataFrame, game_activity: DataFrame
) -> DataFrame:
    """Join each round to the spends made during it, regardless of which arrives first.

    Both sides are stored partitioned by event date. A batch's rounds are joined to all spends so
    far, and its spends to previously stored rounds. Rounds last less than a day, so each row needs
    only two date partitions of the other side.
    """
    valid_rounds = (
        filter_signed_in(rounds)
        .filter(
            F.col(ROUND_END_COL).between(
                F.col(ROUND_START_COL),
                F.col(ROUND_START_COL) + seconds(MAX_ROUND_SECONDS),
            )
        )
        .select(
            "round_uuid",
            *PLAYER_KEYS,
            ROUND_START_COL,
            ROUND_END_COL,
            F.col(ROUND_START_COL).cast("date").alias(_EVENT_DATE_COL)
        )
    )
    spend_events = (
        spends(filter_signed_in(game_activity))
        .filter(F.col(OPERATION_TIME_COL).isNotNull())
        .select(*PLAYER_KEYS, OPERATION_TIME_COL, F.upper("action").alias("action"))
        .withColumn(_EVENT_DATE_COL, F.col(OPERATION_TIME_COL).cast("date"))
    )
    round_ledger = run.table("rounds", valid_rounds, _EVENT_DATE_COL)
    spend_ledger = run.table("spends", spend_events, _EVENT_DATE_COL)
    empty_matches = _join_spends_to_rounds(round_ledger.read([]), spend_ledger.read([]))
    output_table = run.table("in_level_spends", empty_matches, _EVENT_DATE_COL)

    def join_and_append(new_rounds: DataFrame, new_spends: DataFrame) -> None:
        round_dates = round_ledger.partitions_of(new_rounds)
        spend_dates = spend_ledger.partitions_of(new_spends)
        candidate_round_dates = _add_offset_dates(spend_dates, -1)
        spend_ledger.append_new(new_spends, spend_events.columns, spend_dates)
        matches = union_by_name(
            _join_spends_to_rounds(
                new_rounds, spend_ledger.read(_add_offset_dates(round_dates, 1))
            ),
            _join_spends_to_rounds(
                round_ledger.read(candidate_round_dates), new_spends.distinct()
            ),
        )
        with cached(matches):
            output_table.append_new(
                matches,
                ["round_uuid", OPERATION_TIME_COL, "action"],
                candidate_round_dates.union(round_dates),
            )
        round_ledger.append_new(new_rounds, ["round_uuid"], round_dates)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        is_round = F.col("round_uuid").isNotNull()
        with cached(
            batch_df.filter(is_round).select(*valid_rounds.columns).distinct()
        ) as new_rounds:
            join_and_append(
                new_rounds, batch_df.filter(~is_round).select(*spend_events.columns)
            )

    run.consume(union_by_name(valid_rounds, spend_events), process_batch)
    return output_table.read().drop(_EVENT_DATE_COL)
