"""Streaming jobs on the round feed: ingestion, and metrics per level, release, app and session."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.entities.lookups import get_family_apps, filter_by_apps
from playtally.entities.rounds import (
    ACCOUNT_COL,
    APP,
    ROUND_DATE_COL,
    ROUND_END_COL,
    LEVEL_KEYS,
    PLAYER_KEYS,
    ROUND_START_COL,
    filter_named_levels,
    filter_signed_in,
)
from playtally.functions.rounds import is_win
from playtally.functions.segments import is_payer
from playtally.functions.text import short_version
from playtally.functions.timestamps import (
    epoch_micros,
    hour_start,
    seconds,
    timestamp_literal,
)
from playtally.operators.intervals import merge_intervals
from playtally.sources.partitioned import PartitionedTable
from playtally.streaming.rollups import Reduction, Rollup, make_sum_reducer
from playtally.streaming.runs import StreamRun

# Duplicates of a round keep its original arrival time. Round ledgers are partitioned by that
# date, so late rounds land in the newest partition instead of touching many old ones.
ARRIVAL_DATE_COL = "received_dt"
_ARRIVAL_MICROS_COL = "received_micros"


def _with_arrival_date(rounds: DataFrame) -> DataFrame:
    return rounds.withColumn(ARRIVAL_DATE_COL, F.col("received_dttm").cast("date"))


def _select_round_facts(rounds: DataFrame, *columns: Column | str) -> DataFrame:
    arrival_micros = epoch_micros(F.col("received_dttm")).alias(_ARRIVAL_MICROS_COL)
    return _with_arrival_date(rounds).select(
        "round_uuid", ARRIVAL_DATE_COL, arrival_micros, *columns
    )


def _build_rollup(
    run: StreamRun, facts: DataFrame, aggregate: Reduction, combine: Reduction
) -> Rollup:
    return Rollup(
        run,
        facts,
        ["round_uuid"],
        ARRIVAL_DATE_COL,
        aggregate,
        combine,
        _ARRIVAL_MICROS_COL,
    )


def _append_new_rounds(table: PartitionedTable, rounds: DataFrame) -> None:
    """Deduplicate rounds and append those not already in the table.

    Only rows received at or after the batch's earliest arrival can be duplicates. Older files are
    skipped using Parquet statistics on the arrival date, which is stored as its own column because
    statistics aren't used for local timestamps.
    """
    min_arrival_by_date = dict(
        rounds.groupBy(ROUND_DATE_COL).agg(F.min("received_dttm")).collect()
    )
    if min_arrival_by_date:
        min_arrival = min(min_arrival_by_date.values())
        is_recent = (F.col(ARRIVAL_DATE_COL) >= min_arrival.date()) & (
            F.col("received_dttm") >= timestamp_literal(min_arrival)
        )
        table.append_new(
            rounds, ["round_uuid"], min_arrival_by_date.keys(), among=is_recent
        )


def ingest_rounds(run: StreamRun, rounds: DataFrame) -> DataFrame:
    """Ingest deduplicated rounds into a date-partitioned table.

    ``is_late`` flags rounds received after their round date.
    """
    flagged_rounds = _with_arrival_date(rounds).withColumn(
        "is_late", F.col(ARRIVAL_DATE_COL) > F.col(ROUND_DATE_COL)
    )
    table = run.table("rounds", flagged_rounds, ROUND_DATE_COL)
    run.consume(flagged_rounds, lambda batch_df, _: _append_new_rounds(table, batch_df))
    return table.read()


def aggregate_level_metrics(run: StreamRun, rounds: DataFrame) -> DataFrame:
    """Aggregate rounds, wins, unfinished rounds and moves per level and clock hour."""

    def aggregate(facts: DataFrame) -> DataFrame:
        return facts.groupBy(*LEVEL_KEYS, "hour_start").agg(
            F.count("*").alias("total_rounds"),
            F.count_if("won").alias("wins"),
            F.count_if("unfinished").alias("unfinished_rounds"),
            F.sum("moves_used").alias("moves_used"),
        )

    facts = _select_round_facts(
        filter_named_levels(rounds),
        *LEVEL_KEYS,
        hour_start(F.col(ROUND_START_COL)).alias("hour_start"),
        is_win().alias("won"),
        F.col(ROUND_END_COL).isNull().alias("unfinished"),
        F.col("round_moves_stc.used").alias("moves_used"),
    )
    rollup = _build_rollup(
        run, facts, aggregate, make_sum_reducer(*LEVEL_KEYS, "hour_start")
    )
    run.consume(facts, rollup.absorb, rollup.totals)
    return rollup.totals.read()


def monitor_release_health(
    run: StreamRun,
    rounds: DataFrame,
    max_delay_seconds: int = 2 * 3600,
    min_rounds: int = 10,
    max_unfinished_ratio: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Count unfinished rounds per app version and window, and alert when their share is too high.

    Windows are one hour long and slide every 15 minutes. Rounds received more than
    ``max_delay_seconds`` after they start go to ``late_rounds`` instead. Lateness is based on each
    round's own timestamps rather than a watermark, so it does not depend on processing order.
    """
    release_keys = [APP, "short_app_version_val"]
    is_late = F.col("received_dttm") > F.col(ROUND_START_COL) + seconds(
        max_delay_seconds
    )

    def select_on_time_facts(batch_df: DataFrame) -> DataFrame:
        return _select_round_facts(
            batch_df.filter(~is_late),
            APP,
            short_version("application_version_val").alias("short_app_version_val"),
            ROUND_START_COL,
            F.col(ROUND_END_COL).isNull().alias("unfinished"),
        )

    def aggregate(facts: DataFrame) -> DataFrame:
        window_start = F.window(ROUND_START_COL, "60 minutes", "15 minutes")["start"]
        return facts.groupBy(*release_keys, window_start.alias("window_start")).agg(
            F.count("*").alias("total_rounds"),
            F.count_if("unfinished").alias("unfinished_rounds"),
        )

    dated_rounds = _with_arrival_date(rounds)
    rollup = _build_rollup(
        run,
        select_on_time_facts(dated_rounds),
        aggregate,
        make_sum_reducer(*release_keys, "window_start"),
    )
    late_rounds = run.table("late_rounds", dated_rounds, ROUND_DATE_COL)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_new_rounds(late_rounds, batch_df.filter(is_late))
        rollup.absorb(select_on_time_facts(batch_df), batch_id)

    run.consume(dated_rounds, process_batch, rollup.totals)
    total = F.col("total_rounds")
    unfinished = F.col("unfinished_rounds")
    exceeds_threshold = (
        unfinished * max_unfinished_ratio.denominator
        > total * max_unfinished_ratio.numerator
    )
    return rollup.totals.read().withColumn(
        "alert", (total >= min_rounds) & exceeds_threshold
    )


def game_dau(run: StreamRun, rounds: DataFrame, games: DataFrame) -> DataFrame:
    """Compute exact daily active and paying account counts for each dashboard app.

    Being active and being a payer are separate facts per account and day, so both counts are
    additive across batches.
    """

    def aggregate(facts: DataFrame) -> DataFrame:
        return facts.groupBy(APP, ROUND_DATE_COL).agg(
            F.count(F.when(~F.col("as_payer"), F.col(ACCOUNT_COL))).alias("dau"),
            F.count(F.when(F.col("as_payer"), F.col(ACCOUNT_COL))).alias("paying_dau"),
        )

    payer_flags = F.explode(F.array_distinct(F.array(F.lit(False), is_payer()))).alias(
        "as_payer"
    )
    facts = filter_by_apps(rounds, get_family_apps(games)).select(
        *PLAYER_KEYS, ROUND_DATE_COL, payer_flags
    )
    rollup = Rollup(
        run,
        facts,
        facts.columns,
        ROUND_DATE_COL,
        aggregate,
        make_sum_reducer(APP, ROUND_DATE_COL),
    )
    run.consume(facts, rollup.absorb, rollup.totals)
    return rollup.totals.read()


def sessionize_rounds(
    run: StreamRun, rounds: DataFrame, max_gap_seconds: int = 1800
) -> DataFrame:
    """Group each player's rounds into sessions with at most ``max_gap_seconds`` between starts.

    Rounds starting in the same gap-length tumbling window always share a session, so they are
    pre-aggregated per window and only the windows are merged. Each batch is stored as partial
    sessions that are merged again on read, which lets a late round bridge two sessions.
    """
    first_start_col = "first_start_dttm"
    last_start_col = "last_start_dttm"

    def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
        return merge_intervals(
            partial_sessions,
            PLAYER_KEYS,
            first_start_col,
            last_start_col,
            max_gap_seconds,
            ["total_rounds", "wins"],
        )

    def aggregate(facts: DataFrame) -> DataFrame:
        window_totals = facts.groupBy(
            *PLAYER_KEYS, F.window(ROUND_START_COL, f"{max_gap_seconds} seconds")
        ).agg(
            F.min(ROUND_START_COL).alias(first_start_col),
            F.max(ROUND_START_COL).alias(last_start_col),
            F.count("*").alias("total_rounds"),
            F.count_if("won").alias("wins"),
        )
        return window_totals.drop("window")

    facts = _select_round_facts(
        filter_signed_in(rounds), *PLAYER_KEYS, ROUND_START_COL, is_win().alias("won")
    )
    rollup = _build_rollup(run, facts, aggregate, merge_sessions)
    run.consume(facts, rollup.absorb, rollup.totals)
    return rollup.totals.read()
