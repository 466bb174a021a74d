"""Load the level dashboard table for a single date, or backfill a date range."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.dates import DateArgument, parse_date, resolve_process_date
from playtally.entities.rounds import ROUND_DATE_COL
from playtally.operators.sizing import sized_shuffles
from playtally.plans.gameplay.dashboard import control_totals, build_level_report
from playtally.plans.gameplay.facts import round_facts
from playtally.plans.gameplay.inputs import DashboardInputs
from playtally.sources.catalog import CatalogTable
from playtally.sources.files import join_path
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.progress import ProgressTracker
from playtally.sources.snapshots import publish_snapshot, build_table_name
from playtally.sources.telemetry import Source, read_validated_table
from playtally.sources.workspace import materialize, stored_briefly

DASHBOARD_SCHEMA = """
    application_cd bigint, application_family_name string, market_cd string, round_start_dt date,
    payer_ind int, room_location string, room_name string, room_order int, main_content_ind string,
    round_result_cd string, moves_remaining_group string, pre_level_rounds bigint,
    in_level_rounds bigint, other_rounds bigint, total_rounds bigint, attempts_to_win bigint,
    moves_used bigint, moves_remaining bigint, items_cleared double, reshuffle double,
    mean_fps double, round_duration_min double, daily_level_players bigint
"""

# Approximate number of rounds per backfill commit. Limits the work lost if a run is interrupted.
ROUNDS_PER_STEP = 2_000_000_000


def dashboard_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the date-partitioned dashboard table under ``output_dir``."""
    schema = StructType.fromDDL(DASHBOARD_SCHEMA)
    return PartitionedTable(
        spark, join_path(output_dir, "level_dashboard"), ROUND_DATE_COL, schema
    )


def _stage_snapshot(
    rows: DataFrame, output_dir: str, name: str, table: str | None = None
) -> DataFrame:
    path = join_path(output_dir, name)
    return publish_snapshot(
        rows, path, table or build_table_name(rows.sparkSession, name, path)
    )


def stage_round_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    process_date: DateArgument = None,
    table: str | None = None,
) -> DataFrame:
    """Overwrite the staged round facts with those for ``process_date`` (default: yesterday)."""
    inputs = DashboardInputs(spark, data_dir, [resolve_process_date(process_date)])
    inputs.check("rounds", "games", "levels")
    return _stage_snapshot(
        round_facts(inputs.rounds(), inputs.levels()), output_dir, "round_facts", table
    )


def load_dates(
    spark: SparkSession, data_dir: str, output_dir: str, dates: Sequence[date]
) -> None:
    """Stage the facts for ``dates`` and rebuild the matching dashboard partitions from them."""
    inputs = DashboardInputs(spark, data_dir, dates)
    inputs.check()
    with sized_shuffles(spark, inputs.n_rows()):
        facts = _stage_snapshot(inputs.facts(), output_dir, "distinct_round_facts")
        report = build_level_report(facts, inputs.sessions(), inputs.usage())
        dashboard_table(spark, output_dir).replace(report, dates)


def load_dashboard_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    process_date: DateArgument = None,
    table: str | None = None,
) -> DataFrame:
    """Overwrite and return the dashboard partition for ``process_date`` (default: yesterday).

    If ``table`` is given, also register the dashboard in the catalog with its current schema.
    Nothing is written if the dashboard cannot be registered under that name.
    """
    dates = [resolve_process_date(process_date)]
    dashboard = dashboard_table(spark, output_dir)
    if table:
        dashboard.require_registrable(table)
    load_dates(spark, data_dir, output_dir, dates)
    if table:
        dashboard.register(table)
    return dashboard.read(dates)


def _build_report(facts: DataFrame, inputs: DashboardInputs) -> DataFrame:
    return build_level_report(
        facts, inputs.sessions(), inputs.usage(), visits=inputs.visits()
    )


def load_warehouse_day(
    spark: SparkSession,
    target: str,
    inputs: Mapping[str, Source],
    process_date: DateArgument = None,
    data_dir: str | None = None,
) -> DataFrame:
    """Overwrite one date in an existing catalog table and return the table's control totals.

    ``inputs`` maps input names to tables or files and may include ``level_visits``. Other inputs are
    read from ``data_dir``. Nothing is written if an input or the target has a missing column or a
    type mismatch. If the date produces no rows, its existing data is deleted.
    """
    load_date = resolve_process_date(process_date)
    table = CatalogTable(
        spark, target, ROUND_DATE_COL, StructType.fromDDL(DASHBOARD_SCHEMA)
    )
    daily_inputs = DashboardInputs(spark, data_dir, [load_date], sources=inputs)
    daily_inputs.check()
    with sized_shuffles(spark, daily_inputs.n_rows()):
        table.replace(
            _build_report(materialize(daily_inputs.facts()), daily_inputs), load_date
        )
    return control_totals(table.read())


def _steps(rounds_per_date: dict[date, int], rounds_per_step: int) -> list[list[date]]:
    """Group consecutive dates into steps of up to ``rounds_per_step`` rounds.

    A date is never split, so a step with a single date can exceed the limit.
    """
    steps: list[list[date]] = []
    remaining_capacity = 0
    for day, round_count in sorted(rounds_per_date.items()):
        if not steps or round_count > remaining_capacity:
            steps.append([])
            remaining_capacity = rounds_per_step
        steps[-1].append(day)
        remaining_capacity -= round_count
    return steps


@dataclass(frozen=True)
class _Backfill:
    """A resumable date range backfill. Unset bounds default to the earliest or latest round date."""

    first: date | None
    last: date | None
    rounds_per_step: int

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"the range from {self.first} to {self.last} is empty")

    def run(
        self,
        rounds: DataFrame,
        existing_dates: Collection[date],
        progress_dir: str,
        load_step: Callable[[list[date]], None],
    ) -> None:
        """Load each date in the range that has rounds or is in ``existing_dates``.

        Dates already completed by an interrupted run are skipped.
        """
        range_name = f"{self.first or 'start'}_{self.last or 'end'}"
        progress = ProgressTracker(
            rounds.sparkSession, join_path(progress_dir, range_name)
        )
        if self.first:
            rounds = rounds.filter(F.col(ROUND_DATE_COL) >= self.first)
        if self.last:
            rounds = rounds.filter(F.col(ROUND_DATE_COL) <= self.last)
        round_counts = dict(rounds.groupBy(ROUND_DATE_COL).count().collect())
        first_date = self.first or min(round_counts, default=date.max)
        last_date = self.last or max(round_counts, default=date.min)
        stale_dates = {
            day: 0 for day in existing_dates if first_date <= day <= last_date
        }
        completed = progress.done()
        pending = {
            day: count
            for day, count in (stale_dates | round_counts).items()
            if str(day) not in completed
        }

        for dates in _steps(pending, self.rounds_per_step):
            load_step(dates)
            for day in dates:
                progress.record(str(day))
        progress.finish()


def backfill_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: DateArgument = None,
    last_date: DateArgument = None,
    rounds_per_step: int = ROUNDS_PER_STEP,
) -> DataFrame:
    """Backfill a date range (default: all dates with rounds) and return the full dashboard table.

    Rerunning an interrupted backfill with the same range skips the completed dates.
    """
    backfill = _Backfill(parse_date(first_date), parse_date(last_date), rounds_per_step)
    table = dashboard_table(spark, output_dir)
    backfill.run(
        read_validated_table(spark, data_dir, "rounds"),
        table.partitions(),
        join_path(output_dir, "backfills"),
        lambda dates: load_dates(spark, data_dir, output_dir, dates),
    )
    return table.read()


def backfill_warehouse(
    spark: SparkSession,
    target: str,
    inputs: Mapping[str, Source],
    progress_dir: str,
    first_date: DateArgument = None,
    last_date: DateArgument = None,
    data_dir: str | None = None,
    rounds_per_step: int = ROUNDS_PER_STEP,
) -> DataFrame:
    """Backfill a date range in an existing catalog table and return its control totals.

    Inputs and validation are the same as for ``load_warehouse_day``. Files for dates outside the
    range are untouched, and dates inside it that no longer have rows are cleared. Completed dates
    are recorded per target in ``progress_dir``, so repeating the call resumes an interrupted run.
    """
    backfill = _Backfill(parse_date(first_date), parse_date(last_date), rounds_per_step)
    table = CatalogTable(
        spark, target, ROUND_DATE_COL, StructType.fromDDL(DASHBOARD_SCHEMA)
    )
    all_inputs = DashboardInputs(spark, data_dir, sources=inputs)
    all_inputs.check()

    def load_step(dates: list[date]) -> None:
        step_inputs = replace(all_inputs, dates=dates)
        with sized_shuffles(spark, step_inputs.n_rows()), stored_briefly(
            step_inputs.facts()
        ) as facts:
            table.replace_dates(_build_report(facts, step_inputs), dates)

    backfill.run(
        all_inputs.rounds(), table.dates(), join_path(progress_dir, target), load_step
    )
    return control_totals(table.read())
