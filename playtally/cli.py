"""Command-line interface for running scheduled jobs, streaming jobs and named queries."""

import argparse
import inspect
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.balances import jobs as balances
from playtally.plans.churn.jobs import publish_churn
from playtally.plans.gameplay import jobs as gameplay
from playtally.plans.maintenance import deliveries, landing
from playtally.plans.maintenance import jobs as maintenance
from playtally.plans.maintenance.compaction import compact
from playtally.plans.quality.jobs import check_tables, validate_rounds
from playtally.plans.sketches.jobs import store_audience_sketches
from playtally.registry import Query, discover_queries
from playtally.session import build_session
from playtally.sources.files import join_path
from playtally.sources.telemetry import Source
from playtally.streaming import queries as streaming_queries
from playtally.streaming.runs import StreamRun
from playtally.views import run_sql


def _get_query(name: str) -> Query:
    try:
        return discover_queries()[name]
    except KeyError:
        raise SystemExit(
            f"there is no query named {name}; 'playtally list' shows all"
        ) from None


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query."""
    return _get_query(name)(spark, data_dir)


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Start or resume a streaming query; without an interval, process available data and stop.

    With --compact, only compact the stored micro-batch output, without reading new files.
    """
    query = _get_query(name)
    if inspect.getmodule(query) is not streaming_queries:
        raise SystemExit(f"{name} is not a streaming query")
    run = StreamRun(spark, join_path(output_dir, name), interval, compacting=compact)
    return query(spark, data_dir, run)


# Each command's options are derived from its function's parameters.
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "publish-churn": publish_churn,
    "stage-round-facts": gameplay.stage_round_facts,
    "load-dashboard": gameplay.load_dashboard_day,
    "load-warehouse": gameplay.load_warehouse_day,
    "backfill-dashboard": gameplay.backfill_dashboard,
    "backfill-warehouse": gameplay.backfill_warehouse,
    "report-balances": balances.report_balances,
    "create-balance-archive": balances.create_balance_archive,
    "archive-balances": balances.archive_balances,
    "check-tables": check_tables,
    "validate-rounds": validate_rounds,
    "store-sketches": store_audience_sketches,
    "create-round-history": landing.create_round_history,
    "land-rounds": landing.land_rounds,
    "create-feed-history": deliveries.create_feed_history,
    "land-delivery": deliveries.land_delivery,
    "withdraw-delivery": deliveries.withdraw_delivery,
    "migrate-table": maintenance.migrate_table,
    "reload-levels": maintenance.reload_daily_levels,
    "upsert-profiles": maintenance.upsert_profiles,
    "upsert-sessions": maintenance.upsert_sessions,
    "build-account-days": maintenance.build_account_days,
    "list-superseded": maintenance.list_superseded,
    "purge": maintenance.purge_history,
    "compact": compact,
    "stream": run_stream,
    "query": run_query,
    "sql": run_sql,
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _parse_sources(text: str) -> dict[str, Source]:
    entries = (entry.split("=", 1) for entry in text.split(","))
    return {name: Source.parse(source) for name, source in entries}


def _parse_column_mapping(text: str) -> dict[str, str]:
    """Entries of ``COLUMN=VALUE``. A value may hold commas, as ``decimal(18,4)`` does."""
    entries = (entry.split("=", 1) for entry in re.split(r",(?=\w+=)", text))
    return {column.lower(): value for column, value in entries}


# argparse settings by parameter annotation. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    bool: {"action": "store_true"},
    Mapping[str, Source]: {
        "type": _parse_sources,
        "metavar": "NAME=TABLE,NAME=FORMAT:PATH,...",
    },
    Mapping[str, str]
    | None: {"type": _parse_column_mapping, "metavar": "COLUMN=VALUE,..."},
}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new folder"
    )
    parser.add_argument("--save-format", default="parquet", help="default: %(default)s")
    parser.add_argument("--master", help="default: that of spark-submit, else local[*]")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        _add_options(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or print its first rows."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{_get_docstring_summary(query)}")
        return
    path = options.pop("save")
    file_format = options.pop("save_format")
    result = COMMANDS[command](build_session(options.pop("master")), **options)
    if path:
        result.write.format(file_format).option("header", "true").save(path)
    else:
        result.show(truncate=False)
