"""Ad hoc SQL over the telemetry tables and the stages of the daily reports."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from playtally.dates import DateArgument, resolve_process_date
from playtally.entities.accounts import balance_entries
from playtally.entities.transactions import ACTIVITY_DATE_COL, legs
from playtally.plans.churn.report import churn_report
from playtally.plans.gameplay.facts import distinct_round_facts
from playtally.plans.items.catalog import item_catalog, item_usage
from playtally.sources.schemas import TABLE_SCHEMAS
from playtally.sources.telemetry import read_table

# Temp views are session-scoped, so other threads must not replace them before a query is analyzed.
_VIEWS_LOCK = Lock()


def publish_views(
    spark: SparkSession, data_dir: str, process_date: DateArgument = None
) -> None:
    """Create or replace a lazily evaluated temporary view for each table and stage."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLE_SCHEMAS}
    rounds = tables["rounds"]
    levels = tables["levels"]
    activity = tables["game_activity"]
    catalog = item_catalog(tables["game_resources"])
    stages = {
        "churn_report": churn_report(
            rounds, levels, resolve_process_date(process_date)
        ),
        "round_facts": distinct_round_facts(rounds, levels),
        "item_catalog": catalog,
        "item_usage": item_usage(activity, catalog),
        "transaction_legs": legs(activity.distinct()),
        "balance_entries": balance_entries(
            tables["account_activity"], ACTIVITY_DATE_COL
        ),
    }
    for name, df in (tables | stages).items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    text: str,
    process_date: DateArgument = None,
    *,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL over the tables and stages, with ``:process_date`` bound."""
    resolved_date = resolve_process_date(process_date)
    with _VIEWS_LOCK:
        publish_views(spark, data_dir, resolved_date)
        return spark.sql(
            text, args={"process_date": resolved_date, **(parameters or {})}
        )
