"""Run each streaming job over all available data in a directory and return its result.

Pass a ``StreamRun`` to set the job's output directory, which also lets it resume from a checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.entities.rounds import ROUND_DATE_COL, PLAYER_KEYS, ROUND_START_COL
from playtally.sources.telemetry import read_validated_table
from playtally.sources.workspace import new_temp_path
from playtally.streaming import alerts, economy, rounds
from playtally.streaming.runs import StreamRun


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(spark, new_temp_path(spark, "stream"))


def stream_round_ingest(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Ingest deduplicated rounds into a date-partitioned table and return the stored rounds."""
    run = run or _new_run(spark)
    ingested_rounds = rounds.ingest_rounds(run, run.feed(data_dir, "rounds"))
    return ingested_rounds.select(
        "round_uuid",
        *PLAYER_KEYS,
        ROUND_DATE_COL,
        ROUND_START_COL,
        "round_result_cd",
        "is_late"
    )


def stream_level_metrics(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Count hourly rounds, wins and unfinished rounds per level to detect broken levels quickly."""
    run = run or _new_run(spark)
    return rounds.aggregate_level_metrics(run, run.feed(data_dir, "rounds"))


def stream_release_health(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Monitor each app version's share of unfinished rounds over a one-hour sliding window."""
    run = run or _new_run(spark)
    return rounds.monitor_release_health(run, run.feed(data_dir, "rounds"))


def stream_game_dau(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Count daily active and paying players per app."""
    run = run or _new_run(spark)
    games = read_validated_table(spark, data_dir, "games")
    return rounds.game_dau(run, run.feed(data_dir, "rounds"), games)


def stream_play_sessions(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Sessionize rounds by inactivity gap, ignoring the client's session IDs."""
    run = run or _new_run(spark)
    return rounds.sessionize_rounds(run, run.feed(data_dir, "rounds"))


def stream_churn_alerts(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Emit a churn alert whenever a player is inactive for a week, with their return date."""
    run = run or _new_run(spark)
    return alerts.build_churn_alerts(run, run.feed(data_dir, "rounds"))


def stream_in_level_spend(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Join the round and transaction feeds to find the spends made during rounds."""
    run = run or _new_run(spark)
    feeds = run.feed(data_dir, "rounds"), run.feed(data_dir, "game_activity")
    return economy.attribute_in_level_spend(run, *feeds)


def stream_latest_balance(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Track the latest item balances for each account."""
    run = run or _new_run(spark)
    return economy.track_latest_balances(run, run.feed(data_dir, "account_activity"))


def stream_item_flow(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Aggregate hourly inflow and outflow per item, excluding blacklisted accounts."""
    run = run or _new_run(spark)
    blacklist = read_validated_table(spark, data_dir, "blacklist")
    return economy.aggregate_item_flow(
        run, run.feed(data_dir, "game_activity"), blacklist
    )
