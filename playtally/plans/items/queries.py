"""Entry points for running the item reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.items import bundles, catalog, flows, usage, valuation
from playtally.sources.telemetry import read_table, read_tables


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardized class per app and item."""
    return catalog.item_catalog(read_table(spark, data_dir, "game_resources"))


def item_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflow, outflow and net change per account and item."""
    return flows.item_net_flow(read_table(spark, data_dir, "game_activity"))


def economy_sources_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's daily sources and sinks in the game economy, by action."""
    return flows.economy_sources_sinks(read_table(spark, data_dir, "game_activity"))


def live_event_item_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare item spending during each in-game event with the preceding week."""
    return flows.live_event_item_lift(
        *read_tables(spark, data_dir, "game_activity", "live_events")
    )


def item_holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean inventory holding time, using FIFO matching."""
    return flows.item_holding_time(read_table(spark, data_dir, "game_activity"))


def item_win_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the win rate of rounds using each item with the same levels' unaided win rate."""
    return usage.item_win_lift(*read_tables(spark, data_dir, "rounds", "game_activity"))


def level_item_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize in-round item usage per level and item class."""
    rounds, activity = read_tables(spark, data_dir, "rounds", "game_activity")
    return usage.level_item_classes(rounds, activity, item_catalog(spark, data_dir))


def item_class_by_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses of each item class inside rounds, elsewhere in sessions and outside sessions."""
    activity, rounds, sessions = read_tables(
        spark, data_dir, "game_activity", "rounds", "sessions"
    )
    return usage.item_class_by_moment(
        activity, item_catalog(spark, data_dir), rounds, sessions
    )


def excessive_item_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a player's use of an item far exceeded their own recent baseline."""
    return usage.excessive_item_use(read_table(spark, data_dir, "game_activity"))


def item_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs and triples often used on the same day, as candidates for shop bundles."""
    return bundles.item_bundles(read_table(spark, data_dir, "game_activity"))


def item_coin_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's coin value from the lowest-cost path of observed trades."""
    return valuation.item_coin_value(read_table(spark, data_dir, "game_activity"))
