"""Compute each item's coin value from the lowest-cost path of observed trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import APP
from playtally.entities.transactions import ITEM_COL, build_transactions
from playtally.functions.conditions import holds
from playtally.functions.items import CURRENCY
from playtally.functions.text import normalize_code
from playtally.sources.workspace import IterativeMaterializer, materialize


def exchange_rates(game_activity: DataFrame) -> DataFrame:
    """Compute per-app exchange rates, in units of ``paid_cd`` per unit of ``bought_cd``.

    A trade is a transaction with exactly one debit leg and one separate credit leg. Trades that
    buy coins or exchange an item for itself don't indicate a price and are excluded.
    """
    split_legs = build_transactions(game_activity.distinct()).select(
        APP,
        F.filter("legs", lambda leg: leg["debits"] > 0).alias("paying"),
        F.filter("legs", lambda leg: leg["credits"] > 0).alias("gaining"),
    )
    debit_leg = F.get("paying", 0)
    credit_leg = F.get("gaining", 0)
    return (
        split_legs.filter((F.size("paying") == 1) & (F.size("gaining") == 1))
        .groupBy(
            APP,
            normalize_code(debit_leg["resourceId"]).alias("paid_cd"),
            normalize_code(credit_leg["resourceId"]).alias("bought_cd"),
        )
        .agg((F.sum(debit_leg["debits"]) / F.sum(credit_leg["credits"])).alias("rate"))
        .filter(
            (F.col("paid_cd") != F.col("bought_cd")) & (F.col("bought_cd") != CURRENCY)
        )
    )


def _relax_edges(
    coin_values: DataFrame, rates: DataFrame, path_length: int
) -> DataFrame:
    """Relax edges from items whose value just decreased (``fell``), keeping each item's minimum."""
    frontier = coin_values.filter("fell").select(
        APP, F.col(ITEM_COL).alias("paid_cd"), "coin_value"
    )
    candidates = frontier.join(
        rates.filter(F.col("longest_chain") >= path_length), [APP, "paid_cd"]
    ).select(
        APP,
        F.col("bought_cd").alias(ITEM_COL),
        (F.col("coin_value") * F.col("rate")).alias("coin_value"),
        F.lit(path_length).alias("min_trades"),
    )
    return (
        coin_values.withColumn("known_value", F.col("coin_value"))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(APP, ITEM_COL)
        .agg(
            F.min("coin_value").alias("coin_value"),
            F.min("min_trades").alias("min_trades"),
            (~holds(F.min("known_value") <= F.min("coin_value"))).alias("fell"),
        )
    )


def item_coin_value(game_activity: DataFrame) -> DataFrame:
    """Compute the minimum coin cost and minimum trade count of each item reachable from coins.

    Runs Bellman-Ford over the exchange rates until no value decreases. Path length is capped at
    the app's number of distinct bought items, so it terminates even with arbitrage cycles.
    """
    observed_rates = materialize(exchange_rates(game_activity))
    max_path_lengths = observed_rates.groupBy(APP).agg(
        F.count_distinct("bought_cd").alias("longest_chain")
    )
    rates = materialize(observed_rates.join(max_path_lengths, APP))
    coin_values = rates.filter(F.col("paid_cd") == CURRENCY).select(
        APP,
        F.col("bought_cd").alias(ITEM_COL),
        F.col("rate").alias("coin_value"),
        F.lit(1).alias("min_trades"),
        F.lit(True).alias("fell"),
    )
    path_length = 1
    materializer = IterativeMaterializer()
    while not coin_values.filter("fell").isEmpty():
        path_length += 1
        coin_values = materializer.store(_relax_edges(coin_values, rates, path_length))
    return coin_values.drop("fell")
