"""Apriori frequent itemset mining for pairs and triples of items that players use on the same day.

An itemset can only be frequent if its subsets are. Baskets are therefore pruned to frequent items,
identical baskets are collapsed into one weighted row, and only frequent pairs are extended to
triples. MLlib's FP-growth isn't used because it can't cap the itemset size at three: the guest
account's baskets contain nearly every item, and it would enumerate all their subsets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.rounds import APP, PLAYER_KEYS, filter_signed_in
from playtally.entities.transactions import ACTIVITY_DATE_COL, ITEM_COL, item_uses
from playtally.operators.joins import join_aggregate
from playtally.sources.workspace import materialize

_BASKET_KEYS = (*PLAYER_KEYS, ACTIVITY_DATE_COL)


def _extend(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, emitting a row per item in its sorted ``remaining`` array."""
    return itemsets.select(
        "*", F.posexplode("remaining").alias("position", "item")
    ).select(
        APP,
        "app_baskets",
        "weight",
        F.array_append("items", F.col("item.code")).alias("items"),
        (F.col("chance") * F.col("item.support")).alias("chance"),
        F.slice("remaining", F.col("position") + 2, F.size("remaining")).alias(
            "remaining"
        ),
    )


def item_bundles(
    game_activity: DataFrame,
    min_baskets: int = 2,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return each app's frequent item pairs and triples, with their lift over independent use."""
    is_frequent = (F.col("baskets") >= min_baskets) & (
        F.col("baskets") * min_support.denominator
        >= F.col("app_baskets") * min_support.numerator
    )
    support = F.col("baskets") / F.col("app_baskets")

    def find_frequent_itemsets(itemsets: DataFrame) -> DataFrame:
        grouped = itemsets.groupBy(APP, "items", "app_baskets", "chance")
        return grouped.agg(F.sum("weight").alias("baskets")).filter(is_frequent)

    basket_items = materialize(
        item_uses(filter_signed_in(game_activity))
        .select(*_BASKET_KEYS, ITEM_COL)
        .distinct()
    )
    basket_counts = basket_items.groupBy(APP).agg(
        F.count_distinct(*_BASKET_KEYS).alias("app_baskets")
    )
    frequent_items = (
        basket_items.groupBy(APP, ITEM_COL)
        .agg(F.count("*").alias("baskets"))
        .join(basket_counts, APP)
        .filter(is_frequent)
        .withColumn(
            "item", F.struct(F.col(ITEM_COL).alias("code"), support.alias("support"))
        )
    )
    baskets = materialize(
        join_aggregate(basket_items, frequent_items, [APP, ITEM_COL])
        .groupBy(*_BASKET_KEYS, "app_baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("remaining"))
        .filter(F.size("remaining") > 1)
        .groupBy(APP, "app_baskets", "remaining")
        .agg(F.count("*").alias("weight"))
    )
    empty_itemset = {"items": F.array().cast("array<string>"), "chance": F.lit(1.0)}
    pairs = _extend(_extend(baskets.withColumns(empty_itemset)))
    frequent_pairs = materialize(find_frequent_itemsets(pairs))
    triples = _extend(pairs.join(frequent_pairs, [APP, "items"], "left_semi"))
    return frequent_pairs.unionByName(find_frequent_itemsets(triples)).select(
        APP,
        F.get("items", 0).alias("item_a"),
        F.get("items", 1).alias("item_b"),
        F.get("items", 2).alias("item_c"),
        "baskets",
        support.alias("support"),
        (support / F.col("chance")).alias("lift"),
    )
