"""Recommend items a player hasn't used, based on usage by players with the same profile.

A player's profile (the ``taste`` column) is their most-used item. An app has at most one profile
per item, so the model stays small regardless of player count and needs no pairwise player
comparisons.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import APP, PLAYER_KEYS, filter_signed_in
from playtally.entities.transactions import ACTIVITY_DATE_COL, ITEM_COL, item_uses
from playtally.functions.conditions import coalesce_zero, sum_if
from playtally.operators.joins import join_aggregate, union_by_name
from playtally.sources.workspace import materialize

# Weight of the app-wide popularity prior, as an equivalent number of players in a profile.
PRIOR_PLAYERS = 200


def _compute_item_popularity(profile_item_counts: DataFrame) -> DataFrame:
    """Return the share of an app's players who use each item, and the item's rank (``place``)."""
    app_window = Window.partitionBy(APP)
    return (
        profile_item_counts.groupBy(APP, ITEM_COL)
        # Every player uses their profile's item, so those rows count each player exactly once.
        .agg(
            F.sum("users").alias("users"),
            sum_if(F.col("taste") == F.col(ITEM_COL), "users").alias("fans"),
        ).select(
            APP,
            ITEM_COL,
            (F.col("users") / F.sum("fans").over(app_window)).alias("popularity"),
            F.row_number()
            .over(app_window.orderBy(F.desc("users"), ITEM_COL))
            .alias("place"),
        )
    )


def _rank_items_by_profile(player_profiles: DataFrame, top: int) -> DataFrame:
    """Rank items within each profile by user count, smoothed with app-wide popularity.

    Items with no users in a profile are candidates only if they are among the app's most popular,
    since the rest cannot reach any player's top recommendations.
    """
    profile_keys = [APP, "taste"]
    profile_item_counts = materialize(
        player_profiles.withColumn(ITEM_COL, F.explode("used"))
        .groupBy(*profile_keys, ITEM_COL)
        .agg(F.count("*").alias("users"))
    )
    item_popularity = _compute_item_popularity(profile_item_counts)
    candidate_ranks = (
        profile_item_counts.groupBy(*profile_keys)
        .agg(F.sequence(F.lit(1), F.count("*") + top).alias("places"))
        .select(*profile_keys, F.explode("places").alias("place"))
    )
    score = coalesce_zero(F.max("users")) + PRIOR_PLAYERS * F.max("popularity")
    return (
        union_by_name(
            profile_item_counts.join(item_popularity, [APP, ITEM_COL]),
            candidate_ranks.join(item_popularity, [APP, "place"]),
        )
        .groupBy(*profile_keys, ITEM_COL)
        .agg(score.alias("score"))
        .groupBy(*profile_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(-F.col("score"), ITEM_COL)))[
                ITEM_COL
            ].alias("ranking")
        )
    )


def recommend_items(
    game_activity: DataFrame, holdout_start_date: date, top: int = 3
) -> DataFrame:
    """Recommend up to ``top`` unused items per player, based on usage before ``holdout_start_date``.

    Players with no item usage before that date get no recommendations.
    """
    train_df = filter_signed_in(game_activity).filter(
        F.col(ACTIVITY_DATE_COL) < holdout_start_date
    )
    player_profiles = materialize(
        item_uses(train_df.distinct())
        .groupBy(*PLAYER_KEYS, ITEM_COL)
        .agg(F.count("*").alias("uses"))
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.min(F.struct(-F.col("uses"), ITEM_COL))[ITEM_COL].alias("taste"),
            F.sort_array(F.collect_list(ITEM_COL)).alias("used"),
        )
    )
    top_unused_items = F.slice(F.array_except("ranking", "used"), 1, top)
    return (
        join_aggregate(
            player_profiles,
            _rank_items_by_profile(player_profiles, top),
            [APP, "taste"],
        )
        .select(*PLAYER_KEYS, F.posexplode(top_unused_items).alias("index", ITEM_COL))
        .select(*PLAYER_KEYS, (F.col("index") + 1).alias("item_rank"), ITEM_COL)
    )
