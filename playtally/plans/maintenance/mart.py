"""Data mart with one row per account, game and day from all four feeds, exposing gaps in coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.entities.accounts import (
    FAMILY_COL,
    MEMBER_KEYS,
    get_member_activity,
    with_family,
)
from playtally.entities.rounds import (
    APP,
    ROUND_DATE_COL,
    PLAYER_KEYS,
    distinct_rounds,
    filter_signed_in,
)
from playtally.entities.sessions import SESSION_DATE_COL
from playtally.entities.transactions import ACTIVITY_DATE_COL, ITEM_COL, legs
from playtally.functions.conditions import holds, coalesce_zero
from playtally.functions.items import CURRENCY
from playtally.functions.rounds import is_win
from playtally.functions.segments import is_payer
from playtally.operators.joins import union_by_name


def account_days(
    rounds_df: DataFrame,
    sessions_df: DataFrame,
    game_activity_df: DataFrame,
    account_activity_df: DataFrame,
    games_df: DataFrame,
) -> DataFrame:
    """Aggregate gameplay, coins and account state per member and day, listing the source ``feeds``.

    An app's rows count toward every family that lists it. The feeds are unioned and aggregated once
    rather than joined, so guest login rows are partially aggregated before the shuffle.
    """
    families_df = with_family(games_df).select(APP, FAMILY_COL).dropna().distinct()

    def map_to_families(df: DataFrame, date_col: str = ACTIVITY_DATE_COL) -> DataFrame:
        return (
            filter_signed_in(df)
            .join(families_df, APP)
            .drop(APP)
            .withColumnRenamed(date_col, ACTIVITY_DATE_COL)
        )

    family_sessions_df = map_to_families(
        sessions_df.select(*PLAYER_KEYS, SESSION_DATE_COL, "session_uuid"),
        SESSION_DATE_COL,
    )
    coin_legs_df = legs(game_activity_df.distinct()).filter(F.col(ITEM_COL) == CURRENCY)
    feed_dfs = {
        "rounds": map_to_families(
            distinct_rounds(
                rounds_df, *PLAYER_KEYS, ROUND_DATE_COL, is_win().alias("won")
            ),
            ROUND_DATE_COL,
        ),
        "sessions": family_sessions_df.distinct(),
        "game_activity": map_to_families(
            union_by_name(
                game_activity_df.select(*PLAYER_KEYS, ACTIVITY_DATE_COL), coin_legs_df
            )
        ),
        "account_activity": get_member_activity(account_activity_df),
    }
    source_feeds = [F.when(F.bool_or(F.col("feed") == name), name) for name in feed_dfs]
    return (
        union_by_name(
            *(df.withColumn("feed", F.lit(name)) for name, df in feed_dfs.items())
        )
        .groupBy(*MEMBER_KEYS, ACTIVITY_DATE_COL)
        .agg(
            F.count("round_uuid").alias("total_rounds"),
            F.count_if(holds(F.col("won"))).alias("wins"),
            F.count("session_uuid").alias("sessions"),
            coalesce_zero(F.sum("credits")).alias("coins_gained"),
            coalesce_zero(F.sum("debits")).alias("coins_spent"),
            F.max("max_level_cd").alias("max_level_cd"),
            F.max("lifetime_gross_revenue").alias("lifetime_gross_revenue"),
            F.bool_or(is_payer()).alias("is_payer"),
            F.concat_ws(",", *source_feeds).alias("feeds"),
        )
    )
