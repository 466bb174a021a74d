"""Frame rate and board-clearing metrics derived from game-specific round statistics."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import APP, distinct_rounds
from playtally.functions.conditions import ratio, sum_if
from playtally.functions.rounds import cleared_per_move_text, frame_rate_text, is_win
from playtally.functions.text import (
    null_unless_matches,
    parse_list_elements,
    short_version,
)
from playtally.operators.quantiles import (
    lower_quantile,
    build_ranked_histogram,
    weighted_mean,
)

# Frame rates below this feel slow.
SLOW_FPS = 30


def fps_by_version(rounds: DataFrame) -> DataFrame:
    """Compare frame rate per app, market and release with the numerically preceding release."""
    release_keys = [APP, "market_cd", "major", "minor"]
    version = null_unless_matches(
        short_version("application_version_val"), r"\d{1,9}\.\d{1,9}"
    )
    fps = null_unless_matches(
        frame_rate_text(F.col("round_end_map")), r"\d+(?:\.\d+)?"
    ).cast("double")
    rounds_with_fps = distinct_rounds(
        rounds.withColumns(
            {"version": F.split(version, r"\.").cast("array<int>"), "fps": fps}
        ),
        APP,
        "market_cd",
        F.get("version", 0).alias("major"),
        F.get("version", 1).alias("minor"),
        "fps",
    ).filter(F.col("major").isNotNull() & (F.col("fps") > 0))
    release_window = Window.partitionBy(APP, "market_cd").orderBy("major", "minor")
    return (
        build_ranked_histogram(rounds_with_fps, release_keys, "fps")
        .groupBy(*release_keys)
        .agg(
            F.sum("weight").alias("total_rounds"),
            weighted_mean("fps").alias("mean_fps"),
            lower_quantile("fps", Fraction(1, 10)).alias("p10_fps"),
            (sum_if(F.col("fps") < SLOW_FPS, "weight") / F.sum("weight")).alias(
                "slow_share"
            ),
        )
        .withColumn(
            "fps_ratio", ratio("mean_fps", F.lag("mean_fps").over(release_window))
        )
    )


def move_clear_profile(rounds: DataFrame) -> DataFrame:
    """Compute mean items cleared, per move and cumulatively, by app, outcome and move number.

    Each mean covers only the rounds that reached that move. No per-round running sum is needed:
    their cumulative total is the overall running sum minus the totals of rounds that ended earlier.
    """
    cleared_text = cleared_per_move_text(
        F.col("application_family_name"), F.col("round_end_map")
    )
    cleared_per_move = parse_list_elements(F.col("text"), r" *\d{1,9} *").cast(
        "array<bigint>"
    )
    parsed_rounds = (
        distinct_rounds(
            rounds, APP, is_win().alias("is_win"), cleared_text.alias("text")
        )
        .filter(F.col("text").isNotNull())
        .select(APP, "is_win", cleared_per_move.alias("moves"))
    )
    total_cleared = F.aggregate("moves", F.lit(0).cast("long"), lambda acc, x: acc + x)
    exploded_moves = parsed_rounds.withColumns(
        {"length": F.size("moves"), "total": total_cleared}
    ).select(
        APP,
        "is_win",
        "length",
        "total",
        F.posexplode("moves").alias("index", "cleared"),
    )
    move_number = F.col("index") + 1
    cumulative_window = Window.partitionBy(APP, "is_win").orderBy("move_number")
    cumulative_cleared = F.sum(F.col("cleared") - F.col("ending")).over(
        cumulative_window
    ) + F.col("ending")
    return (
        exploded_moves.groupBy(APP, "is_win", move_number.alias("move_number"))
        .agg(
            F.count("*").alias("total_rounds"),
            F.sum("cleared").alias("cleared"),
            sum_if(move_number == F.col("length"), "total").alias("ending"),
        )
        .withColumn("mean_cleared", F.col("cleared") / F.col("total_rounds"))
        .withColumn("mean_cleared_so_far", cumulative_cleared / F.col("total_rounds"))
        .drop("cleared", "ending")
    )
