"""Session interval metrics: daily play time per player and peak concurrency per app."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.entities.rounds import APP, PLAYER_KEYS, filter_signed_in
from playtally.entities.sessions import (
    SESSION_END_COL,
    SESSION_START_COL,
    get_session_bounds,
)
from playtally.functions.timestamps import (
    hour_start,
    to_inclusive_end,
    start_of_day,
    seconds,
    seconds_between,
)
from playtally.operators.intervals import union_intervals
from playtally.operators.ordered import time_slice


def daily_play_time(sessions: DataFrame) -> DataFrame:
    """Each player's time in the app per calendar day, with overlapping sessions counted once."""
    start = F.col(SESSION_START_COL)
    end = F.col(SESSION_END_COL)
    day = F.col("calendar_dt")
    dates = F.sequence(start.cast("date"), to_inclusive_end(end).cast("date"))
    daily_intervals = (
        filter_signed_in(sessions)
        .filter(end > start)
        .withColumn("calendar_dt", F.explode(dates))
        .withColumn("opened", F.greatest(start, start_of_day(day)))
        .withColumn("closed", F.least(end, start_of_day(F.date_add(day, 1))))
    )
    duration = seconds_between(F.col("opened"), F.col("closed"))
    return (
        union_intervals(
            daily_intervals, [*PLAYER_KEYS, "calendar_dt"], "opened", "closed"
        )
        .groupBy(*PLAYER_KEYS, "calendar_dt")
        .agg(
            F.round(F.sum(duration), 6).alias("play_seconds"),
            F.count("*").alias("stretches"),
            F.max(duration).alias("longest_seconds"),
        )
    )


def _compute_concurrency_deltas(sessions: DataFrame) -> DataFrame:
    """Compute the net ``change`` in the number of open sessions per app and ``time``."""
    boundary_events = F.array(
        F.struct(F.col(SESSION_START_COL).alias("time"), F.lit(1).alias("change")),
        F.struct(F.col(SESSION_END_COL).alias("time"), F.lit(-1).alias("change")),
    )
    return (
        get_session_bounds(sessions)
        .filter(F.col(SESSION_END_COL) > F.col(SESSION_START_COL))
        .select(APP, F.inline(boundary_events))
        .groupBy(APP, "time")
        .agg(F.sum("change").alias("change"))
    )


def _find_peak_concurrency(
    concurrency: DataFrame, keys: list[str], *extra_aggs
) -> DataFrame:
    """Return each group's maximum ``open`` session count and the earliest ``time`` it occurs."""
    peak_sort_key = F.struct(-F.col("open"), "time")
    return concurrency.groupBy(*keys).agg(
        F.max("open").alias("open"),
        F.min(peak_sort_key)["time"].alias("time"),
        *extra_aggs
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return each app's peak concurrent sessions per clock hour and the time of the peak.

    Uses a two-level sweep line. The peak of each time slice is computed relative to the slice's
    start; a window over the slices then adds the sessions that were already open.
    """
    slice_keys = [APP, "hour_start", "slice"]
    relative_concurrency = (
        _compute_concurrency_deltas(sessions)
        .withColumn("hour_start", hour_start(F.col("time")))
        .withColumn("slice", time_slice(sessions.sparkSession, "time"))
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy(*slice_keys).orderBy("time")),
        )
    )
    slices = _find_peak_concurrency(
        relative_concurrency,
        slice_keys,
        F.sum("change").alias("net"),
        F.min("time").alias("first_change"),
    )
    app_window = Window.partitionBy(APP).orderBy("first_change")
    slices_with_totals = slices.withColumns(
        {
            "open_after": F.sum("net").over(app_window),
            "quiet_until": to_inclusive_end(F.lead("first_change").over(app_window)),
            "next_hour": F.col("hour_start") + seconds(3600),
        }
    )
    slice_peaks = slices_with_totals.select(
        APP, "time", (F.col("open_after") - F.col("net") + F.col("open")).alias("open")
    )
    # Forward-fill the open session count to hour boundaries that fall between two changes.
    hour_start_counts = slices_with_totals.filter(
        (F.col("open_after") > 0) & (F.col("next_hour") <= F.col("quiet_until"))
    ).select(
        APP,
        F.explode(F.sequence("next_hour", "quiet_until", seconds(3600))).alias("time"),
        F.col("open_after").alias("open"),
    )
    candidates = slice_peaks.unionByName(hour_start_counts).filter(F.col("open") > 0)
    return _find_peak_concurrency(
        candidates.withColumn("hour_start", hour_start(F.col("time"))),
        [APP, "hour_start"],
    ).withColumnsRenamed({"open": "peak_sessions", "time": "peak_dttm"})
