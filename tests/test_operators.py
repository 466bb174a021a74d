"""Test that skew-resistant operators return the same results as their naive equivalents."""

import random
from collections import Counter
from fractions import Fraction
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from playtally.operators import crowding
from playtally.operators.calendar import fill_calendar
from playtally.operators.graph import connected_components
from playtally.operators.intervals import (
    union_intervals,
    join_points_inside,
    collect_interval_labels,
)
from playtally.operators.ordered import (
    after,
    before,
    from_here,
    overall,
    ranged,
    with_window_measures,
    so_far,
    timeline,
)
from playtally.operators.quantiles import lower_quantile, build_ranked_histogram
from playtally.operators.ranking import with_row_number
from tests.measuring import get_max_operator_rows
from tests.rows import at, day, values

FIRST = Window.unboundedPreceding
LAST = Window.unboundedFollowing
WINDOW_FRAMES = {
    so_far: (FIRST, 0),
    before: (FIRST, -1),
    from_here: (0, LAST),
    after: (1, LAST),
    overall: (FIRST, LAST),
}

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
keys = st.sampled_from([None, 1, 1, 2])


@few_examples
@given(
    st.lists(
        st.tuples(keys, st.none() | st.integers(0, 40), st.none() | st.integers(-9, 9))
    ),
    st.integers(1, 15),
)
def test_sliced_window_matches_native_window(spark, rows, slice_width):
    indexed_rows = [(*row, row_id) for row_id, row in enumerate(rows)]
    df = spark.createDataFrame(indexed_rows, "key int, time int, value long, id int")
    window = Window.partitionBy("key").orderBy("time", "id")
    cases = {
        f"{frame.__name__}_{agg_fn.__name__}": (frame, agg_fn)
        for frame in WINDOW_FRAMES
        for agg_fn in (F.sum, F.max)
    }
    measures = {
        name: frame(agg_fn, F.col("value")) for name, (frame, agg_fn) in cases.items()
    }
    expected_cols = {
        name: agg_fn("value").over(window.rowsBetween(*WINDOW_FRAMES[frame]))
        for name, (frame, agg_fn) in cases.items()
    }
    sliced_df = with_window_measures(
        df, ["key"], ["time", "id"], [F.floor(F.col("time") / slice_width)], **measures
    )
    assert values(sliced_df) == values(df.withColumns(expected_cols))


def test_range_partitioned_window_matches_native_window(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(600).selectExpr(
        "id",
        "nullif(id % 3, 0) AS key",
        "nullif(id % 2, 0) AS time",
        "nullif(id % 7, 3) AS value",
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    measures = {frame.__name__: frame(F.sum, F.col("value")) for frame in WINDOW_FRAMES}
    expected_cols = {
        f.__name__: F.sum("value").over(window.rowsBetween(*WINDOW_FRAMES[f]))
        for f in WINDOW_FRAMES
    }
    sliced_df = ranged(df, ["key"], ["time", "id"], **measures)
    assert values(sliced_df) == values(df.withColumns(expected_cols))


@pytest.mark.parametrize(("burst_rows", "is_split"), [("2999", True), ("3000", False)])
def test_single_timestamp_is_split_above_burst_threshold(
    spark, configure, burst_rows, is_split
):
    configure(
        {crowding.SKEW_ROWS_SETTING: "1000", crowding.BURST_ROWS_SETTING: burst_rows}
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id", "7 AS key", "TIMESTAMP_NTZ '2022-08-07' AS time"
    )

    def add_position(df, timeline):
        numbered_df = timeline(df, ["key"], ["time"], position=so_far(F.sum, F.lit(1)))
        return numbered_df.withColumn("task", F.spark_partition_id())

    actual = values(
        crowding.apply_with_skew_handling(df, ["key"], add_position), "position", "task"
    )
    assert [position for position, _ in actual] == list(range(1, 3001))
    assert (max(Counter(task for _, task in actual).values()) < 2000) == is_split


@pytest.mark.parametrize("max_named_groups", [0, 9])
def test_only_skewed_groups_require_slicing(
    spark, configure, monkeypatch, max_named_groups
):
    monkeypatch.setattr(crowding, "_MAX_NAMED_GROUPS", max_named_groups)
    configure({crowding.SKEW_ROWS_SETTING: "1000"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    time_expr = "CAST(timestamp_seconds(id * 60) AS TIMESTAMP_NTZ) AS time"
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 7, NULL) AS key", time_expr)

    def add_position(df, timeline):
        numbered_df = timeline(df, ["key"], ["time"], position=so_far(F.sum, F.lit(1)))
        return numbered_df.withColumn("task", F.spark_partition_id())

    grouped = crowding.apply_with_skew_handling(df, ["key"], add_position).groupBy(
        "key"
    )
    key_stats = values(
        grouped.agg(F.count_distinct("position"), F.count_distinct("task") > 1)
    )
    assert key_stats == [(None, 2000, True), (7, 1000, max_named_groups == 0)]


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    time_expr = F.lit(day(0)).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col("id")
    )
    hot_key_df = spark.range(80_000).withColumns(
        {"key": F.col("id") * 0, "time": time_expr}
    )
    numbered_df = timeline(
        hot_key_df, ["key"], ["time"], position=so_far(F.sum, F.lit(1))
    )
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.bool_and(F.col("position") == F.col("id") + 1).alias("right"),
    )
    assert all(row.right and row.rows < 20_000 for row in partition_stats_df.collect())


def test_timeline_rejects_zero_slice_length(spark, configure):
    configure({"spark.playtally.sliceSeconds": "0"})
    with pytest.raises(ValueError, match="at least 1"):
        timeline(spark.range(1), [], ["id"])


@few_examples
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**62), 2**62), min_size=1))
def test_quantiles_are_exact(spark, numbers):
    df = spark.createDataFrame(
        [(1, n) for n in [*numbers, None]], "key int, value long"
    )
    probabilities = [Fraction(1, 10), Fraction(1, 2), Fraction(1)]
    quantiles_df = build_ranked_histogram(df, ["key"], "value").agg(
        *(lower_quantile("value", p) for p in probabilities)
    )
    assert list(quantiles_df.first()) == [
        sorted(numbers)[ceil(p * len(numbers)) - 1] for p in probabilities
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).select(
        "id",
        F.nullif(F.col("id") % 3, F.lit(0)).alias("key"),
        (F.col("id") % 7).alias("score"),
    )
    order_by = [F.desc("score"), F.asc("id")]
    expected_col = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    assert values(with_row_number(df, ["key"], order_by, "n")) == values(
        df.withColumn("n", expected_col)
    )


@pytest.fixture(scope="module")
def spans(spark):
    """Return microsecond to multi-year intervals, points near their bounds and expected matches."""
    rng = random.Random(5)
    lengths = [-1, 0, 1e-6, 2e-6, 8e-6, 0.262144, 1, 90, 4000, 3e8]
    starts = [rng.randint(0, 5000) + rng.choice([0, 0.5]) for _ in range(150)]
    intervals = [
        (n, n % 2, at(s), at(s + rng.choice(lengths))) for n, s in enumerate(starts)
    ]
    times = [at(s + offset) for s in starts[:60] for offset in (0, 1e-6, 1)]
    points = [(rng.randint(0, 1), time, rng.choice("abcdefgh")) for time in times]
    expected_matches = [
        (n, time, label)
        for n, key, start, end in intervals
        for point_key, time, label in points
        if key == point_key and start < time < end
    ]
    intervals.append((150, 0, at(0), None))
    return (
        spark.createDataFrame(
            intervals, "n int, key int, start timestamp_ntz, end timestamp_ntz"
        ),
        spark.createDataFrame(points, "key int, time timestamp_ntz, label string"),
        expected_matches,
    )


def test_joins_points_inside_intervals(spans):
    intervals_df, points_df, expected_matches = spans
    joined_df = join_points_inside(
        intervals_df, points_df, ["key"], "start", "end", "time"
    )
    assert values(joined_df, "n", "time", "label") == sorted(expected_matches)


def test_only_hot_key_points_are_replicated_to_every_grid(spark):
    cold_intervals = [(1, at(0), at(length)) for length in (0.1, 1, 10, 100, 1000)]
    hot_intervals = [(2, at(10 * n), at(10 * n + 2)) for n in range(200)]
    points = [(1, at(20 * n + 5)) for n in range(1000)] + [
        (2, at(10 * n + 1)) for n in range(200)
    ]
    intervals_df = spark.createDataFrame(
        cold_intervals + hot_intervals,
        "key int, start timestamp_ntz, end timestamp_ntz",
    )
    points_df = spark.createDataFrame(points, "key long, time timestamp_ntz")
    joined_df = join_points_inside(
        intervals_df, points_df, ["key"], "start", "end", "time"
    )
    assert values(joined_df, "key", "start", "end", "time") == sorted(
        (key, start, end, time)
        for key, start, end in cold_intervals + hot_intervals
        for point_key, time in points
        if point_key == key and start < time < end
    )
    assert get_max_operator_rows(spark, lambda: [joined_df]) == 1000 + 5 * 200


def test_collects_labels_inside_intervals(spans):
    intervals_df, points_df, expected_matches = spans
    labels_df = collect_interval_labels(
        intervals_df, points_df, ["key"], "start", "end", "time", "label"
    )
    joined_df = intervals_df.join(labels_df, ["key", "start", "end"])
    assert {row.n: set(row.labels) for row in joined_df.collect()} == {
        n: {label for interval_id, _, label in expected_matches if interval_id == n}
        for n, _, _ in expected_matches
    }


def test_intervals_merge_across_slices(spark):
    bounds = [
        (0, 10),
        (10, 20),
        (21, 5000),
        (700, 710),
        (4000, 5001),
        (5002, 5003),
        (5002, 5003),
    ]
    intervals_df = spark.createDataFrame(
        [(1, at(start), at(end)) for start, end in bounds],
        "key int, start timestamp_ntz, end timestamp_ntz",
    )
    merged = values(
        union_intervals(intervals_df, ["key"], "start", "end"), "start", "end"
    )
    assert merged == [(at(0), at(20)), (at(21), at(5001)), (at(5002), at(5003))]


def test_connected_components_of_long_chain_large_star_and_cycle(spark):
    chain = random.Random(3).sample(range(-50, 150), 200)
    star = [(5000, leaf) for leaf in range(1000, 3000)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (7001, 7002),
        (7002, 7001),
        (9000, 9000),
        (9001, None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected = (
        dict.fromkeys(chain, -50)
        | dict.fromkeys([5000, *range(1000, 3000)], 1000)
        | dict.fromkeys([7001, 7002], 7001)
    )
    assert values(components_df) == sorted(expected.items())


def test_fill_calendar_stays_within_date_range(spark):
    date_range_df = spark.createDataFrame([(day(0),), (day(2),)], "dt date")
    daily_df = spark.createDataFrame(
        [("a", day(-3), 9), ("a", day(1), 5), ("b", day(7), 9)],
        "key string, calendar_dt date, n int",
    )
    filled = values(fill_calendar(daily_df, ["key"], date_range_df, "dt"))
    assert filled == [
        (key, day(n), 5 * (key + str(n) == "a1")) for key in "ab" for n in range(3)
    ]
