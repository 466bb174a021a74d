"""Range joins and interval unions that avoid pairwise comparisons within a key.

Joins bin time into grid cells and use the cell as a join key. No single cell width suits every
interval: short ones would share a cell with too many points, and long ones would span too many
cells. There is therefore one grid per power of eight microseconds. Each interval is assigned a grid
by its length, and each point is replicated to every grid in use. When joining individual pairs,
only dense keys (many intervals close together) need the fine grids; the rest share a coarse grid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.conditions import holds
from playtally.functions.timestamps import epoch_micros, seconds
from playtally.operators.ordered import time_slice

_BITS_PER_GRID = 3
_CELL_KEYS = ("_grid", "_cell")

# Coarse cells span about 19 hours. A key is dense if its interval starts exceed the per-cell limit.
_COARSE_GRID = 36
_MAX_INTERVALS_PER_CELL = 128
# Track dense keys by hash bucket to bound the size of the collected list.
_KEY_BUCKETS = 4096


def _assign_grid(
    intervals: DataFrame, start_col: str, end_col: str, wide_cells: bool
) -> DataFrame:
    """Keep positive-length intervals and add ``_grid``, the log2 cell width in microseconds.

    With ``wide_cells``, use the finest grid whose cells are longer than the interval, so it spans
    one or two cells. Otherwise use the next finer grid, where it spans two to nine.
    """
    highest_bit = F.length(F.bin(F.col("_to") - F.col("_from"))) - 1
    narrow_grid = highest_bit - highest_bit % _BITS_PER_GRID
    return (
        intervals.filter(F.col(start_col) < F.col(end_col))
        .withColumns(
            {
                "_from": epoch_micros(F.col(start_col)),
                "_to": epoch_micros(F.col(end_col)),
            }
        )
        .withColumn(
            "_grid", narrow_grid + _BITS_PER_GRID if wide_cells else narrow_grid
        )
    )


def _cell_index(micros_col: str) -> Column:
    return F.call_function("shiftright", F.col(micros_col), F.col("_grid"))


def _explode_interval_cells(gridded_df: DataFrame) -> DataFrame:
    """Explode each interval into one row per cell it spans."""
    cells = F.sequence(_cell_index("_from"), _cell_index("_to"))
    return gridded_df.withColumn("_cell", F.explode(cells)).drop("_from", "_to")


def _coarsen_sparse_keys(
    gridded_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Move short intervals of sparse keys to the coarse grid; also return each key's grids."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(gridded_df.schema[name].dataType) for name in keys)
    )
    grid_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_grid"))
    exceeds_limit = F.col("intervals") > _MAX_INTERVALS_PER_CELL
    grid_mask, dense_buckets = (
        gridded_df.groupBy(key_hash.alias("key"), F.shiftright("_from", _COARSE_GRID))
        .agg(F.count("*").alias("intervals"), F.bit_or(grid_bit).alias("grids"))
        .agg(
            F.bit_or("grids"),
            F.collect_set(F.when(exceeds_limit, F.pmod("key", _KEY_BUCKETS))),
        )
        .first()
    )
    used_grids = [
        grid for grid in range(0, 64, _BITS_PER_GRID) if (grid_mask or 0) >> grid & 1
    ]
    coarse_grids = sorted({max(grid, _COARSE_GRID) for grid in used_grids})
    is_dense = F.pmod(key_hash, _KEY_BUCKETS).isin(dense_buckets)
    grid = F.when(is_dense, F.col("_grid")).otherwise(
        F.greatest("_grid", F.lit(_COARSE_GRID))
    )
    grids = (
        F.when(is_dense, F.lit(used_grids))
        .otherwise(F.lit(coarse_grids))
        .cast("array<int>")
    )
    return gridded_df.withColumn("_grid", grid), grids


def _explode_point_cells(points: DataFrame, time_col: str, grids: Column) -> DataFrame:
    """Explode each point into one row per grid in ``grids`` (at most 21)."""
    return (
        points.withColumns({"_grids": grids, "_micros": epoch_micros(F.col(time_col))})
        .withColumn("_grid", F.explode("_grids"))
        .withColumn("_cell", _cell_index("_micros"))
        .drop("_grids", "_micros")
    )


def join_points_inside(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Range join intervals to points on ``keys`` where ``start_col < time_col < end_col``.

    For dense keys, an interval's cells cover a small multiple of its length, so comparisons scale
    with the output size. For sparse keys, each point is compared with a bounded number of intervals
    on the coarse grid. The intervals are scanned twice, so they should be materialized or cached.
    Neither side is broadcast, because Spark's size estimate assumes only one cell per row.
    """
    gridded_df, grids = _coarsen_sparse_keys(
        _assign_grid(intervals, start_col, end_col, wide_cells=True), keys
    )
    return (
        _explode_interval_cells(gridded_df)
        .join(
            _explode_point_cells(points, time_col, grids).hint("merge"),
            [*keys, *_CELL_KEYS],
        )
        .filter(
            (F.col(start_col) < F.col(time_col)) & (F.col(time_col) < F.col(end_col))
        )
        .drop(*_CELL_KEYS)
    )


def collect_interval_labels(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
    label_col: str,
) -> DataFrame:
    """Collect the ``labels`` of same-key points strictly inside each distinct interval.

    Intervals with no matching points are dropped. ``label_col`` must have low cardinality, as item
    codes do. Points are pre-aggregated to the earliest and latest time per cell and label, which is
    sufficient because no narrow cell contains both ends of an interval. The cost is therefore
    linear regardless of how many intervals overlap.
    """
    interval_cols = [*keys, start_col, end_col]
    gridded_df = _assign_grid(
        intervals.select(*interval_cols), start_col, end_col, wide_cells=False
    )
    time_bounds_df = (
        _explode_point_cells(
            points, time_col, gridded_df.agg(F.collect_set("_grid")).scalar()
        )
        .groupBy(*keys, *_CELL_KEYS, label_col)
        .agg(F.min(time_col).alias("_earliest"), F.max(time_col).alias("_latest"))
    )
    return (
        _explode_interval_cells(gridded_df.distinct())
        .join(time_bounds_df, [*keys, *_CELL_KEYS])
        .filter(
            (F.col("_latest") > F.col(start_col))
            & (F.col("_earliest") < F.col(end_col))
        )
        .groupBy(*interval_cols)
        .agg(F.collect_set(label_col).alias("labels"))
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int = 0,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap, touch or are at most ``max_gap_seconds`` apart.

    Columns in ``sum_cols`` are summed. Each key is sorted in a single task, so it must have few
    intervals; use ``union_intervals`` for raw data.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_interval = ~holds(
        F.col(start_col) <= previous_max_end + seconds(max_gap_seconds)
    )
    return (
        intervals.withColumn("_opening", F.when(starts_new_interval, F.col(start_col)))
        .withColumn(start_col, F.max("_opening").over(window))
        .groupBy(*keys, start_col)
        .agg(
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols)
        )
    )


def union_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the union of each key's intervals as disjoint intervals.

    Intervals are first merged within time slices. Each slice's results are disjoint, so their count
    is bounded by the time range: the denser a key, the fewer intervals remain.
    """
    longest_df = intervals.groupBy(*keys, start_col).agg(F.max(end_col).alias(end_col))
    sliced_df = longest_df.withColumn(
        "_slice", time_slice(intervals.sparkSession, start_col)
    )
    return merge_intervals(
        merge_intervals(sliced_df, [*keys, "_slice"], start_col, end_col),
        keys,
        start_col,
        end_col,
    )
