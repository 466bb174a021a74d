"""Running aggregates over ordered groups that are too large for one task.

A Spark window sorts each group in a single task. ``with_window_measures`` instead splits each group
into slices along its sort order and works in three steps:

1. Aggregate each slice to one summary row.
2. Run a window over the summaries to compute what the other slices contribute to each slice.
3. Prepend that contribution to the slice as a seed row and run the window per slice. The rows are
   explicitly repartitioned by slice, or Spark would reuse an earlier shuffle on the group keys.

The results match those of a plain window. No task processes more of a group than one slice, or one
row per slice.

To emulate lag, take the maximum of a struct that starts with the ordering columns over the rows
``before`` the current one; for lead, take the minimum over those ``after`` it. An as-of join is the
same maximum, using ``so_far``, over the union of both inputs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.functions.timestamps import epoch_seconds
from playtally.sources.workspace import materialize

SLICE_SECONDS_SETTING = "spark.playtally.sliceSeconds"
DEFAULT_SLICE_SECONDS = 600

# An aggregate function that can merge its own partial results: F.sum, F.min or F.max.
Combine = Callable[[Column], Column]

# Number of salt buckets, which caps the number of tasks per salted group.
SALTS = 1024

_SEED = "_seed"


@dataclass(frozen=True)
class Measure:
    """An aggregate and the window frame it is computed over."""

    combine: Combine
    value: Column
    with_current: bool = True
    backward: bool = False
    whole_group: bool = False

    def window(
        self,
        keys: Sequence[str],
        order_prefix: Sequence[Column],
        order: Sequence[str],
        frame_end: int,
    ) -> WindowSpec:
        """Build a window in this measure's direction, from unbounded preceding to ``frame_end``."""
        direction = F.desc if self.backward else F.asc
        window_spec = Window.partitionBy(*keys).orderBy(
            *order_prefix, *map(direction, order)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, frame_end)


def so_far(combine: Combine, value: Column) -> Measure:
    """Aggregate over the current row and all preceding rows."""
    return Measure(combine, value)


def before(combine: Combine, value: Column) -> Measure:
    """Aggregate over all preceding rows; null for the first row."""
    return Measure(combine, value, with_current=False)


def from_here(combine: Combine, value: Column) -> Measure:
    """Aggregate over the current row and all following rows."""
    return Measure(combine, value, backward=True)


def after(combine: Combine, value: Column) -> Measure:
    """Aggregate over all following rows; null for the last row."""
    return Measure(combine, value, with_current=False, backward=True)


def overall(combine: Combine, value: Column) -> Measure:
    """Aggregate over the whole group."""
    return Measure(combine, value, whole_group=True)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_exprs: Sequence[Column],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order``.

    ``slice_exprs`` must be non-decreasing in the sort order, such as a timestamp truncated to the
    hour. Null keys are grouped like any other value.
    """
    slice_cols = [f"_slice_{index}" for index in range(len(slice_exprs))]
    partition_cols = [*keys, *slice_cols]
    sliced_df = rows.withColumns(dict(zip(slice_cols, slice_exprs)))

    def aggregate_across_slices(name: str, measure: Measure) -> Column:
        frame_end = Window.unboundedFollowing if measure.whole_group else -1
        return measure.combine(F.col(name)).over(
            measure.window(keys, [], slice_cols, frame_end)
        )

    def aggregate_within_slice(name: str, measure: Measure) -> Column:
        frame_end = Window.currentRow if measure.with_current else -1
        row_value = None if measure.whole_group else measure.value
        value = F.when(F.col(_SEED), F.col(name)).otherwise(row_value)
        return measure.combine(value).over(
            measure.window(partition_cols, [F.desc(_SEED)], order, frame_end)
        )

    seeds_df = (
        sliced_df.groupBy(*partition_cols)
        .agg(*(m.combine(m.value).alias(name) for name, m in measures.items()))
        .select(
            *partition_cols,
            *(
                aggregate_across_slices(name, m).alias(name)
                for name, m in measures.items()
            ),
        )
        .dropna(how="all", subset=list(measures))
    )
    return (
        sliced_df.withColumn(_SEED, F.lit(False))
        .unionByName(seeds_df.withColumn(_SEED, F.lit(True)), allowMissingColumns=True)
        .repartition(*partition_cols)
        .withColumns(
            {name: aggregate_within_slice(name, m) for name, m in measures.items()}
        )
        .filter(~F.col(_SEED))
        .drop(_SEED, *slice_cols)
    )


def time_slice(spark: SparkSession, time_col: str) -> Column:
    """Number the stretch of time, ``spark.playtally.sliceSeconds`` long, that a row falls into."""
    width = int(spark.conf.get(SLICE_SECONDS_SETTING, str(DEFAULT_SLICE_SECONDS)))
    if width < 1:
        raise ValueError(f"{SLICE_SECONDS_SETTING} must be at least 1, got {width}")
    return F.floor(epoch_seconds(F.col(time_col)) / width)


def timeline(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Apply ``with_window_measures`` by time slice; ``order`` is a timestamp, then tie-breakers."""
    return with_window_measures(
        rows, keys, order, [time_slice(rows.sparkSession, order[0])], **measures
    )


def ranged(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Like ``timeline``, but use evenly sized range partitions for groups that are skewed in time.

    This works even if all rows share a timestamp. Spark samples the range boundaries, and a row
    hash breaks ties, so map columns are not supported. The rows are materialized with their
    partition ID so that recomputation after executor loss cannot change the boundaries.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order, F.xxhash64(*rows.columns))
    materialized_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    return with_window_measures(
        materialized_df, keys, order, [F.col("_range")], **measures
    ).drop("_range")


def unsliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Like ``timeline``, but use plain windows for groups known to fit in one task."""

    def aggregate_over_group(measure: Measure) -> Column:
        running_end = Window.currentRow if measure.with_current else -1
        frame_end = Window.unboundedFollowing if measure.whole_group else running_end
        return measure.combine(measure.value).over(
            measure.window(keys, [], order, frame_end)
        )

    return rows.withColumns(
        {name: aggregate_over_group(measure) for name, measure in measures.items()}
    )


def with_salted_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_col: str, **measures: Measure
) -> DataFrame:
    """Add ``overall`` measures, which need no ordering, salting by the hash of ``salt_col``."""
    return with_window_measures(
        rows, keys, [], [F.pmod(F.xxhash64(salt_col), F.lit(SALTS))], **measures
    )
