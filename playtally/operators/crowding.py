"""Handle key skew by slicing only the groups that need it.

Every sliced timeline reshuffles its rows. A regular group, such as one account-day, fits in a task,
so all its timelines can run as plain windows after a single shuffle. Groups are counted first, then
regular and skewed groups run the same computation separately. The counts also determine how many
tasks the regular groups need.

Time slicing is the cheaper strategy, but a load test or a stuck clock can put a whole group in one
slice. The slices of skewed groups are therefore counted too, and range partitioning is used instead
if any is too large.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.ordered import ranged, time_slice, timeline, unsliced
from playtally.operators.sizing import repartition_by_row_count
from playtally.sources.workspace import materialize

SKEW_ROWS_SETTING = "spark.playtally.crowdedRows"
DEFAULT_SKEW_ROWS = 50_000
BURST_ROWS_SETTING = "spark.playtally.burstRows"
# Range partitioning adds a shuffle and a materialization; use it only if a task would take minutes.
DEFAULT_BURST_ROWS = 10_000_000

# Maximum number of skewed groups to list in an IN filter. Above this, every group is sliced.
_MAX_NAMED_GROUPS = 2_000

# One of ``unsliced``, ``timeline`` or ``ranged``, which all return the same rows.
Timeline = Callable[..., DataFrame]


def _build_sliced_timeline(rows: DataFrame, keys: Sequence[str], time: str) -> Timeline:
    spark = rows.sparkSession
    max_slice_rows = int(spark.conf.get(BURST_ROWS_SETTING, str(DEFAULT_BURST_ROWS)))
    oversized_slices_df = (
        rows.groupBy(*keys, time_slice(spark, time))
        .count()
        .filter(F.col("count") > max_slice_rows)
    )
    return timeline if oversized_slices_df.isEmpty() else ranged


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    time: str = "time",
) -> DataFrame:
    """Apply ``transform`` using the cheapest timeline strategy for each group's size.

    ``transform`` must process each group of ``keys`` independently. A group is skewed above
    ``spark.playtally.crowdedRows`` rows, and a ``time`` slice is oversized above
    ``spark.playtally.burstRows``. The input is scanned to count keys, then once each for regular
    and skewed groups, so it should be read directly from storage.
    """
    skew_threshold = int(
        rows.sparkSession.conf.get(SKEW_ROWS_SETTING, str(DEFAULT_SKEW_ROWS))
    )
    key_hash = F.xxhash64(*keys)
    group_sizes_df = rows.groupBy(key_hash.alias("group")).count()
    totals_df = group_sizes_df.groupBy(
        F.when(F.col("count") > skew_threshold, F.col("group"))
    ).agg(F.sum("count"))
    row_counts = dict(totals_df.limit(_MAX_NAMED_GROUPS + 2).collect())
    n_regular_rows = row_counts.pop(None, 0)
    skewed_hashes = list(row_counts)
    if len(skewed_hashes) > _MAX_NAMED_GROUPS:
        return transform(rows, _build_sliced_timeline(rows, keys, time))
    if not skewed_hashes:
        return transform(repartition_by_row_count(rows, keys, n_regular_rows), unsliced)
    regular_result_df = transform(
        repartition_by_row_count(
            rows.filter(~key_hash.isin(skewed_hashes)), keys, n_regular_rows
        ),
        unsliced,
    )
    skewed_df = materialize(rows.filter(key_hash.isin(skewed_hashes)))
    return regular_result_df.unionByName(
        transform(skewed_df, _build_sliced_timeline(skewed_df, keys, time))
    )
