"""Exact aggregates over a stream with duplicate and out-of-order rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import join_null_safe
from playtally.sources.incremental import IncrementalTable
from playtally.sources.workspace import cached
from playtally.streaming.runs import BATCH_ID_COL, StreamRun

Reduction = Callable[[DataFrame], DataFrame]


def make_sum_reducer(*keys: str) -> Reduction:
    """Return a reducer that groups by ``keys`` and sums all other columns."""

    def sum_measures(totals: DataFrame) -> DataFrame:
        measure_cols = [name for name in totals.columns if name not in keys]
        return totals.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    return sum_measures


class Rollup:
    """An incremental aggregate, deduplicated against a date-partitioned ledger of seen fact keys.

    ``aggregate`` reduces facts to totals, and ``combine`` merges totals across batches. Each batch
    aggregates and writes only its new facts. It checks the ledger entries of earlier batches only,
    so a replay gives the same result wherever the previous attempt was interrupted.

    ``arrival_col`` optionally names a numeric column that increases over time and is equal across
    duplicates. Parquet statistics can then be used to skip older ledger files.
    """

    def __init__(
        self,
        run: StreamRun,
        facts: DataFrame,
        keys: Sequence[str],
        date_col: str,
        aggregate: Reduction,
        combine: Reduction,
        arrival_col: str | None = None,
    ) -> None:
        self._keys = keys
        self._day = date_col
        self._arrival = arrival_col
        self._summarize = aggregate
        self._recorded = list(
            dict.fromkeys(filter(None, [*keys, date_col, arrival_col]))
        )
        self._ledger = run.table("ledger", self._entries(facts, 0), date_col)
        empty_totals = aggregate(run.spark.createDataFrame([], facts.schema))
        self.totals = IncrementalTable.like(empty_totals, run.path("totals"), combine)

    def absorb(self, facts: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch, upsert its totals and record its new keys in the ledger."""
        min_arrival_by_date = dict(
            facts.groupBy(self._day).agg(F.min(self._arrival or self._day)).collect()
        )
        if not min_arrival_by_date:
            return
        seen_entries = self._ledger.read(min_arrival_by_date).filter(
            F.col(BATCH_ID_COL) < batch_id
        )
        if self._arrival:
            seen_entries = seen_entries.filter(
                F.col(self._arrival) >= min(min_arrival_by_date.values())
            )
        seen_keys = seen_entries.select(*self._keys)
        with cached(
            join_null_safe(facts.distinct(), seen_keys, self._keys, "left_anti")
        ) as new_facts:
            self.totals.upsert(self._summarize(new_facts), batch_id)
            self._ledger.append(self._entries(new_facts, batch_id))

    def _entries(self, facts: DataFrame, batch_id: int) -> DataFrame:
        return facts.select(
            *self._recorded, F.lit(batch_id).cast("long").alias(BATCH_ID_COL)
        )
