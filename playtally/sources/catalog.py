"""Load date partitions into an existing catalog table, referenced by name."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.operators.copies import deduplicate_new_rows
from playtally.operators.joins import join_null_safe
from playtally.sources import files
from playtally.sources.entries import Entry
from playtally.sources.schemas import SchemaError, require_columns
from playtally.sources.workspace import stored_briefly


@dataclass(frozen=True)
class CatalogTable:
    """An existing table with exactly the columns of ``schema``, partitioned by a date column.

    Additional partition columns, such as the app, may follow the date. The table definition is
    never altered. Columns are matched by name, regardless of order. Concurrent writers are not
    supported.

    Set ``grouped_input`` when the input is already clustered by partition and can be re-read, such
    as another partitioned table. It is then written directly, without a shuffle or a staged copy.
    """

    spark: SparkSession
    name: str
    column: str
    schema: StructType
    grouped_input: bool = False

    def __post_init__(self) -> None:
        require_columns(self.read(), self.schema, self.name)
        if extra_cols := [
            name
            for name in self.read().columns
            if name.lower() not in self.schema.names
        ]:
            raise SchemaError(
                f"table {self.name} has columns that can't be filled: {extra_cols}"
            )
        if self.partition_columns[:1] != [self.column]:
            raise SchemaError(
                f"table {self.name} must be partitioned by {self.column} first"
            )

    @cached_property
    def partition_columns(self) -> list[str]:
        """The date partition column, followed by any subpartition columns."""
        return Entry(self.spark, self.name).partition_columns()

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates``."""
        rows = self.spark.table(self.name)
        return rows if dates is None else rows.filter(self._is_on(dates))

    def dates(self, candidate_dates: Collection[date] | None = None) -> set[date]:
        """Refresh the table's cached metadata and return the dates that have rows."""
        self.spark.catalog.refreshTable(self.name)
        return self._dates_of(self.read(candidate_dates)) - {None}

    def append(self, rows: DataFrame) -> None:
        """Append rows to new or existing dates. They are visible through the catalog on return.

        Raises ``SchemaError`` before any write unless the rows have exactly the table's columns.
        """
        self._require_fit(rows)
        self._insert("INTO", self._by_partition(rows))

    def append_missing(self, rows: DataFrame, dates: Collection[date]) -> None:
        """Append rows for the ``dates`` missing from the table. Other rows are not computed.

        The catalog registers a new date only after all its files are written. A directory for a
        missing date is therefore left over from an interrupted run, and is overwritten.
        """
        self._require_fit(rows)
        missing_dates = set(dates) - self.dates(dates)
        partition_dirs = files.list_directory(
            self.spark, Entry(self.spark, self.name).location()
        )
        if partial_dates := {
            day for day in missing_dates if f"{self.column}={day}" in partition_dirs
        }:
            for day in sorted(partial_dates):
                self._replace_below([day], rows.limit(0))
            self.replace_dates(rows, partial_dates)
        if new_dates := missing_dates - partial_dates:
            self.append(rows.filter(self._is_on(new_dates)))

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Deduplicate rows by ``keys`` and append those not already present for their date.

        Late-arriving rows are written exactly once, even after redelivery or an interrupted run.
        Existing files are not modified, and only the keys for the incoming dates are read from the
        table. Key comparison is null-safe. A null date raises ``ValueError`` before any write. The
        input is scanned more than once, so it should be read directly from storage.
        """
        self._require_fit(rows)
        dates = self._dates_of(rows)
        self._require_dated(dates)
        existing_dates = self.dates(dates)
        if missing_dates := dates - existing_dates:
            new_rows = deduplicate_new_rows(
                rows.filter(self._is_on(missing_dates)), self.column, keys
            )
            replace(self, grouped_input=True).append_missing(new_rows, missing_dates)
        if existing_dates:
            late_rows = rows.filter(self._is_on(existing_dates))
            self._extend(
                deduplicate_new_rows(
                    late_rows, self.column, keys, self.read(existing_dates)
                )
            )

    def append_batch(self, rows: DataFrame, batch_column: str, batch_id: str) -> None:
        """Append rows that have no key, using ``batch_id`` to make the write idempotent.

        ``batch_column`` must be a subpartition column, so that each batch has its own directories.
        Rewriting a batch replaces all its previous rows, including on dates it no longer covers;
        an empty input deletes the batch. Other batches are neither read nor modified. A null date
        raises ``ValueError`` before any write.
        """
        if batch_column not in self.partition_columns[1:]:
            raise SchemaError(
                f"table {self.name} must be partitioned by {batch_column} too"
            )
        if not batch_id:
            raise ValueError("a batch needs a name")
        batch_rows = rows.withColumn(batch_column, F.lit(batch_id))
        self._require_fit(batch_rows)
        self._replace_where(batch_rows, F.col(batch_column) == batch_id)

    def replace(self, rows: DataFrame, day: date) -> None:
        """Overwrite one date partition with its input rows, or clear it if there are none."""
        self._replace_below([day], rows.filter(self._is_on([day])))

    def replace_dates(self, rows: DataFrame, dates: Collection[date]) -> None:
        """Overwrite multiple date partitions in one write, with the semantics of ``replace``.

        The rows are computed once, in full, before the table is modified. If the overwrite itself
        is interrupted, some dates may be stale or missing until the call is retried.
        """
        self._require_fit(rows)
        self._replace_where(rows, self._is_on(dates))

    def _extend(self, rows: DataFrame) -> None:
        """Append to existing dates, overwriting failed runs' leftovers in new subpartitions."""
        partition_cols = self.partition_columns
        if partition_cols == [self.column]:
            self.append(rows)
            return
        with stored_briefly(rows) as staged_rows:
            partitions = (
                self.read(self._dates_of(staged_rows))
                .select(*partition_cols)
                .distinct()
            )
            with stored_briefly(partitions) as existing_partitions:
                self._overwrite_own(
                    join_null_safe(
                        staged_rows, existing_partitions, partition_cols, "left_anti"
                    )
                )
                self.append(
                    join_null_safe(
                        staged_rows, existing_partitions, partition_cols, "left_semi"
                    )
                )

    def _replace_where(self, rows: DataFrame, predicate: Column) -> None:
        """Overwrite the partitions matching ``predicate``.

        Dynamic overwrite skips partitions with no incoming rows, so those are cleared explicitly.
        """
        self.spark.catalog.refreshTable(self.name)
        existing_partitions = self._partitions_of(self.read().filter(predicate))
        staging_context = nullcontext if self.grouped_input else stored_briefly
        with staging_context(rows.filter(predicate)) as incoming_rows:
            incoming_partitions = self._partitions_of(incoming_rows)
            self._require_dated({day for day, *_ in incoming_partitions})
            self._overwrite_own(incoming_rows)
            for partition in existing_partitions - incoming_partitions:
                self._replace_below(partition, incoming_rows.limit(0))

    def _overwrite_own(self, rows: DataFrame) -> None:
        self._insert(
            "OVERWRITE", self._by_partition(rows), partitionOverwriteMode="dynamic"
        )

    def _replace_below(self, static_values: Sequence[object], rows: DataFrame) -> None:
        """Overwrite all partitions whose leading partition columns equal ``static_values``."""
        static_cols = self.partition_columns[: len(static_values)]
        dynamic_cols = self.partition_columns[len(static_values) :]
        insert_cols = [
            name for name in self.read().columns if name.lower() not in static_cols
        ]
        rebalanced_rows = rows.select(*insert_cols).hint("rebalance", *dynamic_cols)
        self._insert(
            "OVERWRITE", rebalanced_rows, static_values, partitionOverwriteMode="static"
        )

    def _insert(
        self,
        mode: str,
        rows: DataFrame,
        static_values: Sequence[object] = (),
        **options: str,
    ) -> None:
        # Use SQL because ``DataFrameWriter.insertInto`` would ignore the options.
        options_sql = ", ".join(
            f"'{k}' = '{v}'"
            for k, v in [files.get_unique_attempt_option(), *options.items()]
        )
        partition_specs = [
            f"`{name}` = :value{index}" if index < len(static_values) else f"`{name}`"
            for index, name in enumerate(self.partition_columns)
        ]
        partition_clause = (
            f"PARTITION ({', '.join(partition_specs)})" if static_values else ""
        )
        self.spark.sql(
            f"INSERT {mode} IDENTIFIER(:name) WITH ({options_sql}) {partition_clause} SELECT * FROM {{rows}}",
            args={"name": self.name}
            | {f"value{n}": value for n, value in enumerate(static_values)},
            rows=rows,
        )

    def _by_partition(self, rows: DataFrame) -> DataFrame:
        aligned_rows = rows.select(*self.read().columns)
        return (
            aligned_rows
            if self.grouped_input
            else aligned_rows.hint("rebalance", *self.partition_columns)
        )

    def _partitions_of(self, rows: DataFrame) -> set[tuple]:
        return set(
            map(tuple, rows.select(*self.partition_columns).distinct().collect())
        )

    def _dates_of(self, rows: DataFrame) -> set[date | None]:
        return {day for (day,) in rows.select(self.column).distinct().collect()}

    def _is_on(self, dates: Collection[date]) -> Column:
        return F.col(self.column).isin(sorted(dates))

    def _require_dated(self, dates: Collection[date | None]) -> None:
        if None in dates:
            raise ValueError(f"table {self.name} takes no rows without a {self.column}")

    def _require_fit(self, rows: DataFrame) -> None:
        require_columns(rows, self.schema, self.name)
        if extra_cols := [
            name for name in rows.columns if name.lower() not in self.schema.names
        ]:
            raise SchemaError(
                f"table {self.name} has no place for the columns {extra_cols}"
            )
