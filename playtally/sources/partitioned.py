"""Tables with one directory per date, updated at the partition level.

Every write can be retried after an interruption. Concurrent writers are not supported.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from playtally.operators.copies import deduplicate_new_rows
from playtally.sources import files
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.files import join_path
from playtally.sources.snapshots import validate_table_location

Partition = date | int

# Spark skips directories whose names start with an underscore when it reads a table.
_REWRITES_DIR = "_rewrites"
_READY = "_READY"
_APPLIED = "_APPLIED"


@dataclass(frozen=True)
class PartitionedTable:
    """A file-based table partitioned by a single non-null date or integer column."""

    spark: SparkSession
    path: str
    column: str
    schema: StructType
    file_format: str = "parquet"

    @classmethod
    def like(
        cls,
        rows: DataFrame,
        path: str,
        partition_col: str,
        file_format: str = "parquet",
    ) -> "PartitionedTable":
        """Return the new or existing table at ``path``, using the schema of ``rows``."""
        return cls(rows.sparkSession, path, partition_col, rows.schema, file_format)

    def partitions(self) -> list[Partition]:
        """Return the sorted partition values that have a directory."""
        return self._partitions_named(files.list_directory(self.spark, self.path))

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the sorted, distinct partition values in ``rows``."""
        return sorted(row[0] for row in rows.select(self.column).distinct().collect())

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        existing = self.partitions()
        if partitions is None:
            paths = [self.path] if existing else []
        else:
            paths = [self._folder(value) for value in existing if value in partitions]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return (
            reader.option("basePath", self.path).load(paths).select(*self.schema.names)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions. For a registered table, use ``CatalogTable.append``."""
        self.finish_rewrites()
        self._add(self._balanced(rows))

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: Collection[Partition],
        among: Column | str = "true",
    ) -> None:
        """Deduplicate ``rows`` by key and append those whose key is not yet in their partition.

        ``partitions`` lists the partitions the rows belong to. Rows written by an interrupted
        attempt count as existing. ``among`` optionally filters the existing rows checked for
        matching keys. The input is shuffled once but read twice, so it should be materialized or
        cached.
        """
        if partitions:
            self.finish_rewrites()
            self._add(
                deduplicate_new_rows(
                    rows, self.column, keys, self.read(partitions).filter(among)
                )
            )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Old files are kept until all new files are written."""
        self.finish_rewrites()
        self._swap(self._balanced(rows), self.partitions())

    def replace(self, rows: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite the given partitions with ``rows``. Rows in other partitions are not computed.

        Old files are kept until all new files are written.
        """
        if partitions:
            self.finish_rewrites()
            self._swap_in(self._balanced(rows), partitions)

    def clear(self, partition: Partition) -> None:
        """Truncate a partition."""
        self.replace(self._no_rows(), [partition])

    def rewrite(self, rows: DataFrame, partitions: Collection[Partition]) -> None:
        """Like ``replace``, but for rows that are derived from this table and exist nowhere else.

        An interruption while Spark swaps directories could lose a partition, so the rows are staged
        first. They aren't shuffled, because rows read from the table are already grouped by
        partition. Call ``finish_rewrites`` before reading them.
        """
        if not partitions:
            return
        staging = files.ScratchDirectory(
            self.spark, join_path(self.path, _REWRITES_DIR)
        )
        rows.select(*self.schema.names).write.parquet(join_path(staging.path, "rows"))
        for value in partitions:
            files.create_marker(
                self.spark,
                join_path(staging.path, "partitions", f"{self.column}={value}"),
            )
        files.create_marker(self.spark, join_path(staging.path, _READY))
        self._swap_in(self._saved_rows(staging.path), partitions)
        staging.remove(_READY)
        staging.remove()

    def finish_rewrites(self) -> None:
        """Apply any fully staged rewrites left by an interrupted run."""
        for name in files.list_directory(
            self.spark, join_path(self.path, _REWRITES_DIR)
        ):
            staging_path = join_path(self.path, _REWRITES_DIR, name)
            markers = files.list_directory(self.spark, staging_path)
            if _READY in markers and _APPLIED not in markers:
                names = files.list_directory(
                    self.spark, join_path(staging_path, "partitions")
                )
                self._swap_in(
                    self._saved_rows(staging_path), self._partitions_named(names)
                )
                files.create_marker(self.spark, join_path(staging_path, _APPLIED))

    def register(self, name: str) -> None:
        """Register this as an external table in the catalog, with its schema and partitions.

        Columns may have been added or dropped since the last registration; see ``Entry.evolve``.
        """
        self.require_registrable(name)
        Entry(self.spark, name).evolve(self._definition())

    def require_registrable(self, name: str) -> None:
        """Raise if ``name`` refers to another table or has conflicting column types or file format.

        Jobs call this before writing to avoid a mix of files that no single definition can read.
        """
        entry = Entry(self.spark, name)
        entry.restore()
        if validate_table_location(self.spark, name, self.path):
            entry.require_readable_as(self._definition())

    def _definition(self) -> TableDefinition:
        return TableDefinition(self.path, self.schema, self.file_format, self.column)

    def _add(self, rows: DataFrame) -> None:
        self._writer(rows).option(*files.get_unique_attempt_option()).mode(
            "append"
        ).save(self.path)

    def _swap_in(self, rows: DataFrame, partitions: Collection[Partition]) -> None:
        stale_partitions = [value for value in self.partitions() if value in partitions]
        self._swap(
            rows.filter(F.col(self.column).isin(list(partitions))), stale_partitions
        )

    def _swap(self, rows: DataFrame, stale_partitions: Sequence[Partition]) -> None:
        """Run a dynamic partition overwrite, then truncate any stale partitions it skipped.

        Spark skips partitions that receive no rows, which is detected by a surviving old file.
        """
        paths = [self._folder(value) for value in stale_partitions]
        old_files = [files.find_first_data_file(self.spark, path) for path in paths]
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
        for path, old_file in zip(paths, old_files):
            if old_file and files.exists(self.spark, old_file):
                self._no_rows().drop(self.column).write.save(
                    path, self.file_format, "overwrite"
                )

    def _folder(self, partition: Partition) -> str:
        return join_path(self.path, f"{self.column}={partition}")

    def _partitions_named(self, names: Sequence[str]) -> list[Partition]:
        prefix = f"{self.column}="
        parse = (
            date.fromisoformat
            if self.schema[self.column].dataType == DateType()
            else int
        )
        return sorted(
            parse(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def _no_rows(self) -> DataFrame:
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*columns).filter(F.lit(False))

    def _saved_rows(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            join_path(staging_path, "rows")
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so small partitions are written as one file and large ones span many tasks."""
        return rows.hint("rebalance", self.column)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.select(*self.schema.names).write
        return writer.format(self.file_format).partitionBy(self.column)
