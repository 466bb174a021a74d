"""Migrate a date-partitioned table's column types, names or file format while it stays online.

The new definition can't read the old files, so rows are copied to a new directory registered as a
second catalog entry. Source and target checksums are compared per date, and only mismatched dates
are copied. The same comparison resumes an interrupted copy, catches up with concurrent loads, and
validates the target before cutover. The source files are never modified.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from playtally.sources import files
from playtally.sources.catalog import CatalogTable
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.schemas import SchemaError

# The default JSON timestamp formats lose microsecond precision.
_FULL_PRECISION_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Checksum(NamedTuple):
    """The row count and hash sum for one date, independent of row order and file format."""

    n_rows: int
    hash_total: Decimal


def _serialize_to_json(*columns: Column) -> Column:
    return F.to_json(F.struct(*columns), _FULL_PRECISION_JSON_OPTIONS)


def _with_sorted_maps(column: Column, data_type: DataType) -> Column:
    """Recursively convert maps to key-sorted arrays, because ORC doesn't preserve entry order."""
    if "map<" not in data_type.simpleString():
        return column
    if isinstance(data_type, MapType):
        normalized = F.transform_values(
            column, lambda _, v: _with_sorted_maps(v, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized))
    if isinstance(data_type, ArrayType):
        return F.transform(
            column, lambda x: _with_sorted_maps(x, data_type.elementType)
        )
    fields = (
        _with_sorted_maps(column[f.name], f.dataType).alias(f.name) for f in data_type
    )
    return F.when(column.isNotNull(), F.struct(*fields))


def compute_checksums(df: DataFrame, date_col: str) -> dict[date | None, Checksum]:
    """Return a checksum for each date, covering nested values and duplicate rows."""
    columns = (
        _with_sorted_maps(F.col(name), df.schema[name].dataType).alias(name)
        for name in sorted(df.columns)
    )
    row_hash = F.xxhash64(_serialize_to_json(*columns)).cast("decimal(28,0)")
    totals_df = df.groupBy(date_col).agg(F.count("*"), F.sum(row_hash))
    return {day: Checksum(*totals) for day, *totals in totals_df.collect()}


@dataclass(frozen=True)
class SchemaConversion:
    """Column casts (``types``) and renames (``names``), keyed by lowercase source column name."""

    types: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)

    def name_of(self, column: str) -> str:
        """Return a column's target name in lowercase."""
        return self.names.get(column.lower(), column).lower()

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the casts and renames. A lossy cast raises when the result is evaluated."""
        if unknown := {*self.types, *self.names} - {
            name.lower() for name in df.columns
        }:
            raise SchemaError(f"there are no columns {sorted(unknown)} to convert")
        if len(set(map(self.name_of, df.columns))) < len(df.columns):
            raise SchemaError(
                f"the new names {dict(self.names)} give two columns the same one"
            )
        return df.select(*map(self._converted, df.schema))

    def shows_in(self, schema: StructType) -> bool:
        """Return whether ``schema`` already has the target names and types."""
        actual_types = {column.name.lower(): column.dataType for column in schema}
        return all(self.name_of(name) in actual_types for name in self.names) and all(
            actual_types.get(self.name_of(name)) == DataType.fromDDL(data_type)
            for name, data_type in self.types.items()
        )

    def _converted(self, column: StructField) -> Column:
        value = F.col(column.name)
        if data_type := self.types.get(column.name.lower()):
            cast_value = value.try_cast(data_type)
            original = _serialize_to_json(value.alias(column.name))
            round_trip = _serialize_to_json(
                cast_value.try_cast(column.dataType).alias(column.name)
            )
            cast_error = F.raise_error(
                F.concat(original, F.lit(f" would change as {data_type}"))
            )
            value = F.when(original == round_trip, cast_value).otherwise(cast_error)
        return value.alias(self.name_of(column.name), metadata=column.metadata)


@dataclass(frozen=True)
class TableMigration:
    """A migration of an external table, partitioned first by date, to an empty ``location``.

    Loads may run during ``copy``, but not during ``finish``. Both are safe to retry after an
    interruption. ``file_format`` defaults to the table's current format.
    """

    spark: SparkSession
    name: str
    location: str
    file_format: str | None = None
    conversion: SchemaConversion = SchemaConversion()
    dates_per_step: int = 7

    def __post_init__(self) -> None:
        if self.dates_per_step < 1:
            raise ValueError(
                f"a step needs at least one date, got {self.dates_per_step}"
            )

    def copy(self) -> dict[date, int]:
        """Sync and verify the target table, and return the row count of each date written.

        All values are converted once before the first write, so a lossy cast writes nothing.
        """
        entry = Entry(self.spark, self.name)
        entry.restore()
        if entry.is_at(self.location):
            self._require_finished(entry)
            return {}
        self.spark.catalog.refreshTable(self.name)
        df = self.conversion.apply(self.spark.table(self.name))
        definition = self._definition(entry, df.schema)
        date_col = definition.partition_column
        expected = compute_checksums(df, date_col)
        if None in expected:
            raise ValueError(f"table {self.name} has rows without a {date_col}")
        successor = entry.prepare_successor(definition)
        target = CatalogTable(
            self.spark, successor.name, date_col, df.schema, grouped_input=True
        )
        stale_dates = _find_mismatched_dates(
            expected, compute_checksums(target.read(), date_col)
        )
        for start in range(0, len(stale_dates), self.dates_per_step):
            batch_dates = stale_dates[start : start + self.dates_per_step]
            target.replace_dates(df, batch_dates)
            self._verify(target, expected, batch_dates)
        return {
            day: expected[day].n_rows if day in expected else 0 for day in stale_dates
        }

    def finish(self) -> dict[date, int]:
        """Run a final ``copy``, then cut over to the target table."""
        row_counts = self.copy()
        Entry(self.spark, self.name).hand_over_to(self.location)
        return row_counts

    def _require_finished(self, entry: Entry) -> None:
        format_matches = (
            not self.file_format or self.file_format.lower() == entry.file_format()
        )
        if not (
            format_matches
            and self.conversion.shows_in(self.spark.table(self.name).schema)
        ):
            raise ValueError(f"table {self.name} can't be rewritten in its own folder")

    def _definition(self, entry: Entry, schema: StructType) -> TableDefinition:
        partition_cols = [
            self.conversion.name_of(name) for name in entry.partition_columns()
        ]
        is_bucketed = any(
            column.isBucket for column in self.spark.catalog.listColumns(self.name)
        )
        is_date_partitioned = (
            partition_cols
            and schema[partition_cols[0]].dataType.simpleString() == "date"
        )
        if is_bucketed or not is_date_partitioned or not entry.is_external():
            raise SchemaError(
                f"{self.name} must be an external table by date, without buckets"
            )
        if files.qualify_path(self.spark, self.location).startswith(
            files.join_path(entry.location(), "")
        ):
            raise ValueError(f"{self.location} lies inside the table {self.name}")
        file_format = self.file_format or entry.file_format()
        date_col, *secondary_cols = partition_cols
        return TableDefinition(
            self.location, schema, file_format, date_col, divided_by=secondary_cols
        )

    def _verify(
        self,
        target: CatalogTable,
        expected: Mapping[date, Checksum],
        dates: Collection[date],
    ) -> None:
        batch_expected = {day: expected[day] for day in dates if day in expected}
        if mismatched := _find_mismatched_dates(
            batch_expected, compute_checksums(target.read(dates), target.column)
        ):
            days = ", ".join(map(str, mismatched))
            raise RuntimeError(
                f"the copy of {self.name} doesn't read back as it should on {days}"
            )


def _find_mismatched_dates(
    expected: Mapping[date, Checksum], actual: Mapping[date, Checksum]
) -> list[date]:
    return sorted(
        day for day in {*expected, *actual} if expected.get(day) != actual.get(day)
    )
