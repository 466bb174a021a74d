"""Read and update catalog entries for external tables without modifying their data files."""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from playtally.sources.files import exists, list_directory, qualify_path
from playtally.sources.schemas import SchemaError

# Name suffixes for the new (staging) and old (backup) entries during a table swap.
_INCOMING, _OUTGOING = "__incoming", "__outgoing"
# Name suffix for the target table of a migration.
_SUCCESSOR_SUFFIX = "__successor"
# Older files still contain dropped columns, so their types are kept in properties with this prefix.
_RETIRED_PROPERTY_PREFIX = "playtally.retired."
# Spark's placeholder for a property value that may be a secret.
_REDACTED = "*********(redacted)"


@dataclass(frozen=True)
class TableDefinition:
    """The desired catalog metadata of a table. ``divided_by`` lists secondary partition columns."""

    location: str
    schema: StructType
    file_format: str = "parquet"
    partition_column: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    comment: str | None = None
    divided_by: Sequence[str] = ()


@dataclass(frozen=True)
class Entry:
    """A catalog entry, identified by a table name that may be schema-qualified."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def is_external(self) -> bool:
        """Return whether the table is external, so that dropping it keeps its files."""
        return self._details().get("Type") == "EXTERNAL"

    def file_format(self) -> str:
        """Return the registered file format in lowercase."""
        return self._details()["Provider"].lower()

    def location(self) -> str:
        """Return the fully qualified table location. Some catalogs report it percent-encoded."""
        path = self._details()["Location"]
        return qualify_path(
            self.spark, path if exists(self.spark, path) else unquote(path)
        )

    def is_at(self, location: str) -> bool:
        """Return whether the table exists and points to ``location``."""
        return self.exists() and self.location() == qualify_path(self.spark, location)

    def partition_columns(self) -> list[str]:
        """Return the lowercase partition column names, outermost first."""
        return [
            c.name.lower()
            for c in self.spark.catalog.listColumns(self.name)
            if c.isPartition
        ]

    def create(self, definition: TableDefinition) -> None:
        """Create an external table. The name must not already be in use."""
        partition_cols = ", ".join(
            filter(None, [definition.partition_column, *definition.divided_by])
        )
        properties_clause, params = _build_tblproperties_clause(definition.properties)
        self._run(
            f"CREATE TABLE IDENTIFIER(:name) ({definition.schema.toNullable().toDDL()}) "
            f"USING {definition.file_format} {f'PARTITIONED BY ({partition_cols})' if partition_cols else ''} "
            f"LOCATION :location {'COMMENT :comment' if definition.comment else ''} {properties_clause}",
            location=qualify_path(self.spark, definition.location),
            comment=definition.comment or "",
            **params,
        )

    def redefine(self, definition: TableDefinition) -> None:
        """Create or replace the definition. An existing table must be external and unpartitioned.

        A location change takes one step. A schema or format change needs a new entry, which is
        built under a staging name and then swapped in. If any step fails, the table keeps its old
        definition; ``restore`` is only needed if the process dies between the two renames.
        Existing comments and properties are preserved unless the definition overrides them.
        """
        self._tidy()
        if not self.exists():
            self.create(definition)
        elif self._has_layout_of(definition):
            self._move(definition)
        else:
            self._exchange(definition)
        self.spark.catalog.refreshTable(self.name)

    def require_readable_as(self, definition: TableDefinition) -> None:
        """Raise ``SchemaError`` if ``definition`` is incompatible with the table's files."""
        if (current_format := self.file_format()) != definition.file_format.lower():
            raise SchemaError(
                f"table {self.name} holds {current_format}, not {definition.file_format}"
            )
        old_types = self._retired() | _get_column_types(self._schema())
        new_types = _get_column_types(definition.schema)
        if mismatched := [
            name
            for name in old_types
            if new_types.get(name, old_types[name]) != old_types[name]
        ]:
            raise SchemaError(
                f"table {self.name} holds the columns {mismatched} with other types"
            )

    def evolve(self, definition: TableDefinition) -> None:
        """Register a partitioned table, or evolve its schema and recover its partitions.

        New columns are added in one step and read as null from older files. Dropping a column
        requires a swap as in ``redefine``, with all partitions recovered on the new entry first.
        Type and format changes are rejected because older files would become unreadable; use a
        ``TableMigration`` instead. A dropped column can be re-added with its original type, which
        also restores its old values.
        """
        self._tidy()
        if not self.exists():
            self._create_complete(definition)
            return
        self.require_readable_as(definition)
        current_types = _get_column_types(self._schema())
        if (
            dropped := current_types.keys()
            - _get_column_types(definition.schema).keys()
        ):
            dropped_types = {
                _RETIRED_PROPERTY_PREFIX + name: current_types[name] for name in dropped
            }
            self._exchange(
                replace(
                    definition, properties={**definition.properties, **dropped_types}
                )
            )
            return
        if added := [
            c for c in definition.schema if c.name.lower() not in current_types
        ]:
            columns_ddl = StructType(added).toNullable().toDDL()
            self._run(f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({columns_ddl})")
        self._learn_partitions(definition)

    def prepare_successor(self, definition: TableDefinition) -> "Entry":
        """Return the migration target entry, which inherits this table's comments and properties.

        The first call creates it and requires an empty directory. Later calls must use the same
        location, schema and format.
        """
        successor = self._beside(_SUCCESSOR_SUFFIX)
        if not successor.exists():
            if list_directory(self.spark, definition.location):
                raise ValueError(f"{definition.location} is not empty")
            merged = self._annotated(definition)
            properties = {
                k: v
                for k, v in merged.properties.items()
                if not k.startswith(_RETIRED_PROPERTY_PREFIX)
            }
            successor.create(replace(merged, properties=properties))
        elif not (
            successor.is_at(definition.location)
            and successor._has_layout_of(definition)
        ):
            raise ValueError(
                f"{successor.name} is another copy; finish or drop it first"
            )
        self.spark.catalog.refreshTable(successor.name)
        return successor

    def hand_over_to(self, location: str) -> None:
        """Cut over to the successor at ``location``, unless already done. See ``redefine``."""
        self._tidy()
        if not self.is_at(location):
            successor = self._beside(_SUCCESSOR_SUFFIX)
            if not successor.is_at(location):
                raise ValueError(f"table {self.name} has no successor at {location}")
            self._give_way_to(successor)

    def restore(self) -> None:
        """Roll back to the previous definition if a swap was interrupted between its renames."""
        backup = self._beside(_OUTGOING)
        if not self.exists() and backup.exists():
            backup._rename_to(self)

    def _tidy(self) -> None:
        self.restore()
        for suffix in (_INCOMING, _OUTGOING):
            self._beside(suffix)._forget()

    def _schema(self) -> StructType:
        return self.spark.table(self.name).schema

    def _properties(self) -> dict[str, str]:
        return dict(self._run("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect())

    def _retired(self) -> dict[str, str]:
        properties = self._properties().items()
        return {
            key.removeprefix(_RETIRED_PROPERTY_PREFIX): data_type
            for key, data_type in properties
            if key.startswith(_RETIRED_PROPERTY_PREFIX)
        }

    def _create_complete(self, definition: TableDefinition) -> None:
        self.create(definition)
        self._learn_partitions(definition)

    def _learn_partitions(self, definition: TableDefinition) -> None:
        if definition.partition_column and exists(self.spark, definition.location):
            self._run("ALTER TABLE IDENTIFIER(:name) RECOVER PARTITIONS")

    def _annotated(self, definition: TableDefinition) -> TableDefinition:
        """Return ``definition`` with this table's comments and properties merged in as defaults."""
        metadata = {column.name.lower(): column.metadata for column in self._schema()}
        columns = [
            StructField(
                c.name,
                c.dataType,
                metadata=metadata.get(c.name.lower(), {}) | c.metadata,
            )
            for c in definition.schema
        ]
        properties = {**self._properties(), **definition.properties}
        if redacted := [key for key, value in properties.items() if value == _REDACTED]:
            warnings.warn(
                f"table {self.name} loses the properties {redacted}, which Spark hides"
            )
        return replace(
            definition,
            schema=StructType(columns),
            properties={
                key: value for key, value in properties.items() if key not in redacted
            },
            comment=definition.comment
            or self.spark.catalog.getTable(self.name).description,
        )

    def _has_layout_of(self, definition: TableDefinition) -> bool:
        current_schema = self._schema().simpleString()
        same_format = self.file_format() == definition.file_format.lower()
        return same_format and current_schema == definition.schema.simpleString()

    def _move(self, definition: TableDefinition) -> None:
        properties_clause, params = _build_tblproperties_clause(definition.properties)
        if properties_clause:
            self._run(
                f"ALTER TABLE IDENTIFIER(:name) SET {properties_clause}", **params
            )
        location = qualify_path(self.spark, definition.location)
        self._run(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", location=location
        )

    def _exchange(self, definition: TableDefinition) -> None:
        staging = self._beside(_INCOMING)
        staging._create_complete(self._annotated(definition))
        self._give_way_to(staging)

    def _give_way_to(self, replacement: "Entry") -> None:
        backup = self._beside(_OUTGOING)
        try:
            self._rename_to(backup)
            replacement._rename_to(self)
        finally:
            self.restore()
        backup._forget()

    def _beside(self, suffix: str) -> "Entry":
        quote = "`" if self.name.endswith("`") else ""
        return Entry(self.spark, self.name.removesuffix(quote) + suffix + quote)

    def _rename_to(self, other: "Entry") -> None:
        # Spark rejects a rename target that is qualified with the session catalog.
        target = other.name.removeprefix("spark_catalog.")
        self._run(
            "ALTER TABLE IDENTIFIER(:name) RENAME TO IDENTIFIER(:target)", target=target
        )

    def _forget(self) -> None:
        if self.exists():
            if not self.is_external():
                raise ValueError(
                    f"{self.name} is in the way, and is not an external table"
                )
            self._run("DROP TABLE IDENTIFIER(:name)")

    def _details(self) -> dict[str, str]:
        rows = self._run("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)").collect()
        return {row.col_name: row.data_type for row in rows}

    def _run(self, statement: str, **params: str):
        return self.spark.sql(statement, args={"name": self.name, **params})


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {
        column.name.lower(): column.dataType.simpleString().lower() for column in schema
    }


def _build_tblproperties_clause(
    properties: Mapping[str, str],
) -> tuple[str, dict[str, str]]:
    """Return a ``TBLPROPERTIES`` clause and its bind parameters, both empty given no properties."""
    pairs, params = [], {}
    for index, (key, value) in enumerate(properties.items()):
        pairs.append(f":key{index} = :value{index}")
        params |= {f"key{index}": key, f"value{index}": value}
    return (f"TBLPROPERTIES ({', '.join(pairs)})" if pairs else ""), params
