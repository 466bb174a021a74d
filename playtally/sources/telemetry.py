"""Read telemetry tables from a data directory, the catalog, or per-table locations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources.files import join_path
from playtally.sources.schemas import TABLE_SCHEMAS, require_parsable, require_schema

CATALOG_PREFIX = "catalog:"

_TEXT_FORMATS = ("json", "csv")


@dataclass(frozen=True)
class Source:
    """A file-based data source, or a catalog table when ``file_format`` is ``None``."""

    location: str
    file_format: str | None = None

    @classmethod
    def parse(cls, spec: str) -> "Source":
        """Parse ``schema.table`` as a table, or ``FORMAT:PATH`` as files (``orc:/data/rounds``)."""
        file_format, separator, path = spec.partition(":")
        return cls(path, file_format.lower()) if separator else cls(spec)

    @classmethod
    def in_folder(cls, data_dir: str, table: str) -> "Source":
        """Return a table's default source. ``catalog:NAME`` refers to a catalog schema."""
        if data_dir.startswith(CATALOG_PREFIX):
            return cls(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table}")
        return cls(get_table_path(data_dir, table), "parquet")

    def as_stored(self, spark: SparkSession) -> DataFrame:
        """Read the source without applying a declared schema."""
        if self.file_format is None:
            return spark.table(self.location)
        return spark.read.load(self.location, self.file_format, header=True)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read with the table's declared schema, which avoids inferring it from file footers."""
        schema = StructType.fromDDL(TABLE_SCHEMAS[table])
        if self.file_format is None:
            df = self.as_stored(spark)
            require_schema(df, table)
        elif self.file_format in _TEXT_FORMATS:
            options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
            df = spark.read.load(self.location, self.file_format, schema, **options)
        else:
            df = spark.read.load(self.location, self.file_format, schema)
        return df.selectExpr(*schema.names)

    def check(self, spark: SparkSession, table: str) -> None:
        """Raise ``SchemaError`` if ``read`` would fail or fill a missing column with nulls."""
        if self.file_format in _TEXT_FORMATS:
            require_parsable(
                self.as_stored(spark).columns, self.read(spark, table), table
            )
        else:
            require_schema(self.as_stored(spark), table)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path to ``<table>.parquet``, a file or an optionally partitioned directory."""
    return join_path(data_dir, f"{table}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` without applying its declared schema."""
    return Source.in_folder(data_dir, table).as_stored(spark)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return Source.in_folder(data_dir, table).read(spark, table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_validated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for a publishing job, raising if a column is missing or has the wrong type."""
    Source.in_folder(data_dir, table).check(spark, table)
    return read_table(spark, data_dir, table)
