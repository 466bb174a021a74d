"""The nightly churn job."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.dates import DateArgument, resolve_process_date
from playtally.functions.conditions import coalesce_zero
from playtally.plans.churn.report import churn_report
from playtally.sources.entries import Entry
from playtally.sources.files import join_path
from playtally.sources.schemas import SchemaError, require_schema
from playtally.sources.snapshots import publish_snapshot, build_table_name
from playtally.sources.telemetry import read_raw_table
from playtally.sources.workspace import materialize

_SERVING_SCHEMA = "date_to_process date, dau bigint, d7_churned bigint"


@dataclass(frozen=True)
class ChurnTable:
    """A churn snapshot stored at ``path`` and registered in the catalog as ``name``.

    ``file_format`` and the table ``properties`` apply to the next publish. Both, like the schema,
    may differ from the registered table's, so publishing also migrates the table.
    """

    path: str
    name: str
    file_format: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, output_dir: str, name: str | None = None, **options
    ) -> "ChurnTable":
        """Return the table under ``output_dir``. The default name is derived from its path."""
        path = join_path(output_dir, "d7_churn")
        return cls(path, name or build_table_name(spark, "d7_churn", path), **options)

    def publish(
        self,
        rounds: DataFrame,
        levels: DataFrame,
        process_date: date,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Replace the snapshot and read it back. ``transform`` may reshape it or add assertions.

        The previous snapshot is kept if an input lacks a column or the write or registration fails.
        """
        require_schema(rounds, "rounds")
        require_schema(levels, "levels")
        report = churn_report(rounds, levels, process_date)
        output_df = transform(report) if transform else report
        return publish_snapshot(
            output_df, self.path, self.name, self.file_format, self.properties
        )

    def attempt(
        self, spark: SparkSession, publish: Callable[[], DataFrame]
    ) -> DataFrame:
        """Try to publish and return an audit row with the ``status`` and served table state."""
        try:
            publish()
            status = "published"
        except (SchemaError, PySparkException, Py4JJavaError) as error:
            status = "rejected" if isinstance(error, SchemaError) else "failed"
            logging.getLogger(__name__).warning(
                "%s keeps its last rows: %s", self.name, error
            )
        entry = Entry(spark, self.name)
        if entry.exists():
            served_df, file_format = spark.table(self.name), entry.file_format()
            columns = ",".join(sorted(name.lower() for name in served_df.columns))
        else:
            served_df, file_format, columns = (
                spark.createDataFrame([], _SERVING_SCHEMA),
                None,
                None,
            )
        audit_df = served_df.agg(
            F.lit(status).alias("status"),
            F.lit(file_format).cast("string").alias("served_format"),
            F.lit(columns).cast("string").alias("served_columns"),
            F.max("date_to_process").alias("served_dt"),
            F.count("*").alias("report_rows"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in ("dau", "d7_churned")),
        )
        return materialize(audit_df)


def publish_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    process_date: DateArgument = None,
    table: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the churn snapshot for ``process_date`` (default: yesterday) and read it back.

    Every run recomputes the full lookback window to pick up late-arriving rounds. Running with a
    different ``file_format`` migrates the table. The previous snapshot is kept if an input lacks a
    column or the write or registration fails.
    """
    rounds, levels = (
        read_raw_table(spark, data_dir, name) for name in ("rounds", "levels")
    )
    target = ChurnTable.in_folder(spark, output_dir, table, file_format=file_format)
    return target.publish(rounds, levels, resolve_process_date(process_date))
