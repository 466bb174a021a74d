"""Manage a streaming job's directory: its input feeds, checkpoint and output tables."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.sources import files
from playtally.sources.files import join_path
from playtally.sources.incremental import IncrementalTable
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import TABLE_SCHEMAS
from playtally.sources.telemetry import Source, get_table_path
from playtally.sources.workspace import cached

# Ledger column holding the ID of the micro-batch that wrote each row.
BATCH_ID_COL = "batch_id"

# A backlog is split into roughly MIN_BATCHES or more batches, each capped at MAX_FILES_PER_BATCH.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

_BYTES_PER_CHUNK = 128 * 2**20

# The column that best approximates arrival order in each table.
_ARRIVAL_ORDER_COLS = {
    "rounds": "received_dttm",
    "game_activity": "activity_dt",
    "account_activity": "activity_dt",
}


@dataclass(frozen=True)
class StreamRun:
    """A run of a streaming job. Reusing the same ``output_dir`` resumes from its checkpoint.

    By default the job stops after processing all available data. With a trigger ``interval`` such
    as ``"5 minutes"`` it keeps polling for new files. A ``compacting`` run consumes no feed and
    instead compacts the output of earlier batches; it can run concurrently with the job itself.
    """

    spark: SparkSession
    output_dir: str
    interval: str | None = None
    files_per_batch: int | None = None
    compacting: bool = False

    def feed(self, data_dir: str, table: str) -> DataFrame:
        """Stream a table. A directory is watched in place; a single file is replayed in chunks."""
        table_path = get_table_path(data_dir, table)
        if not files.is_directory(self.spark, table_path):
            return self._watch(self._cut_into_pieces(table_path, table), table)
        backlog_file = self._lone_backlog_file(table_path, table)
        if backlog_file is None:
            return self._watch(table_path, table)
        backlog_stream = self._watch(
            self._cut_into_pieces(join_path(table_path, backlog_file), table), table
        )
        return backlog_stream.union(
            self._watch(table_path, table, without_file=backlog_file)
        )

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return join_path(self.output_dir, name)

    def table(
        self, name: str, template_df: DataFrame, partition_col: str
    ) -> PartitionedTable:
        """Return one of the job's partitioned tables, using the schema of ``template_df``."""
        return PartitionedTable.like(template_df, self.path(name), partition_col)

    def consume(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_table: IncrementalTable | None = None,
    ) -> None:
        """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent."""
        if self.compacting:
            if output_table:
                output_table.compact()
            return

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(process_cached_batch)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _batch_size(self, source_dir: str) -> int:
        if self.files_per_batch:
            return self.files_per_batch
        num_files = files.file_count(self.spark, source_dir)
        return min(max(num_files // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)

    def _watch(
        self, source_dir: str, table: str, without_file: str | None = None
    ) -> DataFrame:
        if files.find_first_data_file(self.spark, source_dir):
            Source(source_dir, "parquet").check(self.spark, table)
        schema = StructType.fromDDL(TABLE_SCHEMAS[table])
        reader = self.spark.readStream.schema(schema)
        df = reader.option("maxFilesPerTrigger", self._batch_size(source_dir)).parquet(
            source_dir
        )
        if without_file:
            # Spark reports the file name URI-encoded. Escape "+" so it isn't decoded as a space.
            file_name = F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            )
            df = df.filter(file_name != without_file)
        return df.selectExpr(*schema.names)

    def _lone_backlog_file(self, source_dir: str, table: str) -> str | None:
        """Return the file name if the job's initial catch-up backlog was a single file.

        The name is persisted because a stream must resume with the same sources it started with.
        """
        marker_dir = join_path(self.output_dir, "feeds", f"_lone_{table}")
        if not self.interval and not files.exists(self.spark, self.path("checkpoint")):
            names = [
                name
                for name in files.list_directory(self.spark, source_dir)
                if name[0] not in "_."
            ]
            if len(names) == 1 and not files.is_directory(
                self.spark, join_path(source_dir, names[0])
            ):
                files.create_marker(self.spark, join_path(marker_dir, names[0]))
        return next(iter(files.list_directory(self.spark, marker_dir)), None)

    def _cut_into_pieces(self, file_path: str, table: str) -> str:
        chunk_dir = join_path(self.output_dir, "feeds", table)
        source = Source(file_path, "parquet")
        if not files.exists(self.spark, join_path(chunk_dir, "_COMPLETE")):
            source.check(self.spark, table)
            size_bytes = files.get_size_in_bytes(self.spark, file_path)
            num_chunks = MIN_BATCHES * ceil(
                size_bytes / (MIN_BATCHES * _BYTES_PER_CHUNK)
            )
            df = source.read(self.spark, table)
            partitioned_df = df.repartitionByRange(
                num_chunks, _ARRIVAL_ORDER_COLS[table]
            )
            partitioned_df.write.mode("overwrite").parquet(chunk_dir)
            files.create_marker(self.spark, join_path(chunk_dir, "_COMPLETE"))
        return chunk_dir
