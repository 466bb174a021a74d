"""Merge-on-read tables whose write cost depends only on the size of the incoming batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources import files
from playtally.sources.files import join_path

# A part stores one batch. A base is the compaction of all batches up to and including its number.
_PARTS, _BASES = "parts", "bases"
_COMPLETE = "_complete"


def _numbers(spark: SparkSession, path: str, subdir: str) -> list[int]:
    return sorted(
        map(int, files.list_directory(spark, join_path(path, subdir, _COMPLETE)))
    )


def find_superseded_parts(spark: SparkSession, path: str) -> dict[str, float]:
    """Map each directory superseded by compaction to the commit time of the base replacing it."""
    parts, superseded, previous_base = _numbers(spark, path, _PARTS), {}, -1
    for base in _numbers(spark, path, _BASES):
        compacted_dirs = [
            join_path(path, _PARTS, str(number))
            for number in parts
            if previous_base < number <= base
        ]
        if previous_base >= 0:
            compacted_dirs.append(join_path(path, _BASES, str(previous_base)))
        compacted_at = files.get_modification_time(
            spark, join_path(path, _BASES, _COMPLETE, str(base))
        )
        superseded |= dict.fromkeys(compacted_dirs, compacted_at)
        previous_base = base
    return superseded


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as numbered parts, which ``combine`` merges into one row per key.

    ``combine`` must preserve the columns and give the same result however its input is batched, as
    sums, maxima and unions do. Parts are committed atomically and are immutable. Concurrent writers
    are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    @classmethod
    def like(
        cls, df: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame]
    ) -> "IncrementalTable":
        """Return the new or existing table at ``path``, using the schema of ``df``."""
        return cls(df.sparkSession, path, df.schema, combine)

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert a batch under ``number``, which defaults to the next batch number.

        Batch numbers must increase. A number that is already committed is skipped.
        """
        if number is None:
            number = max(self._numbers(_PARTS), default=-1) + 1
        if not files.exists(
            self.spark, join_path(self.path, _PARTS, _COMPLETE, str(number))
        ):
            self._write(self.combine(df), _PARTS, number)

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest base with any newer parts."""
        return self._merged(self._live_folders())

    def compact(self) -> None:
        """Compact the table into a new base so that reads skip the older directories."""
        active_dirs = self._live_folders()
        if len(active_dirs) > 1:
            self._write(self._merged(active_dirs), _BASES, max(active_dirs))

    def _live_folders(self) -> dict[int, str]:
        latest_base = max(self._numbers(_BASES), default=-1)
        active = {
            number: _PARTS for number in self._numbers(_PARTS) if number > latest_base
        }
        if latest_base >= 0:
            active[latest_base] = _BASES
        return {
            number: join_path(self.path, subdir, str(number))
            for number, subdir in active.items()
        }

    def _merged(self, directories: dict[int, str]) -> DataFrame:
        return self.combine(
            self.spark.read.schema(self.schema).parquet(*directories.values())
        )

    def _numbers(self, subdir: str) -> list[int]:
        return _numbers(self.spark, self.path, subdir)

    def _write(self, df: DataFrame, subdir: str, number: int) -> None:
        writer = df.select(*self.schema.names).write.format("parquet")
        files.overwrite(self.spark, writer, join_path(self.path, subdir, str(number)))
        files.create_marker(
            self.spark, join_path(self.path, subdir, _COMPLETE, str(number))
        )
