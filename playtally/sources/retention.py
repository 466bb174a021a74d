"""Find and expire the files that a snapshot or an incremental table no longer needs.

A file becomes stale when the snapshot or compacted base that supersedes it is committed. Retention
is measured from that commit, not from when the file was written, so a reader that started just
before the commit has the full retention period to finish.
"""

import time
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from playtally.sources import files
from playtally.sources.incremental import find_superseded_parts
from playtally.sources.snapshots import find_superseded_copies

DEFAULT_RETENTION = timedelta(days=7)


class StaleFile(NamedTuple):
    """A superseded data file and whether its retention period has elapsed."""

    path: str
    stale_seconds: float
    expired: bool


class ExpirationResult(NamedTuple):
    """The number of data files deleted by a run and of stale files remaining in storage."""

    files_removed: int
    stale_files: int


def find_stale_files(
    spark: SparkSession, path: str, retention: timedelta = DEFAULT_RETENTION
) -> list[StaleFile]:
    """Return a snapshot or incremental table's stale data files. Other directories have none."""
    if retention < timedelta(0):
        raise ValueError(f"the retention must not be negative, got {retention}")
    superseded = find_superseded_copies(spark, path) | find_superseded_parts(
        spark, path
    )
    ages = {
        directory: max(time.time() - stale_since, 0.0)
        for directory, stale_since in superseded.items()
    }
    return [
        StaleFile(file, age, age >= retention.total_seconds())
        for directory, age in ages.items()
        for file in files.list_data_files(spark, directory)
    ]


def expire_stale_files(
    spark: SparkSession, path: str, retention: timedelta = DEFAULT_RETENTION
) -> ExpirationResult:
    """Delete stale files whose retention period has elapsed, if this application wrote them.

    Files from earlier applications are never deleted; they are reported as stale and left for the
    storage owner to clean up. Marker files are also kept, so a run can be interrupted and retried
    at any point. This counts as a write and must not run concurrently with another writer.
    """
    expired_paths = [
        file.path for file in find_stale_files(spark, path, retention) if file.expired
    ]
    removed_count = sum(
        files.remove_if_written_here(spark, file) for file in expired_paths
    )
    return ExpirationResult(removed_count, len(find_stale_files(spark, path)))
