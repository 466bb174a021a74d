"""Snapshots that are fully overwritten on every run, and their catalog entries.

A snapshot directory holds an active and a standby copy. A run writes the standby copy and switches
to it only once it is complete and registered, so a failed run leaves the last good data readable.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playtally.sources import files
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.files import join_path, qualify_path

_COPY_DIRS = ("copy-a", "copy-b")
# Marker directories. A write has the same sequence number as the switch that will commit it.
_WRITES, _SWITCHES = "_writes", "_switches"


def _switches(spark: SparkSession, path: str) -> list[str]:
    """List all switch markers, named ``NUMBER.COPY``, oldest first."""
    return files.list_directory(spark, join_path(path, _SWITCHES))


def _switch_to(spark: SparkSession, path: str, folder: str) -> None:
    sequence_number = len(_switches(spark, path))
    copy_dir = folder.rpartition("/")[2]
    files.create_marker(
        spark, join_path(path, _SWITCHES, f"{sequence_number:09}.{copy_dir}")
    )


def _get_standby_path(path: str, active_path: str | None) -> str:
    return next(
        join_path(path, copy_dir)
        for copy_dir in _COPY_DIRS
        if join_path(path, copy_dir) != active_path
    )


def _write_standby_copy(rows: DataFrame, path: str, file_format: str) -> str:
    spark = rows.sparkSession
    standby_path = _get_standby_path(path, get_snapshot_dir(spark, path))
    files.create_marker(
        spark, join_path(path, _WRITES, str(len(_switches(spark, path))))
    )
    files.overwrite(
        spark,
        rows.write.format(file_format).option("overwriteSchema", "true"),
        standby_path,
    )
    return standby_path


def get_snapshot_dir(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete snapshot, for readers without a catalog."""
    switches = _switches(spark, path)
    return join_path(path, switches[-1].partition(".")[2]) if switches else None


def find_superseded_copies(spark: SparkSession, path: str) -> dict[str, float]:
    """Map the copy superseded by the latest switch to the time of that switch.

    The result is empty once a later run starts writing that copy, as the run may have registered it.
    """
    switches = _switches(spark, path)
    if not switches or files.exists(
        spark, join_path(path, _WRITES, str(len(switches)))
    ):
        return {}
    switched_at = files.get_modification_time(
        spark, join_path(path, _SWITCHES, switches[-1])
    )
    return {_get_standby_path(path, get_snapshot_dir(spark, path)): switched_at}


def write_snapshot(rows: DataFrame, path: str, file_format: str = "parquet") -> str:
    """Overwrite a snapshot's data and schema, and return the new active directory."""
    snapshot_dir = _write_standby_copy(rows, path, file_format)
    _switch_to(rows.sparkSession, path, snapshot_dir)
    return snapshot_dir


def build_table_name(spark: SparkSession, purpose: str, path: str) -> str:
    """Build a table name that is stable across runs and unique to the location."""
    return f"{purpose}_{hashlib.sha256(qualify_path(spark, path).encode()).hexdigest()[:12]}"


def validate_table_location(spark: SparkSession, name: str, path: str) -> str | None:
    """Return the table's directory, or ``None`` if the table does not exist.

    Raise ``ValueError`` if it exists but is not an external table at ``path``.
    """
    entry = Entry(spark, name)
    if not entry.exists():
        return None
    if entry.is_external():
        location = entry.location()
        for candidate_path in (
            path,
            *(join_path(path, copy_dir) for copy_dir in _COPY_DIRS),
        ):
            if qualify_path(spark, candidate_path) == location:
                return candidate_path
    raise ValueError(f"{name} exists, but is not an external table at {path}")


def publish_snapshot(
    rows: DataFrame,
    path: str,
    table: str,
    file_format: str = "parquet",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a snapshot, register it as an external table, and return that table.

    The data, schema and format may all change. If the write or the registration fails, the table
    keeps serving the previous snapshot and the call is safe to retry.
    """
    spark = rows.sparkSession
    entry = Entry(rows.sparkSession, table)
    entry.restore()
    registered_path = validate_table_location(spark, table, path)
    if registered_path not in (None, path, get_snapshot_dir(spark, path)):
        # The previous run was interrupted after registering its copy but before switching to it.
        _switch_to(spark, path, registered_path)
    snapshot_dir = _write_standby_copy(rows, path, file_format)
    entry.redefine(
        TableDefinition(
            snapshot_dir, rows.schema, file_format, properties=properties or {}
        )
    )
    _switch_to(spark, path, snapshot_dir)
    return spark.table(table)
