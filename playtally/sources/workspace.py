"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.files import ScratchDirectory, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share this machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_dir(spark), "playtally", f"{prefix}-{uuid.uuid4().hex}")


def _create_scratch_dir(spark: SparkSession) -> ScratchDirectory:
    scratch_dir = ScratchDirectory(
        spark, join_path(get_shared_dir(spark), "playtally", "stages")
    )
    scratch_dir.remove_on_exit()
    return scratch_dir


def _write_to_scratch(rows: DataFrame) -> tuple[DataFrame, ScratchDirectory]:
    spark = rows.sparkSession
    scratch_dir = _create_scratch_dir(spark)
    path = join_path(scratch_dir.path, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates lineage in a way that survives executor loss, lets several consumers share one
    computation, and gives the optimizer accurate size statistics. The files are kept until the
    application exits.
    """
    return _write_to_scratch(rows)[0]


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a ``with`` block. Write any derived results before it exits."""
    materialized_df, scratch_dir = _write_to_scratch(rows)
    try:
        yield materialized_df
    finally:
        scratch_dir.remove()


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Like ``stored_briefly``, but bucketed so that a join on ``key`` shuffles only the other side.

    Each task writes one file per bucket it has rows for, so this suits a small number of large rows.
    """
    spark = rows.sparkSession
    table_name = f"playtally_stage_{uuid.uuid4().hex}"
    scratch_dir = _create_scratch_dir(spark)
    writer = rows.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key
    )
    try:
        writer.saveAsTable(
            table_name, "parquet", path=join_path(scratch_dir.path, "rows")
        )
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        scratch_dir.remove()


class IterativeMaterializer:
    """Materializes DataFrames in a loop, keeping only the latest iteration's result."""

    def __init__(self) -> None:
        self._latest: ScratchDirectory | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize this iteration's result, then delete the previous one."""
        materialized_df, scratch_dir = _write_to_scratch(rows)
        if self._latest:
            self._latest.remove()
        self._latest = scratch_dir
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions. Lineage is kept to recompute lost blocks."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
