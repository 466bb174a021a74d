"""Tests for snapshots, partitioned and incremental tables, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtally.sources.files import exists, qualify_path
from playtally.sources.incremental import IncrementalTable
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import SchemaError
from playtally.sources.snapshots import publish_snapshot
from playtally.sources.telemetry import read_table
from playtally.sources.workspace import (
    IterativeMaterializer,
    materialize,
    get_shared_dir,
)
from tests.rows import list_parquet_files, day, values


def make_dated_df(spark, *rows):
    return spark.createDataFrame(
        [(day(offset), n) for offset, n in rows], "dt date, n int"
    )


def highest(rows):
    return rows.groupBy("dt").agg(F.max("n").alias("n"))


def merge(table, rows):
    table.finish_rewrites()
    dates = table.partitions_of(rows)
    table.rewrite(highest(table.read(dates).union(rows)), dates)


@pytest.fixture
def table(spark, tmp_path):
    df = make_dated_df(spark, (0, 1), (1, 2), (2, 3))
    partitioned_table = PartitionedTable.like(df, str(tmp_path / "a table"), "dt")
    partitioned_table.overwrite(df)
    return partitioned_table


def test_snapshot_overwrites_data_and_schema(spark, tmp_path):
    path = str(tmp_path / "a snapshot")
    publish_snapshot(spark.range(5), path, "changing")
    snapshot_df = publish_snapshot(
        spark.range(1).select(F.lit("x").alias("name")), path, "changing"
    )
    assert [row.asDict() for row in snapshot_df.collect()] == [{"name": "x"}]


def test_snapshot_does_not_overwrite_unrelated_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table at"):
        publish_snapshot(spark.range(1), str(tmp_path / "mine"), "someone_elses")
    assert spark.table("someone_elses").count() == 3
    assert not (tmp_path / "mine").exists()


def test_replace_overwrites_or_clears_only_specified_partitions(spark, table):
    files_before = list_parquet_files(Path(table.path, f"dt={day(2)}"))
    table.replace(make_dated_df(spark, (0, 10), (2, 30)), [day(0), day(1)])
    assert values(table.read()) == [(day(0), 10), (day(2), 3)]
    assert list_parquet_files(Path(table.path, f"dt={day(2)}")) == files_before


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = make_dated_df(spark, (0, 10)).withColumn(
        "n", F.raise_error("lost").cast("int")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, [day(0)])
    assert values(table.read(), "n") == [1, 2, 3]


def test_append_new_skips_existing_keys_including_nulls(spark, table):
    for _ in range(2):
        table.append_new(
            make_dated_df(spark, (0, 1), (0, None), (5, 7)), ["n"], [day(0), day(5)]
        )
    assert values(table.read(), "n") == [None, 1, 2, 3, 7]


def test_uncommitted_files_from_killed_append_are_not_published(spark, table):
    df = make_dated_df(spark, (5, 7))
    df.write.partitionBy("dt").parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000"
    )
    table.append_new(df, ["n"], [day(5)])
    assert values(table.read(), "n") == [1, 2, 3, 7]


@pytest.fixture
def half_merged(spark, table, monkeypatch):
    """Return the table after a merge crashed between deleting a partition and replacing it."""

    def clear_partition_and_fail(self, rows, partitions):
        make_dated_df(spark).drop("dt").write.mode("overwrite").parquet(
            f"{self.path}/dt={day(1)}"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap_in", clear_partition_and_fail)
        merge(table, make_dated_df(spark, (1, 0)))
    return table


def test_merge_interrupted_during_partition_swap_loses_no_data(spark, half_merged):
    merge(half_merged, make_dated_df(spark, (1, 0)))
    assert values(half_merged.read(), "n") == [1, 2, 3]

    merge(half_merged, make_dated_df(spark, (1, 9)))
    half_merged.finish_rewrites()
    assert values(half_merged.read(), "n") == [1, 3, 9]


def test_merge_recovery_preserves_later_writes(spark, half_merged):
    half_merged.append(make_dated_df(spark, (1, 8)))
    half_merged.finish_rewrites()
    assert values(half_merged.read(), "n") == [1, 2, 3, 8]


def test_incremental_table_ignores_replayed_and_failed_batches(spark, tmp_path):
    table = IncrementalTable.like(make_dated_df(spark), str(tmp_path), highest)
    assert values(table.read()) == []
    table.upsert(make_dated_df(spark, (0, 1), (1, 2)), 0)
    table.upsert(make_dated_df(spark, (0, 99)), 0)
    with pytest.raises(PySparkException):
        table.upsert(
            make_dated_df(spark, (0, 99)).withColumn(
                "n", F.raise_error("lost").cast("int")
            )
        )
    assert values(table.read(), "n") == [1, 2]
    table.upsert(make_dated_df(spark, (1, 5)))
    assert values(table.read(), "n") == [1, 5]


def test_reads_skip_old_parts_after_compaction(spark, tmp_path):
    table = IncrementalTable.like(make_dated_df(spark), str(tmp_path), highest)
    for row in [(0, 3), (0, 1), (1, 2)]:
        table.upsert(make_dated_df(spark, row))
    table.compact()
    assert not any("parts" in Path(path).parts for path in table.read().inputFiles())
    table.upsert(make_dated_df(spark, (1, 4)))
    assert values(table.read(), "n") == [3, 4]


def test_iterative_materializer_keeps_only_latest_iteration(spark):
    materializer = IterativeMaterializer()
    first_df = materializer.store(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = materializer.store(first_df.selectExpr("id + 1 AS id"))
    assert values(second_df, "id") == [1, 2, 3]
    assert not any(exists(spark, path) for path in first_files)


def test_reads_and_validates_catalog_tables(spark, tiny_dir):
    games_df = read_table(spark, tiny_dir, "games")
    spark.sql("CREATE DATABASE studio")
    games_df.withColumn("extra", F.lit(1)).write.saveAsTable("studio.games")
    games_df.write.saveAsTable("studio.levels")
    assert values(read_table(spark, "catalog:studio", "games")) == values(games_df)
    with pytest.raises(SchemaError, match="room_name"):
        read_table(spark, "catalog:studio", "levels")


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = qualify_path(spark, get_shared_dir(spark))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        qualify_path(spark, path).startswith(shared_dir) for path in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///x"
