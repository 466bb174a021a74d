"""Test that expiry deletes exactly the superseded files past retention without affecting reads."""

import os
import shutil
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from playtally.plans.maintenance.jobs import list_superseded
from playtally.plans.maintenance.queries import expire_superseded_files
from playtally.sources import files
from playtally.sources.incremental import IncrementalTable
from playtally.sources.retention import expire_stale_files
from playtally.sources.snapshots import get_snapshot_dir, write_snapshot
from playtally.statements import build_statement
from tests.comparing import answer
from tests.rows import list_parquet_files, values

ZERO_RETENTION = timedelta(0)


def backdate(paths, days):
    for path in paths:
        os.utime(path, (time.time() - days * 86_400,) * 2)


def total(rows):
    return rows.agg(F.sum("id").alias("id"))


@pytest.fixture
def replaced(spark, tmp_path):
    """Return the path of a table whose two-file snapshot superseded a three-file snapshot."""
    for n_files in (3, 2):
        write_snapshot(
            spark.range(n_files, numPartitions=n_files), str(tmp_path / "a table")
        )
    return tmp_path / "a table"


def read_snapshot_ids(spark, table_dir):
    return values(spark.read.parquet(get_snapshot_dir(spark, str(table_dir))), "id")


def test_retention_starts_at_snapshot_switch_not_write_time(spark, replaced):
    backdate(list_parquet_files(replaced), days=30)
    backdate(replaced.glob("_switches/*"), days=6.9)
    assert expire_stale_files(spark, str(replaced)) == (0, 3)
    backdate(replaced.glob("_switches/*"), days=7)
    assert expire_stale_files(spark, str(replaced)) == (3, 0)
    assert expire_stale_files(spark, str(replaced), ZERO_RETENTION) == (0, 0)
    assert len(list_parquet_files(replaced)) == 2 and read_snapshot_ids(
        spark, replaced
    ) == [0, 1]


def test_interrupted_expiry_can_be_retried(spark, replaced, monkeypatch):
    original_remove = files.remove_if_written_here

    def remove_then_fail(*args):
        original_remove(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "remove_if_written_here", remove_then_fail)
        expire_stale_files(spark, str(replaced), ZERO_RETENTION)
    assert read_snapshot_ids(spark, replaced) == [0, 1]
    assert expire_stale_files(spark, str(replaced), ZERO_RETENTION) == (2, 0)


def test_externally_written_files_are_listed_but_never_deleted(
    spark, replaced, tmp_path
):
    copied_dir = shutil.copytree(replaced, tmp_path / "inherited")
    assert expire_stale_files(spark, str(copied_dir), ZERO_RETENTION) == (0, 3)
    assert expire_stale_files(spark, str(tmp_path), ZERO_RETENTION) == (0, 0)
    assert len(list_parquet_files(tmp_path)) == 10
    superseded = values(
        list_superseded(spark, str(copied_dir), retention_days=0), "path", "expired"
    )
    assert superseded == [
        (f"file:{path}", True) for path in list_parquet_files(copied_dir / "copy-a")
    ]
    with pytest.raises(ValueError, match="negative"):
        expire_stale_files(spark, str(replaced), timedelta(days=-1))


def test_part_retention_starts_at_compaction(spark, tmp_path):
    batch_df = spark.range(1, 2)
    table = IncrementalTable.like(batch_df, str(tmp_path), total)
    for step in "part part base part base part".split():
        table.upsert(batch_df) if step == "part" else table.compact()
    backdate([tmp_path / "bases" / "_complete" / "1"], days=8)
    assert expire_stale_files(spark, table.path) == (2, 2)
    assert expire_stale_files(spark, table.path, ZERO_RETENTION) == (2, 0)
    assert len(list_parquet_files(tmp_path)) == 2 and values(table.read(), "id") == [4]
    table.upsert(batch_df, number=0)
    table.upsert(batch_df)
    assert values(table.read(), "id") == [5]


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_expiry_log_reports_unchanged_table_totals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expiry_log = values(expire_superseded_files(spark, data_dir))
    for table_name, query, measure in [
        ("churn", "d7_churn_report", "dau"),
        ("profiles", "account_profile_upsert", "active_days"),
    ]:
        expected_pdf = answer(data_dir, build_statement(query))
        totals = len(expected_pdf), expected_pdf[measure].sum()
        table_log = [row[1:] for row in expiry_log if row[0] == table_name]
        n_stale = table_log[0][-1]
        assert n_stale and table_log == [
            (1, *totals, 0, n_stale),
            (2, *totals, n_stale, 0),
            (3, *totals, 0, 0),
        ]
