"""Test appending to catalog tables by name, and the balance archive built on those appends."""

import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtally.cli import main
from playtally.plans.balances.jobs import archive_balances
from playtally.plans.maintenance.landing import land_rounds
from playtally.sources.catalog import CatalogTable
from playtally.sources.entries import Entry
from playtally.sources.schemas import SchemaError
from tests.rows import (
    make_balance,
    make_round,
    a_snapshot,
    at,
    list_parquet_files,
    day,
    values,
    write_tables,
)


def make_dated_df(spark, *rows):
    records = [(day(offset), n, f"#{n}") for offset, n in rows]
    return spark.createDataFrame(records, "dt date, n int, note string").coalesce(1)


def create_catalog_table(spark, storage_clause="USING parquet"):
    name = f"appended_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} (Note string, dt date, n int) {storage_clause} PARTITIONED BY (dt)"
    )
    return CatalogTable(spark, name, "dt", make_dated_df(spark).schema)


def get_table_location(table):
    return Path(Entry(table.spark, table.name).location().removeprefix("file:"))


def served(table):
    return values(table.spark.table(table.name), "dt", "n")


@pytest.mark.parametrize("how", ["USING orc", "USING parquet LOCATION '{}/a table'"])
def test_appended_partitions_are_readable_by_table_name(spark, tmp_path, how):
    table = create_catalog_table(spark, how.format(tmp_path))
    original_ddl = spark.sql(f"SHOW CREATE TABLE {table.name}").collect()
    table.append(make_dated_df(spark, (0, 1)))
    assert served(table) == [(day(0), 1)]
    table.append(make_dated_df(spark, (0, 1), (1, 2)))
    assert served(table) == [(day(0), 1), (day(0), 1), (day(1), 2)]
    assert values(spark.table(table.name), "note") == ["#1", "#1", "#2"]
    assert spark.sql(f"SHOW CREATE TABLE {table.name}").collect() == original_ddl


def test_rejects_schema_mismatch_and_null_partition_before_writing(spark):
    table = create_catalog_table(spark)
    df = make_dated_df(spark, (0, 1))
    invalid_dfs = (
        df.drop("note"),
        df.withColumn("n", F.lit("1")),
        df.withColumn("x", F.lit(1)),
    )
    for invalid_df in invalid_dfs:
        with pytest.raises(SchemaError):
            table.append(invalid_df)
        with pytest.raises(SchemaError):
            table.append_missing(invalid_df, [day(0)])
        with pytest.raises(SchemaError):
            table.append_new(invalid_df, ["n"])
        with pytest.raises(SchemaError):
            table.replace_dates(invalid_df, [day(0)])
    with pytest.raises(ValueError, match="without a dt"):
        table.append_new(df.union(df.withColumn("dt", F.lit(None).cast("date"))), ["n"])
    assert list_parquet_files(get_table_location(table)) == []


def test_append_missing_writes_only_requested_missing_partitions(spark):
    table = create_catalog_table(spark)
    table.append(make_dated_df(spark, (0, 1), (1, 1)))
    table.replace(make_dated_df(spark), day(1))
    files_before = list_parquet_files(get_table_location(table))
    incoming_df = make_dated_df(spark, (0, 9), (1, 2), (2, 3), (2, 3), (3, 4))
    for _ in range(2):
        table.append_missing(incoming_df, [day(0), day(1), day(2)])
        assert served(table) == [(day(0), 1), (day(1), 2), (day(2), 3), (day(2), 3)]
    assert set(files_before) <= set(list_parquet_files(get_table_location(table)))


@pytest.mark.parametrize(
    "killed", ["before its files were moved", "before the catalog knew"]
)
def test_rerun_after_interrupted_write_creates_no_duplicates(spark, tmp_path, killed):
    table = create_catalog_table(spark)
    df = make_dated_df(spark, (0, 1), (0, 2), (1, 3))
    df.filter("n != 2").write.partitionBy("dt").parquet(str(tmp_path / "written"))
    orphan_dir = "_temporary/0/task_1_0001_m_000000" if "moved" in killed else "."
    shutil.copytree(
        tmp_path / "written", get_table_location(table) / orphan_dir, dirs_exist_ok=True
    )
    assert served(table) == []
    table.append_missing(df, [day(0), day(1)])
    assert served(table) == [(day(0), 1), (day(0), 2), (day(1), 3)]


def test_appends_late_rows_once_and_keeps_existing_files(spark):
    table = create_catalog_table(spark)
    table.append(make_dated_df(spark, (0, 1), (0, None)))
    files_before = list_parquet_files(get_table_location(table))
    # Simulate an interrupted append: the files exist but the partition isn't in the catalog.
    make_dated_df(spark, (1, 1)).drop("dt").write.parquet(
        str(get_table_location(table) / f"dt={day(1)}")
    )
    incoming_df = make_dated_df(
        spark, (0, 1), (0, None), (0, 2), (0, 2), (1, 1), (1, 3), (2, 1)
    )
    expected = values(incoming_df.distinct(), "dt", "n")
    for batch_df in (incoming_df, incoming_df, make_dated_df(spark)):
        table.append_new(batch_df, ["n"])
        assert served(table) == expected
    assert set(files_before) <= set(list_parquet_files(get_table_location(table)))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_dates_overwrites_or_clears_only_requested_partitions(
    spark, configure, mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": mode})
    table = create_catalog_table(spark)
    dates = [day(1), day(2), day(3)]
    table.append(make_dated_df(spark, (0, 1), (1, 1), (2, 1)))
    original_rows = served(table)
    untouched_files = list_parquet_files(get_table_location(table) / f"dt={day(0)}")
    df = make_dated_df(spark, (0, 9), (1, 2), (1, 2), (3, 3))
    failing_expr = F.when(F.col("n") == 3, F.raise_error(F.lit("lost"))).otherwise(
        F.col("note")
    )
    with pytest.raises(PySparkException):
        table.replace_dates(df.withColumn("note", failing_expr), dates)
    assert served(table) == original_rows
    table.replace_dates(df, dates)
    assert served(table) == [(day(0), 1), (day(1), 2), (day(1), 2), (day(3), 3)]
    table.replace_dates(make_dated_df(spark), dates)
    assert served(table) == [(day(0), 1)] and set(untouched_files) <= set(
        list_parquet_files(get_table_location(table))
    )


def test_nightly_load_ingests_late_rounds_and_backfills_missed_run(spark, tmp_path):
    def make_received_round(round_uuid, played_offset, received_offset):
        return make_round(
            round_uuid, at(days=played_offset), received_dttm=at(days=received_offset)
        )

    late_round = make_received_round("late", -9, 0)
    rounds = [
        make_received_round("old", -9, -9),
        make_received_round("seen", -2, -2),
        make_received_round("missed", -2, -1),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        rounds=[*rounds, late_round, late_round, make_received_round("next", 0, 1)],
    )
    main(
        [
            "create-round-history",
            "--table",
            "landed",
            "--location",
            str(tmp_path / "landed"),
        ]
    )
    options = [
        "--table",
        "landed",
        "--data-dir",
        data_dir,
        "--process-date",
        str(day(-2)),
    ]
    main(["land-rounds", *options, "--all-arrivals"])
    for _ in range(2):
        summary_df = land_rounds(spark, data_dir, "landed", day(0))
        assert values(summary_df) == [(day(-9), day(0), 1, 1), (day(-2), day(0), 1, 1)]
    assert values(spark.table("landed"), "round_uuid", "landed_dt") == [
        ("late", day(0)),
        ("missed", day(0)),
        ("old", day(-2)),
        ("seen", day(-2)),
    ]


def test_failed_append_leaves_no_visible_partitions(spark):
    table = create_catalog_table(spark)
    df = make_dated_df(spark, (0, 1), (1, 2))
    failing_expr = F.when(F.col("n") == 2, F.raise_error(F.lit("lost"))).otherwise(
        F.col("note")
    )
    with pytest.raises(PySparkException):
        table.append_missing(df.withColumn("note", failing_expr), [day(0), day(1)])
    assert served(table) == []


def test_archive_retains_dates_outside_window_and_never_overwrites(spark, tmp_path):
    def write_snapshots(subdir, quantity, *offsets):
        rows = [
            a_snapshot(
                make_balance("bomb", quantity, at(days=n)),
                activity_dt=day(n),
                account_id=account_id,
            )
            for n in offsets
            for account_id in (1, 1, None)
        ]
        return write_tables(tmp_path / subdir, account_activity=rows)

    main(
        [
            "create-balance-archive",
            "--table",
            "archive",
            "--location",
            str(tmp_path / "archive"),
        ]
    )
    first_dir = write_snapshots("first", 5, -91, -90, -1, 0)
    main(
        [
            "archive-balances",
            "--table",
            "archive",
            "--data-dir",
            first_dir,
            "--today",
            str(day(0)),
        ]
    )
    later_dir = write_snapshots("later", None, -2, -1, 0)
    assert values(archive_balances(spark, later_dir, "archive", day(30))) == [
        (day(-90), day(0), 3, 1, 15),
        (day(-2), day(30), 3, 1, 0),
        (day(-1), day(0), 3, 1, 15),
        (day(0), day(30), 3, 1, 0),
    ]
    with pytest.raises(SchemaError, match="loaded_dt"):
        archive_balances(spark, later_dir, create_catalog_table(spark).name, day(30))
