"""Test that migrating a partitioned table's types, names and files never exposes incorrect rows."""

import uuid
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from playtally.cli import main
from playtally.sources.catalog import CatalogTable
from playtally.sources.entries import Entry
from playtally.sources.migration import (
    SchemaConversion,
    TableMigration,
    compute_checksums,
)
from playtally.sources.schemas import SchemaError
from tests.rows import list_parquet_files, day, values
from tests.test_migration import SchemaEvolutionScenario, inject_catalog_failures

ROWS = [(1, day(0), 7), (1, day(0), 7), (2, day(1), None), (300, day(2), 8)]
OLD_LAYOUT = "parquet", "struct<n:int,dt:date,app:bigint>", ROWS
NEW_LAYOUT = "orc", "struct<total:bigint,played_dt:date,app:bigint>", ROWS


def load(spark, name, rows, how="INTO"):
    df = spark.createDataFrame(rows, "n int, dt date, app bigint").coalesce(1)
    spark.sql(f"INSERT {how} {name} SELECT * FROM {{made}}", made=df)


@pytest.fixture
def migration(spark, tmp_path):
    name = f"rewritten_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} (n int COMMENT 'a count', dt date, app bigint) USING parquet "
        f"PARTITIONED BY (dt, app) LOCATION '{tmp_path}/old' TBLPROPERTIES (team = 'levels')"
    )
    load(spark, name, ROWS)
    conversion = SchemaConversion({"n": "bigint"}, {"n": "total", "dt": "played_dt"})
    return TableMigration(spark, name, str(tmp_path / "new files"), "orc", conversion)


def served(migration):
    df = migration.spark.table(migration.name)
    entry = Entry(migration.spark, migration.name)
    return entry.file_format(), df.schema.simpleString(), values(df)


def entries(migration):
    return values(
        migration.spark.sql(f"SHOW TABLES LIKE '{migration.name}*'"), "tableName"
    )


def test_cutover_happens_only_on_finish(spark, migration, tmp_path):
    old_files = list_parquet_files(tmp_path / "old")
    assert migration.copy() == {day(0): 2, day(1): 1, day(2): 1}
    assert served(migration) == OLD_LAYOUT
    for _ in range(2):
        assert migration.finish() == {}
        assert served(migration) == NEW_LAYOUT and entries(migration) == [
            migration.name
        ]
    assert list_parquet_files(tmp_path / "old") == old_files
    assert Entry(spark, migration.name).partition_columns() == ["played_dt", "app"]
    assert spark.catalog.listColumns(migration.name)[0].description == "a count"
    assert values(spark.sql(f"SHOW TBLPROPERTIES {migration.name}")) == [
        ("team", "levels")
    ]


def test_new_partitions_are_appended_and_copied_without_staging(
    spark, migration, monkeypatch
):
    def fail_on_staging(_):
        pytest.fail("the rows were stored once more on their way")

    monkeypatch.setattr("playtally.sources.catalog.stored_briefly", fail_on_staging)
    new_row = (4, day(3), 8)
    incoming_df = spark.createDataFrame(
        [new_row, new_row], "n int, dt date, app bigint"
    )
    CatalogTable(spark, migration.name, "dt", incoming_df.schema).append_new(
        incoming_df, ["n"]
    )
    migration.finish()
    assert served(migration) == (*NEW_LAYOUT[:2], [*ROWS[:3], new_row, ROWS[3]])


def test_finish_syncs_partitions_changed_since_copy(spark, migration):
    migration.copy()
    rows = [*ROWS[:2], (3, day(1), None), (4, day(3), 8)]
    load(spark, migration.name, rows, "OVERWRITE")
    assert migration.finish() == {day(1): 1, day(2): 0, day(3): 1}
    assert served(migration) == (*NEW_LAYOUT[:2], rows)


def test_corrupt_copy_blocks_cutover_and_retry_resumes(migration, monkeypatch):
    original_write = CatalogTable.replace_dates
    batched_migration = replace(migration, dates_per_step=1)

    def write_corrupted(table, rows, dates):
        original_write(table, rows.replace(2, 5, "total"), dates)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match=str(day(1))):
        patch.setattr(CatalogTable, "replace_dates", write_corrupted)
        batched_migration.finish()
    assert served(migration) == OLD_LAYOUT
    assert list(migration.finish()) == [day(1), day(2)]
    assert served(migration) == NEW_LAYOUT


@pytest.mark.parametrize(
    ("steps", "shown"),
    [({1}, OLD_LAYOUT), ({2}, OLD_LAYOUT), ({3}, NEW_LAYOUT), ({2, 3}, None)],
)
def test_failed_cutover_can_be_retried(migration, monkeypatch, steps, shown):
    migration.copy()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_catalog_failures(patch, steps)
        migration.finish()
    assert shown is None or served(migration) == shown
    assert migration.finish() == {}
    assert served(migration) == NEW_LAYOUT and entries(migration) == [migration.name]


def test_unsafe_migration_is_rejected_before_any_write(spark, migration, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "taken"))
    files_before = list_parquet_files(tmp_path)
    for overrides, error, message in [
        (
            {"conversion": SchemaConversion({"n": "tinyint"})},
            PySparkException,
            "300. would change",
        ),
        ({"conversion": SchemaConversion({"m": "bigint"})}, SchemaError, "no columns"),
        (
            {"conversion": SchemaConversion(names={"n": "APP"})},
            SchemaError,
            "the same one",
        ),
        ({"conversion": SchemaConversion({"dt": "string"})}, SchemaError, "by date"),
        ({"location": str(tmp_path / "taken")}, ValueError, "not empty"),
        ({"location": str(tmp_path / "old")}, ValueError, "its own folder"),
        ({"location": str(tmp_path / "old" / "new")}, ValueError, "inside the table"),
    ]:
        with pytest.raises(error, match=message):
            replace(migration, **overrides).finish()
    assert served(migration) == OLD_LAYOUT and entries(migration) == [migration.name]
    assert list_parquet_files(tmp_path) == files_before


def test_cli_supports_copy_only_and_rejects_second_location(migration, tmp_path):
    command = [
        "migrate-table",
        "--table",
        migration.name,
        "--types",
        "n=decimal(9,2),app=int",
    ]
    main([*command, "--location", migration.location, "--copy-only"])
    with pytest.raises(ValueError, match="another copy"):
        main([*command, "--location", str(tmp_path / "elsewhere")])
    assert served(migration) == OLD_LAYOUT
    main([*command, "--location", migration.location])
    assert served(migration) == (
        "parquet",
        "struct<n:decimal(9,2),dt:date,app:int>",
        ROWS,
    )


def test_checksum_detects_microsecond_null_and_duplicate_differences(spark):
    times = [f"TIMESTAMP_NTZ '2022-01-01 00:00:00.00000{n}'" for n in (1, 2)]
    rows = [f"1, NULL, map('k', {time})" for time in [*times, "NULL"]]
    rows += ["1, NULL, map()", "1, NULL, NULL", "NULL, 1, NULL"]
    tables = [f"({row})" for row in rows] + [f"({rows[0]}), ({rows[0]})"]
    checksums = [
        compute_checksums(spark.sql(f"SELECT 0 AS dt, * FROM VALUES {t}"), "dt")[0]
        for t in tables
    ]
    assert len({checksum.hash_total for checksum in checksums}) == len(tables)


def test_checksum_ignores_entry_order_in_nested_maps(spark):
    def checksum_map(map_entries):
        value_expr = f"array(named_struct('outer', map(0, map({map_entries}))))"
        return compute_checksums(
            spark.sql(f"SELECT 0 AS dt, {value_expr} AS value"), "dt"
        )

    assert (
        checksum_map("'a', 1, 'b', 2")
        == checksum_map("'b', 2, 'a', 1")
        != checksum_map("'a', 2, 'b', 1")
    )


def test_dropped_column_can_be_restored_only_with_original_type(spark, tmp_path):
    scenario = SchemaEvolutionScenario(spark, tmp_path)
    scenario.load("2 AS part, 'b' AS kept").register(scenario.name)
    with pytest.raises(SchemaError, match="retired"):
        scenario.table("3 AS part, 'c' AS kept, 'x' AS retired").require_registrable(
            scenario.name
        )
    scenario.load("3 AS part, 'c' AS kept, 6 AS retired").register(scenario.name)
    assert scenario.served()[1] == [("a", 5, 1), ("b", None, 2), ("c", 6, 3)]
