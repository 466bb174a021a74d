"""Tests that a published table stays queryable by name across schema and format migrations."""

import uuid
from functools import partial

import pytest
from pyspark.errors import PySparkException

from playtally.plans.gameplay.jobs import load_dashboard_day
from playtally.sources import snapshots
from playtally.sources.entries import Entry
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import SchemaError
from playtally.sources.snapshots import publish_snapshot, get_snapshot_dir
from tests.rows import DAY, list_parquet_files, values

OLD_LAYOUT = "orc", ["id"], [(0,), (1,)]
NEW_LAYOUT = "parquet", ["name", "id"], [("x", 7)]


class MigrationScenario:
    """A table published with the old layout; calling `run` migrates it to the new layout."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.path = str(base_dir / "a snapshot")
        self.name = name
        publish_snapshot(spark.range(2), self.path, name, "orc")
        self.run = partial(
            publish_snapshot, spark.sql("SELECT 'x' name, 7 id"), self.path, name
        )

    def served(self):
        df = self.spark.table(self.name)
        return Entry(self.spark, self.name).file_format(), df.columns, values(df)

    def entries(self):
        return values(self.spark.sql(f"SHOW TABLES LIKE '{self.name}*'"), "tableName")


@pytest.fixture
def migration(spark, tmp_path):
    return MigrationScenario(spark, tmp_path, f"migrated_{uuid.uuid4().hex}")


def inject_catalog_failures(monkeypatch, failing_steps):
    """Make the catalog DDL statements at the given 1-based positions raise ConnectionError."""
    original_run, ddl_statements = Entry._run, []

    def run_with_failures(entry, statement, **kwargs):
        if not statement.startswith(("DESCRIBE", "SHOW")):
            ddl_statements.append(statement)
            if len(ddl_statements) in failing_steps:
                raise ConnectionError
        return original_run(entry, statement, **kwargs)

    monkeypatch.setattr(Entry, "_run", run_with_failures)


def test_definition_rejected_by_catalog_leaves_table_unchanged(spark, migration):
    with pytest.raises(PySparkException, match="reserved"):
        migration.run(properties={"provider": "other"})
    assert migration.served() == OLD_LAYOUT
    assert (
        values(spark.read.orc(get_snapshot_dir(spark, migration.path))) == OLD_LAYOUT[2]
    )
    for team in ("churn", "it's ours"):
        migration.run(properties={"team": team})
        assert migration.served() == NEW_LAYOUT
        assert ("team", team) in values(
            spark.sql(f"SHOW TBLPROPERTIES {migration.name}")
        )


@pytest.mark.parametrize(
    ("step", "served"),
    [(1, OLD_LAYOUT), (2, OLD_LAYOUT), (3, OLD_LAYOUT), (4, NEW_LAYOUT)],
)
def test_table_stays_queryable_after_failure_at_any_step(
    migration, monkeypatch, step, served
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_catalog_failures(patch, {step})
        migration.run()
    assert migration.served() == served
    migration.run()
    assert migration.served() == NEW_LAYOUT and migration.entries() == [migration.name]


def test_next_run_first_restores_table_name_after_crash(migration, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_catalog_failures(patch, range(3, 99))
        migration.run()
    with pytest.raises(PySparkException):
        migration.run(properties={"provider": "other"})
    assert migration.served() == OLD_LAYOUT


def test_registered_snapshot_is_retained_after_failed_switch(
    spark, migration, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(snapshots, "_switch_to", None)
        migration.run()
    assert snapshots.find_superseded_copies(spark, migration.path) == {}
    with pytest.raises(PySparkException):
        failing_df = spark.range(1).selectExpr("int(raise_error(string(id))) AS id")
        publish_snapshot(failing_df, migration.path, migration.name)
    assert migration.served() == NEW_LAYOUT
    assert (
        values(spark.read.parquet(get_snapshot_dir(spark, migration.path)))
        == NEW_LAYOUT[2]
    )


@pytest.mark.parametrize("name", ["moving.a", "`moving`.`b`", "spark_catalog.moving.c"])
def test_migration_supports_qualified_names(spark, tmp_path, name):
    spark.sql("CREATE DATABASE IF NOT EXISTS moving")
    migration = MigrationScenario(spark, tmp_path, name)
    migration.run()
    assert migration.served() == NEW_LAYOUT


def test_conflicting_managed_table_is_not_dropped(spark, migration):
    spark.range(3).write.saveAsTable(f"{migration.name}__incoming")
    with pytest.raises(ValueError, match="in the way"):
        migration.run()
    assert (
        migration.served() == OLD_LAYOUT
        and spark.table(f"{migration.name}__incoming").count() == 3
    )


def test_migration_preserves_comments_and_properties(spark, migration):
    name = migration.name
    spark.sql(f"COMMENT ON TABLE {name} IS 'the team\\'s table'")
    spark.sql(f"ALTER TABLE {name} ALTER COLUMN id COMMENT 'a player: one'")
    # The secret is a dummy test value.
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES (team = 'a', tier = '1', secret = 'x')"
    )
    with pytest.warns(UserWarning, match="secret"):
        migration.run(properties={"tier": "2"})
    assert migration.served() == NEW_LAYOUT
    assert spark.catalog.getTable(name).description == "the team's table"
    assert [c.description for c in spark.catalog.listColumns(name)] == [
        None,
        "a player: one",
    ]
    assert values(spark.sql(f"SHOW TBLPROPERTIES {name}")) == [
        ("team", "a"),
        ("tier", "2"),
    ]


class SchemaEvolutionScenario:
    """A partitioned table registered in the catalog whose schema can change with each load."""

    def __init__(self, spark, table_dir):
        self.spark = spark
        self.path = str(table_dir)
        self.name = f"evolved_{uuid.uuid4().hex}"
        self.load("1 AS part, 'a' AS kept, 5 AS retired").register(self.name)

    def table(self, columns, file_format="parquet"):
        df = self.spark.sql(f"SELECT {columns}")
        return PartitionedTable.like(df, self.path, "part", file_format)

    def load(self, columns):
        table = self.table(columns)
        table.append(self.spark.sql(f"SELECT {columns}"))
        return table

    def served(self):
        return self.spark.table(self.name).columns, values(self.spark.table(self.name))


def test_partitioned_table_adds_column_without_table_rename(
    spark, tmp_path, monkeypatch
):
    scenario = SchemaEvolutionScenario(spark, tmp_path)
    original_files = list_parquet_files(tmp_path)
    monkeypatch.setattr(Entry, "_rename_to", None)
    scenario.load("2 AS part, true AS added, 'b' AS kept, 6 AS retired").register(
        scenario.name
    )
    expected_rows = [("a", 5, None, 1), ("b", 6, True, 2)]
    assert scenario.served() == (["kept", "retired", "added", "part"], expected_rows)
    assert set(original_files) < set(list_parquet_files(tmp_path))


@pytest.mark.parametrize("step", [1, 2, 3, 4, 5])
def test_partitions_stay_visible_when_column_drop_is_interrupted(
    spark, tmp_path, monkeypatch, step
):
    scenario = SchemaEvolutionScenario(spark, tmp_path)
    old_state = scenario.served()
    new_state = (["kept", "part"], [("a", 1), ("b", 2)])
    table = scenario.load("2 AS part, 'b' AS kept")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_catalog_failures(patch, {step})
        table.register(scenario.name)
    assert scenario.served() == (new_state if step == 5 else old_state)
    table.register(scenario.name)
    assert scenario.served() == new_state


def test_register_rejects_type_or_format_change_for_existing_files(spark, tmp_path):
    scenario = SchemaEvolutionScenario(spark, tmp_path)
    old_state = scenario.served()
    with pytest.raises(SchemaError, match="kept"):
        scenario.table("2 AS part, 7 AS kept").register(scenario.name)
    with pytest.raises(SchemaError, match="orc"):
        scenario.table("2 AS part, 'b' AS kept", "orc").register(scenario.name)
    assert scenario.served() == old_state


def test_load_with_conflicting_table_name_writes_nothing(
    spark, migration, tiny_dir, tmp_path
):
    with pytest.raises(ValueError, match="not an external table at"):
        load_dashboard_day(spark, tiny_dir, str(tmp_path / "out"), DAY, migration.name)
    assert not (tmp_path / "out").exists()
