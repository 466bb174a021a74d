"""Tests for catalog tables with subpartitions under each date, and appending deliveries to them."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtally.cli import main
from playtally.plans.maintenance.deliveries import FEED_DATE_COLUMNS
from playtally.sources.catalog import CatalogTable
from playtally.sources.entries import TableDefinition, Entry
from playtally.sources.migration import compute_checksums
from playtally.sources.schemas import SchemaError, require_schema
from playtally.sources.telemetry import read_table
from tests.rows import list_parquet_files, day, values


def make_partitioned_df(spark, *rows):
    records = [(day(offset), part, n) for offset, part, n in rows]
    return spark.createDataFrame(records, "dt date, part string, n int").coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    name = f"divided_{uuid.uuid4().hex}"
    schema = make_partitioned_df(spark).schema
    Entry(spark, name).create(
        TableDefinition(str(tmp_path), schema, "orc", "dt", divided_by=["part"])
    )
    return CatalogTable(spark, name, "dt", schema)


def served(table):
    df = table.spark.table(table.name)
    return values(
        df.select(F.datediff("dt", F.lit(day(0))).alias("offset"), "part", "n")
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replacing_date_drops_all_old_subpartitions(spark, table, configure, mode):
    configure({"spark.sql.sources.partitionOverwriteMode": mode})
    table.append(
        make_partitioned_df(
            spark, *((n, part, 1) for n in range(3) for part in (None, "it's/{a}"))
        )
    )
    table.replace(make_partitioned_df(spark, (0, "b", 2), (2, "b", 9)), day(0))
    table.replace_dates(make_partitioned_df(spark, (1, "b", 3), (2, "b", 9)), [day(1)])
    assert served(table) == [(0, "b", 2), (1, "b", 3), (2, None, 1), (2, "it's/{a}", 1)]


def test_orphan_files_from_killed_run_are_never_visible(spark, table, tmp_path):
    table.append(make_partitioned_df(spark, (0, "a", 1)))
    for offset in (0, 1):
        orphan_dir = tmp_path / f"dt={day(offset)}" / "part=b"
        spark.sql("SELECT 2 AS n").write.orc(str(orphan_dir))
    table.append_missing(make_partitioned_df(spark, (1, "a", 1)), [day(1)])
    incoming_df = make_partitioned_df(spark, (0, "a", 1), (0, "a", 3), (0, "b", 2))
    for _ in range(2):
        table.append_new(incoming_df, ["n"])
    table.append(make_partitioned_df(spark, (1, "b", 4)))
    assert served(table) == [
        (0, "a", 1),
        (0, "a", 3),
        (0, "b", 2),
        (1, "a", 1),
        (1, "b", 4),
    ]


def test_batch_replay_correction_and_removal_preserve_other_batches(
    spark, table, tmp_path
):
    def write_batch(batch_name, *rows):
        table.append_batch(
            make_partitioned_df(spark, *((offset, None, n) for offset, n in rows)),
            "part",
            batch_name,
        )

    write_batch("other", (0, 1))
    other_files = list_parquet_files(tmp_path)
    for _ in range(2):
        write_batch("own", (0, 1), (0, 1), (1, 2))
        assert served(table) == [
            (0, "other", 1),
            (0, "own", 1),
            (0, "own", 1),
            (1, "own", 2),
        ]
    write_batch("own", (1, 3), (2, 4))
    assert served(table) == [(0, "other", 1), (1, "own", 3), (2, "own", 4)]
    write_batch("own")
    assert served(table) == [(0, "other", 1)] and set(other_files) <= set(
        list_parquet_files(tmp_path)
    )


def test_failed_batch_write_preserves_existing_rows(spark, table):
    batch_df = make_partitioned_df(spark, (0, None, 1), (1, None, 2))
    table.append_batch(batch_df, "part", "own")
    failing_expr = F.when(F.col("n") == 2, F.raise_error(F.lit("lost"))).otherwise(7)
    with pytest.raises(PySparkException):
        table.append_batch(batch_df.withColumn("n", failing_expr), "part", "own")
    with pytest.raises(ValueError, match="without a dt"):
        table.append_batch(
            batch_df.withColumn("dt", F.lit(None).cast("date")), "part", "own"
        )
    with pytest.raises(ValueError, match="needs a name"):
        table.append_batch(batch_df, "part", "")
    with pytest.raises(SchemaError, match="partitioned by n"):
        table.append_batch(batch_df, "n", "own")
    assert served(table) == [(0, "own", 1), (1, "own", 2)]


@pytest.mark.parametrize("layout", ["", "PARTITIONED BY (part, dt)"])
def test_date_must_be_first_partition_column(spark, layout):
    name = f"undated_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} (dt date, part string, n int) USING parquet {layout}"
    )
    with pytest.raises(SchemaError, match="by dt first"):
        CatalogTable(spark, name, "dt", make_partitioned_df(spark).schema)


@pytest.mark.parametrize("feed", FEED_DATE_COLUMNS)
def test_landed_feed_matches_source_schema_and_checksums(
    spark, tiny_dir, tmp_path, feed
):
    name = f"landed_{feed}"
    feed_options = ["--feed", feed, "--table", name]
    main(["create-feed-history", *feed_options, "--location", str(tmp_path)])
    for delivery in ("good", "faulty"):
        main(
            [
                "land-delivery",
                *feed_options,
                "--data-dir",
                tiny_dir,
                "--delivery",
                delivery,
            ]
        )
    main(["withdraw-delivery", *feed_options, "--delivery", "faulty"])
    require_schema(spark.table(name), feed)
    landed_df = spark.table(name).drop("delivery")
    source_df = read_table(spark, tiny_dir, feed)
    assert compute_checksums(landed_df, FEED_DATE_COLUMNS[feed]) == compute_checksums(
        source_df, FEED_DATE_COLUMNS[feed]
    )
