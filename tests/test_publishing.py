"""Test that failed publishes preserve existing data and that loads work with warehouse tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtally.cli import main
from playtally.plans.churn import jobs as churn_jobs
from playtally.plans.churn import report, steps
from playtally.plans.gameplay.jobs import DASHBOARD_SCHEMA, load_warehouse_day
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import SchemaError
from playtally.sources.snapshots import get_snapshot_dir
from playtally.sources.telemetry import Source, read_tables
from tests.rows import (
    APP,
    DAY,
    LOOKUPS,
    make_round,
    a_session,
    at,
    list_parquet_files,
    day,
    make_df,
    values,
    write_tables,
)


def test_rejected_or_failed_publish_preserves_last_snapshot(
    spark, tmp_path, monkeypatch
):
    valid_dir = write_tables(tmp_path / "good", rounds=[make_round("a")])
    output_dir = tmp_path / "out"

    def publish(data_dir, day_offset):
        return churn_jobs.publish_churn(
            spark, data_dir, str(output_dir), day(day_offset), "safe_churn"
        )

    def read_published():
        snapshot_dir = get_snapshot_dir(spark, str(output_dir / "d7_churn"))
        assert values(spark.read.parquet(snapshot_dir)) == values(
            spark.table("safe_churn")
        )
        return values(spark.table("safe_churn"), "date_to_process", "dau")

    publish(valid_dir, 0)
    files_before = list_parquet_files(output_dir)
    invalid_dir = str(tmp_path / "bad")
    make_df(spark, "rounds", [make_round("a")]).drop("account_id").write.parquet(
        f"{invalid_dir}/rounds.parquet"
    )
    make_df(spark, "levels", []).write.parquet(f"{invalid_dir}/levels.parquet")
    with pytest.raises(SchemaError, match="account_id"):
        publish(invalid_dir, 1)
    assert list_parquet_files(output_dir) == files_before

    def build_failing_report(*args):
        return report.churn_report(*args).withColumn(
            "dau", F.raise_error("lost").cast("long")
        )

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(PySparkException):
            patch.setattr(churn_jobs, "churn_report", build_failing_report)
            publish(valid_dir, 2)
        assert read_published() == [(DAY, 1)]
    for day_offset in (3, 4):
        publish(valid_dir, day_offset)
        assert read_published() == [(day(day_offset), 1)]


def test_failed_overwrite_preserves_partitioned_table(spark, tmp_path, configure):
    def make_dated_df(*rows):
        return spark.createDataFrame(rows, "n long, dt date")

    old_rows = [(1, day(0)), (2, day(1))]
    new_rows = [(3, day(1)), (4, day(2))]
    table = PartitionedTable.like(
        make_dated_df(*old_rows), str(tmp_path / "table"), "dt"
    )
    table.overwrite(make_dated_df(*old_rows))
    # The Parquet writer rejects ancient dates, so the job fails mid-write, after all shuffles.
    unwritable_df = make_dated_df(*new_rows).withColumn(
        "n", F.lit("1000-01-01").cast("date")
    )
    configure({"spark.sql.parquet.datetimeRebaseModeInWrite": "EXCEPTION"})
    with pytest.raises(Exception, match="WRITE_ANCIENT_DATETIME"):
        PartitionedTable.like(unwritable_df, table.path, "dt").overwrite(unwritable_df)
    assert values(table.read()) == old_rows
    table.overwrite(make_dated_df(*new_rows))
    assert values(table.read()) == values(spark.read.parquet(table.path)) == new_rows


def test_last_round_step_reconciles_with_churn_report(spark, odd_dir):
    group_keys = "application_cd", "round_start_dt", "round_result_cd"
    report_df = report.churn_report(
        *read_tables(spark, odd_dir, "rounds", "levels"), DAY
    )
    last_rounds_df = report.filter_to_lookback(
        steps.last_round_per_day(spark, odd_dir), DAY
    )
    counts_df = last_rounds_df.groupBy(*group_keys).agg(F.count("account_id"))
    assert values(counts_df) == values(report_df.groupBy(*group_keys).sum("dau"))


def test_warehouse_load_supports_custom_source_names_and_formats(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    rounds = [
        make_round("a"),
        make_round("no visit", market_cd="web"),
        make_round("b", at(days=-1)),
    ]
    data_dir = write_tables(
        tmp_path, **LOOKUPS, sessions=[a_session(), a_session(at(days=-1))]
    )
    spark.sql("CREATE DATABASE mart")
    spark.sql(
        f"CREATE TABLE mart.levels ({DASHBOARD_SCHEMA}) USING orc PARTITIONED BY (round_start_dt)"
    )
    make_df(spark, "rounds", rounds).write.saveAsTable("mart.plays", "orc")
    make_df(
        spark, "rounds", [make_round(str(n), account_id=n) for n in range(3)]
    ).write.orc(f"{data_dir}/visits")
    make_df(spark, "games", LOOKUPS["games"]).write.json(f"{data_dir}/apps")
    sources = {
        "rounds": Source("mart.plays"),
        "games": Source(f"{data_dir}/apps", "json"),
    }

    def load(**overrides):
        return values(
            load_warehouse_day(spark, "mart.levels", sources | overrides, DAY, data_dir)
        )

    options = [
        "--inputs",
        f"rounds=mart.plays,games=json:{data_dir}/apps",
        "--data-dir",
        data_dir,
    ]
    main(
        [
            "load-warehouse",
            "--target",
            "mart.levels",
            "--process-date",
            str(day(-1)),
            *options,
        ]
    )
    previous_day_row = (day(-1), APP, 1, 1, 0, 0, 1, 1)
    expected = [previous_day_row, (DAY, APP, 1, 1, 0, 0, 1, 3)]
    assert load(level_visits=Source(f"{data_dir}/visits", "orc")) == expected
    with pytest.raises(SchemaError, match="room_name"):
        load(levels=sources["games"])
    with pytest.raises(SchemaError, match="total_rounds"):
        load_warehouse_day(spark, "mart.plays", sources, DAY, data_dir)
    assert spark.table("mart.levels").count() == 2
    assert load(rounds=Source.in_folder(data_dir, "rounds")) == [previous_day_row]


def test_json_source_rejects_type_mismatch(spark, tmp_path):
    (tmp_path / "games.json").write_text(
        '{"application_cd": "x", "application_family_name": "G"}'
    )
    with pytest.raises(SchemaError, match="declared types"):
        Source(str(tmp_path), "json").check(spark, "games")
