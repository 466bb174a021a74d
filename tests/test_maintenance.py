"""Tests for how validation, compaction, reloads, upserts and purges affect a table's files."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playtally.plans.maintenance import jobs, reload, upserts
from playtally.plans.maintenance.compaction import compact, control_totals
from playtally.plans.quality.jobs import validate_rounds
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import SchemaError
from playtally.sources.telemetry import read_table
from tests.comparing import assert_same_table
from tests.rows import (
    DAY,
    make_round,
    a_session,
    a_snapshot,
    at,
    list_parquet_files,
    day,
    make_df,
    count_rows_written,
    values,
    write_tables,
)


def test_validation_stores_each_round_once_and_unchanged(spark, awkward_dir, tmp_path):
    for _ in range(2):
        quarantine_df = validate_rounds(spark, awkward_dir, str(tmp_path))
    clean_df = spark.read.parquet(str(tmp_path / "clean_rounds"))
    combined_df = quarantine_df.drop("reasons", "deliveries").unionByName(clean_df)
    expected_df = read_table(spark, awkward_dir, "rounds").dropDuplicates(
        ["round_uuid"]
    )
    assert_same_table(combined_df.toArrow(), expected_df.toArrow())


def test_validation_reports_all_schema_errors_before_writing(spark, tiny_dir, tmp_path):
    rounds_df = read_table(spark, tiny_dir, "rounds").drop("market_cd")
    rounds_df.withColumn("attempt_num", F.lit("1")).write.parquet(
        str(tmp_path / "rounds.parquet")
    )
    read_table(spark, tiny_dir, "games").write.parquet(str(tmp_path / "games.parquet"))
    message = "market_cd .* missing.*attempt_num is string, expected int"
    with pytest.raises(SchemaError, match=message):
        validate_rounds(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_compaction_preserves_rows_and_splits_only_large_partitions(
    spark, awkward_dir, tmp_path
):
    source = str(tmp_path / "small")
    target = str(tmp_path / "large")
    rounds_df = read_table(spark, awkward_dir, "rounds")
    rounds_df.write.option("maxRecordsPerFile", 100).parquet(source)
    source_files = list_parquet_files(source)
    compacted_df = compact(spark, source, target, rows_per_file=300)
    assert_same_table(compacted_df.toArrow(), rounds_df.toArrow())
    assert list_parquet_files(source) == source_files
    for row_count, file_count in values(
        control_totals(compacted_df), "row_count", "file_count"
    ):
        assert (
            1 < file_count <= len(source_files) if row_count > 600 else file_count <= 2
        )


def test_compaction_merges_schemas_across_files(spark, tmp_path):
    source = str(tmp_path / "small")
    for name in ("old", "new"):
        rounds_df = make_df(spark, "rounds", [make_round(name)]).withColumn(
            name, F.lit(1)
        )
        rounds_df.write.mode("append").parquet(source)
    compacted_df = compact(spark, source, str(tmp_path / "large"))
    assert values(compacted_df, "old", "new") == [(None, 1), (1, None)]


def test_compaction_rejects_target_inside_source(spark, tmp_path):
    with pytest.raises(ValueError, match="apart from its source"):
        compact(spark, str(tmp_path), str(tmp_path / "inside"))


def test_reload_overwrites_only_partitions_with_late_arriving_rounds(spark, tmp_path):
    late_arrival = at(days=5)
    rounds = [
        make_round("on time", at(days=-1)),
        make_round("first"),
        make_round("late", received_dttm=late_arrival),
        make_round(
            "late and nameless", at(days=-2), received_dttm=late_arrival, room_stc=None
        ),
    ]
    data_dir = write_tables(tmp_path / "in", rounds=rounds)
    table_path = tmp_path / "out" / "daily_levels"
    reload.run_initial_load(
        read_table(spark, data_dir, "rounds"), str(table_path), late_arrival
    )
    unaffected_files = list_parquet_files(table_path / f"round_start_dt={day(-1)}")
    for _ in range(2):
        result_df = jobs.reload_daily_levels(
            spark, data_dir, str(tmp_path / "out"), late_arrival.isoformat()
        )
        actual = values(result_df, "round_start_dt", "total_rounds", "reloaded")
        assert actual == [(day(-1), 1, False), (DAY, 2, True)]
    assert (
        list_parquet_files(table_path / f"round_start_dt={day(-1)}") == unaffected_files
    )


def test_older_or_replayed_batch_does_not_overwrite_profile(spark, tmp_path):
    newer_batch = [a_snapshot(lifetime_gross_revenue=Decimal(3), country_stc=None)]
    older_batch = [
        a_snapshot(activity_dt=day(-9), lifetime_gross_revenue=Decimal(8), payer_ind=1)
    ]
    for batch in (newer_batch, older_batch, older_batch + newer_batch):
        profiles_df = upserts.merge_profiles(
            make_df(spark, "account_activity", batch), str(tmp_path)
        )
    assert values(profiles_df) == [
        ("GAME 1", 1, day(-9), DAY, 2, 10, True, Decimal(3), "Norway")
    ]


def test_merged_session_uses_earliest_reported_date(spark, tmp_path):
    unrelated_session = a_session(at(days=-5), None, session_uuid="other")
    earlier_record = a_session(at(days=-1), at(days=-2), account_id=None)
    upserts.merge_sessions(
        make_df(spark, "sessions", [unrelated_session]), str(tmp_path)
    )
    unaffected_files = list_parquet_files(tmp_path)
    for record in (
        a_session(account_id=None),
        earlier_record,
        a_session(account_id=None),
    ):
        merged_df = upserts.merge_sessions(
            make_df(spark, "sessions", [record]), str(tmp_path)
        )
    assert values(merged_df, "session_dt", "session_end_dttm", "is_open") == [
        (day(-5), None, True),
        (day(-1), at(100), False),
    ]
    assert set(unaffected_files) <= set(list_parquet_files(tmp_path))


@pytest.mark.parametrize(
    ("merge", "table", "a_row"),
    [
        (upserts.merge_profiles, "account_activity", a_snapshot),
        (upserts.merge_sessions, "sessions", a_session),
    ],
)
def test_small_upsert_writes_only_incoming_keys(spark, tmp_path, merge, table, a_row):
    def upsert(accounts, **options):
        updates_df = make_df(
            spark, table, [a_row(account_id=account) for account in accounts]
        )
        return merge(updates_df, str(tmp_path), **options)

    upsert(range(3000))
    assert count_rows_written(tmp_path, lambda: upsert([1, 1, 3000])) == 2
    assert values(upsert([1, 1, 3000], compact=True), "account_id") == list(range(3001))


def test_purge_rewrites_only_partitions_with_blacklisted_rounds(spark, tmp_path):
    rounds = [
        make_round("other family", at(days=-2), application_family_name="Game 2"),
        make_round("alone on its date", at(days=-1)),
        make_round("barred"),
        *[make_round("innocent", account_id=2)] * 2,
    ]
    blacklist = [{"account_id": 1, "application_family": "game 1"}] * 2
    data_dir = write_tables(tmp_path / "in", blacklist=blacklist)
    table_path = tmp_path / "history"
    history_table = PartitionedTable.like(
        make_df(spark, "rounds", rounds), str(table_path), "round_start_dt"
    )
    history_table.overwrite(make_df(spark, "rounds", rounds))
    unaffected_files = list_parquet_files(table_path / f"round_start_dt={day(-2)}")

    report_df = jobs.purge_history(spark, data_dir, str(table_path)).drop(
        "application_cd"
    )
    assert values(report_df) == [
        (day(-2), 1, 0, 1, 0),
        (day(-1), 1, 1, 0, 1),
        (DAY, 3, 1, 2, 1),
    ]
    assert values(history_table.read(), "round_uuid") == [
        "innocent",
        "innocent",
        "other family",
    ]
    assert set(unaffected_files) <= set(
        files_after_purge := list_parquet_files(table_path)
    )

    assert values(
        jobs.purge_history(spark, data_dir, str(table_path)), "rows_removed"
    ) == [0, 0]
    assert list_parquet_files(table_path) == files_after_purge
