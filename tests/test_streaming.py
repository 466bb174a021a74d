"""Test that streaming jobs match batch results for any arrival order and recover after a failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.errors import StreamingQueryException

from playtally.registry import discover_queries
from playtally.statements import build_statement
from playtally.streaming import queries
from playtally.streaming.runs import StreamRun
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql
from tests.measuring import get_plan_operators
from tests.rows import (
    LOOKUPS,
    make_balance,
    make_round,
    a_snapshot,
    make_item_use,
    make_activity,
    at,
    day,
    append_file,
    count_rows_written,
    values,
)

STREAMS = {
    name: job for name, job in discover_queries().items() if name.startswith("stream_")
}


class CrashBeforeCommitRun(StreamRun):
    """A run that writes a micro-batch, then fails before committing it to the checkpoint."""

    def consume(self, stream, process_batch, result=None):
        def process_then_fail(batch, batch_id):
            process_batch(batch, batch_id)
            raise InterruptedError("stopped on purpose")

        super().consume(stream, process_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, name):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    tables = generate_edge_case_tables(seed=2)
    for table, rows in tables.items():
        append_file(data_dir, table, rows[:200])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        STREAMS[name](spark, data_dir, CrashBeforeCommitRun(spark, output_dir))
    for table in ("rounds", "game_activity", "account_activity"):
        append_file(data_dir, table, tables[table][150:400])
    resumed = STREAMS[name](spark, data_dir, StreamRun(spark, output_dir))
    assert assert_matches_sql(resumed, data_dir, build_statement(name)) > 0


def test_churn_alerts_are_correct_after_each_batch(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    run = StreamRun(spark, str(tmp_path / "out"))

    def ingest_and_get_alerts(day_offset, account):
        append_file(
            data_dir,
            "rounds",
            [make_round(str(day_offset), at(days=day_offset), account_id=account)],
        )
        alerts = queries.stream_churn_alerts(spark, data_dir, run)
        return values(alerts, "last_active_dt", "returned_dt")

    assert ingest_and_get_alerts(0, account=1) == []
    assert ingest_and_get_alerts(30, account=None) == [
        (day(0), None)
    ], "any round moves time on"
    assert ingest_and_get_alerts(60, account=1) == [
        (day(0), day(60))
    ], "a return is noted"
    assert ingest_and_get_alerts(55, account=1) == [
        (day(0), day(55))
    ], "a late round is an earlier return"
    assert ingest_and_get_alerts(7, account=1) == [
        (day(7), day(55))
    ], "a late round disproves an alert"


def test_spend_joins_round_across_midnight_in_either_arrival_order(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    run = StreamRun(spark, str(tmp_path / "out"))
    midnight = 12 * 3600

    def ingest_and_get_matches(round_account, spend_account):
        overrides = {"round_end_dttm": at(midnight + 60), "account_id": round_account}
        append_file(
            data_dir,
            "rounds",
            [make_round(str(round_account), at(midnight - 60), **overrides)],
        )
        append_file(
            data_dir,
            "game_activity",
            [make_activity(make_item_use(at(midnight + 1)), account_id=spend_account)],
        )
        joined = queries.stream_in_level_spend(spark, data_dir, run)
        return values(joined, "account_id", "seconds_into_round")

    assert ingest_and_get_matches(round_account=1, spend_account=2) == []
    assert ingest_and_get_matches(round_account=2, spend_account=1) == [
        (1, 61),
        (2, 61),
    ]


def test_round_ingest_shuffles_once_per_batch(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    run = StreamRun(spark, str(tmp_path / "out"))
    for round_ids in ("aab", "bcc"):
        append_file(
            data_dir, "rounds", [make_round(round_id) for round_id in round_ids]
        )
    operators = get_plan_operators(
        spark, lambda: [queries.stream_round_ingest(spark, data_dir, run)]
    )
    assert sum(operator.name == "Exchange" for operator in operators) == 2
    assert values(spark.read.parquet(run.path("rounds")), "round_uuid") == [
        "a",
        "b",
        "c",
    ]


def test_rounds_over_two_hours_late_go_to_side_output(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    run = StreamRun(spark, str(tmp_path / "out"))
    rounds = [
        make_round("in time", received_dttm=at(7200)),
        make_round("late", received_dttm=at(7201)),
    ]
    for _ in range(2):
        append_file(data_dir, "rounds", rounds)
    assert values(
        queries.stream_release_health(spark, data_dir, run), "total_rounds"
    ) == [1, 1, 1, 1]
    assert values(spark.read.parquet(run.path("late_rounds")), "round_uuid") == ["late"]


def test_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    run = StreamRun(spark, str(tmp_path / "out"), "100 milliseconds")
    append_file(data_dir, "rounds", [make_round("first")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(queries.stream_round_ingest, spark, data_dir, run)
        while not (spark.streams.active or future.done()):
            wait([future], timeout=0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                append_file(
                    data_dir, "rounds", [make_round("first"), make_round("second")]
                )
                # The first call may return based on a listing taken before the new file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert values(future.result(), "round_uuid") == ["first", "second"]


def test_single_file_is_replayed_in_multiple_batches(spark, tiny_dir, tmp_path):
    run = StreamRun(spark, str(tmp_path))
    batch_sizes = []
    for _ in range(2):
        run.consume(
            run.feed(tiny_dir, "rounds"),
            lambda batch, _: batch_sizes.append(batch.count()),
        )
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == spark.read.parquet(f"{tiny_dir}/rounds.parquet").count()


def test_single_file_backlog_is_replayed_in_batches_before_new_files(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    run = StreamRun(spark, str(tmp_path / "out"))
    batch_sizes = []
    for count in (30, 4):
        append_file(
            data_dir,
            "rounds",
            [make_round(f"{count}/{n}", at(n)) for n in range(count)],
        )
        run.consume(
            run.feed(data_dir, "rounds"),
            lambda batch, _: batch_sizes.append(batch.count()),
        )
    assert len(batch_sizes) == 4 and sum(batch_sizes[:3]) == 30 and batch_sizes[3] == 4


@pytest.mark.parametrize("name", sorted(STREAMS.keys() - {"stream_in_level_spend"}))
def test_small_batch_is_written_incrementally(spark, tmp_path, name):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def append_account_events(account_ids):
        event_times = {n: at(7 * n, days=-(n % 2) * 9) for n in account_ids}
        room = {"location": "Cove", "order": 1}
        rounds, activity, snapshots = [], [], []
        for n, event_time in event_times.items():
            rounds.append(
                make_round(
                    str(n), event_time, account_id=n, room_stc=room | {"name": str(n)}
                )
            )
            activity.append(
                make_activity(make_item_use(event_time, str(n)), account_id=n)
            )
            snapshots.append(
                a_snapshot(make_balance("bomb", n, event_time), account_id=n)
            )
        append_file(data_dir, "rounds", rounds)
        append_file(data_dir, "game_activity", activity)
        append_file(data_dir, "account_activity", snapshots)

    def catch_up(**options):
        return STREAMS[name](
            spark, data_dir, StreamRun(spark, output_dir, files_per_batch=2, **options)
        )

    append_file(data_dir, "games", LOOKUPS["games"])
    append_file(data_dir, "blacklist", [])
    append_account_events(range(1000))
    append_account_events(range(1000, 2000))
    catch_up()
    append_account_events([0, 2000, 2001])
    assert 0 < count_rows_written(output_dir, catch_up) <= 10
    assert (
        assert_matches_sql(catch_up(compacting=True), data_dir, build_statement(name))
        > 0
    )
