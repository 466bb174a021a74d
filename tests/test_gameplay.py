"""Example-based tests for the level dashboard and its load and backfill jobs."""

import pytest
from pyspark.sql import functions as F

from playtally.operators.crowding import BURST_ROWS_SETTING, SKEW_ROWS_SETTING
from playtally.plans.gameplay import jobs, queries, steps
from playtally.plans.gameplay.attribution import attribute_item_use, match_rounds
from playtally.plans.gameplay.dashboard import build_level_report
from playtally.plans.gameplay.facts import round_facts
from playtally.plans.gameplay.inputs import DashboardInputs
from playtally.sources.workspace import materialize
from playtally.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.measuring import get_max_operator_rows
from tests.rows import (
    DAY,
    LOOKUPS,
    make_round,
    a_session,
    make_item_use,
    make_activity,
    at,
    list_parquet_files,
    day,
    make_df,
    values,
    write_tables,
)

# A session spanning seconds 0-100 has three rounds: 10-20, 30 with no end time, and 50-60. Maps the
# second of a single item use to the rounds' expected moment codes, as (current, legacy dashboard).
MOMENTS = {
    -1: ("333", "333"),
    0: ("233", "233"),
    10: ("233", "233"),
    15: ("133", "133"),
    20: ("333", "333"),
    25: ("323", "333"),
    30: ("323", "333"),
    40: ("332", "333"),
    55: ("331", "331"),
    70: ("333", "333"),
}


def stage_inputs(spark, data_dir, **tables):
    inputs = DashboardInputs(spark, write_tables(data_dir, **LOOKUPS, **tables), [DAY])
    return materialize(inputs.facts()), inputs.sessions(), inputs.usage()


@pytest.mark.parametrize("as_written", [False, True])
def test_moment_attribution_for_single_item_use(spark, tmp_path, as_written):
    round_bounds = [(10, at(20)), (30, None), (50, at(60))]
    inputs = stage_inputs(
        spark,
        tmp_path,
        rounds=[
            make_round(
                f"{second}/{start}", at(start), round_end_dttm=end, account_id=second
            )
            for second in MOMENTS
            for start, end in round_bounds
        ],
        sessions=[a_session(account_id=second) for second in MOMENTS],
        game_activity=[
            make_activity(make_item_use(at(second)), account_id=second)
            for second in MOMENTS
        ],
    )
    actual = values(
        attribute_item_use(*inputs, as_written), "account_id", "round_uuid", "moment"
    )
    assert {
        second: "".join(
            str(moment) for account, _, moment in actual if account == second
        )
        for second in MOMENTS
    } == {second: moments[as_written] for second, moments in MOMENTS.items()}


def test_item_use_counts_only_within_a_reported_session_interval(spark, tmp_path):
    session_intervals = {
        1: [(0, at(2)), (8, at(9))],
        2: [(0, at(2)), (5, at(5))],
        3: [(0, None)],
        4: [],
    }
    inputs = stage_inputs(
        spark,
        tmp_path,
        rounds=[
            make_round(str(account), account_id=account)
            for account in session_intervals
        ],
        sessions=[
            a_session(at(start), end, account_id=account)
            for account, intervals in session_intervals.items()
            for start, end in intervals
        ],
        game_activity=[
            make_activity(make_item_use(at(5)), account_id=account)
            for account in session_intervals
        ],
    )
    assert values(attribute_item_use(*inputs), "account_id", "moment") == [
        (1, 3),
        (2, 1),
        (3, 3),
    ]


@pytest.mark.parametrize(
    "shape", ["one session in many stretches", "many overlapping sessions"]
)
@pytest.mark.parametrize("crowded", ["1000", "1000000"])
def test_attribution_scales_linearly_for_skewed_account(
    spark, tmp_path, configure, shape, crowded
):
    configure({SKEW_ROWS_SETTING: crowded})
    if shape.startswith("one"):
        rounds = [make_round(f"{n:04}", at(5 * n)) for n in range(4000)]
        sessions = [a_session(at(20 * n), at(20 * n + 9)) for n in range(1000)]
    else:
        rounds = [
            make_round(f"{n:04}", at(5 * n), session_uuid=str(n)) for n in range(4000)
        ]
        sessions = [
            a_session(at(-n), at(30_000), session_uuid=str(n)) for n in range(4000)
        ]
    uses = [
        make_item_use(at(20 * n + offset)) for n in range(1000) for offset in (7, 12)
    ]
    tables = {
        "rounds": rounds,
        "sessions": sessions,
        "game_activity": [make_activity(*uses)],
    }
    inputs = stage_inputs(spark, tmp_path, **tables)
    max_rows = get_max_operator_rows(spark, lambda: [attribute_item_use(*inputs)])
    assert 4000 <= max_rows <= 3 * (len(rounds) + len(sessions) + len(uses))
    actual = values(attribute_item_use(*inputs), "round_uuid", "moment")
    # With one session per round, the fourth round is first in its session, so earlier uses are pre-level.
    expected_cycle = [1, 1, 3, 3] if shape.startswith("one") else [1, 1, 1, 2]
    assert [moment for _, moment in actual] == expected_cycle * 1000


@pytest.mark.parametrize(
    "query", [queries.round_item_attribution, queries.gameplay_level_report_as_written]
)
def test_mix_of_skewed_and_regular_accounts_matches_sql(
    spark, awkward_dir, configure, query
):
    configure({SKEW_ROWS_SETTING: "50"})
    assert (
        assert_matches_sql(
            query(spark, awkward_dir), awkward_dir, build_statement(query.__name__)
        )
        > 0
    )


@pytest.mark.parametrize("query", [queries.round_facts, queries.round_item_attribution])
def test_splitting_bursts_by_row_count_preserves_results(
    spark, awkward_dir, configure, query
):
    configure({SKEW_ROWS_SETTING: "50", BURST_ROWS_SETTING: "1"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        assert_matches_sql(
            query(spark, awkward_dir), awkward_dir, build_statement(query.__name__)
        )
        > 0
    )


def test_intermediate_steps_match_dashboard_joins(spark, odd_dir):
    inputs = DashboardInputs(spark, odd_dir, [DAY])
    facts_df = materialize(inputs.facts())
    matched_df = materialize(match_rounds(facts_df, inputs.sessions(), inputs.usage()))
    for step in (steps.join_sessions, steps.join_usage_in_session):
        step_df = step(spark, odd_dir).join(facts_df, "round_uuid", "left_semi")
        assert values(step_df) == values(matched_df, *step_df.columns) != []


def test_legacy_join_duplicates_markets_and_drops_null_keys(spark, tmp_path):
    rounds = [
        make_round("a", market_cd="ios"),
        make_round("b", market_cd="android"),
        make_round("c", market_cd="web", payer_ind=None),
        make_round("without a session", market_cd="ios", account_id=2),
    ]
    inputs = stage_inputs(spark, tmp_path, rounds=rounds, sessions=[a_session()])
    columns = "market_cd", "daily_level_players"
    assert values(build_level_report(*inputs), *columns) == [
        ("android", 1),
        ("ios", 2),
        ("web", 1),
    ]
    legacy_rows = values(build_level_report(*inputs, as_written=True), *columns)
    assert legacy_rows == [("android", 1), ("android", 2), ("ios", 1), ("ios", 2)]


def test_heavily_duplicated_rounds_are_numbered_consecutively(spark):
    rounds_df = make_df(
        spark,
        "rounds",
        [make_round("a"), make_round("b", at(1)), make_round("c", at(9000))],
    )
    copy_count = F.when(F.col("round_uuid") == "b", 25_000).otherwise(1)
    duplicated_df = rounds_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copy_count))
    )
    facts_df = round_facts(duplicated_df, make_df(spark, "levels", []))
    expected = ["a", *["b"] * 25_000, "c"]
    assert values(facts_df, "daily_round_number", "round_uuid") == list(
        enumerate(expected, start=1)
    )


def history(data_dir, day_offsets, round_result="win"):
    rounds = [
        make_round(str(n), at(days=n), round_result_cd=round_result)
        for n in day_offsets
    ]
    sessions = [a_session(at(days=n), None) for n in day_offsets]
    return write_tables(data_dir, **LOOKUPS, rounds=rounds, sessions=sessions)


def test_daily_load_overwrites_only_its_partition(spark, tmp_path):
    data_dir = history(tmp_path / "in", [-1, 0])
    output_dir = tmp_path / "out"
    jobs.load_dashboard_day(spark, data_dir, str(output_dir), day(-1))
    previous_day_files = list_parquet_files(output_dir / "level_dashboard")
    for _ in range(2):
        loaded_df = jobs.load_dashboard_day(
            spark, data_dir, str(output_dir), DAY, "dashboard_by_day"
        )
        assert values(loaded_df, "round_start_dt") == [DAY]
    assert values(spark.table("dashboard_by_day"), "round_start_dt") == [day(-1), DAY]

    empty_data_dir = history(tmp_path / "nothing", [])
    jobs.load_dashboard_day(
        spark, empty_data_dir, str(output_dir), DAY, "dashboard_by_day"
    )
    assert values(spark.table("dashboard_by_day"), "round_start_dt") == [day(-1)]
    assert set(previous_day_files) <= set(
        list_parquet_files(output_dir / "level_dashboard")
    )


def test_backfill_resumes_if_interrupted_and_restarts_if_completed(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    attempted_batches = []
    load_dates = jobs.load_dates
    jobs.backfill_dashboard(
        spark, history(tmp_path / "old", [-3, -2, -1, 0], "quit"), output_dir
    )
    data_dir = history(tmp_path / "new", [-3, -2, 0])

    def fail_on_second_batch(*args):
        attempted_batches.append(args[-1])
        if len(attempted_batches) == 2:
            raise InterruptedError
        load_dates(*args)

    monkeypatch.setattr(jobs, "load_dates", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        jobs.backfill_dashboard(
            spark, data_dir, output_dir, day(-2), DAY, rounds_per_step=1
        )
    resumed_df = jobs.backfill_dashboard(
        spark, data_dir, output_dir, day(-2), DAY, rounds_per_step=1
    )
    expected = [(day(-3), "quit"), (day(-2), "win"), (DAY, "win")]
    assert values(resumed_df, "round_start_dt", "round_result_cd") == expected
    assert attempted_batches == [[day(-2), day(-1)], [DAY], [DAY]]

    rerun_df = jobs.backfill_dashboard(spark, data_dir, output_dir, day(-2), DAY)
    assert values(rerun_df, "round_start_dt", "round_result_cd") == expected
    assert attempted_batches[-1] == [day(-2), day(-1), DAY]


def test_warehouse_backfill_resumes_and_respects_date_range(
    spark, tmp_path, monkeypatch
):
    spark.sql(
        f"CREATE TABLE refilled ({jobs.DASHBOARD_SCHEMA}) USING orc PARTITIONED BY (round_start_dt)"
    )
    attempted_batches = []
    replace_dates = jobs.CatalogTable.replace_dates

    def run_backfill(*args, **kwargs):
        return jobs.backfill_warehouse(
            spark, "refilled", {}, str(tmp_path), *args, **kwargs
        )

    def fail_on_second_batch(table, df, dates):
        attempted_batches.append(dates)
        if len(attempted_batches) == 2:
            raise InterruptedError
        replace_dates(table, df, dates)

    run_backfill(data_dir=history(tmp_path / "old", [-3, -2, -1, 0], "quit"))
    data_dir = history(tmp_path / "new", [-3, -2, 0])
    monkeypatch.setattr(jobs.CatalogTable, "replace_dates", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        run_backfill(day(-2), DAY, data_dir, rounds_per_step=1)
    totals_df = run_backfill(day(-2), DAY, data_dir, rounds_per_step=1)
    assert attempted_batches == [[day(-2), day(-1)], [DAY], [DAY]]
    expected = [(day(-3), "quit"), (day(-2), "win"), (DAY, "win")]
    assert (
        values(spark.table("refilled"), "round_start_dt", "round_result_cd") == expected
    )
    assert values(totals_df, "round_start_dt", "total_rounds") == [
        (dt, 1) for dt, _ in expected
    ]
