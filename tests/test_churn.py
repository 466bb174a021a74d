"""Test how the churn report is calculated and published."""

from datetime import date, datetime, timedelta

from playtally.plans.churn.jobs import publish_churn
from playtally.plans.churn.report import churn_report, daily_churn_rate
from tests.rows import APP, DAY, make_round, at, day, make_df, values, write_tables


def run_churn_report(spark, rounds, levels=()):
    return churn_report(
        make_df(spark, "rounds", rounds), make_df(spark, "levels", list(levels)), DAY
    )


def test_churn_requires_seven_full_inactive_days(spark):
    flags_by_offset = {
        "gap of seven": {-7: 0, 0: 0},
        "gap of eight, then back": {-8: 1, 0: 0},
        "last date that can churn": {-7: 1},
        "first date that can't": {-6: 0},
        "twice": {-21: 1, -12: 1},
        "play outside the window": {-22: None, -7: 1, 1: None},
    }
    rounds = [
        make_round(
            f"{case}{offset}", at(days=offset), account_id=account_id, market_cd=case
        )
        for account_id, (case, flags) in enumerate(flags_by_offset.items())
        for offset in flags
    ]
    assert values(
        run_churn_report(spark, rounds), "market_cd", "round_start_dt", "d7_churned"
    ) == sorted(
        (case, day(offset), flag)
        for case, flags in flags_by_offset.items()
        for offset, flag in flags.items()
        if flag is not None
    )


def test_uses_latest_round_per_day_and_breaks_ties_by_uuid(spark):
    rounds = [
        make_round("z", at(0), round_result_cd="win"),
        make_round("a", at(5), round_result_cd="lose"),
        make_round("b", at(5), round_result_cd="quit"),
    ]
    assert values(run_churn_report(spark, rounds * 2), "round_result_cd", "dau") == [
        ("quit", 1)
    ]


def test_duplicate_levels_use_minimum_order(spark):
    rounds = [make_round("a", room_stc={"location": None, "name": "Gate", "order": 77})]
    levels = [
        {
            "application_cd": APP,
            "room_name": "GATE",
            "location_name": location,
            "order_num": order,
        }
        for location, order in [("", 9), (None, 4), (None, None)]
    ]
    columns = "room_name", "room_order", "main_content_ind", "dau"
    actual = values(run_churn_report(spark, rounds, levels), *columns)
    assert actual == [("Gate", 4, "Main Content", 1)]


def test_null_account_ids_count_toward_churn_but_not_dau(spark):
    rounds = [make_round(uuid, at(days=-10), account_id=None) for uuid in "ab"]
    totals_df = daily_churn_rate(run_churn_report(spark, rounds))
    assert values(totals_df, "dau", "d7_churned", "churn_rate") == [(0, 1, None)]


def test_rerun_overwrites_previous_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", rounds=[make_round("a", at(days=-1)), make_round("b")]
    )
    output_dir = str(tmp_path / "out")
    assert (
        publish_churn(spark, data_dir, output_dir, "2022-08-07", "churn_rerun").count()
        == 2
    )
    publish_churn(spark, data_dir, output_dir, "2022-08-06", "churn_rerun")
    assert values(spark.table("churn_rerun"), "date_to_process") == [day(-1)]


def test_null_process_date_defaults_to_yesterday(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", rounds=[make_round("a", datetime.now() - timedelta(days=2))]
    )
    published_df = publish_churn(spark, data_dir, str(tmp_path / "out"), "null")
    assert values(published_df, "date_to_process") == [date.today() - timedelta(days=1)]
