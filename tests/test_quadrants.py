"""Test that levels are assigned to quadrants relative to their own app, using exact fractions."""

from playtally.plans.levels import queries
from playtally.plans.levels.quadrants import level_quadrants
from playtally.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.rows import DAY, day, values

KEY_SCHEMA = (
    "application_cd long, room_order int, round_start_dt date, main_content_ind string"
)


def make_report_df(spark, measure_cols, rows):
    return spark.createDataFrame(
        rows, KEY_SCHEMA + "".join(f", {name} long" for name in measure_cols)
    )


def collect_quadrants(spark, churn_rows, dashboard_rows):
    count_cols = ["total_rounds", "in_level_rounds", "pre_level_rounds"]
    report_dfs = make_report_df(
        spark, ["dau", "d7_churned"], churn_rows
    ), make_report_df(spark, count_cols, dashboard_rows)
    return values(
        level_quadrants(*report_dfs, DAY), "application_cd", "room_order", "quadrant"
    )


def level(room_order, *measures, app=1, age=7, content="Main Content"):
    return app, room_order, day(-age), content, *measures


def test_assigns_each_quadrant_and_excludes_ineligible_rows(spark):
    churn_rows = [
        level(1, 4, 3),
        level(2, 4, 3),
        level(3, 4, 1, age=21),
        level(4, 4, 1),
    ]
    churn_rows += [level(5, 0, 9), level(6, 1, 1), level(1, 5, 5, app=2)]
    churn_rows += [
        level(4, 99, 99, age=6),
        level(4, 99, 99, age=22),
        level(4, 99, 99, content=None),
    ]
    dashboard_rows = [
        level(1, 10, 2, 3),
        level(2, 10, 1, 0),
        level(3, 10, 0, 5),
        level(4, 10, 0, 0),
    ]
    dashboard_rows += [level(5, 1, 1, 0), level(7, 1, 1, 0), level(1, 1, 1, 0, app=2)]
    assert collect_quadrants(spark, churn_rows, dashboard_rows) == [
        (1, 1, "paywall"),
        (1, 2, "blocker"),
        (1, 3, "earner"),
        (1, 4, "quiet"),
        (2, 1, "quiet"),
    ]


def test_distinguishes_rates_beyond_double_precision(spark):
    scale = 10**18
    churn_rows = [level(1, 3 * scale, scale + 1), level(2, 3 * scale, scale)]
    dashboard_rows = [level(1, 3, 1, 0), level(2, 6, 1, 1)]
    assert collect_quadrants(spark, churn_rows, dashboard_rows) == [
        (1, 1, "blocker"),
        (1, 2, "quiet"),
    ]


def test_edge_cases_match_sql_for_later_process_date(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(queries, "PINNED_PROCESS_DATE", day(7))
    sql = build_statement("level_quadrants").replace(str(day(1)), str(day(8)))
    quadrants_df = queries.level_quadrants(spark, awkward_dir)
    assert (
        assert_matches_sql(
            quadrants_df, awkward_dir, sql.replace(str(DAY), str(day(7)))
        )
        > 0
    )
