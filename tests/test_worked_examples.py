"""Check each report against hand-computed results for boundary values, ties and nulls."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from playtally.registry import discover_queries
from tests.rows import (
    APP,
    DAY,
    LOOKUPS,
    make_balance,
    make_leg,
    make_round,
    a_session,
    a_snapshot,
    make_transaction,
    make_item_use,
    make_activity,
    at,
    day,
    values,
    write_tables,
)

EXAMPLES = {}
SECONDS_TO_MIDNIGHT = 12 * 3600


def example(name, columns, expected, where="true", **tables):
    EXAMPLES[name] = columns.split(), expected, where, LOOKUPS | tables


def played(*day_offsets, account=1, second=0, **overrides):
    uuid_prefix = f"{account}/{second}/{overrides}"
    return [
        make_round(f"{uuid_prefix}{n}", at(second, n), account_id=account, **overrides)
        for n in day_offsets
    ]


def seen(*day_offsets, account=1, paid=0, **overrides):
    revenue = {"lifetime_gross_revenue": None if paid is None else Decimal(paid)}
    return [
        a_snapshot(activity_dt=day(n), account_id=account, **revenue | overrides)
        for n in day_offsets
    ]


def make_balance_snapshot(account, quantity, item_name="bomb", time=at(), **overrides):
    return a_snapshot(
        make_balance(item_name, quantity, time), account_id=account, **overrides
    )


def make_room(level_number):
    return {"location": "Cove", "name": f"level_{level_number}", "order": level_number}


def make_levels(*level_numbers):
    template = LOOKUPS["levels"][0]
    return [
        template | {"room_name": f"level_{n}", "order_num": n} for n in level_numbers
    ]


def barred(account, family):
    return {"account_id": account, "application_family": family}


def make_attempts(level, wins, total=20):
    outcomes = ["win"] * wins + [None] * (total - wins)
    return [
        make_round(f"{level}/{n}", room_stc=make_room(level), round_result_cd=outcome)
        for n, outcome in enumerate(outcomes)
    ]


def item(code, item_class=None, priority=None, app=APP):
    columns = "application_cd", "resource_cd", "resource_group_type_cd", "priority"
    return dict(zip(columns, (app, code, item_class, priority)))


def uses(day_offset, count, **overrides):
    return make_activity(
        *[make_item_use(at(days=day_offset))] * count,
        activity_dt=day(day_offset),
        **overrides,
    )


LOST = {"round_result_cd": "lose"}

# Balances and revenue.
example(
    "item_balance_report",
    "account_id payer_desc vip_nd level_bucket_desc balance_qty",
    [
        (None, "Non-Payer", 0, "Others", None),
        (1, "Payer", 1, "Levels 1 - 60", 1),
        (2, None, 0, "Levels 61 - 120", 2),
        (3, "Non-Payer", 0, "Levels 5000+", 3),
    ],
    account_activity=[
        make_balance_snapshot(None, None, max_level_cd=None),
        make_balance_snapshot(
            1,
            1,
            payer_ind=1,
            max_level_cd=60,
            lifetime_gross_revenue=Decimal("499.995"),
        ),
        make_balance_snapshot(
            2,
            2,
            payer_ind=-1,
            max_level_cd=61,
            lifetime_gross_revenue=Decimal("499.9949"),
        ),
        make_balance_snapshot(
            3, 3, time=at(days=-89), activity_dt=day(-89), max_level_cd=5001
        ),
        make_balance_snapshot(4, 4, time=at(days=-90), activity_dt=day(-90)),
        make_balance_snapshot(5, 5, time=at(SECONDS_TO_MIDNIGHT)),
        make_balance_snapshot(6, 6),
        make_balance_snapshot(7, 7, application_family_name="Game 1 "),
    ],
    blacklist=[barred(6, "mahjong"), barred(1, "Game 1"), barred(None, "MAHJONG")],
)
example(
    "balance_by_segment",
    "resource_cd accounts total_qty max_qty median_qty",
    [("BOMB", 2, 7, 9, -2)],
    account_activity=[
        make_balance_snapshot(1, 3),
        make_balance_snapshot(1, 9, " Bomb"),
        make_balance_snapshot(2, -2),
        make_balance_snapshot(None, 50),
    ],
)
example(
    "daily_item_supply",
    "calendar_dt supply_qty holders",
    [(day(-1), 0, 0), (DAY, 5, 1), (day(1), 3, 1)],
    account_activity=[
        make_balance_snapshot(1, 3),
        make_balance_snapshot(1, 5),
        make_balance_snapshot(2, -2, time=at(SECONDS_TO_MIDNIGHT)),
        *seen(-1, 1),
    ],
)
example(
    "item_hoarders",
    "account_id median_qty supply_share",
    [(4, 2, 20 / 44)],
    account_activity=[
        make_balance_snapshot(n, quantity)
        for n, quantity in enumerate([1, 2, 2, 19, 20, 0, 99])
    ],
    blacklist=[barred(6, "game 1")],
)
example(
    "coins_before_round",
    "round_uuid coins",
    [("at", 8), ("before", None), ("nobody", None)],
    rounds=[
        make_round("at"),
        make_round("before", at(-1)),
        make_round("nobody", account_id=None),
    ],
    account_activity=[
        make_balance_snapshot(1, 5, "coins"),
        make_balance_snapshot(1, 8, " Coins"),
        make_balance_snapshot(None, 1, "coins"),
    ],
)
example(
    "daily_revenue",
    "activity_dt paying_accounts first_time_payers revenue refunds",
    [(DAY, 0, 0, 0, 0), (day(1), 0, 0, 0, 5), (day(2), 2, 1, 5, 0)],
    account_activity=[*seen(0), *seen(1, paid=None), *seen(2, paid=3)]
    + [*seen(0, account=2, paid=5), *seen(1, account=2), *seen(2, account=2, paid=2)],
)
example(
    "lapsed_payers",
    "account_id silent_days vip_nd revenue_rank",
    [(1, 7, 1, 1), (2, 8, 1, 2)],
    account_activity=[*seen(0, paid="499.995"), *seen(-1, account=2, paid=500)]
    + [
        *seen(1, account=3, paid=9),
        *seen(0, account=4, paid="0.004"),
        *seen(7, account=None),
    ],
)
example(
    "cohort_lifetime_value",
    "age_days cohort_size payers vips revenue added_revenue",
    [
        (0, 2, 1, 0, 5, 0),
        (1, 2, 1, 0, 5, 0),
        (2, 2, 2, 1, 505, 500),
        (3, 2, 2, 1, 505, 500),
    ],
    account_activity=[*seen(0, paid=5), *seen(1, paid=2), *seen(3, account=None)]
    + [*seen(0, account=2, paid=-1), *seen(2, account=2, paid=500)],
)
example(
    "account_day_mart",
    "activity_dt total_rounds sessions coins_spent is_payer feeds",
    [
        (DAY, 1, 1, 1, False, "rounds,sessions,game_activity"),
        (day(1), 0, 0, 0, True, "game_activity,account_activity"),
    ],
    rounds=played(0, 0) + played(2, application_cd=9999),
    sessions=[a_session(), a_session(end=None)],
    game_activity=[*[make_activity(make_item_use(at(), " coins"))] * 2, uses(1, 0)],
    account_activity=seen(1, payer_ind=1) + seen(1),
)

# Audience.
example(
    "game_dau",
    "round_start_dt dau",
    [(DAY, 2), (day(1), 0)],
    rounds=[
        *played(0),
        *played(0, second=9),
        *played(0, account=2, application_family_name="x"),
    ]
    + [*played(1, account=None), *played(2, application_cd=9999)],
)
example(
    "player_lifecycle",
    "calendar_dt new_players continuing_players returned_players lost_players live_players",
    [
        (DAY, 1, 0, 0, 0, 1),
        (day(7), 0, 1, 0, 0, 1),
        (day(14), 0, 0, 0, 1, 0),
        (day(15), 0, 0, 1, 0, 1),
    ],
    where=f"datediff(calendar_dt, '{DAY}') IN (0, 7, 14, 15)",
    rounds=played(0, 7, 15),
)
example(
    "rolling_active_players",
    "calendar_dt dau wau mau stickiness",
    [
        (day(6), 0, 1, 1, 0),
        (day(7), 0, 0, 1, 0),
        (day(27), 0, 0, 1, 0),
        (day(28), 0, 0, 0, None),
    ],
    where=f"datediff(calendar_dt, '{DAY}') IN (6, 7, 27, 28)",
    account_activity=seen(0, 0) + seen(28, account=None),
)
example(
    "retention_cohorts",
    "day_offset cohort_size retained retained_later",
    [(1, 2, 1, 2), (3, 2, 1, 1)],
    account_activity=seen(0, 1) + seen(0, 3, account=2),
)
example(
    "player_survival",
    "lifetime_days at_risk churned censored survival",
    [(0, 2, 1, 0, 0.5), (8, 1, 0, 1, 0.5)],
    account_activity=seen(0, 8) + seen(0, 7, 8, account=2),
)
example(
    "segment_history",
    "valid_from valid_to level_band active_days",
    [(DAY, day(6), 1, 2), (day(6), day(7), 2, 1), (day(7), None, None, 2)],
    account_activity=seen(0, 5, 6, max_level_cd=60)
    + seen(6, max_level_cd=61)
    + seen(7, 8, max_level_cd=None),
)

# Levels.
example(
    "level_difficulty",
    "total_rounds wins mean_attempts_to_win median_attempts_to_win close_wins",
    [(4, 3, 2.5, 1, 1)],
    rounds=[
        *[make_round("a")] * 2,
        make_round("b", attempt_num=4, round_moves_stc={"remaining": 3}),
        make_round("c", attempt_num=200, round_moves_stc={"remaining": -1}),
        make_round("d", round_result_cd="WIN"),
    ],
)
example(
    "difficulty_spikes",
    "room_order nearby_rounds is_spike",
    [(1, 20, False), (6, 20, False), (12, 20, True), (17, 20, False)],
    rounds=make_attempts(1, 10)
    + make_attempts(6, 15)
    + make_attempts(12, 9)
    + make_attempts(17, 15),
    levels=make_levels(1, 6, 12, 17),
)
example(
    "level_funnel",
    "room_order reached stopped lapsed stop_rate",
    [(1, 3, 1, 0, 1 / 3), (2, 2, 2, 1, 1), (3, 0, 0, 0, None)],
    rounds=played(0, room_stc=make_room(2))
    + played(1, account=2, room_stc=make_room(2))
    + played(7, account=3),
    levels=make_levels(1, 2, 3),
)
example(
    "level_first_clear",
    "cleared_dttm rounds_needed days_needed play_ms",
    [(at(days=1), 2, 2, 10_000)],
    rounds=played(0, round_seconds_qty=-5, **LOST) + played(1, 1, 2),
)
example(
    "level_churn_reach",
    "room_name steps churn_steps churn_within_10",
    [("LEVEL_1", 3, 1, 1 - 2 / 3**10), ("LEVEL_2", 1, 1, 1)],
    rounds=[
        *played(0),
        *played(0, second=1, room_stc=make_room(2)),
        *played(1, account=2),
    ]
    + played(1, 8, account=3),
)
example(
    "fps_by_version",
    "minor total_rounds slow_share fps_ratio",
    [(9, 1, 0, None), (10, 1, 1, 0.5)],
    rounds=[
        make_round(
            "a",
            application_version_val="1.9",
            round_end_map={"avg_fps": "30", "fps": "1"},
        ),
        make_round(
            "b",
            application_version_val="1.10.2",
            round_end_map={"avg_fps": None, "fps": "15"},
        ),
        make_round(
            "c",
            application_version_val="1.10",
            round_end_map={"avg_fps": "58,4", "fps": "9"},
        ),
        make_round("d", application_version_val="7", round_end_map={"fps": "60"}),
    ],
)
example(
    "move_clear_profile",
    "move_number total_rounds mean_cleared mean_cleared_so_far",
    [(1, 2, 5, 5), (2, 1, 4, 7)],
    rounds=[
        make_round(
            text, application_family_name="game 2", round_end_map={"exploded": text}
        )
        for text in ("[3,4]", "7", "[]", "[4,x]")
    ],
)

# Sessions.
example(
    "session_summary",
    "session_uuid session_seconds total_rounds wins seconds_to_first_round last_result_cd",
    [("s", 150, 3, 2, -5, "lose"), ("t", None, 0, 0, None, None)],
    sessions=[
        a_session(),
        a_session(end=at(150)),
        a_session(end=at(-1), session_uuid="t"),
    ],
    rounds=[
        make_round("a", at(-5)),
        make_round("b", at(10)),
        make_round("c", at(10), **LOST),
    ],
)
example(
    "round_pacing",
    "round_result_cd session_ends retries moves_on median_pause_seconds",
    [("lose", 0, 1, 1, 5), ("win", 1, 0, 0, None)],
    rounds=[
        make_round("a", **LOST),
        make_round("b", at(15), **LOST),
        make_round("c", at(20), room_stc=make_room(2)),
    ],
)
example(
    "daily_play_time",
    "calendar_dt play_seconds stretches longest_seconds",
    [(DAY, 110, 2, 100), (day(1), 30, 1, 30)],
    sessions=[
        a_session(at(start), at(end))
        for start, end in [
            (0, 10),
            (SECONDS_TO_MIDNIGHT - 100, SECONDS_TO_MIDNIGHT - 9),
            (SECONDS_TO_MIDNIGHT - 9, SECONDS_TO_MIDNIGHT + 30),
        ]
    ],
)
example(
    "peak_concurrency",
    "peak_dttm peak_sessions",
    [(at(0), 1), (at(3700), 2), (at(7200), 1)],
    sessions=[
        a_session(at(start), at(end), session_uuid=str(start))
        for start, end in [(0, 10), (10, 10_800), (3700, 3800)]
    ],
)

# Abuse.
example(
    "suspected_bots",
    "account_id peak_rounds blacklisted",
    [(599, 20, True)],
    rounds=[
        make_round(f"{last_second}/{second}", at(second), account_id=last_second)
        for last_second in (599, 600)
        for second in [*range(0, 190, 10), last_second]
    ],
    blacklist=[barred(599, None)],
)
example(
    "linked_accounts",
    "account_id group_id group_size blacklisted_accounts",
    [(1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 1)],
    sessions=[
        a_session(account_id=account, session_uuid=uuid)
        for account, uuid in [(1, "s"), (2, "s"), (2, "t"), (4, "S"), (None, "S")]
    ],
    rounds=played(0, account=3, session_uuid="t"),
    blacklist=[barred(3, "a"), barred(3, "b")],
)
example(
    "balance_reconciliation",
    "balance_dttm balance_change ledger_change unexplained_qty",
    [(at(20), 5, 0, 5)],
    account_activity=[
        make_balance_snapshot(1, 5),
        make_balance_snapshot(1, 4, time=at(10)),
        make_balance_snapshot(1, 9, time=at(20)),
    ],
    game_activity=[
        make_activity(
            make_item_use(at(0)),
            make_item_use(at(10)),
            make_transaction(at(15), make_leg("bomb", 5, usage="immediate")),
        )
    ]
    * 2,
)

# Churn history.
example(
    "player_day_churn",
    "round_start_dt total_rounds days_between churned_d07 observable",
    [(DAY, 1, 7, 0, True), (day(7), 1, 8, 1, True), (day(15), 1, 1, 0, False)],
    rounds=played(0, 0, 7, 15),
)
example(
    "churn_hotspot_levels",
    "room_name level_rank player_days churned churned_after_win",
    [("LEVEL_1", 1, 2, 1, 1), ("LEVEL_2", 2, 1, 1, 0)],
    rounds=[
        *played(0),
        *played(0, second=1, room_stc=make_room(2), **LOST),
        *played(0, account=2),
    ]
    + played(7, account=3),
)
example(
    "churn_horizons",
    "horizon_days dau churned",
    [(1, 2, 2), (3, 2, 1)],
    rounds=played(0, 3) + played(0, account=2),
)
example(
    "churn_segment_cube",
    "rolled_up market_cd player_days churned",
    [(11, None, 1, 1), (11, "ios", 1, 0), (15, None, 2, 1)],
    where="rolled_up IN (11, 15)",
    rounds=played(0, 7) + played(0, account=2, market_cd=None),
)
example(
    "churn_by_losing_streak",
    "losing_streak player_days churned",
    [(0, 1, 0), (1, 1, 0), (2, 1, 1)],
    rounds=played(0, 10) + played(1, **LOST) + played(2, 2, round_result_cd=None),
)
example(
    "cross_game_migration",
    "to_application_cd moves first_time_moves churned",
    [(2222, 2, 1, 3)],
    where=f"from_application_cd = {APP}",
    rounds=[
        row
        for account, other_game_days in [(1, [7]), (2, [8]), (3, [0, 1])]
        for row in played(0, account=account)
        + played(*other_game_days, account=account, application_cd=2222)
    ],
)
example(
    "churn_change_drivers",
    "segment earlier_dau later_dau mix_effect rate_effect",
    [(None, 0, 1, 0.5, 0), ("ios", 1, 1, -0.25, 0.75)],
    where="dimension = 'market_cd'",
    rounds=played(-21, -14, -13)
    + played(-7, account=2, market_cd=None)
    + played(-6, account=3),
)

# Data quality.
example(
    "level_lookup_audit",
    "room_name lookup_rows total_rounds order_mismatches status",
    [
        ("LEVEL_1", 1, 2, 1, "ok"),
        ("LEVEL_2", 2, 0, 0, "repeated"),
        ("LEVEL_3", 1, 0, 0, "unplayed"),
        ("LEVEL_4", 0, 1, 0, "missing"),
    ],
    rounds=played(0, 0)
    + played(0, room_stc=make_room(1) | {"order": 9})
    + played(0, room_stc=make_room(4)),
    levels=make_levels(1, 2, 2, 3),
)
example(
    "session_coverage",
    "status round_share",
    [
        (status, 0.2)
        for status in "matched no_key no_session other_date other_family".split()
    ],
    rounds=[
        make_round(str(account), account_id=account) for account in (1, 2, 3, 4, None)
    ],
    sessions=[
        *[a_session(application_cd=2222)] * 2,
        a_session(at(days=-1), account_id=2),
        a_session(account_id=3, application_family_name=None),
    ],
)
example(
    "uncatalogued_items",
    "resource_cd legs accounts",
    [("BOMB\t", 2, 1)],
    game_activity=[
        make_activity(
            make_item_use(at(), " bomb "), *[make_item_use(at(), "bomb\t")] * 2
        )
    ]
    * 2,
)
example(
    "end_map_profile",
    "entries null_values number_values list_values other_values max_length coverage",
    [(5, 1, 1, 1, 2, 6, 5 / 6)],
    rounds=[
        make_round(str(v), round_end_map={"k": v})
        for v in (None, "-1.5", "[3, 4]", "[]", "")
    ]
    + [make_round("no map", round_end_map=None)],
)
example(
    "arrival_lag_profile",
    "days_late total_rounds extra_copies complete_share",
    [(0, 1, 0, 0.5), (1, 1, 2, 1)],
    rounds=played(0, received_dttm=at(days=-2))
    + played(0, 0, 0, received_dttm=at(SECONDS_TO_MIDNIGHT)),
)
example(
    "attempt_outlier_audit",
    "round_uuid observed_attempt previous_attempt_num",
    [("b", 2, 199), ("d", 4, None)],
    rounds=[
        make_round(uuid, attempt_num=n)
        for uuid, n in zip("aabcd", (199, 199, 200, None, 3000))
    ],
)

# Items.
example(
    "item_catalog",
    "resource_cd resource_group_type_cd",
    [
        (None, "OTHERS"),
        ("BY CLASS", "ZED"),
        ("BY NAME", ""),
        ("BY PRIORITY", "POWER_UP"),
        ("HEART_LIFE", "LIVE"),
        ("PLUS5MOVE", "EXTRA MOVES"),
        ("PLUS6MOVE", "BOOST"),
        ("PLUS7MOVES", "EXTRA_MOVE"),
    ],
    game_resources=[
        *[
            item("by priority", "a"),
            item(" By Priority", priority=9),
            item("by priority", "b", 10),
        ],
        *[
            item("by class"),
            item("by class", " zed "),
            item("by name", "a"),
            item("by name", ""),
        ],
        *[
            item(None),
            item("heart_life"),
            item("plus5move", "boost"),
            item("plus7moves"),
        ],
        item("plus6move", "boost", app=5555),
    ],
)
example(
    "item_net_flow",
    "activity_dt resource_cd credits debits net_flow",
    [(DAY, "BOMB", -3, 2, -5)],
    game_activity=[
        make_activity(
            *[make_item_use(at())] * 2,
            make_transaction(
                at(days=1), make_leg(" Bomb", -3, None), make_leg(None, 9)
            ),
        )
    ]
    * 2,
)
example(
    "economy_sources_sinks",
    "activity_dt debits accounts net_to_date",
    [(DAY, 2, 1, -2), (day(3), 1, 0, -3)],
    game_activity=[uses(0, 2), uses(0, 2), uses(3, 1, account_id=None)],
)
example(
    "live_event_item_lift",
    "event_player_days baseline_player_days event_debits baseline_debits lift",
    [(1, 2, 3, 1, 6)],
    live_events=[
        {"live_event_id": 1, "application_cd": APP, "start_dt": DAY, "end_dt": day(1)}
    ],
    game_activity=[uses(-8, 9), uses(-7, 1), uses(-1, 0), uses(1, 3), uses(2, 9)],
)
example(
    "item_win_lift",
    "aided_rounds win_rate expected_win_rate lift",
    [(1, 1, 0.5, 2)],
    rounds=[
        make_round("aided"),
        make_round("at its edges", at(20), **LOST),
        make_round("alone", at(40)),
    ],
    game_activity=[
        make_activity(*(make_item_use(at(second)) for second in (4, 5, 20, 30)))
    ],
)
example(
    "excessive_item_use",
    "account_id uses baseline_days baseline_uses",
    [(4, 4, 3, 3)],
    game_activity=[
        uses(day_offset, count, account_id=uses_today)
        for uses_today in (3, 4)
        for day_offset, count in [(-15, 2), (-14, 2), (-2, 0), (-1, 1), (0, uses_today)]
    ],
)
example(
    "item_class_by_moment",
    "resource_group_type_cd in_level_uses in_session_uses outside_uses",
    [("POWER_UP", 1, 3, 2)],
    rounds=played(0),
    sessions=[a_session()],
    game_activity=[
        make_activity(
            make_item_use(None), *(make_item_use(at(n)) for n in (0, 5, 10, 100, 101))
        )
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        columns, _, where, tables = EXAMPLES[name]
        report_df = discover_queries()[name](
            spark, write_tables(base_dir / name, **tables)
        )
        return values(report_df.filter(where), *columns)

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    assert results[name].result() == [
        tuple(map(approx_if_float, row)) for row in EXAMPLES[name][1]
    ]
