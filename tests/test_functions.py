"""Edge case tests for the column functions, with ANSI mode on and off."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playtally.dates import resolve_process_date, resolve_today
from playtally.functions import items, rounds, segments, text, timestamps
from playtally.functions.conditions import ratio


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that checks a column function against (*inputs, expected) tuples."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, input_types, cases):
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(input_types)
        )
        input_df = spark.createDataFrame(
            [case[:-1] for case in cases], schema
        ).coalesce(1)
        results = input_df.select(column_fn(*map(F.col, input_df.columns))).collect()
        assert [row[0] for row in results] == [case[-1] for case in cases]

    return assert_cases


def test_normalize_code_trims_spaces_but_not_tabs(check):
    check(
        text.normalize_code,
        ["string"],
        [(" éclair ", "ÉCLAIR"), ("a\t", "A\t"), (None, None)],
    )


def test_short_version(check):
    check(
        text.short_version,
        ["string"],
        [("1.20.3-beta.2", "1.20"), ("7", "7"), ("", "")],
    )


def test_only_finite_decimal_numbers_parse(check):
    invalid_values = [
        "",
        "n/a",
        "58,4",
        "NaN",
        "Infinity",
        "1e999",
        "3d",
        "0x1p3",
        None,
    ]
    cases = [
        ("58.5", 58.5),
        (" -1 ", -1.0),
        ("1e2", 100.0),
        *((value, None) for value in invalid_values),
    ]
    check(text.finite_number, ["string"], cases)


def test_sum_serialized_list(check):
    long_list = "[" + ", ".join(["2"] * 50_000) + "]"
    invalid_values = ["[]", "[1,x]", "[3,5,", "[6,,4]", "[1.5]", None]
    cases = [("[1, 2,3]", 6), ("7", 7), ("[2147483647,1]", 2**31), (long_list, 100_000)]
    check(
        text.sum_serialized_list,
        ["string"],
        cases + [(value, None) for value in invalid_values],
    )


def test_moves_bucket(check):
    cases = [
        (None, "Not Informed"),
        (0, "0"),
        (3, "3"),
        (4, "4-5"),
        (5, "4-5"),
        (6, "6-10"),
    ]
    check(
        rounds.moves_bucket, ["int"], [*cases, (10, "6-10"), (11, "11+"), (-1, "11+")]
    )


def test_content_class_variants_differ_only_below_main_content_range(check):
    main, side = "Main Content", "Side Content"
    shared_cases = [(1, main), (100000, main), (100001, side), (None, side)]
    check(rounds.content_class, ["int"], [*shared_cases, (0, side)])
    check(rounds.dashboard_content_class, ["int"], [*shared_cases, (0, None)])


def test_attempts_to_win(check):
    cases = [
        ("win", 199, 199),
        ("win", 200, 0),
        ("WIN", 3, 0),
        ("win", None, 0),
        (None, 3, 0),
    ]
    check(rounds.attempts_to_win, ["string", "int"], cases)


def test_items_cleared_uses_family_specific_statistic(check):
    stats = {
        "explosiveness": "1",
        "exploded": "[1,1]",
        "items_cleared_per_move": "[1, 2]",
        "pieces_cleared": "4",
    }
    expected_by_family = {
        "game 1": 1,
        "Game 2": 2,
        "GAME 3": 3,
        "Game 4": 4,
        "Game 5": None,
        "Game 1 ": None,
    }
    cases = [(family, stats, cleared) for family, cleared in expected_by_family.items()]
    check(
        rounds.items_cleared,
        ["string", "map<string,string>"],
        [*cases, ("Game 2", None, None)],
    )


def test_malformed_statistics_return_null_instead_of_fallback(check):
    fps_cases = [
        ({"avg_fps": "50", "fps": "1"}, 50),
        ({"avg_fps": None, "fps": "1"}, 1),
    ]
    check(
        rounds.mean_fps,
        ["map<string,string>"],
        [*fps_cases, ({"avg_fps": "n/a", "fps": "1"}, None)],
    )
    reshuffle_cases = [
        ({}, 0),
        (None, 0),
        ({"shuffle": "2"}, 2),
        ({"shuffle": "true"}, None),
    ]
    check(rounds.reshuffle_count, ["map<string,string>"], reshuffle_cases)


def test_durations_round_half_away_from_zero(check):
    ties = [(60 * n + 30, (n + 1) / 1000) for n in range(0, 300_000, 997)]
    check(
        rounds.duration_minutes,
        ["long"],
        [(100_000, 1.667), (-30, -0.001), (None, None), *ties],
    )


def test_item_classes(check):
    overrides = [
        (1111, "BOOSTER", "EXTRA MOVES"),
        (5555, "BOOSTER", "BOOSTER"),
        (1111, None, None),
    ]
    cases = [
        (app, "PLUS_5_MOVES", item_class, expected)
        for app, item_class, expected in overrides
    ]
    check(items.override_item_class, ["long", "string", "string"], cases)
    inferred = {
        "PLUS_5_MOVES": "EXTRA_MOVE",
        "HEART_LIFE": "LIVE",
        "HEART": "OTHERS",
        "": "POWER_UP",
    }
    check(items.infer_item_class, ["string"], [*inferred.items(), (None, "OTHERS")])


def test_segments(check):
    vip_cases = [(Decimal("499.995"), True), (Decimal("499.994"), False), (None, False)]
    check(segments.is_vip, ["decimal(18,4)"], vip_cases)
    check(segments.payer_label, ["int"], [(0, "Non-Payer"), (1, "Payer"), (-1, None)])
    buckets = {
        0: "No Level",
        1: "Levels 1 - 60",
        61: "Levels 61 - 120",
        5000: "Levels 4001 - 5000",
    }
    out_of_range_cases = [(5001, "Levels 5000+"), (None, "Others")]
    check(segments.level_bucket, ["int"], [*buckets.items(), *out_of_range_cases])


def test_ratio_with_zero_denominator_is_null(check):
    check(ratio, ["long", "long"], [(1, 4, 0.25), (1, 0, None)])


def test_timestamps_in_dst_gap_are_not_shifted(check):
    gap_time = datetime(2022, 3, 13, 2, 30, 0, 250_000)
    check(
        timestamps.hour_start, ["timestamp_ntz"], [(gap_time, datetime(2022, 3, 13, 2))]
    )
    across_gap_case = (datetime(2022, 3, 13, 1), gap_time + timedelta(hours=1), 9000.25)
    check(timestamps.seconds_between, ["timestamp_ntz"] * 2, [across_gap_case])


def test_unset_dates_resolve_from_system_clock():
    yesterday = date.today() - timedelta(days=1)
    assert resolve_process_date("null") == resolve_process_date(None) == yesterday
    assert resolve_today(None) == date.today()
    assert resolve_process_date("2022-08-07") == date(2022, 8, 7)
    with pytest.raises(ValueError, match="expected a date"):
        resolve_process_date("7 August")
