"""Generate random edge-case telemetry. Invalid values are synthetic and intentional.

Account IDs have low cardinality and timestamps are coarse-grained, so ties, overlaps and exact
boundaries are common. Every nullable field includes some nulls, and some rows are duplicated.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.rows import day

APPS = [1111, 1111, 1111, 2222, 5555, 9999]
FAMILIES = [
    "Game 1",
    "GAME 1",
    "game 1",
    "Game 1 ",
    "Game 2",
    "Game 3",
    "Game 4",
    "Mahjong",
]
COINS = ["coins", " Coins ", "coins\t"]
CODES = [*COINS, "bomb", "BOMB ", "éclair", "life", "heart", "plus_5_moves", ""]
ROOMS = ["level_1", "LEVEL_1", "level_2", "level_3", "nível_4", "level_5 ", "", " "]
LOCATIONS = ["Cove", "cove", "Cove", "Тихий", ""]
INVALID_NUMBERS = ["", "n/a", "58,4", "NaN", "Infinity", "1e999"]
NUMBERS = ["58.5", "29", "30", "0", "-1", *INVALID_NUMBERS, "7\n", " 4 "]
LISTS = [
    "[3,4]",
    "[3, 4, 5]",
    "7",
    "[]",
    "[4,x,3]",
    "[3,5,",
    "[-2,1]",
    "[1.5]",
    "[[8]]",
    "[1,2]\n",
]
REVENUES = ["0", "0", "0", "-5", "0.004", "0.99", "499.994", "499.995", "500", "900"]
HOT_ACCOUNT_ID = 1


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def pick(self, options):
        return self.maybe(self.choice(options))

    def several(self, factory, max_length):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_length))]
        )

    def account(self):
        return self.maybe(
            self.choice([HOT_ACCOUNT_ID, self.randint(2, 4), self.randint(5, 40)])
        )

    def date(self):
        return day(self.choice([0, 0, self.randint(-1, 3), self.randint(-45, 3)]))

    def time(self, date):
        """Return a timestamp early or late in the day, within 1 microsecond of a 5-minute mark."""
        intervals = [self.randint(1, 16), self.randint(1, 16), self.randint(282, 287)]
        minutes = 5 * self.choice(intervals)
        jitter = self.choice([0, 0, 0, 0, 1, -1])
        return datetime(*date.timetuple()[:3]) + timedelta(
            minutes=minutes, microseconds=jitter
        )

    def end(self, start, minutes):
        return self.maybe(start + timedelta(minutes=self.choice(minutes)))

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_round(rng, index):
    start = rng.time(rng.date())
    statistics = {
        **{
            key: rng.pick(NUMBERS)
            for key in ("explosiveness", "pieces_cleared", "shuffle")
        },
        **{key: rng.pick(NUMBERS[:5] * 3 + NUMBERS) for key in ("avg_fps", "fps")},
        **{key: rng.pick(LISTS) for key in ("exploded", "items_cleared_per_move")},
    }
    room = {
        "location": rng.pick(LOCATIONS),
        "name": rng.pick(ROOMS),
        "order": rng.pick([1, 2, 9]),
    }
    moves = {
        "remaining": rng.pick([-1, 0, 2, 3, 5, 10, 11]),
        "used": rng.pick([-1, 9, 2**31 - 1]),
    }
    return {
        "round_uuid": f"{rng.getrandbits(16):x}-{index}",
        "application_cd": rng.choice(APPS),
        "application_family_name": rng.pick(FAMILIES),
        "market_cd": rng.pick(["ios", "android"]),
        "account_id": rng.account(),
        "payer_ind": rng.pick([0, 1]),
        "application_version_val": rng.pick(
            ["1.9.1", "1.10.0", "1.10", "01.9", "7", "", "2.x.1"]
        ),
        "session_uuid": rng.pick(["a", "b", "c", f"own-{rng.randint(0, 900)}"]),
        "round_start_dt": start.date(),
        "round_start_dttm": start,
        "round_end_dttm": rng.end(start, [-5, 0, 1, 5, 5, 5, 10, 10, 15, 360, 365]),
        "round_result_cd": rng.pick(["win", "win", "WIN", "lose", "quit"]),
        "attempt_num": rng.pick([-1, 0, 1, 2, 199, 200, 3001]),
        "room_stc": rng.maybe(room),
        "round_moves_stc": rng.maybe(moves),
        "round_end_map": rng.maybe(
            {k: v for k, v in statistics.items() if rng.random() < 0.7}
        ),
        "round_seconds_qty": rng.pick([-30, 0, 30, 9999, 10_000, 90_030, 100_000]),
        "received_dttm": start
        + timedelta(minutes=rng.choice([-90, 1, 1, 120, 121, 1440, 9000])),
    }


def _generate_session(rng):
    start = rng.time(rng.date())
    return {
        "session_uuid": rng.choice(["a", "b", "c", f"own-{rng.randint(0, 900)}"]),
        "application_cd": rng.choice(APPS),
        "application_family_name": rng.pick(FAMILIES),
        "account_id": rng.account(),
        "session_dt": start.date(),
        "session_start_dttm": start,
        "session_end_dttm": rng.end(
            start, [-5, 0, 5, 5, 5, 10, 10, 10, 20, 30, 30, 60, 3000]
        ),
    }


def _generate_activity(rng):
    date = rng.date()

    def generate_leg():
        amounts = [(0, 1), (0, 1), (0, 7), (1, 0), (3, 0), (2, 2), (-1, 0), (0, -2)]
        credits, debits = rng.choice(amounts)
        return {
            "resourceId": rng.pick(CODES),
            "credits": rng.maybe(credits),
            "debits": rng.maybe(debits),
            "group": rng.maybe(
                {"usage": rng.pick(["STORED"] * 3 + ["IMMEDIATE", "immediate"])}
            ),
        }

    def generate_transaction():
        return {
            "action": rng.pick(["use", "USE", "BuyWithGameCurrency", " use", "earn"]),
            "dateTime": rng.maybe(rng.time(date + timedelta(days=rng.random() < 0.1))),
            "actions": rng.several(generate_leg, 3),
        }

    return {
        "application_cd": rng.choice(APPS),
        "account_id": rng.account(),
        "activity_dt": date,
        "resource_action_lst": rng.several(generate_transaction, 5),
    }


def _generate_snapshot(rng):
    date = rng.choice([rng.date(), rng.date(), day(rng.randint(-92, -87))])

    def generate_balance():
        group = {
            "name": rng.pick(CODES),
            "type": rng.pick(["aid"]),
            "usage": rng.pick(["x"]),
        }
        return {
            "group": rng.maybe(group),
            "balance": rng.pick([-3, 0, 1, 2, 2, 19, 20, 10**12]),
            "dateTime": rng.maybe(
                rng.time(date + timedelta(days=rng.choice([0, 0, 1, -9])))
            ),
        }

    return {
        "activity_dt": date,
        "account_id": rng.account(),
        "payer_ind": rng.pick([0, 0, 1, -1]),
        "application_family_name": rng.pick(FAMILIES),
        "application_version_val": rng.pick(["1.9.1", ""]),
        "market_cd": rng.pick(["ios"]),
        "country_stc": rng.maybe({"name": rng.pick(["Peru", "Åland", ""])}),
        "max_level_cd": rng.pick([-1, 0, 1, 60, 61, 180, 181, 2000, 5000, 5001]),
        "lifetime_gross_revenue": rng.maybe(Decimal(rng.choice(REVENUES))),
        "balance_lst": rng.several(generate_balance, 4),
    }


def _generate_lookups(rng):
    def generate_level():
        return {
            "room_name": rng.pick(ROOMS),
            "location_name": rng.pick(LOCATIONS),
            "order_num": rng.pick([0, 1, 2, 3, 6, 7, 8, 100_000, 100_001]),
        }

    def generate_resource():
        return {
            "resource_cd": rng.pick(CODES),
            "resource_group_type_cd": rng.choice(
                [None, None, "booster", " Lives ", ""]
            ),
            "priority": rng.choice([None, 1, 1, 2]),
        }

    def generate_app_rows(factory, count):
        rows = [{"application_cd": rng.choice(APPS)} | factory() for _ in range(count)]
        return rng.with_repeats(rows)

    games = [
        (1111, "Game 1"),
        (1111, "GAME 1"),
        (1111, "Game 2"),
        (2222, "game 2"),
        (5555, None),
    ]
    banned = [
        (2, "Mahjong"),
        (2, "mahjong"),
        (3, "game 1"),
        (None, "Mahjong"),
        (7, None),
        (99, ""),
    ]
    return {
        "levels": generate_app_rows(generate_level, 50),
        "game_resources": generate_app_rows(generate_resource, 40),
        "games": [
            {"application_cd": app, "application_family_name": name}
            for app, name in games
        ],
        "blacklist": [
            {"account_id": id_, "application_family": name} for id_, name in banned
        ],
        "live_events": [
            {
                "live_event_id": event_id,
                "application_cd": rng.choice(APPS),
                "start_dt": day(start := rng.randint(-50, 6)),
                "end_dt": day(start + rng.randint(-2, 6)),
            }
            for event_id in range(25)
        ],
    }


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    return _generate_lookups(rng) | {
        "rounds": rng.with_repeats(
            [_generate_round(rng, index) for index in range(2000)]
        ),
        "sessions": rng.with_repeats([_generate_session(rng) for _ in range(700)]),
        "game_activity": rng.with_repeats(
            [_generate_activity(rng) for _ in range(700)]
        ),
        "account_activity": rng.with_repeats(
            [_generate_snapshot(rng) for _ in range(1200)]
        ),
    }
