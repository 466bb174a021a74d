"""Example-based tests for item consumption, holding time, bundles and valuation."""

import random
from collections import deque

import pytest

from playtally.entities.transactions import item_uses
from playtally.plans.items.bundles import item_bundles
from playtally.plans.items.flows import item_holding_time
from playtally.plans.items.valuation import item_coin_value
from tests.rows import (
    make_leg,
    make_transaction,
    make_item_use,
    make_activity,
    at,
    make_df,
    values,
)


def make_activity_df(spark, *transactions):
    return make_df(spark, "game_activity", [make_activity(*transactions)])


@pytest.mark.parametrize(
    ("legs", "consumed"),
    [
        ([("coins", 0, 10), ("bomb", 1, 0, "IMMEDIATE")], ["BOMB"]),
        (
            [("bomb", 1, 0, "IMMEDIATE"), ("hammer", 1, 0), ("kite", 0, 1)],
            ["BOMB", "HAMMER"],
        ),
        ([("coins", 0, 10), ("bomb", 1, 0)], []),
        ([("bomb", 0, 3), (" Bomb", 0, 1)], ["BOMB", "BOMB"]),
        ([("bomb", 1, 0, "immediate")], []),
        ([("bomb", 1, 0, None), ("kite", 0, 1)], ["KITE"]),
        ([("bomb", None, 1), (None, 0, 1)], []),
        ([], []),
    ],
)
def test_item_uses_extracts_consumed_items(spark, legs, consumed):
    transaction = make_transaction(at(), *(make_leg(*leg) for leg in legs))
    assert (
        values(item_uses(make_activity_df(spark, transaction)), "resource_cd")
        == consumed
    )


def test_holding_time_matches_per_unit_fifo_simulation(spark):
    rng = random.Random(11)
    movements = [
        (hour, rng.choice([0, 0, 1, 4]), rng.choice([0, 1, 3])) for hour in range(300)
    ]
    movements.append((300, 5, 0))
    inventory = deque()
    hours_held = []
    unmatched_units = 0
    for hour, gained, spent in movements:
        inventory.extend([hour] * gained)
        unmatched_units += max(spent - len(inventory), 0)
        hours_held += [
            hour - inventory.popleft() for _ in range(min(spent, len(inventory)))
        ]

    transactions = [
        make_transaction(at(3600 * hour), make_leg("bomb", *amounts))
        for hour, *amounts in movements
    ]
    actual = item_holding_time(make_activity_df(spark, *transactions)).first()
    assert actual[2:5] == (len(hours_held), unmatched_units, len(inventory))
    assert actual.mean_hours_held == pytest.approx(sum(hours_held) / len(hours_held))


@pytest.mark.parametrize(("baskets", "bundles"), [(200, 4), (201, 0)])
def test_bundle_requires_one_percent_min_support(spark, baskets, bundles):
    basket_items = [["a", "b", "c", "a"]] * 2 + [["d"]] * (baskets - 2)
    rows = [
        make_activity(
            *(make_item_use(at(), code) for code in codes), account_id=account
        )
        for account, codes in enumerate(basket_items)
    ]
    assert (
        values(item_bundles(make_df(spark, "game_activity", rows)), "baskets")
        == [2] * bundles
    )


def collect_trade_values(spark, *trades):
    transactions = [
        make_transaction(
            at(),
            make_leg(paid_item, debits=price),
            make_leg(bought_item, credits=units),
        )
        for price, paid_item, units, bought_item in trades
    ]
    valuation_df = item_coin_value(make_activity_df(spark, *transactions))
    return values(valuation_df, "resource_cd", "coin_value", "min_trades")


def test_valuation_uses_longer_trade_path_when_cheaper(spark):
    trades = [
        (100, "coins", 1, "gem"),
        (10, "coins", 1, "shard"),
        (3, "shard", 1, "gem"),
    ]
    unreachable_trade = (1, "relic", 1, "crown")
    assert collect_trade_values(spark, *trades, unreachable_trade) == [
        ("GEM", 30, 1),
        ("SHARD", 10, 1),
    ]


def test_arbitrage_cycle_terminates_at_max_path_length(spark):
    cyclic_trades = [
        (8, "coins", 1, "a"),
        (1, "a", 2, "b"),
        (1, "b", 2, "a"),
        (1, "a", 1, "c"),
    ]
    assert collect_trade_values(spark, *cyclic_trades) == [
        ("A", 2, 1),
        ("B", 4, 2),
        ("C", 8, 2),
    ]
