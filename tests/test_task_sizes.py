"""Jobs that sort the full history scale task count with row count without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from playtally.operators.sizing import sized_shuffles
from playtally.plans.balances.holdings import coins_before_round
from playtally.plans.gameplay import queries as gameplay
from tests.measuring import get_plan_operators
from tests.rows import (
    LOOKUPS,
    make_balance,
    make_round,
    a_session,
    a_snapshot,
    at,
    make_df,
    values,
    write_tables,
)

ACCOUNTS = range(600)
SMALL_TASK_CONF = {"spark.playtally.taskRows": "50"}


def make_one_round_per_account():
    return [make_round(str(n), account_id=n) for n in ACCOUNTS]


def get_max_partition_rows(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


def test_coin_balance_lookup_limits_partition_size(spark, configure):
    configure(SMALL_TASK_CONF)
    snapshots = [
        a_snapshot(make_balance("coins", n, at()), account_id=n) for n in ACCOUNTS
    ]
    balances_df = coins_before_round(
        make_df(spark, "rounds", make_one_round_per_account() * 2),
        make_df(spark, "account_activity", snapshots),
    )
    assert values(balances_df, "account_id", "coins") == [(n, n) for n in ACCOUNTS]
    assert get_max_partition_rows(balances_df) <= 50


def played(data_dir):
    sessions = [a_session(account_id=n) for n in ACCOUNTS]
    return write_tables(
        data_dir, rounds=make_one_round_per_account(), sessions=sessions, **LOOKUPS
    )


def test_item_attribution_limits_partition_size(spark, configure, tmp_path):
    configure(SMALL_TASK_CONF)
    attributed_df = gameplay.round_item_attribution(spark, played(tmp_path))
    assert values(attributed_df, "account_id") == list(ACCOUNTS)
    assert get_max_partition_rows(attributed_df) <= 50


def test_warehouse_backfill_scales_partitions_with_round_count(
    spark, configure, tmp_path
):
    configure(SMALL_TASK_CONF)

    def run_backfill():
        totals_df = gameplay.warehouse_backfill(spark, played(tmp_path))
        assert values(totals_df, "total_rounds", "level_players") == [(600, 600)]
        return []

    shuffles = [
        op for op in get_plan_operators(spark, run_backfill) if op.name == "Exchange"
    ]
    assert any(
        "account_id" in op.arguments and ", 12)" in op.arguments for op in shuffles
    )


def get_rows_per_planned_task(spark, configure, query, data_dir):
    """Return input rows per task for planner-inserted shuffles on account_id, and the row limit."""
    num_rows = 2 * len(ACCOUNTS)
    limit = next(
        n for n in (50, 10, 1) if num_rows / n > spark.sparkContext.defaultParallelism
    )
    configure({"spark.playtally.taskRows": str(limit)})

    def run_query():
        assert values(query(spark, played(data_dir)), "total_rounds") == [600]
        return []

    pattern = re.compile(
        r"hashpartitioning\(.*account_id.*, (\d+)\), ENSURE_REQUIREMENTS"
    )
    matches = (
        pattern.match(op.arguments.strip())
        for op in get_plan_operators(spark, run_query)
    )
    return {num_rows / int(match[1]) for match in matches if match}, limit


def test_report_backfill_sizes_join_and_aggregation_shuffles(
    spark, configure, tmp_path
):
    query = gameplay.gameplay_report_backfill
    rows_per_task, limit = get_rows_per_planned_task(spark, configure, query, tmp_path)
    assert rows_per_task == {limit}


def test_sized_shuffles_prevents_coalescing_and_restores_session_conf(spark, configure):
    configure(SMALL_TASK_CONF)
    original_conf = spark.conf.getAll
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    with pytest.raises(InterruptedError), sized_shuffles(spark, 50 * num_tasks):
        counts_df = spark.range(50 * num_tasks).groupBy(-F.col("id")).count()
        assert counts_df.rdd.getNumPartitions() == num_tasks
        raise InterruptedError
    assert spark.conf.getAll == original_conf
    with sized_shuffles(spark, 50):
        assert spark.conf.getAll == original_conf


def test_warehouse_backfill_sizes_join_and_aggregation_shuffles(
    spark, configure, tmp_path
):
    rows_per_task, limit = get_rows_per_planned_task(
        spark, configure, gameplay.warehouse_backfill, tmp_path
    )
    assert rows_per_task == {limit}
