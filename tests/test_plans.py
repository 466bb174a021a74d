"""Test that physical plans scale: pruned scans, equi-joins and no Python UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from playtally.operators.ordered import so_far, timeline
from playtally.plans.balances.queries import item_balance_report
from playtally.plans.churn.report import churn_report
from playtally.plans.gameplay.inputs import DashboardInputs
from playtally.plans.maintenance.reload import daily_levels
from playtally.registry import QUERY_MODULES, discover_queries
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.telemetry import read_table, read_tables
from tests.measuring import get_plan_operators
from tests.rows import DAY, list_parquet_files

FORBIDDEN_OPERATORS = "Broadcast|CartesianProduct|EvalPython|InPandas|InArrow"


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("module", QUERY_MODULES)
def test_plans_avoid_forbidden_operators_and_unpartitioned_windows(
    spark, tiny_dir, configure, module
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    queries = [
        q for q in discover_queries().values() if q.__module__ == f"playtally.{module}"
    ]

    def run_queries():
        with ThreadPoolExecutor(4) as pool:
            return list(pool.map(lambda query: query(spark, tiny_dir), queries))

    operators = get_plan_operators(spark, run_queries)
    assert operators and not [
        op.name for op in operators if re.search(FORBIDDEN_OPERATORS, op.name)
    ]
    for window in (op for op in operators if op.name == "Window"):
        for exchange in window.nearest_exchanges():
            assert "SinglePartition" not in exchange.arguments
            assert "_seed" not in window.arguments or "_slice_0" in exchange.arguments


def test_timeline_shuffles_by_slice_after_repartition_by_key(spark):
    time_expr = "CAST(timestamp_seconds(id * 999) AS TIMESTAMP_NTZ) AS time"
    df = spark.range(9).selectExpr("id % 2 AS key", time_expr).repartition("key")
    numbered_df = timeline(df, ["key"], ["time"], position=so_far(F.sum, F.lit(1)))
    operators = get_plan_operators(spark, lambda: [numbered_df])
    (exchange,) = next(
        op for op in operators if op.name == "Window"
    ).nearest_exchanges()
    assert "_slice_0" in exchange.arguments


def test_churn_report_pushes_down_date_filter_and_prunes_columns(
    spark, tiny_dir, explain
):
    plan = explain(churn_report(*read_tables(spark, tiny_dir, "rounds", "levels"), DAY))
    assert "GreaterThanOrEqual(round_start_dt,2022-07-17)" in plan
    assert (
        "round_end_map" not in plan and "round_moves_stc:struct<remaining:int>" in plan
    )
    assert plan.count("rounds.parquet") == 1 and "BroadcastHashJoin" in plan


def test_dashboard_prunes_date_partitions(spark, tiny_dir, tmp_path, explain):
    rounds_df, games_df = read_tables(spark, tiny_dir, "rounds", "games")
    rounds_df.write.partitionBy("round_start_dt").parquet(
        str(tmp_path / "rounds.parquet")
    )
    games_df.write.parquet(str(tmp_path / "games.parquet"))
    plan = explain(DashboardInputs(spark, str(tmp_path), [DAY]).rounds())
    assert re.search(r"PartitionFilters: \[[^]]*round_start_dt#\d+ = 2022-08-07", plan)
    assert read_table(spark, str(tmp_path), "rounds").schema == rounds_df.schema


def test_partition_overwrite_reads_only_target_date(spark, tiny_dir, tmp_path):
    rounds_df = read_table(spark, tiny_dir, "rounds")
    rounds_df.write.partitionBy("round_start_dt").parquet(
        str(tmp_path / "rounds.parquet")
    )
    for path in list_parquet_files(tmp_path / "rounds.parquet"):
        if str(DAY) not in path.parent.name:
            # Corrupt the file so that the test fails if it is read.
            path.write_text("not Parquet")
    daily_df = daily_levels(read_table(spark, str(tmp_path), "rounds"), reloaded=True)
    table = PartitionedTable.like(daily_df, str(tmp_path / "levels"), "round_start_dt")
    table.replace(daily_df, [DAY])
    assert table.partitions() == [DAY]


def test_balance_report_has_no_hash_shuffle(spark, tiny_dir, explain):
    assert "Exchange hashpartitioning" not in explain(
        item_balance_report(spark, tiny_dir)
    )
