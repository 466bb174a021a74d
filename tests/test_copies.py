"""Tests for dropping duplicates and existing keys with minimal shuffling, even on skewed data."""

import pytest
from pyspark.sql import functions as F

from playtally.operators.copies import deduplicate_new_rows
from playtally.operators.sizing import TASK_ROWS_SETTING
from tests.measuring import get_plan_operators
from tests.rows import values


@pytest.mark.parametrize(("flood", "shuffles"), [(0, 1), (5000, 2)])
def test_large_partition_is_split_and_only_hot_key_adds_shuffle(
    spark, configure, flood, shuffles
):
    configure({TASK_ROWS_SETTING: "500"})
    incoming_df = spark.range(4000 + flood).selectExpr(
        "0 AS part", "if(id < 3998, id DIV 2, NULL) AS key"
    )
    existing_df = spark.range(100).selectExpr("0 AS part", "id AS key")
    deduped_df = deduplicate_new_rows(incoming_df, "part", ["key"], existing_df)
    assert values(deduped_df, "key") == [None, *range(100, 1999)]
    assert (
        max(values(deduped_df.groupBy(F.spark_partition_id()).count(), "count")) < 1000
    )
    operators = get_plan_operators(spark, lambda: [deduped_df])
    assert sum(operator.name == "Exchange" for operator in operators) == shuffles


def test_small_batch_stays_in_one_partition_despite_many_existing_keys(
    spark, configure
):
    configure({TASK_ROWS_SETTING: "500"})
    keys_df = spark.range(4050).selectExpr("0 AS part", "id AS key")
    deduped_df = deduplicate_new_rows(
        keys_df.filter("key >= 3990"), "part", ["key"], keys_df.filter("key < 4000")
    )
    assert values(deduped_df.groupBy(F.spark_partition_id()).count(), "count") == [50]
