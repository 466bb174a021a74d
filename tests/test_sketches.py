"""Approximate results stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.plans.sketches import audiences, distributions, queries
from playtally.plans.sketches.jobs import store_audience_sketches
from playtally.statements import build_statement
from tests.comparing import answer
from tests.rows import a_snapshot, day, values, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_exact_values(estimates_df, data_dir, sql):
    """Join estimates to exact values on their common columns, requiring the same groups."""
    joined = (
        estimates_df.toArrow()
        .to_pandas()
        .merge(answer(data_dir, sql), "outer", indicator=True)
    )
    assert len(joined) > 0 and (joined["_merge"] == "both").all()
    return joined


def assert_close(estimate, exact, scale):
    assert (abs(estimate - exact) <= np.maximum(0.05 * scale, 2)).all()


def test_rolling_audiences(spark, data_dir):
    exact_sql = build_statement("exact_active_players")
    joined = join_exact_values(
        queries.approx_active_players(spark, data_dir), data_dir, exact_sql
    )
    assert_close(joined.approx_accounts, joined.exact, joined.exact)


def test_weekly_level_players(spark, data_dir):
    exact_sql = build_statement("exact_level_players")
    joined = join_exact_values(
        queries.approx_level_players(spark, data_dir), data_dir, exact_sql
    )
    assert_close(joined.approx_players, joined.exact, joined.exact)


def test_weekly_retention(spark, data_dir):
    exact_sql = build_statement("exact_weekly_retention")
    joined = join_exact_values(
        queries.approx_weekly_retention(spark, data_dir), data_dir, exact_sql
    )
    assert_close(joined.approx_accounts, joined.earlier, joined.in_either)
    assert_close(joined.approx_returning, joined.in_both, joined.in_either)
    assert joined.approx_returning.between(0, joined.approx_accounts).all()


def test_balance_quantiles(spark, data_dir):
    exact_sql = build_statement("same_day_balance_lists")
    joined = join_exact_values(
        queries.approx_balance_quantiles(spark, data_dir), data_dir, exact_sql
    )
    for row in joined.itertuples():
        assert row.approx_qty in row.balances
        assert 100 * np.mean(row.balances <= row.approx_qty) >= row.pct - 0.5
        assert 100 * np.mean(row.balances < row.approx_qty) <= row.pct + 0.5


def test_heavy_accounts(spark, data_dir):
    exact_sql = build_statement("exact_account_rows")
    reported = queries.approx_heavy_accounts(spark, data_dir).toArrow().to_pandas()
    joined = answer(data_dir, exact_sql).merge(reported, "left")
    share = joined.exact / joined.app_rows
    is_reported = joined.approx_rows.notna()
    assert is_reported.sum() == len(reported)
    assert is_reported[share > 0.005].all() and not is_reported[share < 0.004].any()
    assert (abs(joined.approx_rows - joined.exact) <= 0.001 * joined.app_rows)[
        is_reported
    ].all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    account_id = F.when(bucket < 51, -1).when(bucket < 90, -2).otherwise(F.col("id"))
    df = spark.range(1_000_000).withColumns(
        {"application_cd": F.lit(1), "account_id": account_id}
    )
    heavy_hitters = values(
        distributions.find_heavy_hitters(df), "account_id", "approx_rows"
    )
    assert heavy_hitters == [(-1, pytest.approx(5100, abs=1000))]


def test_audience_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    week_index = (F.col("id") >= 400_000).cast("int")
    activity_df = spark.range(800_000).select(
        F.lit("Game 1").alias("application_family_name"),
        F.date_add(F.lit(day(0)), 7 * week_index).alias("activity_dt"),
        (F.col("id") - 100_000 * week_index).alias("account_id"),
    )
    sketches_df = audiences.build_daily_audience_sketches(activity_df)
    assert max(len(sketch) for sketch in values(sketches_df, "sketch")) < 17_000
    max_audience = max(
        values(audiences.estimate_rolling_audiences(sketches_df), "approx_accounts")
    )
    assert max_audience == pytest.approx(700_000, rel=0.03)
    returning = values(
        audiences.estimate_weekly_retention(activity_df), "approx_returning"
    )
    assert returning == [pytest.approx(100_000, rel=0.05)]


def test_preserves_sketches_before_first_date(spark, tmp_path):
    def store_sketches(name, num_accounts, first_date):
        dates = day(0), day(1)
        rows = [
            a_snapshot(account_id=n, activity_dt=dt)
            for n in range(num_accounts)
            for dt in dates
        ]
        input_dir = write_tables(tmp_path / name, account_activity=rows)
        return store_audience_sketches(
            spark, input_dir, str(tmp_path / "out"), first_date
        )

    store_sketches("first", 2, None)
    daily_df = audiences.estimate_rolling_audiences(
        store_sketches("second", 5, day(1)), [1]
    ).dropna()
    assert values(daily_df, "activity_dt", "approx_accounts") == [
        (day(0), 2),
        (day(1), 5),
    ]
