"""Test models for holdout accuracy, absence of data leakage and handling of edge-case input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.plans.models import (
    churn_risk,
    forecast,
    lookalikes,
    queries,
    spend,
    win_chance,
)
from playtally.plans.models.anomalies import economy_anomaly_scores
from playtally.plans.models.recommendations import recommend_items
from playtally.plans.models.retuning import (
    aggregate_level_outcomes,
    estimate_retuning_effect,
)
from playtally.registry import discover_queries
from playtally.sources.telemetry import read_table, read_tables
from playtally.statements import build_statement
from tests.comparing import answer, assert_same_table, assert_matches_sql
from tests.rows import (
    APP,
    make_leg,
    make_round,
    make_transaction,
    make_item_use,
    make_activity,
    at,
    day,
    make_df,
    values,
)

MODELS = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
]
PLAYER = ["application_cd", "account_id"]
LEVEL = ["application_cd", "room_location", "room_name"]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_churn_prediction_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored_pdf = to_pandas(queries.churn_prediction(spark, medium_dir))
    assert area_under_roc(scored_pdf.churn_probability, scored_pdf.churned) >= 0.65
    assert scored_pdf.churn_probability.mean() == pytest.approx(
        scored_pdf.churned.mean(), abs=0.04
    )


def test_churn_prediction_does_not_leak_future_data(spark, awkward_dir):
    scored_df = queries.churn_prediction(spark, awkward_dir)
    labels_sql = build_statement("held_out_churn_labels")
    assert (
        assert_matches_sql(scored_df.drop("churn_probability"), awkward_dir, labels_sql)
        > 0
    )
    cutoff_filter = F.col("round_start_dt") <= date(2022, 7, 29)
    truncated_df = churn_risk.churn_prediction(
        read_table(spark, awkward_dir, "rounds").where(cutoff_filter),
        queries.CHURN_TRAIN_END_DATE,
        queries.CHURN_SCORE_END_DATE,
    )
    expected_df = scored_df.where(cutoff_filter)
    assert_same_table(
        truncated_df.drop("churned").toArrow(), expected_df.drop("churned").toArrow()
    )


def test_win_model_beats_base_rate(spark, medium_dir):
    scored_pdf = to_pandas(queries.round_win_model(spark, medium_dir))
    outcomes = answer(medium_dir, build_statement("round_outcomes"))
    train_labels = outcomes.won[outcomes.round_start_dt < queries.HOLDOUT_START_DATE]
    assert log_loss(scored_pdf.win_probability, scored_pdf.won) <= 0.95 * log_loss(
        train_labels.mean(), scored_pdf.won
    )


def test_win_model_does_not_leak_holdout_labels(spark, awkward_dir):
    scored_df = queries.round_win_model(spark, awkward_dir)
    labels_sql = build_statement("held_out_win_labels")
    assert_matches_sql(scored_df.drop("win_probability"), awkward_dir, labels_sql)
    assert all(
        0 < probability < 1 for probability in values(scored_df, "win_probability")
    )
    masked_result = F.when(
        F.col("round_start_dt") < queries.HOLDOUT_START_DATE, F.col("round_result_cd")
    )
    masked_df = read_table(spark, awkward_dir, "rounds").withColumn(
        "round_result_cd", masked_result
    )
    rescored_df = win_chance.predict_win_probability(
        masked_df, queries.HOLDOUT_START_DATE
    )
    assert_same_table(
        rescored_df.drop("won").toArrow(), scored_df.drop("won").toArrow()
    )


def test_lookalikes_detect_held_out_blacklisted_accounts(spark, medium_dir):
    scored_df = queries.blacklist_lookalikes(spark, medium_dir)
    holdout_pdf = to_pandas(scored_df.where("held_out"))
    assert area_under_roc(holdout_pdf.risk_score, holdout_pdf.blacklisted) >= 0.65
    fact_dfs = read_tables(spark, medium_dir, "account_activity", "game_activity")
    blacklist_df = read_table(spark, medium_dir, "blacklist")
    rescored_df = lookalikes.score_blacklist_lookalikes(
        *fact_dfs, blacklist_df.where(F.col("account_id") % 5 != 0)
    )
    assert_same_table(
        rescored_df.drop("blacklisted").toArrow(),
        scored_df.drop("blacklisted").toArrow(),
    )


def test_lookalikes_score_every_account(spark, awkward_dir):
    scored_df = queries.blacklist_lookalikes(spark, awkward_dir)
    labels_sql = build_statement("blacklist_labels")
    assert_matches_sql(scored_df.drop("risk_score"), awkward_dir, labels_sql)
    assert all(0 <= risk <= 1 for risk in values(scored_df, "risk_score"))


def test_player_clusters_are_compact_and_converged(spark, data_dir):
    segments_df = queries.player_segments(spark, data_dir)
    features_sql = build_statement("player_habits")
    assert_matches_sql(segments_df.drop("segment"), data_dir, features_sql)
    players_pdf = to_pandas(segments_df)
    features = np.log(players_pdf[["active_days", "rounds_per_day"]])
    features = features.join(players_pdf[["win_rate", "payer_share"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(players_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == players_pdf.segment) >= 0.97
    assert (
        squared_distances[players_pdf.index, players_pdf.segment].sum()
        <= 0.5 * (features**2).to_numpy().sum()
    )


def test_skill_ratings_converge_to_regularized_least_squares_fit(spark, data_dir):
    ratings_pdf = to_pandas(queries.level_skill_ratings(spark, data_dir))
    keys_by_kind = {"player": PLAYER, "level": LEVEL}
    outcomes = answer(data_dir, build_statement("round_outcomes")).dropna()
    outcomes["surplus"] = outcomes.won - outcomes.groupby(
        "application_cd"
    ).won.transform("mean")
    for kind, key_cols in keys_by_kind.items():
        effects = ratings_pdf[ratings_pdf.kind == kind].set_index(key_cols).effect
        outcomes = outcomes.join(effects.rename(kind), on=key_cols)
    for (kind, key_cols), other_kind in zip(
        keys_by_kind.items(), reversed(keys_by_kind)
    ):
        residuals = (outcomes.surplus - outcomes[other_kind]).groupby(
            [outcomes[name] for name in key_cols]
        )
        actual = ratings_pdf[ratings_pdf.kind == kind].set_index(key_cols).sort_index()
        assert list(actual.total_rounds) == list(residuals.size())
        assert np.allclose(
            actual.effect,
            residuals.sum() / (residuals.size() + 10),
            rtol=0,
            atol=0.0011,
        )


def test_recommendations_exclude_used_items_and_match_popularity_hit_rate(
    spark, data_dir
):
    item_uses = answer(data_dir, build_statement("delivered_uses")).dropna(
        subset="account_id"
    )
    is_holdout = item_uses.activity_dt >= queries.HOLDOUT_START_DATE
    train_uses = item_uses[~is_holdout].drop_duplicates([*PLAYER, "resource_cd"])
    holdout_items = item_uses[is_holdout].groupby(PLAYER).resource_cd.agg(set)
    popular_by_app = {
        app: sorted(set(codes), key=lambda code: (-(codes == code).sum(), code))
        for app, codes in train_uses.groupby("application_cd").resource_cd
    }
    recs_pdf = (
        to_pandas(queries.item_recommendations(spark, data_dir))
        .groupby(PLAYER)
        .agg(set)
    )
    hits = baseline_hits = 0
    for player, used_items in train_uses.groupby(PLAYER).resource_cd.agg(set).items():
        candidates = [
            code for code in popular_by_app[player[0]] if code not in used_items
        ]
        recommended = recs_pdf.resource_cd.get(player, set())
        assert recommended <= set(candidates) and len(recommended) == min(
            3, len(candidates)
        )
        assert recs_pdf.item_rank.get(player, set()) == set(
            range(1, len(recommended) + 1)
        )
        hits += len(recommended & holdout_items.get(player, set()))
        baseline_hits += len(set(candidates[:3]) & holdout_items.get(player, set()))
    assert hits >= 0.9 * baseline_hits > 0


def test_recommendations_follow_item_cooccurrence_given_enough_data(spark):
    item_histories = (
        [["axe", "axe", "rope"]] * 900 + [["wand", "wand", "orb"]] * 600 + [["wand"]]
    )
    activity = [
        make_activity(
            *(make_item_use(at(), code) for code in codes), account_id=account
        )
        for account, codes in enumerate(item_histories)
    ]
    recs_df = recommend_items(make_df(spark, "game_activity", activity), day(1), top=1)
    assert values(recs_df.where("account_id = 1500"), "resource_cd") == ["ORB"]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    forecast_df = queries.dau_forecast(spark, medium_dir)
    dau = answer(medium_dir, build_statement("rolling_active_players"))
    dau = dau.set_index(["application_family", "calendar_dt"]).dau.sort_index()
    forecast_pdf = to_pandas(forecast_df).set_index(
        ["application_family", "forecast_dt"]
    )
    baseline = dau.groupby(level=0).shift(7)[forecast_pdf.index]
    assert len(forecast_pdf) == 7 * len(dau.index.levels[0])
    assert list(forecast_pdf.actual_dau) == list(dau[forecast_pdf.index])
    assert sum(abs(forecast_pdf.forecast_dau - forecast_pdf.actual_dau)) <= sum(
        abs(baseline - forecast_pdf.actual_dau)
    )

    cutoff = queries.FORECAST_TRAIN_END_DATE
    train_df = read_table(spark, medium_dir, "account_activity").where(
        F.col("activity_dt") <= cutoff
    )
    truncated_df = forecast.forecast_dau(train_df, cutoff)
    assert_same_table(
        truncated_df.drop("actual_dau").toArrow(),
        forecast_df.drop("actual_dau").toArrow(),
    )


def test_forecast_is_finite_and_non_negative(spark, awkward_dir):
    forecasts = to_pandas(queries.dau_forecast(spark, awkward_dir)).forecast_dau
    assert (
        len(forecasts) > 0 and np.isfinite(forecasts).all() and (forecasts >= 0).all()
    )


def test_multivariate_outlier_has_highest_anomaly_score(spark):
    def make_purchase(account, coins, items):
        legs = make_leg("coins", debits=coins), make_leg("bomb", credits=items)
        return make_activity(make_transaction(at(), *legs), account_id=account)

    inliers = [make_purchase(n, 50 * (1 + n % 20), 1 + n % 20) for n in range(400)]
    activity_df = make_df(
        spark, "game_activity", [*inliers, make_purchase(999, 50, 20)]
    )
    scored_pdf = to_pandas(
        economy_anomaly_scores(activity_df, make_df(spark, "account_activity", []))
    )
    assert scored_pdf.account_id[scored_pdf.anomaly_score.idxmax()] == 999


def test_anomaly_scores_are_mahalanobis_distances_of_all_account_days(
    spark, awkward_dir
):
    scored_df = queries.economy_anomaly_scores(spark, awkward_dir)
    account_days_sql = build_statement("active_account_days")
    assert_matches_sql(
        scored_df.select("account_id", "activity_dt"), awkward_dir, account_days_sql
    )
    scored_pdf = to_pandas(scored_df)
    amounts = scored_pdf.filter(regex="^(coins|items)_")
    log_amounts = np.sign(amounts) * np.log1p(abs(amounts))
    features = (
        ((log_amounts - log_amounts.mean()) / log_amounts.std(ddof=0))
        .fillna(0)
        .to_numpy()
    )
    precision = np.linalg.inv(features.T @ features / len(features) + 0.01 * np.eye(6))
    assert np.allclose(
        scored_pdf.anomaly_score**2, ((features @ precision) * features).sum(axis=1)
    )


def test_retuning_ranks_high_churn_level_first(spark):
    def make_level_round(account, name, second, result, days=-20):
        room = {"location": None, "name": name, "order": None}
        uuid = f"{account}/{days}/{second}"
        start = at(second, days)
        return make_round(
            uuid, start, account_id=account, room_stc=room, round_result_cd=result
        )

    winners, losers = range(100), range(100, 300)
    rounds = [
        make_level_round(account, "gentle", 0, "win") for account in (*winners, *losers)
    ]
    rounds += [make_level_round(account, "wall", 60, "win") for account in winners]
    rounds += [make_level_round(account, "wall", 60, "lose") for account in losers]
    rounds += [
        make_level_round(account, "side", 0, "win", days)
        for account in winners
        for days in (-14, 0)
    ]
    levels = [
        {"application_cd": APP, "room_name": name, "order_num": order}
        for order, name in enumerate(["side", "gentle", "wall"])
    ]
    item_uses = [
        make_activity(
            make_item_use(at(65, -20)), make_item_use(at(99, -20)), account_id=n
        )
        for n in winners
    ]
    tables = {"rounds": rounds, "levels": levels, "game_activity": item_uses}
    input_dfs = [make_df(spark, table, rows) for table, rows in tables.items()]

    assert values(aggregate_level_outcomes(*input_dfs)) == [
        (APP, 1, 300, 300, 300, 0, 0, 0, 0),
        (APP, 2, 300, 300, 100, 200, 0, 200, 100),
    ]
    top_ranked = estimate_retuning_effect(*input_dfs).where("retune_rank = 1").first()
    assert top_ranked.room_order == 2
    assert top_ranked.churned_players_change == pytest.approx(-20, abs=1)


def test_retuning_estimates_are_finite_and_never_increase_item_use(spark, data_dir):
    effects_pdf = to_pandas(queries.level_retuning_effect(spark, data_dir))
    assert len(effects_pdf) > 0 and np.isfinite(effects_pdf.to_numpy(float)).all()
    assert (effects_pdf.item_uses_change <= 0).all()


def test_training_data_includes_earliest_dates(spark, tiny_dir):
    rounds_df, activity_df = read_tables(spark, tiny_dir, "rounds", "account_activity")

    def add_accounts_on_earliest_date(df, date_col, **overrides):
        earliest_df = df.where(F.col(date_col) == df.agg(F.min(date_col)).first()[0])
        return df.unionByName(
            earliest_df.withColumns({"account_id": -F.col("account_id")} | overrides)
        )

    def sum_forecast_dau(df):
        return (
            forecast.forecast_dau(df, date(2022, 8, 3))
            .agg(F.sum("forecast_dau"))
            .first()[0]
        )

    def sum_churn_probability(df):
        scored_df = churn_risk.churn_prediction(df, date(2022, 7, 27), date(2022, 8, 3))
        return scored_df.agg(F.sum("churn_probability")).first()[0]

    augmented_df = add_accounts_on_earliest_date(activity_df, "activity_dt")
    assert sum_forecast_dau(augmented_df) != pytest.approx(
        sum_forecast_dau(activity_df)
    )
    augmented_df = add_accounts_on_earliest_date(
        rounds_df, "round_start_dt", round_uuid=F.sha1("round_uuid")
    )
    assert sum_churn_probability(augmented_df) != pytest.approx(
        sum_churn_probability(rounds_df), rel=1e-3
    )


def test_spend_prediction_ranks_payers_and_approximates_total(spark, medium_dir):
    scored_pdf = to_pandas(queries.spend_prediction(spark, medium_dir))
    actual_spend = scored_pdf.actual_spend.astype(float)
    assert area_under_roc(scored_pdf.predicted_spend, actual_spend > 0) >= 0.8
    assert scored_pdf.predicted_spend.sum() == pytest.approx(
        actual_spend.sum(), rel=0.35
    )


def test_spend_prediction_does_not_leak_future_data(spark, awkward_dir):
    scored_df = queries.spend_prediction(spark, awkward_dir)
    assert assert_matches_sql(
        scored_df.drop("predicted_spend"),
        awkward_dir,
        build_statement("held_out_spend"),
    )
    cutoff = queries.SPEND_TRAIN_END_DATE
    activity_df = read_table(spark, awkward_dir, "account_activity")
    truncated_df = spend.predict_spend(
        activity_df.where(F.col("activity_dt") <= cutoff), cutoff
    )
    assert_same_table(
        truncated_df.drop("actual_spend").toArrow(),
        scored_df.drop("actual_spend").toArrow(),
    )
