"""Test URL parsing and features against a Python reference, and boosted trees on held-out URLs.

All hosts and URLs are synthetic test data.
"""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm import url_models
from playtally.llm.boosting import BoostingSettings, fit_forest
from playtally.llm.url_filter import fit_url_model, classify_urls, label_by_rules
from playtally.llm.url_models import load_url_model, save_url_model, evaluate_thresholds
from playtally.llm.urls import Rule, lexical_features, url_parts
from tests.llm.corpus import prose, table
from tests.measuring import get_plan_operators
from tests.rows import values

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "net"),
]


def pages(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id long, url string")


def labelled(spark, rows):
    return table(spark, rows, "url string, blocked int")


def make_labeled_url(seed):
    """Return a URL and its spam label: 1 for a cheap domain, tracker, download or generated host."""
    rng = random.Random(seed)
    words = prose(seed, 4).split()
    host = f"{words[0]}.{rng.choice(['example', 'test'])}"
    path = "/".join(words[1 : 2 + seed % 3])
    category = rng.randrange(8)
    if category == 0:
        host = f"{words[0]}.invalid"
    elif category == 1:
        path += "?" + "&".join(f"{word}=1" for word in words)
    elif category == 2:
        path += ".exe"
    elif category == 3:
        host = f"{rng.getrandbits(60):x}.test"
    else:
        path += rng.choice(["", ".php", "?page=2", "/2021"])
    return f"https://{host}/{path}", int(category < 4)


def test_lexical_features_match_python_reference(spark):
    urls = [
        "http://a-1.b.test/x//y%20.gif?p=1&&q;r#s?t&u",
        "",
        "😀😀é",
        "h://" + "ab9/" * 50_000,
    ]
    parsed_df = pages(spark, urls).withColumns(url_parts(F.col("url")))
    actual = parsed_df.withColumns(lexical_features()).orderBy("page_id").collect()
    for url, row in zip(urls, actual):
        probabilities = [count / len(url) for count in Counter(url).values()]
        assert row.entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )
        assert row.digit_ratio == len(re.findall(r"\d", url)) / max(len(url), 1)
    feature_names = (
        "length depth n_parameters n_escapes host_labels host_hyphens".split()
    )
    assert [actual[0][name] for name in feature_names] == [len(urls[0]), 2, 3, 1, 3, 1]


def test_forest_matches_reference_gradient_boosting(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 6, (400, 3)).astype(float)
    y = (rng.random(400) < 0.15 + 0.7 * ((x[:, 0] > 1) & (x[:, 1] < 4))).astype(int)

    def fit_predict_tree(node_mask, residual, hessian, depth):
        def leaf_value(mask):
            return residual[mask].sum() / (hessian[mask].sum() + 1)

        def split_gain(left_mask):
            scores = [
                leaf_value(m) * residual[m].sum()
                for m in (node_mask & left_mask, node_mask & ~left_mask, node_mask)
            ]
            return scores[0] + scores[1] - scores[2]

        left_mask = max(
            (
                x[:, column] <= threshold
                for column in range(3)
                for threshold in range(5)
            ),
            key=split_gain,
        )
        if not depth or split_gain(left_mask) <= 1:
            return 0.5 * leaf_value(node_mask) * node_mask
        return sum(
            fit_predict_tree(node_mask & side, residual, hessian, depth - 1)
            for side in (left_mask, ~left_mask)
        )

    log_odds = np.full(400, math.log((y.sum() + 1) / (401 - y.sum())))
    for _ in range(3):
        prob = 1 / (1 + np.exp(-log_odds))
        log_odds += fit_predict_tree(
            np.ones(400, bool), y - prob, prob * (1 - prob), depth=2
        )
    rows = list(zip(range(400), x.tolist(), y.tolist()))
    train_df = table(spark, rows, "id long, features array<double>, label int")
    forest = fit_forest(train_df, BoostingSettings(n_trees=3, depth=2))
    actual = values(train_df.select("id", forest.probability(F.col("features"))))
    assert [prob for _, prob in actual] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_blocks_held_out_spam_without_python_udfs(spark):
    train_rows = [make_labeled_url(n) for n in range(1500)]
    test_rows = [make_labeled_url(-n) for n in range(1501, 2000)]
    result_dfs = []

    def run_job():
        model = fit_url_model(
            labelled(spark, train_rows), BoostingSettings(4), max_examples=1000
        )
        result_dfs.append(
            classify_urls(pages(spark, [url for url, _ in test_rows]), model)
        )
        return result_dfs

    assert not [
        op
        for op in get_plan_operators(spark, run_job)
        if re.search("Python|Arrow|Pandas", op.name)
    ]
    predictions = values(result_dfs[0], "page_id", "verdict")
    assert (
        np.mean([(verdict == "block") == test_rows[n][1] for n, verdict in predictions])
        > 0.98
    )


def test_affixes_over_broadcast_limit_give_same_features_without_skew(spark, configure):
    model = fit_url_model(
        labelled(spark, [make_labeled_url(n) for n in range(300)]), BoostingSettings(0)
    )
    urls = (
        [make_labeled_url(n)[0] for n in range(600)]
        + [make_labeled_url(7)[0]] * 1400
        + [None]
    )
    parsed_df = (
        pages(spark, urls).select("page_id", "url").withColumns(url_parts(F.col("url")))
    )
    expected = values(model.statistics.with_features(parsed_df), "page_id", "features")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = replace(model.statistics, max_broadcast_affixes=10).with_features(
        parsed_df
    )
    assert values(joined_df, "page_id", "features") == expected
    operator_counts = Counter(
        op.name for op in get_plan_operators(spark, lambda: [joined_df])
    )
    assert (
        operator_counts["BroadcastHashJoin"] == 2
        and operator_counts["SortMergeJoin"] == 4
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(
            F.spark_partition_id(), "features"
        ).collect()
    )
    assert max(partition_sizes.values()) < len(urls) / 5


def test_edge_case_urls_and_rule_precedence(spark):
    cases = {
        "http://WWW.Example.NET/en/É?x#y": (
            "www.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "://net/a://b/\nc": ("net", "/a://b/\nc", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "http://u@example.net:80/": ("u@example.net:80", "/", None, "allow"),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, "allow")),
    }
    untrained_model = fit_url_model(labelled(spark, []))
    pages_df = pages(spark, list(cases))
    expected = [(n, *outcome, 0.5) for n, outcome in enumerate(cases.values())]
    assert values(
        classify_urls(pages_df.union(pages_df), untrained_model, RULES)
    ) == sorted(expected * 2)
    assert values(label_by_rules(pages_df, RULES), "blocked") == [0, 1, 1, 1]
    assert classify_urls(pages(spark, []), untrained_model).collect() == []


def test_handles_duplicate_conflicting_and_invalid_labels(spark):
    rows = [("a://b", 0), *[("a://b", 1)] * 9, (None, 1), ("a://c", None), ("a://d", 7)]
    model = fit_url_model(labelled(spark, rows))
    assert values(classify_urls(pages(spark, ["z"]), model), "score") == [
        pytest.approx(3 / 4)
    ]


@pytest.fixture(scope="module")
def small_model(spark):
    train_df = labelled(spark, [make_labeled_url(n) for n in range(300)])
    return fit_url_model(train_df, BoostingSettings(n_trees=2, depth=2))


def test_saved_model_round_trips_and_rejects_feature_mismatch(
    spark, small_model, tmp_path, monkeypatch
):
    save_url_model(small_model, str(tmp_path))
    loaded_model = load_url_model(spark, str(tmp_path))
    test_df = pages(spark, [None, *(make_labeled_url(n)[0] for n in range(300, 400))])
    assert loaded_model.forest == small_model.forest
    assert values(classify_urls(test_df, loaded_model)) == values(
        classify_urls(test_df, small_model)
    )
    monkeypatch.setattr(url_models, "affixes", dict)
    with pytest.raises(ValueError, match="fitted to the features"):
        load_url_model(spark, str(tmp_path))


def test_threshold_metrics_match_python_reference(spark, small_model):
    rows = [
        *(make_labeled_url(n) for n in range(300, 500)),
        *[(None, 1)] * 2,
        ("a://" + "b" * 50_000, 0),
    ]
    classified_df = classify_urls(pages(spark, [url for url, _ in rows]), small_model)
    scores = values(classified_df, "page_id", "score")
    expected = []
    for threshold in (step / 10 for step in range(10)):
        confusion_matrix = Counter(
            (score > threshold, rows[n][1]) for n, score in scores
        )
        tp = confusion_matrix[True, 1]
        fn = confusion_matrix[False, 1]
        fp = confusion_matrix[True, 0]
        precision = tp / (tp + fp) if tp + fp else None
        expected.append((threshold, tp, fn, fp, precision, tp / (tp + fn)))
    validation_df = labelled(spark, [*rows, ("a://c", None), ("a://d", 7)])
    assert values(evaluate_thresholds(small_model, validation_df, steps=10)) == expected
    assert len({row[1:] for row in expected}) > 2
    assert values(evaluate_thresholds(small_model, labelled(spark, []))) == []
