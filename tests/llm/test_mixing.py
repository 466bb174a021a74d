"""Tests that fitted sampling rates bring each domain's expected token count to its target."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm import mixing, queries
from tests.llm.corpus import documents, prose, table
from tests.rows import values

LANGUAGES = ["en"] * 7 + ["de"] * 2 + ["fr"]
ROWS = [(n, prose(n, 20 + n % 50, LANGUAGES[n % 10])) for n in range(600)]
ROWS += [(600, None), (601, ""), (602, f"{prose(1, 3, 'de')} {prose(1, 3, 'fr')}")]
ROWS += [(603, prose(1, 20_000)), (None, prose(2)), ROWS[9]]


def labels(spark, rows):
    return table(spark, rows, "doc_id long, domain string")


@pytest.fixture(scope="module")
def classified(spark):
    label_rows = [(n, LANGUAGES[n % 10]) for n in range(100)] + [
        (None, "en"),
        (200, None),
        (600, "xx"),
    ]
    classifier = mixing.fit_domain_classifier(
        documents(spark, ROWS), labels(spark, label_rows)
    )
    return (
        mixing.predict_domain_memberships(documents(spark, ROWS), classifier),
        classifier,
    )


def expected_tokens(rates):
    return sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rates)


def test_rates_meet_targets_and_determine_resampled_copies(spark, classified):
    memberships_df, classifier = classified
    plan = mixing.fit_sampling_rates(
        memberships_df, classifier, {"de": 3, "en": 5, "fr": 2, "absent": 9}
    )
    rates = mixing.compute_document_rates(memberships_df, plan).collect()
    total_tokens = sum(row.n_tokens for row in rates)
    assert classifier.domains == ("de", "en", "fr")
    assert expected_tokens(rates) / total_tokens == pytest.approx(
        [0.3, 0.5, 0.2], abs=2e-4
    )
    assert all(0 <= row.rate <= 8 and abs(row.copies - row.rate) < 1 for row in rates)

    by_id = {row.doc_id: row for row in rates}
    assert all(by_id[n].domain == LANGUAGES[n % 10] for n in range(100, 600))
    assert by_id[600].rate == by_id[601].rate == 0 and by_id[603].n_tokens == 20_000
    assert max(by_id[602].posterior) < 0.95

    resampled_df = mixing.resample(documents(spark, ROWS), plan)
    expected = [
        (row.doc_id or -1, index) for row in rates for index in range(row.copies)
    ]
    actual = [
        (doc_id or -1, index)
        for doc_id, index in values(resampled_df, "doc_id", "copy_index")
    ]
    assert sorted(actual) == sorted(expected)
    assert sorted(resampled_df.columns) == sorted(documents(spark, ROWS).columns)


def test_solver_converges_when_target_requires_rates_at_bounds(spark):
    posteriors = np.random.default_rng(0).dirichlet([1, 1, 1], 400)
    rows = [(n, 10, posterior) for n, posterior in enumerate(posteriors.tolist())]
    memberships_df = table(
        spark, rows, "doc_id long, n_tokens long, posterior array<double>"
    )
    classifier = mixing.DomainClassifier(("a", "b", "c"), np.zeros(3), np.zeros((3, 1)))
    feasible_target = 10 * np.clip(10 * posteriors[:, 0] - 4, 0, 3) @ posteriors
    weights = dict(zip(classifier.domains, feasible_target))
    plan = mixing.fit_sampling_rates(
        memberships_df, classifier, weights, feasible_target.sum(), 3, tolerance=1e-3
    )
    rates = mixing.compute_document_rates(memberships_df, plan).collect()
    assert expected_tokens(rates) == pytest.approx(
        feasible_target, abs=1e-3 * feasible_target.sum()
    )
    assert {0, 3} <= {row.rate for row in rates} and len(plan.steps) > 3


def test_rare_language_is_upsampled_to_target_share(spark):
    languages = ["en"] * 59 + ["de"] * 40 + ["fr"]
    docs_df = documents(
        spark, [(n, prose(n, 400, lang), lang) for n, lang in enumerate(languages)]
    )
    quality_df = table(spark, [(n, 1) for n in range(100)], "doc_id long, quality long")
    memberships_df, plan = queries.plan_language_mixture(docs_df, quality_df)
    rates = mixing.compute_document_rates(memberships_df, plan).collect()
    assert expected_tokens(rates) / 40_000 == pytest.approx([0.25, 0.5, 0.25], abs=2e-4)
    assert mixing.resample(docs_df, plan).filter(
        "lang = 'fr'"
    ).count() == pytest.approx(25, abs=1)


def make_memberships(spark, posteriors):
    rows = [(n, 10, posterior) for n, posterior in enumerate(posteriors.tolist())]
    classifier = mixing.DomainClassifier(("a", "b", "c"), np.zeros(3), np.zeros((3, 1)))
    return (
        table(spark, rows, "doc_id long, n_tokens long, posterior array<double>"),
        classifier,
    )


@pytest.mark.filterwarnings("ignore:domain tokens")
@pytest.mark.parametrize("shares", [(0.4, 0.35, 0.25), (0.9, 0.1, 0.0)])
def test_totals_match_reference_nonnegative_least_squares(spark, shares):
    posteriors = np.random.default_rng(4).dirichlet([2, 2, 2], 9)
    # Measure the residual in the solver's metric. The best fit needs at most three documents.
    metric = np.linalg.cholesky(np.linalg.inv(posteriors.T @ posteriors)).T
    target, fits = 90 * np.array(shares), []
    for support in (
        list(subset) for size in (1, 2, 3) for subset in combinations(range(9), size)
    ):
        tokens = np.linalg.lstsq(metric @ posteriors[support].T, metric @ target)[0]
        fits += [tokens @ posteriors[support]] if tokens.min() >= 0 else []
    best_fit = min(fits, key=lambda totals: np.linalg.norm(metric @ (totals - target)))
    plan = mixing.fit_sampling_rates(
        *make_memberships(spark, posteriors), dict(zip("abc", shares))
    )
    _, target_totals, fitted_totals = zip(
        *values(mixing.get_domain_totals(spark, plan))
    )
    assert target_totals == pytest.approx(target) and fitted_totals == pytest.approx(
        best_fit, abs=0.5
    )


def test_posterior_tie_resolves_to_first_domain(spark):
    memberships_df, classifier = make_memberships(spark, np.array([[0.2, 0.4, 0.4]]))
    row = mixing.compute_document_rates(
        memberships_df, mixing.fit_sampling_rates(memberships_df, classifier, {})
    ).first()
    assert (row.domain, row.copies) == ("b", 1)
    assert (row.domain_target_tokens, row.domain_reached_tokens) == pytest.approx(
        (4, 4)
    )


def test_unweighted_domain_keeps_original_share(classified):
    baseline_tokens = mixing.fit_sampling_rates(*classified, {}).expected_tokens
    fitted_tokens = mixing.fit_sampling_rates(
        *classified, {"de": 1, "en": 1}
    ).expected_tokens
    assert fitted_tokens == pytest.approx(
        [*[baseline_tokens[:2].mean()] * 2, baseline_tokens[2]], rel=2e-3
    )


def test_heavily_upsampled_document_is_spread_across_partitions(spark, classified):
    docs_df = documents(spark, [(0, prose(0, 9000)), ROWS[9]])
    classifier = classified[1]
    memberships_df = mixing.predict_domain_memberships(docs_df, classifier)
    plan = mixing.fit_sampling_rates(
        memberships_df, classifier, {"en": 1, "fr": 1}, token_budget=18_000
    )
    copies = dict(
        values(mixing.compute_document_rates(memberships_df, plan), "doc_id", "copies")
    )
    resampled = values(
        mixing.resample(docs_df, plan), "doc_id", "copy_index", F.spark_partition_id()
    )
    assert [row[:2] for row in resampled] == [
        (doc_id, n) for doc_id in copies for n in range(copies[doc_id])
    ]
    assert (
        copies[9] > 300
        and len({partition_id for doc_id, _, partition_id in resampled if doc_id == 9})
        > 1
    )


def test_warns_on_infeasible_target(classified):
    with pytest.warns(UserWarning, match="miss their targets"):
        plan = mixing.fit_sampling_rates(
            *classified, {"fr": 1, "de": 0, "en": 0}, max_rate=2, max_steps=3
        )
    assert plan.expected_tokens[2] > 50 * plan.expected_tokens[1]


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_mixture_is_unchanged_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    classifier = mixing.fit_domain_classifier(docs_df, labels(spark, []))
    plan = mixing.fit_sampling_rates(
        mixing.predict_domain_memberships(docs_df, classifier), classifier, {"en": 1}
    )
    assert values(mixing.resample(docs_df, plan), "doc_id", "text") == rows
