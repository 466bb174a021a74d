"""Resample a corpus to target domain weights using probabilistic domain labels.

A classifier trained on a labelled table assigns each document a posterior over the domains. A
document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes ``r t p`` expected
tokens to the domains. Rates are fitted by least squares, using accelerated projected gradient
descent initialized at a uniform rate (Beck and Teboulle, 2009).

A document's gradient is the dot product of its posterior and a small vector shared by all
documents. Each step therefore needs one distributed sum, and any task can recompute a document's
rate by replaying those vectors. Rates are never stored, shuffled or collected during fitting.
"""

import warnings
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.columns import replicate_rows
from playtally.llm.labelled import count_by_class, distinct_buckets, whole_words
from playtally.llm.sampling import bounded_sample, hash_to_uniform
from playtally.llm.tasks import (
    matrix_to_list_array,
    list_array_to_matrix,
    per_text,
    share,
    to_struct_array,
)
from playtally.llm.words import Words
from playtally.sources.workspace import materialize

MAX_DOMAINS = 64

_MEMBERSHIP_SCHEMA = "struct<n_tokens:long,posterior:array<double>>"
_WORD_BUCKETS = 1 << 18
_BACKGROUND_SHARE = 0.05
_COPIES_PER_BLOCK = 32


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed word features. With no training data, its only domain is ``None``."""

    domains: tuple[str | None, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def classify(self, texts: list[bytes]) -> pa.StructArray:
        """Return the word count and domain posterior of each text.

        Words are strongly correlated, so the summed log-likelihood is divided by the square root of
        the number of distinct word features.
        """
        words = Words.of(texts)
        text_ids, buckets = distinct_buckets(*whole_words(words), _WORD_BUCKETS)
        log_likelihoods = [
            np.bincount(text_ids, row[buckets], len(texts))
            for row in self.log_likelihoods
        ]
        temperature = np.sqrt(
            np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
        )
        logits = (
            self.log_priors + np.column_stack(log_likelihoods) / temperature[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        posteriors = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return to_struct_array(
            n_tokens=words.per_text, posterior=matrix_to_list_array(posteriors)
        )


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    key: str = "doc_id",
    text: str = "text",
    domain: str = "domain",
) -> DomainClassifier:
    """Train a classifier on a hash-based sample of at most ``max_labelled`` labelled documents.

    Labels are ignored if the key or domain is null, or if the document is missing or has no words.
    A document with multiple labels uses the domain that sorts first.
    """
    doc_labels = labels.select(
        F.col(key).alias("doc_id"), F.col(domain).cast("string").alias("domain")
    )
    deduplicated = (
        doc_labels.dropna().groupBy("doc_id").agg(F.min("domain").alias("domain"))
    )
    sample = materialize(
        bounded_sample(materialize(deduplicated), "doc_id", max_labelled)
    )
    domain_names = sample.agg(F.array_sort(F.collect_set("domain"))).first()[0]
    if len(domain_names) > MAX_DOMAINS:
        raise ValueError(f"column {domain} holds more than {MAX_DOMAINS} domains")
    label = (
        F.array_position(F.lit(domain_names).cast("array<string>"), F.col("domain")) - 1
    )
    examples = documents.select(
        F.col(key).alias("doc_id"), F.col(text).alias("text")
    ).join(F.broadcast(sample.select("doc_id", label.alias("label"))), "doc_id")
    counts = count_by_class(examples, whole_words, len(domain_names), _WORD_BUCKETS)
    observed_classes = np.flatnonzero(counts.with_feature.any(axis=1))
    if not len(observed_classes):
        return DomainClassifier(
            (None,), np.zeros(1), np.zeros((1, _WORD_BUCKETS), np.float32)
        )
    doc_freqs = counts.with_feature[observed_classes]
    word_probs = doc_freqs / doc_freqs.sum(axis=1, keepdims=True)
    # Out-of-vocabulary words get the same likelihood in every domain.
    smoothed = (
        word_probs
        + _BACKGROUND_SHARE * word_probs.mean(axis=0)
        + ~word_probs.any(axis=0)
    )
    return DomainClassifier(
        tuple(domain_names[index] for index in observed_classes),
        np.log(counts.texts[observed_classes] / counts.texts[observed_classes].sum()),
        np.log(smoothed).astype(np.float32),
    )


def _predict_membership(
    documents: DataFrame, classifier: DomainClassifier, text: Column | str
) -> Column:
    shared_classifier = share(documents.sparkSession, classifier)
    return per_text(
        lambda texts: shared_classifier.value.classify(texts), text, _MEMBERSHIP_SCHEMA
    )


def predict_domain_memberships(
    documents: DataFrame,
    classifier: DomainClassifier,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Classify each row and materialize its ``doc_id``, ``n_tokens`` (words) and ``posterior``.

    Texts are not truncated. A text that is null or has no words gets the prior as its posterior.
    Other columns are ignored, and an empty input returns no rows.
    """
    membership = _predict_membership(documents, classifier, text).alias("found")
    classified = documents.select(F.col(key).alias("doc_id"), membership)
    return materialize(classified.select("doc_id", "found.*"))


@dataclass(frozen=True)
class MixturePlan:
    """Recorded gradient descent steps, with the target and expected token counts per domain."""

    classifier: DomainClassifier
    start_rate: float
    max_rate: float
    target_tokens: np.ndarray
    expected_tokens: np.ndarray
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, token_counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Compute sampling rates for a batch of documents by replaying the descent steps."""
        rates = prev_rates = np.full(len(token_counts), self.start_rate)
        for momentum, gradient in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) - posteriors @ gradient
            prev_rates = rates
            rates = np.clip(unclipped, 0, self.max_rate)
        return np.where(token_counts > 0, rates, 0.0)

    def domain_tokens(
        self, token_counts: np.ndarray, posteriors: np.ndarray
    ) -> np.ndarray:
        """Return the expected token count per domain for a batch of documents."""
        return (self.rates(token_counts, posteriors) * token_counts) @ posteriors


def _sum_over_memberships(
    memberships: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``batch_fn(token_counts, posteriors)``, an array of ``size`` values, over all batches."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch_fn(
                batch["n_tokens"].to_numpy(), list_array_to_matrix(batch["posterior"])
            )
            yield pa.record_batch({"cell": np.arange(size), "value": values.ravel()})

    partial_sums = memberships.select("n_tokens", "posterior").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    sums = dict(partial_sums.groupBy("cell").sum("value").coalesce(1).collect())
    return np.array([sums.get(index, 0.0) for index in range(size)])


def fit_sampling_rates(
    memberships: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> MixturePlan:
    """Fit nonnegative sampling rates that split the token budget across domains by weight.

    The budget defaults to the corpus token count. Domains missing from ``weights`` keep their
    original share and the listed domains split the remainder; only a weight of 0 removes a domain.
    Weights for domains unknown to the classifier are ignored. If every domain would be removed, the
    original mixture is kept.

    The fit converges when every domain total is within ``tolerance * budget`` of its target. If it
    stalls or reaches ``max_steps`` first, it warns and returns the closest mixture found, which can
    be inspected with ``get_domain_totals``. Rates are uncapped unless ``max_rate`` is set.
    """
    if min(weights.values(), default=0) < 0 or (token_budget or 0) < 0 or max_rate <= 0:
        raise ValueError(
            "weights and token_budget must not be negative, and max_rate positive"
        )
    n_domains = len(classifier.domains)
    gram_matrix = _sum_over_memberships(
        memberships, lambda t, p: p.T @ (p * t[:, None]), n_domains**2
    ).reshape(n_domains, n_domains)
    corpus_totals = gram_matrix.sum(axis=1)
    budget = corpus_totals.sum() if token_budget is None else token_budget
    target_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains]
    )
    has_weight = np.array([domain in weights for domain in classifier.domains])
    target_weights = np.where(
        has_weight,
        target_weights * corpus_totals[has_weight].sum() / (target_weights.sum() or 1),
        corpus_totals,
    )
    target_weights = target_weights if target_weights.any() else corpus_totals
    target = budget * target_weights / (target_weights.sum() or 1)
    start_rate = min(budget / (corpus_totals.sum() or 1), max_rate)
    plan = MixturePlan(
        classifier, float(start_rate), max_rate, target, start_rate * corpus_totals
    )

    # Weight residuals by the inverse Gram matrix of the domains, which makes 1 a safe step size.
    preconditioner = np.linalg.pinv(gram_matrix, 1e-10, hermitian=True)

    def loss(totals: np.ndarray) -> float:
        return (totals - target) @ preconditioner @ (totals - target)

    def has_converged(totals: np.ndarray) -> bool:
        return np.abs(totals - target).max() <= tolerance * budget

    previous = plan.expected_tokens
    steps_since_restart = 0
    for _ in range(max_steps):
        current = plan.expected_tokens
        momentum = steps_since_restart / (steps_since_restart + 3)
        if has_converged(current):
            break
        gradient = preconditioner @ (current + momentum * (current - previous) - target)
        candidate = replace(plan, steps=(*plan.steps, (momentum, gradient)))
        candidate_totals = _sum_over_memberships(
            memberships, candidate.domain_tokens, n_domains
        )
        if loss(candidate_totals) < (1 - tolerance) * loss(current):
            plan = replace(candidate, expected_tokens=candidate_totals)
            previous = current
            steps_since_restart = steps_since_restart + 1
        elif steps_since_restart:
            steps_since_restart = 0
        else:
            break
    if not has_converged(plan.expected_tokens):
        warnings.warn(
            f"domain tokens {plan.expected_tokens} miss their targets {target}"
        )
    return plan


def get_domain_totals(spark: SparkSession, plan: MixturePlan) -> DataFrame:
    """Return ``target_tokens`` and the expected ``reached_tokens`` for each ``domain``."""
    totals = (
        plan.classifier.domains,
        plan.target_tokens.tolist(),
        plan.expected_tokens.tolist(),
    )
    schema = "domain string, target_tokens double, reached_tokens double"
    return spark.createDataFrame(zip(*totals), schema)


def _sampling_rate(plan: MixturePlan, token_count: Column, posterior: Column) -> Column:
    def compute_rates(token_counts: pa.Array, posteriors: pa.Array) -> pa.Array:
        return pa.array(
            plan.rates(token_counts.to_numpy(), list_array_to_matrix(posteriors))
        )

    return F.arrow_udf(compute_rates, "double")(token_count, posterior)


def _sample_copy_count(rate: Column, key: Column, seed: int) -> Column:
    return F.floor(rate + hash_to_uniform("mixture", F.lit(seed), key)).cast("int")


def compute_document_rates(
    memberships: DataFrame, plan: MixturePlan, seed: int = 0
) -> DataFrame:
    """Add each document's most likely ``domain``, sampling ``rate`` and number of ``copies``.

    ``copies`` is the rate stochastically rounded using a hash of the key, so it equals the rate in
    expectation. Documents without tokens have rate 0. Ties between domains resolve to the first in
    order. ``domain_target_tokens`` and ``domain_reached_tokens`` are that domain's values from
    ``get_domain_totals``.
    """
    domain_names = F.lit(list(plan.classifier.domains)).cast("array<string>")
    top_domain_index = F.array_position("posterior", F.array_max("posterior")).cast(
        "int"
    )
    rate = _sampling_rate(plan, F.col("n_tokens"), F.col("posterior"))
    return memberships.select(
        "doc_id",
        "n_tokens",
        "posterior",
        F.element_at(domain_names, top_domain_index).alias("domain"),
        rate.alias("rate"),
    ).withColumns(
        {
            "copies": _sample_copy_count(F.col("rate"), F.col("doc_id"), seed),
            "domain_target_tokens": F.element_at(
                F.lit(plan.target_tokens.tolist()), top_domain_index
            ),
            "domain_reached_tokens": F.element_at(
                F.lit(plan.expected_tokens.tolist()), top_domain_index
            ),
        }
    )


def resample(
    documents: DataFrame,
    plan: MixturePlan,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replicate each row by its ``compute_document_rates`` copy count.

    Copies are numbered from 0 in ``copy_index``, replacing any input column of that name. Texts are
    reclassified because that is cheaper than a shuffle join with their rates. An extra scan happens
    only if a domain is heavily upsampled, to distribute the copies of its documents across tasks.
    An empty input returns no rows.
    """
    membership = _predict_membership(documents, plan.classifier, text)
    copy_count = _sample_copy_count(
        _sampling_rate(plan, membership["n_tokens"], membership["posterior"]),
        F.col(key),
        seed,
    )
    with_counts = documents.drop("copy_index").select(
        F.struct("*").alias("row"), copy_count.alias("copies")
    )
    copy_index = F.explode(F.slice(F.sequence(F.lit(0), "copies"), 1, F.col("copies")))
    one_hot = np.eye(len(plan.classifier.domains))
    if plan.rates(np.ones(len(one_hot)), one_hot).max() <= _COPIES_PER_BLOCK:
        return with_counts.select("row.*", copy_index.alias("copy_index"))
    fits_in_block = F.col("copies") <= _COPIES_PER_BLOCK
    distributed = replicate_rows(
        with_counts.filter(~fits_in_block), "copies", "copy_index", _COPIES_PER_BLOCK
    )
    resampled = (
        with_counts.filter(fits_in_block)
        .withColumn("copy_index", copy_index)
        .union(distributed)
    )
    return resampled.select("row.*", "copy_index")
