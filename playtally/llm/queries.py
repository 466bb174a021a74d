"""Queries that run the corpus operators on the full corpus tables with production parameters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import (
    chat,
    decontamination,
    divergence,
    language,
    licenses,
    lm_scoring,
    manifest,
    mixing,
    neighbours,
    simhash,
    site_style,
    toxicity,
    url_filter,
)
from playtally.llm.license_texts import load_known_licenses, long_license_digests
from playtally.llm.recount import count_terms
from playtally.llm.sampling import in_fold
from playtally.llm.tables import read_corpus_table
from playtally.llm.unigram import build_vocabulary
from playtally.llm.urls import ALLOW, BLOCK, Rule

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

# Manually curated URL allow and block rules.
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the conversations decoded from the training windows to verify a lossless round trip."""
    return chat.conversation_digests(chat_windows(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 3, 1)
    profiles = language.fit_language_profiles(documents.filter(~is_held_out))
    return language.identify_languages(documents, profiles).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = in_fold("doc_id", 5, 0)
    model = toxicity.fit_toxicity(documents, labels.filter(~is_held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_windows",
        "worst_window_start",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, shingle_words=3, max_distance=2
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def plan_language_mixture(
    documents: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
) -> tuple[DataFrame, mixing.MixturePlan]:
    """Return language memberships and a sampling plan that meets the target language weights.

    A language without a weight keeps its current proportion. The classifier only uses the declared
    language of documents labelled as high quality.
    """
    high_quality_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    trusted_labels = documents.select("doc_id", "lang").join(
        high_quality_ids, "doc_id", "left_semi"
    )
    classifier = mixing.fit_domain_classifier(documents, trusted_labels, domain="lang")
    memberships = mixing.predict_domain_memberships(documents, classifier)
    return memberships, mixing.fit_sampling_rates(memberships, classifier, weights)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return mixing.compute_document_rates(*plan_language_mixture(documents, labels))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return decontamination.find_leaks(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return site_style.extract_main_text(pages, site_style.site_style_trees(pages))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a corpus language model, holding out a fifth from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 5, 1)
    train_documents = documents.filter(~is_held_out)
    model = lm_scoring.fit_language_model(train_documents)
    scores = lm_scoring.score_texts(documents, model, build_vocabulary(train_documents))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the licences it declares."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return licenses.scan_licenses(
        documents, load_known_licenses(spark), long_license_digests()
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours and measured recall for vector IDs divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % 100 == 0)
    return neighbours.find_nearest_neighbours(embeddings, query_vectors, k=10)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus manifest with each document's digest and Merkle inclusion proof."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return manifest.build_inclusion_proofs(manifest.build_manifest(documents))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to trees trained on the rule labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.fit_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise term divergence and each source's 200 most overrepresented terms."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return divergence.audit_sources(
        count_terms(documents, min_documents=3), top_terms=200
    )
