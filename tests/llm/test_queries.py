"""Tests for the queries and the pipeline on sample tables and synthetic cases."""

import html
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from playtally.llm import queries
from playtally.llm.__main__ import main
from playtally.llm.manifest import folded_root
from playtally.llm.site_style import (
    ExtractionSettings,
    extract_main_text,
    site_style_trees,
)
from playtally.llm.tables import REQUIRED_COLUMNS
from playtally.sources.workspace import materialize
from playtally.statements import build_statement
from tests.comparing import assert_same_table
from tests.llm.corpus import documents, insulting, prose
from tests.rows import values


@pytest.fixture(scope="module")
def corpus_dir(odd_dir, small_dir):
    """Return the sample directory with nulls and duplicates if it has a corpus, else the small one."""
    return odd_dir if Path(odd_dir, "documents.parquet").exists() else small_dir


def read_pandas_table(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def result(df, schema):
    """Assert that the leading columns match `schema` and return a sorted pandas DataFrame."""
    expected = [tuple(field.split()) for field in schema.split(", ")]
    assert df.dtypes[: len(expected)] == expected
    return df.coalesce(1).sortWithinPartitions(df.columns[:2]).toPandas()


def join_document_texts(df, schema, data_dir):
    actual = result(df, f"doc_id bigint, {schema}")
    docs = read_pandas_table(data_dir, "documents")
    assert list(actual.doc_id) == sorted(docs.doc_id)
    return actual.merge(docs.fillna({"text": ""}))


def compute_hash_buckets(keys, n_buckets):
    return np.array([zlib.crc32(b"%d" % key) % n_buckets for key in keys])


def extract_article_texts(pages):
    article_html = (
        pages.html.fillna("").str.extract(r"(?s)<article>(.*)</article>")[0].fillna("")
    )
    texts = article_html.str.replace("<[^>]*>", " ", regex=True).map(html.unescape)
    return texts.str.split().str.join(" ")


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.chat_digests, "conversation_digests"),
        (queries.document_likelihoods, "unigram_scores"),
        (queries.url_verdicts, "url_rule_verdicts"),
        (queries.source_divergence, "source_divergence"),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, name):
    with duckdb.connect() as connection:
        for table in REQUIRED_COLUMNS:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(build_statement(name)).to_arrow_table()
    actual_df = query(spark, corpus_dir)
    if "verdict" in actual_df.columns:
        assert set(values(actual_df, "verdict")) == {"allow", "block"}
        actual_df = actual_df.withColumn(
            "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
        )
    assert_same_table(actual_df.select(*expected.schema.names).toArrow(), expected)


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    schema = "held_out boolean, lang_pred string, score double"
    actual = join_document_texts(
        queries.document_languages(spark, corpus_dir), schema, corpus_dir
    )
    assert list(actual.held_out) == list(compute_hash_buckets(actual.doc_id, 3) == 1)
    eval_set = actual[actual.held_out & actual.lang.notna() & (actual.text != "")]
    assert (eval_set.lang_pred == eval_set.lang).mean() > 0.98 and actual.score.between(
        0, 1
    ).all()

    relabelled = actual.assign(lang=actual.lang.mask(actual.held_out, "xx"))
    relabelled[["doc_id", "text", "lang"]].to_parquet(tmp_path / "documents.parquet")
    rerun = join_document_texts(
        queries.document_languages(spark, str(tmp_path)), schema, tmp_path
    )
    assert rerun[["lang_pred", "score"]].equals(actual[["lang_pred", "score"]])


def test_held_out_toxicity_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    schema = "held_out boolean, score double, predicted int"
    labels = read_pandas_table(corpus_dir, "labels")
    actual = join_document_texts(
        queries.document_toxicity(spark, corpus_dir), schema, corpus_dir
    )
    assert list(actual.held_out) == list(compute_hash_buckets(actual.doc_id, 5) == 0)
    assert list(actual.predicted) == list(actual.score >= 0.5)
    eval_set = actual[actual.held_out].merge(labels.dropna(subset="toxic"))
    assert (eval_set.predicted == eval_set.toxic).mean() > 0.9

    labels["toxic"] = labels.toxic.mask(
        compute_hash_buckets(labels.doc_id, 5) == 0, 1 - labels.toxic
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    read_pandas_table(corpus_dir, "documents").to_parquet(
        tmp_path / "documents.parquet"
    )
    rerun = join_document_texts(
        queries.document_toxicity(spark, str(tmp_path)), schema, tmp_path
    )
    assert list(rerun.score) == pytest.approx(list(actual.score))


def test_fingerprints_are_written_as_sixteen_hex_digits(spark, corpus_dir):
    def compute_simhash(text):
        words = text.encode().lower().split()
        shingles = [
            words[i : i + 3] for i in range(max(len(words) - 2, len(words) > 0))
        ]
        hashes = b"".join(
            xxhash.xxh64_digest(b" ".join(shingle), 42) for shingle in shingles
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        return np.packbits(2 * bits.sum(axis=0) > len(bits)).tobytes().hex()

    near_duplicates_df = queries.near_duplicate_documents(spark, corpus_dir)
    actual = join_document_texts(
        near_duplicates_df, "fingerprint string, component_id bigint", corpus_dir
    )
    assert list(actual.fingerprint) == list(map(compute_simhash, actual.text))
    assert actual.component_id.equals(
        actual.groupby("component_id").doc_id.transform("min")
    )


def test_sampling_rates_meet_language_weights(spark, corpus_dir):
    actual = join_document_texts(
        queries.mixture_rates(spark, corpus_dir), "n_tokens bigint", corpus_dir
    )
    totals = actual.groupby("domain").domain_reached_tokens.first()
    assert dict(totals / actual.n_tokens.sum()) == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=1e-3
    )
    assert (actual.rate * actual.n_tokens) @ np.stack(
        actual.posterior
    ) == pytest.approx(list(totals))


def test_verbatim_benchmark_items_are_reported(spark, corpus_dir):
    leaks_df = queries.benchmark_leaks(spark, corpus_dir)
    actual = join_document_texts(
        leaks_df, "contaminated boolean, item_ids array<bigint>", corpus_dir
    )
    for item_id, text in (
        read_pandas_table(corpus_dir, "benchmark").dropna().itertuples(index=False)
    ):
        assert all(
            item_id in item_ids
            for item_ids in actual.item_ids[actual.text.str.find(text) >= 0]
        )
    assert 0 < actual.contaminated.mean() < 0.1


def test_explicit_license_notices_are_reported(spark, corpus_dir):
    licenses_df = queries.document_licenses(spark, corpus_dir)
    actual = join_document_texts(
        licenses_df, "licenses array<string>, category string", corpus_dir
    )
    has_mit_notice = actual.text.str.contains(
        r"^Released under the MIT License\.$", flags=re.MULTILINE
    )
    assert has_mit_notice.any() and list(has_mit_notice) == [
        "MIT" in licenses for licenses in actual.licenses
    ]


def test_finds_neighbours_for_every_hundredth_vector(spark, corpus_dir):
    neighbours_df = queries.nearest_embeddings(spark, corpus_dir)
    actual = result(
        neighbours_df, "query_id bigint, rank int, vec_id bigint, score double"
    )
    embeddings = (
        read_pandas_table(corpus_dir, "embeddings")
        .set_index("vec_id")
        .embedding.dropna()
    )
    valid_embeddings = embeddings[
        [np.isfinite(vector).all() and vector.any() for vector in embeddings]
    ].sort_index()
    vectors = pd.DataFrame(
        np.stack(valid_embeddings).astype(float), valid_embeddings.index
    )
    hits = 0
    assert set(actual.query_id) == {
        vec_id for vec_id in valid_embeddings.index if vec_id % 100 == 0
    }
    for query_id, neighbours in actual.groupby("query_id"):
        distances = ((vectors - vectors.loc[query_id]) ** 2).sum(axis=1).drop(
            query_id
        ) ** 0.5
        assert list(neighbours["rank"]) == list(range(1, 11))
        assert list(neighbours.score) == pytest.approx(
            list(distances[neighbours.vec_id])
        )
        hits += neighbours.vec_id.isin(distances.nsmallest(10).index).sum()
    assert hits >= 0.9 * len(actual)


def test_all_inclusion_proofs_verify_against_root(spark, corpus_dir):
    proofs_df = queries.document_proofs(spark, corpus_dir)
    matches_root = folded_root(F.col("leaf"), F.col("proof")) == F.col("root")
    actual = join_document_texts(
        proofs_df.select("doc_id", matches_root.alias("ok")), "ok boolean", corpus_dir
    )
    assert actual.ok.all()


def test_cli_extracts_all_sample_articles(spark, corpus_dir, tmp_path):
    main(["page_texts", "--data-dir", corpus_dir, "--save", str(tmp_path / "texts")])
    joined = pd.read_parquet(tmp_path / "texts").merge(
        read_pandas_table(corpus_dir, "pages"), "outer"
    )
    assert list(joined.text) == list(extract_article_texts(joined))


def test_style_tree_extracts_articles_without_markup_hints(spark, medium_dir):
    pages_df = spark.read.parquet(f"{medium_dir}/pages.parquet")
    trees_df = site_style_trees(pages_df)
    settings = ExtractionSettings(use_markup=False)

    def compute_accuracy(trees_df):
        joined = (
            extract_main_text(pages_df, trees_df, settings)
            .toPandas()
            .merge(pages_df.toPandas())
        )
        return (joined.text == extract_article_texts(joined)).mean()

    assert (
        compute_accuracy(trees_df) > 0.99 and compute_accuracy(trees_df.limit(0)) < 0.01
    )


def test_pipeline_deduplicates_and_decontaminates_before_mixing(spark, corpus_dir):
    input_docs = read_pandas_table(corpus_dir, "documents")
    output_docs = corpus_pipeline.run(spark, corpus_dir).toPandas()
    originals = output_docs[output_docs.copy_index == 0]
    assert list(output_docs.columns) == [*input_docs.columns, "copy_index"]
    assert len(originals) > len(input_docs) / 3 and originals.text.is_unique
    assert list(originals.text) == list(
        input_docs.set_index("doc_id").text[originals.doc_id]
    )
    for text in read_pandas_table(corpus_dir, "benchmark").text.dropna():
        assert not originals.text.str.contains(text, regex=False).any()


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return a directory of label and benchmark tables, clean rows, and rows each filter must drop."""
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = prose("item", 25)
    languages = ["en", "en", "en", "en", "de", "fr"] * 25
    clean_rows = [(n, prose(n, 80, lang), lang) for n, lang in enumerate(languages)]
    clean_rows += [(150, prose(150, 30_000), None), (None, prose(151), "en")]
    dropped_by_stage = [
        [
            (200, None, "en"),
            (201, "", None),
            (202, "1 2 3", "de"),
            (203, "Привет мир", None),
        ],
        [(n, insulting(n, 80), "en") for n in range(300, 340)],
        [
            (400, clean_rows[0][1].upper(), "en"),
            (401, clean_rows[150][1] + " more", "en"),
            clean_rows[1],
        ],
        [(500, f"{prose(500, 900)} {benchmark_text}", "en")],
    ]
    label_rows = [(n, 1, 0) for n in range(100)] + [(n, 1, 1) for n in range(300, 330)]
    pd.DataFrame(label_rows, columns=["doc_id", "quality", "toxic"]).to_parquet(
        data_dir / "labels.parquet"
    )
    pd.DataFrame({"item_id": [1], "text": [benchmark_text]}).to_parquet(
        data_dir / "benchmark.parquet"
    )
    return str(data_dir), clean_rows, dropped_by_stage


def test_each_stage_drops_only_expected_rows(spark, planted):
    data_dir, clean_rows, dropped_by_stage = planted
    docs_df = documents(spark, sum(dropped_by_stage, clean_rows))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for stage_number, (name, stage) in enumerate(filter_stages, 1):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert values(docs_df) == values(
            documents(spark, sum(dropped_by_stage[stage_number:], clean_rows))
        ), name
    resampled = mix_stage(spark, docs_df, data_dir).toPandas()
    token_counts = resampled.text.str.split().str.len()
    token_budget = sum(len(text.split()) for _, text, _ in clean_rows)
    assert list(
        token_counts.groupby(resampled.lang).sum()[["de", "fr"]]
    ) == pytest.approx([token_budget / 4] * 2, 0.1)


def test_pipeline_handles_empty_input(spark, planted):
    documents(spark, []).write.parquet(f"{planted[0]}/documents.parquet")
    assert corpus_pipeline.run(spark, planted[0]).collect() == []


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise InterruptedError
            return docs_df.where(docs_df.doc_id != doc_id)

        return f"without-{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    documents(spark, list(enumerate("abc"))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = spark, str(tmp_path), str(tmp_path / "stages")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumable(*args)
    assert values(corpus_pipeline.run_resumable(*args), "doc_id") == [2]
    assert started_stages == [0, 1, 1]
    corpus_pipeline.run_resumable(*args)
    assert started_stages == [0, 1, 1, 0, 1]
