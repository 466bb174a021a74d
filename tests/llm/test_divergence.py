"""Test the perfect hash, and check the source audit against a reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import divergence, perfect_hash, recount
from playtally.llm.divergence import audit_sources
from playtally.llm.perfect_hash import MISSING, PerfectHash, build_frequent_key_lexicon
from playtally.llm.recount import TermCounts, count_terms
from playtally.llm.terms import hash_terms
from tests.llm.corpus import prose, table
from tests.rows import values

# Two synthetic words, built from the Thue-Morse sequence, that collide under polynomial hashing.
HASH_COLLISION_PAIR = [
    "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
]

ROWS = [
    *(
        (lang, f"s{n % 5}", prose(n, 40, lang))
        for n in range(60)
        for lang in ("en", "de")
    ),
    *(
        ("en", "forum", f"LOL, lol2x É-é @{prose(n, 3)}[{HASH_COLLISION_PAIR[n % 2]}]")
        for n in range(7)
    ),
    ("en", "books", prose(0, 120_000)),
    ("en", "silent", None),
    *[(None, None, "same same\x00row"), ("", "", "same"), ("", "b", "row")] * 2,
    ("two words", "a", "once"),
    ("two words", "b", ""),
    *[("alone", "a", "word")] * 3,
]


def reference_findings(lang, counts, vocabulary, top_terms):
    def smooth_frequencies(term_counts):
        total = sum(term_counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocabulary
        }

    def chi2_by_term(p, q):
        return {term: (p[term] - q[term]) ** 2 // q[term] for term in vocabulary}

    by_source = {
        source: smooth_frequencies(term_counts)
        for source, term_counts in counts.items()
    }
    q = smooth_frequencies(sum(counts.values(), Counter()))
    for source, p in by_source.items():
        pairs = {
            s: sum(chi2_by_term(p, other).values())
            for s, other in by_source.items()
            if s != source
        }
        terms = {
            t: f
            for t, f in chi2_by_term(p, q).items()
            if counts[source][t] and p[t] > q[t]
        }
        for part, scores, limit in ("pair", pairs, None), ("term", terms, top_terms):
            ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            yield from (
                (lang, source, part, i, scores[i], n) for n, i in enumerate(ranked, 1)
            )


def reference_audit(rows, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    vocabs = {
        lang: [t for t, n in doc_freqs[lang].items() if n >= 3] for lang in counts
    }
    return sorted(
        row
        for lang in counts
        for row in reference_findings(lang, counts[lang], vocabs[lang], top_terms)
    )


def corpus(spark, rows):
    return table(spark, rows, "lang string, source string, text string")


@pytest.mark.parametrize("n_keys", [1, 2, 3, 50, 100_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    hashes = np.random.default_rng(n_keys).integers(0, 2**64, n_keys, np.uint64)
    assert sorted(PerfectHash.over(hashes).slots(hashes)) == list(range(n_keys))


@pytest.mark.parametrize("shard_keys", [1, 40])
def test_lexicon_contains_only_most_frequent_keys(spark, monkeypatch, shard_keys):
    monkeypatch.setattr(perfect_hash, "_SHARD_KEYS", shard_keys)
    rows = [(b"%04d" % n, n // 10) for n in random.Random(0).sample(range(1000), 1000)]
    lexicon = build_frequent_key_lexicon(
        table(spark, rows, "key binary, count long"), max_bytes=205 * 20
    )
    slots = lexicon.find(pa.array([b"%04d" % n for n in range(1100)]))
    assert sorted(slots[800:1000]) == list(range(200))
    assert set(slots[:800]) == set(slots[1000:]) == {MISSING}
    assert list(lexicon.counts[slots[800:1000]]) == [n // 10 for n in range(800, 1000)]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 3000, 1 << 20])
def test_audit_matches_reference_on_edge_cases(spark, max_broadcast_bytes):
    assert len(set(hash_terms(pa.array(HASH_COLLISION_PAIR, pa.binary())))) == 1
    term_counts = count_terms(
        corpus(spark, ROWS), max_broadcast_bytes=max_broadcast_bytes
    )
    assert values(audit_sources(term_counts, top_terms=30)) == reference_audit(ROWS, 30)


def test_audit_matches_reference_with_small_tiles_stripes_and_arrays(
    spark, monkeypatch
):
    monkeypatch.setattr(divergence, "_TILE_TERMS", 40)
    monkeypatch.setattr(divergence, "_BLOCK_SOURCES", 1)
    monkeypatch.setattr(recount, "_STRIPE_SLOTS", 64)
    monkeypatch.setattr(recount, "_MAX_SLOTS", 700)
    rows = ROWS[:120]
    assert values(audit_sources(count_terms(corpus(spark, rows)))) == reference_audit(
        rows, 200
    )


def test_large_counts_do_not_overflow_int64(spark):
    counts = {"a": Counter(x=10**14, y=3), "b": Counter(y=7 * 10**13 + 1)}
    rows = [
        ("en", source, t.encode(), n)
        for source in counts
        for t, n in counts[source].items()
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, source string, term binary, count long"
    )
    vocab_sizes_df = spark.sql("SELECT 'en' AS lang, 2L AS n_terms")
    term_counts = TermCounts(
        counts_df, counts_df.select("lang", "source").distinct(), vocab_sizes_df
    )
    assert values(audit_sources(term_counts)) == sorted(
        reference_findings("en", counts, "xy", 200)
    )


def test_empty_table_has_no_findings(spark):
    assert audit_sources(count_terms(corpus(spark, []))).collect() == []
