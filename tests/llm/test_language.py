"""Test language profiles on held-out texts and against a reference out-of-place distance."""

from collections import Counter

import pytest

from playtally.llm.language import (
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)
from playtally.llm.words import HASH_MULTIPLIER
from tests.llm.corpus import SYLLABLES, collect_by_id, documents, prose
from tests.rows import values


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (0, prose(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(10)
    ]
    rows += [(1, None, "xx"), (2, "123", "yy"), (3, "qqq", None), rows[0]]
    return fit_language_profiles(documents(spark, rows))


def test_identifies_language_of_held_out_texts(spark, profiles):
    assert profiles.languages == ("de", "en", "fr")
    expected = list(SYLLABLES) * 30
    rows = [(n, prose(100 + n, 8, lang).upper()) for n, lang in enumerate(expected)]
    result_df = identify_languages(documents(spark, rows), profiles)
    assert values(result_df, "doc_id", "lang_pred") == list(enumerate(expected))


def test_score_uses_out_of_place_distance(spark):
    samples = {"p": "aaaabbbccd", "q": "eeeddc", "tie": "aaaabbbccd"}
    train_df = documents(spark, [(0, text, lang) for lang, text in samples.items()])
    model = fit_language_profiles(
        train_df, max_order=1, profile_size=3, text_profile_size=3
    )

    def rank_letters(text):
        return [letter for letter, _ in Counter(text).most_common(3)]

    def similarity(text, sample):
        ranks = {letter: rank for rank, letter in enumerate(rank_letters(sample))}
        distances = [
            abs(ranks[c] - i) if c in ranks else 3
            for i, c in enumerate(rank_letters(text))
        ]
        return 1 - sum(distances) / (3 * len(distances))

    texts = ["bbbaac", "ddde", "aaabbc", "zzzzeeecca"]
    results = collect_by_id(
        identify_languages(documents(spark, list(enumerate(texts))), model)
    )
    for doc_id, text in enumerate(texts):
        best = max(samples, key=lambda lang: similarity(text, samples[lang]))
        assert results[doc_id][1:3] == (
            best,
            pytest.approx(similarity(text, samples[best])),
        )


def test_ngram_orders_one_to_four_match_reference_ranking(spark):
    def hash_ngram(ngram):
        state = 0
        for character in ngram.replace(" ", "\0"):
            state = (state ^ ord(character) + 1) * int(HASH_MULTIPLIER) % 2**64
        return state >> 32

    def rank_ngrams(text, size):
        padded = [f" {word} " for word in text.split()]
        counts = Counter(
            w[end - n : end]
            for w in padded
            for n in range(1, 5)
            for end in range(n, len(w) + 1)
        )
        del counts[" "]
        return sorted(counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram)))[
            :size
        ]

    def similarity(text, sample):
        ranks = {ngram: rank for rank, ngram in enumerate(rank_ngrams(sample, 300))}
        text_profile = enumerate(rank_ngrams(text, 90))
        distances = [
            abs(ranks[ngram] - i) if ngram in ranks else 300
            for i, ngram in text_profile
        ]
        return 1 - sum(distances) / (300 * len(distances))

    samples = {lang: prose(0, 400, lang) for lang in sorted(SYLLABLES)}
    train_df = documents(spark, [(0, text, lang) for lang, text in samples.items()])
    model = fit_language_profiles(train_df, profile_size=300, text_profile_size=90)
    texts = [
        f"{prose(1, n, lang)} {prose(2, 3, 'fr')}"
        for lang in SYLLABLES
        for n in (1, 4, 50)
    ]
    results = collect_by_id(
        identify_languages(documents(spark, list(enumerate(texts))), model)
    )
    for doc_id, text in enumerate(texts):
        best = max(samples, key=lambda lang: similarity(text, samples[lang]))
        assert results[doc_id][1:3] == (
            best,
            pytest.approx(similarity(text, samples[best])),
        )


def test_handles_edge_case_texts(spark, profiles):
    mostly_french = prose(1, 3000, "en") + " " + prose(1, 100_000, "fr")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \N{COMBINING ACUTE ACCENT}"),
        (4, "Привет мир"),
    ]
    rows += [(5, mostly_french)] + [(None, prose(2, 30, "de"))] * 2
    docs_df = documents(spark, rows)
    results = values(
        identify_languages(docs_df, profiles), "doc_id", "lang_pred", "score"
    )
    assert results[0] == results[1] and results[0][1] == "de" and results[-1][1] == "fr"
    assert results[2:6] == [(1, "und", 0), (2, "und", 0), (3, "und", 0), (4, "de", 0)]
    known_df = filter_known_languages(docs_df, profiles)
    assert known_df.columns == docs_df.columns and values(known_df, "doc_id") == [
        None,
        None,
        5,
    ]


def test_handles_empty_tables(spark, profiles):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, profiles).collect() == []
    docs_df = documents(spark, [(1, "text"), (2, "42"), (3, None)])
    empty_profiles = fit_language_profiles(empty_df)
    assert (
        values(identify_languages(docs_df, empty_profiles), "lang_pred") == ["und"] * 3
    )
    assert values(filter_known_languages(docs_df, empty_profiles), "doc_id") == [1]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_profiles(
            documents(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )
