"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from playtally.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import documents, prose
from tests.measuring import get_plan_operators
from tests.rows import values

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    groups = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] != groups[b]:
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in groups.items()
            }
    return groups


@pytest.fixture(scope="module")
def rows():
    """Return chains of single-word edits, variants of one base text, and edge cases."""
    rng = random.Random(4)
    texts = [None, "", " \t", "One", "a\x0bB", "É é\xa0x y", prose(9, 40_000)]
    for seed in range(4):
        words = prose(seed, 300).split()
        for _ in range(60):
            edited = words.copy()
            edited[rng.randrange(300)] = str(rng.random())
            texts.append(" ".join(edited))
            words = edited if seed else words
    return list(zip(rng.sample(range(-99, 900), len(texts) + 5), texts + texts[-5:]))


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 1000), (2, 2), (3, 3)])
def test_groups_match_pairwise_reference(spark, rows, max_distance, max_bucket):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    expected = reference_groups(fingerprints, max_distance)
    assert 10 < len(set(expected.values())) < len(set(fingerprints.values())) - 50
    actual = find_near_duplicate_groups(
        documents(spark, rows), 3, max_distance, max_bucket
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == expected


def test_keeps_one_row_per_group(spark):
    duplicates = [
        (7, prose(1)),
        (3, prose(1).upper()),
        (3, prose(1).upper()),
        (9, prose(1)),
    ]
    df = documents(
        spark, [*duplicates, (5, None), (4, ""), (None, prose(1)), (8, prose(2))]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, 3, 4, 8]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_exploded_rows_are_never_broadcast(spark):
    def contains_generate(operator):
        return operator.name == "Generate" or any(
            map(contains_generate, operator.inputs)
        )

    df = documents(spark, [(1, prose(1)), (2, prose(1)), (3, prose(2))])
    operators = get_plan_operators(spark, lambda: [drop_near_duplicates(df)])
    assert any(map(contains_generate, operators))
    assert not any(
        contains_generate(operator)
        for operator in operators
        if operator.name == "BroadcastExchange"
    )


def test_full_fingerprint_group_mapping_is_never_broadcast(spark):
    df = documents(spark, [(1, prose(1)), (2, prose(1)), (3, prose(2))])
    operators = get_plan_operators(spark, lambda: [find_near_duplicate_groups(df)])
    broadcast_joins = [
        operator.arguments
        for operator in operators
        if operator.name == "BroadcastHashJoin"
    ]
    assert [
        join for join in broadcast_joins if not re.search("LeftSemi|LeftAnti", join)
    ] == []
