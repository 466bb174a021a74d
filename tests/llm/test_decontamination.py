"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random
import re
from functools import cache

import pytest

from playtally.llm.containment import ContainmentSettings
from playtally.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import collect_by_id, documents, prose, table
from tests.measuring import get_plan_operators
from tests.rows import values

ITEMS = list(
    enumerate(prose(f"item {n}", n) for n in [5, 6, 9, 14, 20, 37, 59, 140, 600])
)
ITEMS += [(10 + n, prose(f"item {n}", n, "fr")) for n in range(1, 5)]


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


@cache
def shingles(text, width):
    words = split_words(text)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def containment(item, text):
    width = min(len(split_words(item)), 5)
    return len(shingles(item, width) & shingles(text, width)) / len(
        shingles(item, width)
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_leaks_match_brute_force_search(spark, shard_bytes):
    rng = random.Random(2)
    rows = [(0, f"{prose(0, 80_000)} {ITEMS[3][1]}")]
    for doc_id in range(1, 200):
        words = rng.choice(ITEMS)[1].upper().split()
        words = words[: round(len(words) * rng.choice([0.5, 0.78, 0.82, 0.9, 1, 1]))]
        words.insert(len(words) // 2, rng.choice(["--", prose(doc_id, 900)]))
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, rng.randrange(300))} {', '.join(words)}. {prose(-doc_id)}",
            )
        )
    settings = ContainmentSettings(shard_bytes=shard_bytes)
    docs_df = documents(spark, rows)
    items_df = benchmark(spark, ITEMS)
    results = collect_by_id(find_leaks(docs_df, items_df, settings))
    for doc_id, text in rows:
        scores = {item_id: containment(item, text) for item_id, item in ITEMS}
        leaked = {item_id: score for item_id, score in scores.items() if score >= 0.8}
        assert results[doc_id][1:] == (
            bool(leaked),
            list(leaked),
            max(leaked.values(), default=0),
        )
    clean_ids = [
        doc_id for doc_id in sorted(results) if not results[doc_id].contaminated
    ]
    assert 40 < len(clean_ids) < 160
    assert values(drop_contaminated(docs_df, items_df, settings), "doc_id") == clean_ids


@pytest.mark.parametrize("operator", [find_leaks, drop_contaminated])
def test_large_benchmark_scans_corpus_twice_without_copying(
    spark, tmp_path, configure, operator
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    documents(spark, [(1, ITEMS[4][1]), (2, prose(2))]).write.parquet(
        str(tmp_path / "corpus")
    )
    docs_df = spark.read.parquet(str(tmp_path / "corpus"))
    items_df = benchmark(spark, ITEMS)
    settings = ContainmentSettings(
        shard_bytes=sum(len(text) for _, text in ITEMS) // 10
    )
    plan_nodes = get_plan_operators(
        spark, lambda: [operator(docs_df, items_df, settings)]
    )
    scans = [node.arguments for node in plan_nodes if node.name == "FileScan"]
    assert sum("/corpus" in scan for scan in scans) == 2
    assert all("/corpus" in scan or "item" in scan for scan in scans if "text:" in scan)


@pytest.mark.parametrize(
    "settings", [ContainmentSettings(), ContainmentSettings(shard_bytes=0)]
)
def test_handles_nulls_duplicates_and_short_items(spark, settings):
    leak = ITEMS[4][1]
    items = [
        (1, leak),
        (1, leak),
        (2, leak),
        (3, None),
        (4, "?"),
        (None, prose(1)),
        (5, "Two words"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, prose(1)),
        (4, "two words!"),
        (5, "two words and more"),
    ]
    rows += [(6, leak), (6, prose(2)), (None, leak), (7, "two"), (7, "words two")]
    docs_df = documents(spark, rows)
    results = collect_by_id(find_leaks(docs_df, benchmark(spark, items), settings))
    leaks = {
        doc_id: row.item_ids for doc_id, row in results.items() if row.contaminated
    }
    assert len(results) == 8 and leaks == {
        None: [1, 2],
        3: [],
        4: [5],
        5: [5],
        6: [1, 2],
    }
    clean_df = drop_contaminated(docs_df, benchmark(spark, items), settings)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        1,
        2,
        6,
        7,
        7,
    ]


def test_handles_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, ITEMS)).collect() == []
    result_df = find_leaks(documents(spark, [(1, "text")]), benchmark(spark, []))
    assert values(result_df, "contaminated") == [False]
    no_words_df = benchmark(spark, [(1, "?")])
    join_settings = ContainmentSettings(shard_bytes=0)
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), no_words_df, join_settings
        ).count()
        == 1
    )
