"""Test that text chunking and tokenization are lossless and that samples respect size limits."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.counting import count_cells
from playtally.llm.sampling import bounded_sample
from playtally.llm.tasks import iter_text_chunks
from playtally.llm.words import Words, split_long_text
from tests.llm.corpus import prose
from tests.rows import values

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(st.none() | st.text("abÄä7 \n.,-日😀", max_size=30), min_size=1)


@deterministic_settings
@given(texts, st.integers(1, 40))
def test_chunks_include_each_text_exactly_once(column, max_bytes):
    chunks = [
        chunk for _, chunk in iter_text_chunks(pa.array(column, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == [(text or "").encode() for text in column]
    assert all(len(chunk) == 1 or len(b"".join(chunk)) <= max_bytes for chunk in chunks)


@deterministic_settings
@given(texts)
def test_word_hashes_are_consistent_and_collision_free(column):
    expected = [re.findall(r"\w+", (text or "").lower()) for text in column]
    words = Words.of([(text or "").encode() for text in column])
    pairs = set(zip(sum(expected, []), words.hashes, strict=True))
    assert list(words.per_text) == list(map(len, expected))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


def test_chunking_long_text_preserves_shingles():
    text = prose(1, 100_000, "fr").encode()
    assert len(split_long_text([text])) > 2
    assert np.array_equal(
        Words.of([text]).shingles(5)[0], Words.of([text, b""]).shingles(5)[0]
    )


def test_invalid_utf8_and_nul_bytes_delimit_words():
    assert list(Words.of([b"one\xff\xfetwo\x00three"]).per_text) == [3]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, partitioned_df = (
        spark.range(5000, numPartitions=n) for n in (1, 7)
    )
    sample = values(bounded_sample(single_partition_df, "id", 50))
    assert len(sample) == 50 and sample == values(
        bounded_sample(partitioned_df, "id", 50)
    )
    assert bounded_sample(partitioned_df, "id", 9999).count() == 5000


def test_count_cells_aggregates_across_partitions(spark):
    df = spark.range(10_000, numPartitions=3)
    counts = count_cells(df, lambda batch: [batch["id"].to_numpy() ** 2 % 999], 1000)
    assert np.array_equal(
        counts, np.bincount(np.arange(10_000) ** 2 % 999, minlength=1000)
    )
