"""A smoothed unigram model, used as the baseline for language models.

Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end-of-text token.
Counts are exact for every word. The most frequent words are looked up in a size-limited broadcast
and only the rest are joined, which prevents join skew from hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.conditions import coalesce_zero, sum_if
from playtally.llm.perfect_hash import MISSING, Lexicon
from playtally.llm.tasks import (
    iter_text_chunks,
    storing_each_step,
    to_struct_array,
    sum_counts_by_key,
)
from playtally.llm.terms import WHITESPACE_TOKEN_TABLE, Terms
from playtally.llm.words import lengths_to_run_ids
from playtally.sources.workspace import materialize

PSEUDO_COUNT = 0.5
LOOKUP_SCHEMA = "struct<n_words:long,gain:double,others:array<binary>>"

_END_TOKEN = b" "
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """Materialized token counts (``key``, ``count``), plus total, distinct and end-token counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_ends: int


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in (
        chunk
        for batch in batches
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES)
    ):
        terms = Terms.of(texts, WHITESPACE_TOKEN_TABLE)
        yield pa.record_batch({"key": terms.distinct, "count": terms.occurrences()})
        yield pa.record_batch({"key": [_END_TOKEN], "count": [len(texts)]})


def build_vocabulary(documents_df: DataFrame, text: str = "text") -> Vocabulary:
    """Count tokens across all rows. A null text is treated as empty and adds only an end token."""
    texts_df = documents_df.select(F.col(text).alias("text"))
    partial_df = texts_df.mapInArrow(
        lambda batches: sum_counts_by_key(_count_tokens(batches)),
        "key binary, count long",
    )
    with storing_each_step(documents_df.sparkSession):
        counts_df = materialize(
            partial_df.groupBy("key").agg(F.sum("count").alias("count"))
        )
    totals = (
        coalesce_zero(F.sum("count")),
        F.count("*"),
        sum_if(F.col("key") == _END_TOKEN, "count"),
    )
    return Vocabulary(counts_df, *counts_df.agg(*totals).first())


def look_up_tokens(texts: list[bytes], lexicon: Lexicon) -> pa.StructArray:
    """Look up each text's tokens in the lexicon and return one ``LOOKUP_SCHEMA`` struct per text.

    ``gain`` is summed over the matched tokens, and ``others`` lists the unmatched ones. A token's
    gain is its log probability minus that of an unknown token.
    """
    terms = Terms.of(texts, WHITESPACE_TOKEN_TABLE)
    slots = lexicon.find(terms.distinct)
    text_ids = lengths_to_run_ids(terms.per_text)
    gains = np.zeros(len(slots))
    is_missing = slots == MISSING
    gains[~is_missing] = np.log10(1 + lexicon.counts[slots[~is_missing]] / PSEUDO_COUNT)
    unmatched = np.flatnonzero(is_missing[terms.codes])
    offsets = np.searchsorted(text_ids[unmatched], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return to_struct_array(
        n_words=terms.per_text,
        gain=np.bincount(text_ids, gains[terms.codes], len(texts)).astype(np.float64),
        others=pa.ListArray.from_arrays(
            offsets, terms.distinct.take(terms.codes[unmatched])
        ),
    )


def unigram_scores(lookup_results_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``n_tokens``, ``n_known`` and ``score`` for each input row.

    The input has a passthrough column, ``carried``, and the ``look_up_tokens`` result, ``found``.
    The score is the text's log10 probability with additive smoothing: ``PSEUDO_COUNT`` is added to
    the count of every token, including one extra token that represents all unknown words.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    indexed_df = materialize(lookup_results_df.select(row_id, "carried", "found.*"))
    gain = F.log10(1 + F.col("count") / PSEUDO_COUNT)
    rare_stats_df = (
        indexed_df.select("row", F.explode("others").alias("key"))
        .join(vocabulary.counts, "key")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(gain).alias("rare_gain"))
    )
    smoothed_total = vocabulary.n_tokens + PSEUDO_COUNT * (vocabulary.n_distinct + 1)
    n_tokens = F.col("n_words") + 1
    n_known = (
        F.col("n_words")
        - F.size("others")
        + coalesce_zero("n_rare")
        + int(vocabulary.n_ends > 0)
    )
    total_gain = (
        F.col("gain")
        + coalesce_zero("rare_gain")
        + math.log10(1 + vocabulary.n_ends / PSEUDO_COUNT)
    )
    return indexed_df.join(rare_stats_df, "row", "left").select(
        "carried",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (n_tokens * math.log10(PSEUDO_COUNT / smoothed_total) + total_gain).alias(
            "score"
        ),
    )
