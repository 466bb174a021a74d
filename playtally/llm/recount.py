"""Exact two-pass counts of frequent terms by language and source.

The first pass finds the terms that meet a minimum document frequency in each language. These are
broadcast as a perfect hash, so the second pass only increments each term's slot in a per-source
array and shuffles arrays instead of terms. If the terms exceed the broadcast size limit, only the
most frequent are broadcast, and the rest are aggregated by key and joined.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.perfect_hash import MISSING, Lexicon, build_frequent_key_lexicon
from playtally.llm.tallies import find_run_starts
from playtally.llm.tasks import (
    iter_text_chunks,
    split_on_value_change,
    share,
    sum_counts_by_key,
)
from playtally.llm.terms import LETTER_TOKEN_TABLE, Terms
from playtally.sources.workspace import materialize

# Keys have the form <term><separator><language>. The separator never occurs in a term.
_SEPARATOR = b" "
_CHUNK_BYTES = 1 << 21
# Maximum slots buffered per task, and the stripe size used to merge counts across tasks.
_MAX_SLOTS, _STRIPE_SLOTS = 24 << 20, 1 << 12

_PARTIAL_SCHEMA = "source string, stripe long, slots array<int>, counts array<long>, keys array<binary>"
_PARTIAL_ARROW_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "stripe": pa.int64(),
        "slots": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
        "keys": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class TermCounts:
    """Materialized rows of ``lang``, ``source``, binary ``term`` and a positive ``count``.

    ``groups`` lists every ``lang`` and ``source`` pair in the input, even those without terms.
    ``vocabularies`` holds ``n_terms`` for each ``lang`` with at least one term.
    """

    counts: DataFrame
    groups: DataFrame
    vocabularies: DataFrame


def _tokenize_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, Terms, pa.Array]]:
    """Yield single-language chunks, sorted by source, with their terms and term keys."""
    for lang_rows in split_on_value_change(
        batch.sort_by([("lang", "ascending"), ("source", "ascending")]), "lang"
    ):
        lang = lang_rows["lang"][0].cast(pa.binary())
        for row_slice, texts in iter_text_chunks(lang_rows["text"], _CHUNK_BYTES):
            terms = Terms.of(texts, LETTER_TOKEN_TABLE)
            yield lang_rows[row_slice], terms, pc.binary_join_element_wise(
                terms.distinct, lang, _SEPARATOR
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return sum_counts_by_key(
        pa.record_batch({"key": keys, "count": terms.texts_with_term()})
        for batch in batches
        for _, terms, keys in _tokenize_by_language(batch)
    )


def _build_partial_batch(
    source: pa.Scalar, stripes: list, starts: ArrayLike, **list_columns
) -> pa.RecordBatch:
    """Build a batch of partial counts for one source, with one row per stripe."""
    offsets = np.r_[starts, len(list_columns["counts"])]
    nulls = [None] * len(stripes)
    columns = {"source": pa.repeat(source, len(stripes)), "slots": nulls, "keys": nulls}
    columns |= {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(columns | {"stripe": stripes}, _PARTIAL_ARROW_SCHEMA)


class _SlotCountBuffer:
    """A buffer of dense per-source count arrays that flushes the oldest array when full."""

    def __init__(self, n_slots: int) -> None:
        self._n_slots = n_slots
        self._room = max(_MAX_SLOTS // max(n_slots, 1), 1)
        self._arrays: dict[pa.Scalar, np.ndarray] = {}
        self._n_added = 0

    def add(self, source: pa.Scalar, slots: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._n_added += len(slots)
        if self._n_added > np.iinfo(np.uint32).max:
            yield from self.hand_on()
            self._n_added = len(slots)
        if source not in self._arrays:
            yield from self.hand_on(keep=self._room - 1)
            self._arrays[source] = np.zeros(self._n_slots, np.uint32)
        np.add.at(self._arrays[source], slots, np.uint32(1))

    def hand_on(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        while len(self._arrays) > keep:
            source = next(iter(self._arrays))
            counts = self._arrays.pop(source)
            slots = np.flatnonzero(counts).astype(np.int32)
            starts = find_run_starts(slots // _STRIPE_SLOTS)
            stripes = (slots[starts] // _STRIPE_SLOTS).tolist()
            yield _build_partial_batch(
                source, stripes, starts, slots=slots, counts=counts[slots].astype(int)
            )


def _count_partition_terms(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon, is_lexicon_complete: bool
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by stripe, and by key for terms missing from an incomplete lexicon."""
    buffer = _SlotCountBuffer(len(lexicon.keys))
    for rows, terms, keys in (
        chunk for batch in batches for chunk in _tokenize_by_language(batch)
    ):
        slot_by_code, source_runs = lexicon.find(keys), list(
            split_on_value_change(rows, "source")
        )
        ends = np.cumsum(terms.per_text)[
            np.cumsum([len(run) for run in source_runs]) - 1
        ]
        for run, codes in zip(source_runs, np.split(terms.codes, ends[:-1])):
            source = run["source"][0]
            slots = slot_by_code[codes]
            yield from buffer.add(source, slots[slots != MISSING])
            if not is_lexicon_complete:
                missing_codes, counts = np.unique(
                    codes[slots == MISSING], return_counts=True
                )
                yield _build_partial_batch(
                    source, [None], [0], keys=keys.take(missing_codes), counts=counts
                )
    yield from buffer.hand_on()


def _merge_partial_counts(
    cell: tuple[pa.Scalar, ...], partials: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> pa.RecordBatch:
    (source, stripe), totals = cell, np.zeros(_STRIPE_SLOTS, np.int64)
    for batch in partials:
        slots, counts = (
            batch[name].flatten().to_numpy() for name in ("slots", "counts")
        )
        np.add.at(totals, slots % _STRIPE_SLOTS, counts)
    slots = np.flatnonzero(totals)
    keys = lexicon.keys.take(stripe.as_py() * _STRIPE_SLOTS + slots)
    sources = pa.repeat(source, len(slots))
    return pa.record_batch({"source": sources, "key": keys, "count": totals[slots]})


def count_terms(
    documents: DataFrame,
    min_documents: int = 3,
    max_broadcast_bytes: int = 64 << 20,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
) -> TermCounts:
    """Count frequent terms by language and source.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. It is counted
    if it occurs in at least ``min_documents`` documents of the language. Nulls in all three columns
    are treated as empty strings. Texts are not truncated, duplicate rows count as separate
    documents, other columns are ignored, and empty input produces no groups.
    ``max_broadcast_bytes`` affects performance only.
    """
    column_mapping = {"lang": lang, "source": source, "text": text}
    texts = documents.select(
        *(
            F.coalesce(F.col(old).cast("string"), F.lit("")).alias(new)
            for new, old in column_mapping.items()
        )
    )
    total_count = F.sum("count").alias("count")
    doc_frequencies = texts.mapInArrow(
        _count_document_frequencies, "key binary, count long"
    )
    frequent_keys = materialize(
        doc_frequencies.groupBy("key")
        .agg(total_count)
        .filter(F.col("count") >= min_documents)
    )
    lexicon = build_frequent_key_lexicon(frequent_keys, max_broadcast_bytes)
    broadcast_lexicon = share(documents.sparkSession, lexicon)
    is_lexicon_complete = len(lexicon.keys) == frequent_keys.count()

    def merge_stripe(
        cell: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _merge_partial_counts(cell, batches, broadcast_lexicon.value)

    partials = texts.mapInArrow(
        lambda batches: _count_partition_terms(
            batches, broadcast_lexicon.value, is_lexicon_complete
        ),
        _PARTIAL_SCHEMA,
    )
    partials = partials if is_lexicon_complete else materialize(partials)
    stripes = partials.dropna(subset="stripe").drop("keys").groupBy("source", "stripe")
    counts = stripes.applyInArrow(merge_stripe, "source string, key binary, count long")
    if not is_lexicon_complete:
        exploded_counts = F.inline(F.arrays_zip("keys", "counts")).alias("key", "count")
        fallback_counts = (
            partials.select("source", exploded_counts)
            .groupBy("source", "key")
            .agg(total_count)
        )
        counts = counts.unionByName(
            fallback_counts.join(frequent_keys, "key", "left_semi")
        )
    key = F.col("key").cast("string")
    term = F.substring_index(key, _SEPARATOR.decode(), 1).cast("binary")
    language = F.substr("key", F.length(term) + 2).cast("string")
    return TermCounts(
        materialize(
            counts.select(language.alias("lang"), "source", term.alias("term"), "count")
        ),
        materialize(texts.select("lang", "source").distinct()),
        frequent_keys.groupBy(language.alias("lang")).agg(
            F.count("*").alias("n_terms")
        ),
    )
