"""Measure term divergence between sources in a language and find their overrepresented terms.

Frequencies are smoothed and scaled to integers. Each term contributes ``(p - q)^2 / q``, rounded
down, to the chi-squared distance from ``q`` to ``p``, so all results are exact and deterministic.

The comparison is partitioned into tiles, each covering one stripe (hash bucket) of terms and two
blocks of sources. Tile size is bounded regardless of how many terms and sources a language has.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.conditions import coalesce_zero, to_wide_decimal
from playtally.llm.recount import TermCounts
from playtally.llm.tasks import broadcast_if_small
from playtally.operators.joins import union_by_name
from playtally.sources.workspace import materialize

SCALE = 1_000_000_000

_TILE_TERMS, _BLOCK_SOURCES = 1 << 13, 64
_GROUP_KEYS = ["lang", "source"]


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _smoothed_frequency(count: Column, total: str) -> Column:
    smoothed_total = F.greatest(F.col(total) + F.col("n_terms"), F.lit(1))
    return 1 + _integer_divide(to_wide_decimal(count + 1) * SCALE, smoothed_total)


def _compute_group_totals(term_counts: TermCounts) -> DataFrame:
    """Compute ``total`` per group, with per-language ``lang_total``, ``n_terms``, ``n_sources``."""
    counts_df = union_by_name(term_counts.groups, term_counts.counts)
    group_totals_df = counts_df.groupBy(*_GROUP_KEYS).agg(
        coalesce_zero(F.sum("count")).alias("total")
    )
    lang_totals_df = group_totals_df.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    totals_df = group_totals_df.join(lang_totals_df, "lang").join(
        term_counts.vocabularies, "lang", "left"
    )
    return materialize(totals_df.withColumn("n_terms", coalesce_zero("n_terms")))


def _compute_tile_distances(rows: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the distance from each ``item`` to each ``source``.

    A row with a null term holds its source's default frequency for missing terms. Every term
    missing from both sources contributes the same amount, so stripe 0 adds that baseline for the
    whole vocabulary and each tile adds its own terms' difference from the baseline.
    """
    sources, terms = (
        rows[key].combine_chunks().dictionary_encode() for key in ("source", "term")
    )
    source_idx = sources.indices.to_numpy()
    p = rows["p"].to_numpy()
    has_term = np.asarray(terms.is_valid())
    frequencies = np.empty(
        (len(sources.dictionary), len(terms.dictionary) + 1), np.int64
    )
    frequencies[source_idx[~has_term]] = p[~has_term, None]
    frequencies[source_idx[has_term], terms.indices.drop_null().to_numpy()] = p[
        has_term
    ]
    first_row = rows.slice(0, 1).select(["stripe", "n_terms"]).to_pylist()[0]
    baseline_weight = (0 if first_row["stripe"] else first_row["n_terms"]) - len(
        terms.dictionary
    )
    left_idx, right_idx = (
        np.unique(source_idx[np.asarray(pc.equal(rows["block"], rows[block_col]))])
        for block_col in ("own_block", "other_block")
    )
    q = frequencies[right_idx]
    distances = [np.zeros(0, np.int64)]
    for row in frequencies[left_idx]:
        contributions = (row - q) ** 2 // q
        distances.append(
            contributions[:, :-1].sum(axis=1) + baseline_weight * contributions[:, -1]
        )
    pair_idx = np.repeat(left_idx, len(right_idx)), np.tile(right_idx, len(left_idx))
    source, item = map(sources.dictionary.take, pair_idx)
    lang = pa.repeat(rows["lang"][0], len(source))
    return pa.table(
        {
            "lang": lang,
            "source": source,
            "item": item,
            "value": np.concatenate(distances),
        }
    )


def _compute_source_distances(
    frequencies_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    n_stripes = _integer_divide(F.col("n_terms"), F.lit(_TILE_TERMS)) + 1
    n_blocks = F.ceil(F.col("n_sources") / _BLOCK_SOURCES)

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    def make_tile_key(left_col: str, right_col: str) -> Column:
        return F.struct(
            F.col(left_col).alias("own_block"), F.col(right_col).alias("other_block")
        )

    defaults_df = totals_df.withColumn("p", _smoothed_frequency(F.lit(0), "total"))
    return (
        union_by_name(
            frequencies_df.withColumn("stripe", F.pmod(F.xxhash64("term"), n_stripes)),
            defaults_df.withColumn("stripe", explode_range(n_stripes)),
        )
        .withColumn("block", F.pmod(F.xxhash64("source"), n_blocks))
        .withColumn("partner", explode_range(n_blocks))
        .select(
            *(*_GROUP_KEYS, "term", "p", "n_terms", "stripe", "block"),
            F.inline(
                F.array_distinct(
                    F.array(
                        make_tile_key("block", "partner"),
                        make_tile_key("partner", "block"),
                    )
                )
            ),
        )
        .groupBy("lang", "stripe", "own_block", "other_block")
        .applyInArrow(
            _compute_tile_distances,
            "lang string, source string, item string, value long",
        )
        .filter(F.col("source") != F.col("item"))
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _find_overrepresented_terms(frequencies_df: DataFrame) -> DataFrame:
    lang_term_count = F.sum("count").over(Window.partitionBy("lang", "term"))
    excess = F.col("p") - F.col("q")
    return (
        frequencies_df.withColumn(
            "q", _smoothed_frequency(lang_term_count, "lang_total")
        )
        .filter(excess > 0)
        .select(
            *_GROUP_KEYS,
            F.col("term").cast("string").alias("item"),
            _integer_divide(excess * excess, F.col("q")).alias("value"),
        )
    )


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return rows.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(term_counts: TermCounts, top_terms: int = 200) -> DataFrame:
    """Return a report with ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A term with count c has frequency ``1 + floor(SCALE * (c + 1) / (N + V))``, where V is the size
    of the language's retained vocabulary and N is its total count in the source or language.
    ``pair`` rows hold the distance from each other source in the language over all V terms (0 if V
    is 0). ``term`` rows hold the ``top_terms`` most overrepresented terms relative to the language.

    Ranks start at 1 in descending value order, with ties broken by the item's UTF-8 bytes. A source
    with no terms has only ``pair`` rows. Single-source languages and empty input produce no rows.
    """
    totals_df = _compute_group_totals(term_counts)
    joined_df = term_counts.counts.join(broadcast_if_small(totals_df), _GROUP_KEYS)
    frequencies_df = joined_df.withColumn(
        "p", _smoothed_frequency(F.col("count"), "total")
    )
    pairs_df = _ranked(_compute_source_distances(frequencies_df, totals_df), "pair")
    # Spark also applies the rank limit before the shuffle, so no task receives a full vocabulary.
    top_terms_df = _ranked(_find_overrepresented_terms(frequencies_df), "term").filter(
        F.col("rank") <= top_terms
    )
    return pairs_df.union(top_terms_df)
