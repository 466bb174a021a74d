"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

The model has a fixed size and is fitted on a bounded sample of the labelled documents, whose ids
are broadcast. Only texts in the training sample are shuffled.
"""

import warnings
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.labelled import ClassCounts, count_by_class
from playtally.llm.recurrent import Weights
from playtally.llm.sampling import bounded_sample
from playtally.llm.tasks import per_text, share
from playtally.llm.toxicity_model import (
    FEATURE_BUCKETS,
    ToxicityModel,
    ToxicitySettings,
    counted_features,
    select_training_excerpt,
    train,
)
from playtally.llm.words import Words
from playtally.sources.workspace import materialize

_SCORE_SCHEMA = "struct<score:double,n_windows:long,worst_window_start:long>"
_SCORING_CHUNK_BYTES = 1 << 19
_SHINGLE_WORDS = 5
_CLASSES = (0, 1)


def _compute_min_hashes(texts: list[bytes]) -> pa.Array:
    """Return each text's MinHash, which near-duplicates usually share, or null if it has no words."""
    shingles = Words.of(texts).shingles(_SHINGLE_WORDS)
    return pa.array(
        [hashes.view(np.int64).min() if len(hashes) else None for hashes in shingles],
        pa.int64(),
    )


def _deduplicate_texts(texts_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Keep one document per MinHash and label, so duplicates don't make neutral words predictive."""
    return materialize(
        texts_df.join(F.broadcast(sample_df), "doc_id")
        .select(
            "doc_id",
            "label",
            per_text(_compute_min_hashes, "text", "long").alias("family"),
        )
        .groupBy("family", "label")
        .agg(
            F.min(F.when(F.col("family").isNotNull(), F.col("doc_id"))).alias("doc_id")
        )
        .select("doc_id", "label")
        .distinct()
    )


class _TrainingExamples:
    """Materialized ``label`` and ``text`` rows. For long texts, only excerpts are collected."""

    def __init__(
        self, rows: DataFrame, counts: ClassCounts, settings: ToxicitySettings
    ) -> None:
        is_long = F.length("text") > settings.max_collected_bytes
        self._short = rows.filter(~is_long).toArrow().to_pylist()
        self._long = rows.filter(is_long)
        self._counts = (
            None if self._long.isEmpty() else share(rows.sparkSession, counts)
        )
        self._settings = settings

    def by_class(self, weights: Weights) -> list[list[bytes]]:
        """Group the texts that contain words by class, using ``weights`` to select excerpts."""
        texts_by_class = [[] for _ in _CLASSES]
        for row in self._short + (self._excerpts(weights) if self._counts else []):
            if any(map(str.isalnum, row["text"].decode(errors="replace"))):
                texts_by_class[row["label"]].append(row["text"])
        return [sorted(texts) for texts in texts_by_class]

    def _excerpts(self, weights: Weights) -> list[dict]:
        counts, settings = self._counts, self._settings

        def select_excerpts(texts: pa.Array, labels: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), labels.to_pylist())
            return pa.array(
                [
                    select_training_excerpt(*row, weights, counts.value, settings)
                    for row in rows
                ]
            )

        excerpt = F.arrow_udf(select_excerpts, "binary")("text", "label")
        return self._long.withColumn("text", excerpt).toArrow().to_pylist()


def _sample_per_class(
    labels_df: DataFrame, limit: int, totals: Sequence[int]
) -> DataFrame:
    samples = (
        bounded_sample(
            labels_df.filter(F.col("label") == label),
            "doc_id",
            limit,
            int(totals[label]),
        )
        for label in _CLASSES
    )
    return reduce(DataFrame.union, samples)


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on documents labelled 0 or 1, within the sample limits in ``settings``.

    Other labels, null keys, texts without words and labels with no matching document are ignored.
    A document with both labels is treated as toxic, and texts are deduplicated. If either class has
    no usable example, a warning is issued and the model scores every text 0.
    """
    valid_labels_df = materialize(
        labels_df.select(
            F.col(key).alias("doc_id"), F.col(label).cast("int").alias("label")
        )
        .filter(F.col("label").isin(*_CLASSES) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    class_filters = [F.col("label") == value for value in _CLASSES]
    n_clean, n_toxic = totals = valid_labels_df.agg(
        *map(F.count_if, class_filters)
    ).first()
    texts_df = documents_df.select(
        F.col(key).alias("doc_id"), F.col(text).alias("text")
    )
    deduped_df = _deduplicate_texts(
        texts_df, _sample_per_class(valid_labels_df, settings.max_labelled, totals)
    )
    labelled_df = texts_df.join(F.broadcast(deduped_df), "doc_id")
    counts = count_by_class(
        labelled_df, counted_features, len(_CLASSES), FEATURE_BUCKETS
    )
    train_ids_df = _sample_per_class(
        deduped_df.dropna(), settings.max_examples, counts.texts
    )
    text_agg = F.max(F.col("text").cast("binary")).alias("text")
    train_df = (
        texts_df.join(F.broadcast(train_ids_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(text_agg)
    )
    examples = _TrainingExamples(materialize(train_df), counts, settings)
    model = train(examples.by_class, counts, n_toxic / max(n_clean, 1), settings)
    if not model.weights:
        warnings.warn(
            "no usable example of clean or of toxic text: nothing will count as toxic"
        )
    return model


def _build_score_column(
    documents_df: DataFrame, model: ToxicityModel, text: str
) -> Column:
    broadcast_model = share(documents_df.sparkSession, model)
    return per_text(
        lambda texts: broadcast_model.value.score(texts),
        text,
        _SCORE_SCHEMA,
        _SCORING_CHUNK_BYTES,
    )


def score_toxicity(
    documents_df: DataFrame,
    model: ToxicityModel,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_windows`` and ``worst_window_start`` for each input row.

    ``score`` ranges from 0 to 1. ``worst_window_start`` is a zero-based word offset, with ties
    going to the earliest window. Null texts and texts without words have no windows and score 0.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    score_struct = _build_score_column(documents_df, model, text).alias("found")
    return documents_df.select(F.col(key).alias("doc_id"), score_struct).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    documents_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents_df.filter(
        _build_score_column(documents_df, model, text)["score"] < threshold
    )
