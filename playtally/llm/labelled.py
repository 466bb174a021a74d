"""Feature statistics of labelled texts, used to train the classifiers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm.counting import count_cells
from playtally.llm.tasks import iter_text_chunks
from playtally.llm.words import Words, hashes_to_buckets, lengths_to_run_ids

# Returns the text index and hash of each feature, as parallel arrays.
FeatureExtractor = Callable[[Words], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ClassCounts:
    """Per-class text counts (``texts``) and document frequency by bucket (``with_feature``)."""

    texts: np.ndarray
    with_feature: np.ndarray


def whole_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Extract word unigram features."""
    return lengths_to_run_ids(words.per_text), words.hashes


def distinct_buckets(
    text_idx: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map feature hashes to buckets and return the distinct (text index, bucket) pairs."""
    pairs = np.sort(text_idx * n_buckets + hashes_to_buckets(hashes, n_buckets))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], n_buckets)


def count_by_class(
    examples_df: DataFrame,
    extract_features: FeatureExtractor,
    n_classes: int,
    n_buckets: int,
) -> ClassCounts:
    """Count ``text`` features per zero-based ``label``. Output size is independent of the data."""

    def extract_cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        class_offsets = batch["label"].to_numpy().astype(np.intp) * (n_buckets + 1)
        yield class_offsets + n_buckets
        for rows, texts in iter_text_chunks(batch["text"]):
            text_idx, buckets = distinct_buckets(
                *extract_features(Words.of(texts)), n_buckets
            )
            yield class_offsets[rows][text_idx] + buckets

    counts = count_cells(
        examples_df.select("label", "text"), extract_cells, n_classes * (n_buckets + 1)
    )
    counts = counts.reshape(n_classes, n_buckets + 1)
    return ClassCounts(counts[:, -1], counts[:, :-1])
