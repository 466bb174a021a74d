"""Language identification using rank-order n-gram profiles.

The method is from Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists
the most frequent character n-grams of a language or a text. The out-of-place distance between two
profiles sums the differences between each n-gram's rank in the text and its rank in the language.

Training shuffles only n-gram counts, and prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.tasks import per_text, iter_text_chunks, share, to_struct_array
from playtally.llm.words import (
    HASH_MULTIPLIER,
    split_long_text,
    normalize_code_points,
    lengths_to_run_ids,
    concat_ranges,
)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred:string,score:double,margin:double>"
_GRAM_MASK = (1 << 32) - 1
_RANKING_SALTS = 64
_MAX_PENDING_COUNTS = 1 << 20

# Sorted keys and their occurrence counts.
_Counts = tuple[np.ndarray, np.ndarray]


def _merge_counts(partial_counts: list[_Counts]) -> _Counts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams(texts: list[bytes], group_ids: np.ndarray, max_order: int) -> _Counts:
    """Count n-grams per group of texts, returning sorted ``group_id << 32 | hash`` keys and counts.

    N-grams never cross word boundaries, but may include a word's leading and trailing spaces.
    """
    if chunks := split_long_text(texts):
        return _merge_counts(
            [_count_ngrams([chunk], group_ids, max_order) for chunk in chunks]
        )
    code_points, lengths = normalize_code_points(texts, "LM")
    group_bits = np.repeat(group_ids.astype(np.uint64) << 32, lengths)
    is_letter = code_points != 0
    symbols = code_points.astype(np.uint64) + 1
    hashes = symbols * HASH_MULTIPLIER
    keys = [(group_bits | hashes >> 32)[is_letter]]
    in_word = is_letter[:-1] | is_letter[1:]
    for offset in range(1, max_order):
        hashes = (hashes[:-1] ^ symbols[offset:]) * HASH_MULTIPLIER
        keys.append((group_bits[offset:] | hashes >> 32)[in_word])
        in_word = in_word[:-1] & is_letter[offset:-1]
    return np.unique(np.concatenate(keys), return_counts=True)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ranks of the sorted n-gram hashes in ``grams``, with -1 for absent n-grams."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    max_order: int
    profile_size: int
    text_profile_size: int

    def _text_profiles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top n-grams in rank order, concatenated, and each profile's size."""
        keys, counts = _count_ngrams(texts, np.arange(len(texts)), self.max_order)
        offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=np.uint64) << 32
        )
        # Rank all texts in one sort. The key fits in 64 bits: a chunk is short or a single text.
        max_count = int(counts.max(initial=0))
        sort_prefix = (keys >> 32) << max_count.bit_length() | (
            max_count - counts
        ).astype(np.uint64)
        ranked = np.sort(sort_prefix << 32 | keys & _GRAM_MASK)
        sizes = np.minimum(np.diff(offsets), self.text_profile_size)
        return (ranked[concat_ranges(offsets[:-1], sizes)] & _GRAM_MASK).astype(
            np.int64
        ), sizes

    def closeness(self, texts: list[bytes]) -> np.ndarray:
        """Return text-by-language similarities: 1 minus the normalized out-of-place distance."""
        grams, sizes = self._text_profiles(texts)
        gram_indices = np.minimum(
            np.searchsorted(self.grams, grams), len(self.grams) - 1
        )
        is_known = self.grams[gram_indices] == grams
        text_ids = lengths_to_run_ids(sizes)[is_known]
        text_ranks = concat_ranges(0, sizes)[is_known]
        raw_scores = [
            np.bincount(
                text_ids,
                (ranks >= 0) * (self.profile_size - np.abs(ranks - text_ranks)),
                len(texts),
            )
            for ranks in self.ranks[:, gram_indices[is_known]]
        ]
        return (
            np.column_stack(raw_scores)
            / (np.maximum(sizes, 1) * self.profile_size)[:, None]
        )

    def identify(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's predicted language, similarity score and margin over the runner-up."""
        labels = np.full(len(texts), UNDETERMINED, object)
        best = second = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array([_has_letter(text) for text in texts])
            scores = self.closeness(texts) * has_letter[:, None]
            labels[has_letter] = np.array(self.languages, object)[
                scores.argmax(axis=1)[has_letter]
            ]
            second, best = np.sort(np.column_stack([second, scores]), axis=1).T[-2:]
        return to_struct_array(
            lang_pred=pa.array(labels, pa.string()), score=best, margin=best - second
        )


def _count_ngrams_by_language(training_df: DataFrame, max_order: int) -> DataFrame:
    def merge_to_batch(
        partial_counts: list[_Counts], labels: pa.Array
    ) -> pa.RecordBatch:
        keys, totals = _merge_counts(partial_counts)
        grams = (keys & _GRAM_MASK).astype(np.int64)
        return pa.record_batch(
            {"lang": labels.take(keys >> 32), "gram": grams, "count": totals}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            pending = []
            for rows, texts in iter_text_chunks(batch["text"]):
                pending.append(
                    _count_ngrams(texts, languages.indices[rows].to_numpy(), max_order)
                )
                if (
                    rows.stop == len(batch)
                    or sum(len(keys) for keys, _ in pending) > _MAX_PENDING_COUNTS
                ):
                    yield merge_to_batch(pending, languages.dictionary)
                    pending = []

    return (
        training_df.mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _top_n_by_count(
    counts_df: DataFrame, n: int, *partition_cols: Column | str
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("count"), "gram")
    )
    return counts_df.withColumn("place", rank).filter(F.col("place") <= n)


def fit_language_profiles(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_order: int = 4,
    profile_size: int = 3000,
    text_profile_size: int = 400,
    max_languages: int = 256,
) -> LanguageProfiles:
    """Fit a profile per language by ranking its n-grams of 1 to ``max_order`` characters.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram hash. To bound the size of the profiles, raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    if not 0 < text_profile_size <= profile_size:
        raise ValueError("text_profile_size must lie between 1 and profile_size")
    training_df = documents.select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")
    )
    counts_df = _count_ngrams_by_language(training_df.dropna(), max_order)
    candidates_df = _top_n_by_count(
        counts_df, profile_size, "lang", F.col("gram") % _RANKING_SALTS
    )
    top_ngrams_df = _top_n_by_count(candidates_df, profile_size, "lang").select(
        "lang", "gram", "place"
    )
    table = top_ngrams_df.limit(max_languages * profile_size + 1).toArrow()
    languages, language_indices = np.unique(
        table["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"column {lang} holds more than {max_languages} languages")
    grams, gram_indices = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(grams)), -1, np.min_scalar_type(-profile_size))
    ranks[language_indices, gram_indices] = table["place"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), grams, ranks, max_order, profile_size, text_profile_size
    )


def _predict_language(
    documents: DataFrame, profiles: LanguageProfiles, text: str
) -> Column:
    profiles_bc = share(documents.sparkSession, profiles)
    return per_text(
        lambda texts: profiles_bc.value.identify(texts), text, _PREDICTION_SCHEMA
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``margin`` for each input row.

    ``score`` ranges from 0 (no shared n-grams) to 1 (identical ranking); ``margin`` is the gap to
    the second-best score. Ties go to the language that sorts first. Texts that are null or have no
    letters are labeled ``und`` with score 0, as are all texts if ``profiles`` has no languages.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    prediction = _predict_language(documents, profiles, text).alias("found")
    return documents.select(F.col(key).alias("doc_id"), prediction).select(
        "doc_id", "found.*"
    )


def filter_known_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.2,
    text: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, whose prediction is not ``und`` and scores at least ``min_score``.

    If ``profiles`` has no languages to score against, every text containing a letter is kept.
    """
    if not profiles.languages:
        return documents.filter(F.col(text).rlike(r"\p{L}"))
    prediction = _predict_language(documents, profiles, text)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
