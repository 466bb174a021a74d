"""Input features, sliding windows and the training loop for the toxicity network.

Each word has word-level and character-level features. Both consist of a learned embedding and a
toxicity log odds estimated from the labelled texts: that of the word itself, and that of its
highest-scoring character n-gram. Character features capture inflected and misspelled forms.

A text's score is the maximum over its windows, so a toxic passage in a long text is not diluted.
Labels apply to whole texts, so training backpropagates through the currently highest-scoring window.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from playtally.llm.labelled import ClassCounts
from playtally.llm.recurrent import (
    PADDING,
    Adam,
    Weights,
    compute_gradients,
    initial_weights,
    sigmoid,
    sum_by_row,
    compute_window_logits,
)
from playtally.llm.tasks import to_struct_array
from playtally.llm.words import (
    Words,
    hashes_to_buckets,
    lengths_to_run_ids,
    concat_ranges,
    lengths_to_offsets,
)

FEATURE_BUCKETS = 1 << 21

_COUNTED_REACH, _EMBEDDED_REACH = 2, 1
_EMBEDDING_SHAPES = {"words": (1 << 15, 5), "trigrams": (1 << 13, 8)}
_N_STATISTICS = 3
_PSEUDO_TEXTS = 8.0
# Fraction of words whose count statistics are zeroed in training, to force use of character features.
_WORD_DROPOUT = 0.3
# An excerpt takes this many top windows by network logit, and as many by count-based log odds.
_EXCERPT_WINDOWS = 4

# Maps feature buckets and the labels of their source texts to rows of (log odds, support).
_StatisticsFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicitySettings:
    """Network hyperparameters and training sample limits.

    Features are counted over at most ``max_labelled`` texts per class. At most ``max_examples`` of
    these, of any length, are used to train the network. Texts over ``max_collected_bytes`` stay on
    the executors, and their top-scoring windows are collected again every ``steps_per_excerpt``
    steps. ``unexplained`` is the label noise rate: the probability that a text is labelled toxic
    for no reason visible to the network. Modelling it avoids attributing toxicity to neutral words.
    """

    window: int = 256
    stride: int = 192
    n_units: int = 8
    max_labelled: int = 50_000
    max_examples: int = 1500
    max_collected_bytes: int = 40_000
    steps: int = 160
    steps_per_excerpt: int = 40
    batch_per_class: int = 12
    learning_rate: float = 0.03
    embedding_rate: float = 0.001
    unexplained: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must lie between 1 and window, or words would be skipped"
            )
        if not 0 <= self.unexplained < 0.5:
            raise ValueError("unexplained must be at least 0 and less than 0.5")


def counted_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and hashes of the words and character n-grams to count by class."""
    text_ids = lengths_to_run_ids(words.per_text)
    hashes = np.concatenate([words.hashes, words.character_grams(_COUNTED_REACH)])
    return np.concatenate([text_ids, np.repeat(text_ids, words.lengths)]), hashes


def _compute_feature_stats(
    doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return each feature's smoothed toxicity log odds and support (log-scaled document frequency)."""
    clean, toxic = np.log1p(
        doc_freqs / (_PSEUDO_TEXTS * class_sizes / class_sizes.sum())[:, None]
    )
    support = np.log1p(doc_freqs.sum(axis=0)) / np.log1p(class_sizes.sum())
    return np.stack([toxic - clean, support], axis=1, dtype=np.float32)


def _compute_leave_one_out_stats(
    counts: ClassCounts, rows: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute feature statistics with each text excluded from the counts, as if it were unseen.

    An average text is also subtracted from the other class; otherwise a word present in every
    text would leak the label.
    """
    doc_freqs = counts.with_feature.take(rows, axis=1)
    is_own_class = np.stack([1 - labels, labels])
    held_out = np.where(is_own_class, 1, doc_freqs / counts.texts[:, None])
    return _compute_feature_stats(doc_freqs - held_out, counts.texts)


class _Batch:
    """A batch of texts encoded as sliding windows of indices into a batch vocabulary.

    The vocabulary has one row per distinct (word, label) pair.
    """

    def __init__(
        self, texts: list[bytes], labels: np.ndarray, settings: ToxicitySettings
    ) -> None:
        words = Words.of(texts)
        labels = np.repeat(labels, words.per_text)
        vocab, token_ids = np.unique(
            words.hashes ^ labels.astype(np.uint64), return_inverse=True
        )
        unique_indices = np.empty(len(vocab), np.intp)
        unique_indices[token_ids] = np.arange(len(token_ids))
        self._words = words.take(unique_indices)
        self._labels = labels[unique_indices]
        trigrams = self._words.character_grams(_EMBEDDED_REACH)
        self._trigram_rows = hashes_to_buckets(
            trigrams, _EMBEDDING_SHAPES["trigrams"][0]
        )
        self._word_rows = hashes_to_buckets(
            self._words.hashes, _EMBEDDING_SHAPES["words"][0]
        )

        last_starts = np.maximum(words.per_text - settings.window, 0)
        self.n_windows = np.where(
            words.per_text > 0, -(-last_starts // settings.stride) + 1, 0
        )
        self._owners = lengths_to_run_ids(self.n_windows)
        strided_starts = concat_ranges(0, self.n_windows) * settings.stride
        self.window_starts = np.minimum(strided_starts, last_starts[self._owners])
        positions = self.window_starts + np.arange(settings.window)[:, None]
        window_tokens = token_ids.take(
            lengths_to_offsets(words.per_text)[self._owners] + positions, mode="clip"
        )
        self.windows = np.where(
            positions < words.per_text[self._owners], window_tokens, PADDING
        )

    def vectors(
        self,
        weights: Weights,
        stats_fn: _StatisticsFn,
        dropout: np.random.Generator | None = None,
    ) -> np.ndarray:
        """Return the input vector for each vocabulary entry, followed by a padding row."""
        lengths = self._words.lengths
        starts = lengths_to_offsets(self._words.lengths)
        ngram_buckets = hashes_to_buckets(
            self._words.character_grams(_COUNTED_REACH), FEATURE_BUCKETS
        )
        ngram_log_odds = stats_fn(ngram_buckets, np.repeat(self._labels, lengths))[:, 0]
        word_stats = stats_fn(
            hashes_to_buckets(self._words.hashes, FEATURE_BUCKETS), self._labels
        )
        if dropout:
            word_stats[dropout.random(len(word_stats)) < _WORD_DROPOUT] = 0
        columns = [
            word_stats,
            np.maximum.reduceat(ngram_log_odds, starts)[:, None],
            weights["words"].take(self._word_rows, axis=0),
            np.add.reduceat(
                weights["trigrams"].take(self._trigram_rows, axis=0), starts
            )
            / lengths[:, None],
        ]
        return np.pad(np.hstack(columns, dtype=np.float32), ((0, 1), (0, 0)))

    def embedding_gradients(self, input_grads: np.ndarray) -> Weights:
        """Backpropagate the gradient with respect to ``vectors`` to both embedding tables."""
        (n_words, word_dim), (n_trigrams, _) = (
            _EMBEDDING_SHAPES["words"],
            _EMBEDDING_SHAPES["trigrams"],
        )
        word_grads, char_grads = np.hsplit(input_grads[:-1, _N_STATISTICS:], [word_dim])
        lengths = self._words.lengths
        trigram_grads = np.repeat(char_grads / lengths[:, None], lengths, axis=0)
        return {
            "words": sum_by_row(self._word_rows, word_grads, n_words),
            "trigrams": sum_by_row(self._trigram_rows, trigram_grads, n_trigrams),
        }

    def spelled(self, window_indices: np.ndarray) -> bytes:
        """Decode the given windows to text, concatenated in order."""
        token_ids = self.windows[:, window_indices].T.ravel()
        return self._words.take(token_ids[token_ids != PADDING]).spelled()

    def worst_windows(self, logits: np.ndarray) -> np.ndarray:
        """Return the index of the first highest-logit window for each text that has words."""
        return np.lexsort((-logits, self._owners))[
            lengths_to_offsets(self.n_windows)[self.n_windows > 0]
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity network. ``weights`` is None if either class had no training examples."""

    settings: ToxicitySettings
    weights: Weights | None = None
    statistics: np.ndarray | None = None

    def score(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's maximum window score, window count and top window's start offset."""
        batch = _Batch(texts, np.zeros(len(texts), np.intp), self.settings)
        scores = np.zeros(len(texts))
        starts = np.zeros(len(texts), np.int64)
        if self.weights and batch.n_windows.any():
            vectors = batch.vectors(
                self.weights, lambda rows, _: self.statistics.take(rows, 0)
            )
            logits = compute_window_logits(self.weights, vectors, batch.windows)
            top_windows = batch.worst_windows(logits)
            scores[batch.n_windows > 0] = sigmoid(
                logits[top_windows].astype(np.float64)
            )
            starts[batch.n_windows > 0] = batch.window_starts[top_windows]
        return to_struct_array(
            score=scores, n_windows=batch.n_windows, worst_window_start=starts
        )


def select_training_excerpt(
    text: bytes,
    label: int,
    weights: Weights,
    counts: ClassCounts,
    settings: ToxicitySettings,
) -> bytes:
    """Score every window of a text included in ``counts`` and return the top ones to train on."""
    batch = _Batch([text], np.array([label]), settings)
    if not batch.n_windows.any():
        return b""
    vectors = batch.vectors(weights, partial(_compute_leave_one_out_stats, counts))
    word_log_odds, _, ngram_log_odds = vectors[:, :_N_STATISTICS].T
    count_scores = (word_log_odds + ngram_log_odds)[batch.windows].max(axis=0)
    rankings = np.argsort(
        [-compute_window_logits(weights, vectors, batch.windows), -count_scores]
    )
    return batch.spelled(np.unique(rankings[:, :_EXCERPT_WINDOWS]))


def train(
    get_examples: Callable[[Weights], list[list[bytes]]],
    counts: ClassCounts,
    prior_odds: float,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Train on the clean and toxic texts or excerpts ``get_examples`` returns for the current weights.

    Examples must contain words and be included in ``counts``. If either class is empty, the model
    has no weights. Batches are class-balanced, so the bias is corrected afterwards using
    ``prior_odds``, the ratio of toxic to clean texts.
    """
    rng = np.random.default_rng(settings.seed)
    n_inputs = _N_STATISTICS + sum(dim for _, dim in _EMBEDDING_SHAPES.values())
    weights = initial_weights(n_inputs, settings.n_units, rng)
    learning_rates = dict.fromkeys(weights, settings.learning_rate)
    weights |= {
        name: np.zeros(shape, np.float32) for name, shape in _EMBEDDING_SHAPES.items()
    }
    learning_rates |= dict.fromkeys(_EMBEDDING_SHAPES, settings.embedding_rate)
    optimiser = Adam(weights)
    labels = np.repeat([0, 1], settings.batch_per_class)
    for step in range(settings.steps):
        if step % settings.steps_per_excerpt == 0 and not all(
            examples := get_examples(weights)
        ):
            return ToxicityModel(settings)
        texts = [
            examples[label][rng.integers(len(examples[label]))] for label in labels
        ]
        batch = _Batch(texts, labels, settings)
        vectors = batch.vectors(
            weights, partial(_compute_leave_one_out_stats, counts), dropout=rng
        )
        top_windows = batch.worst_windows(
            compute_window_logits(weights, vectors, batch.windows)
        )
        grads, input_grads = compute_gradients(
            weights,
            vectors,
            batch.windows[:, top_windows],
            labels,
            settings.unexplained,
        )
        grads |= batch.embedding_gradients(input_grads)
        lr_scale = min(1.0, 2 * (1 - step / settings.steps))
        optimiser.step(
            grads, {name: lr_scale * rate for name, rate in learning_rates.items()}
        )
    weights["bias"] += np.log(prior_odds)
    return ToxicityModel(
        settings, weights, _compute_feature_stats(counts.with_feature, counts.texts)
    )
