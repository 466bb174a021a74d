"""Score texts by how well a context-mixing language model of the corpus predicts them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.context_counts import (
    PIECES_SCHEMA,
    ContextCounts,
    PackFn,
    most_frequent_event_per_slot,
    count_cells,
    count_events,
    decode_event_keys,
)
from playtally.llm.context_mixing import ContextMixer, LogOddsFn
from playtally.llm.contexts import Blocks, ContextSettings
from playtally.llm.perfect_hash import build_frequent_key_lexicon, hash_to_shard
from playtally.llm.tallies import (
    RUN_SCHEMA,
    StoredTally,
    Tally,
    split_into_runs,
    counted,
    count_run_keys,
)
from playtally.llm.tasks import iter_text_chunks, share, storing_each_step
from playtally.llm.unigram import (
    LOOKUP_SCHEMA,
    Vocabulary,
    look_up_tokens,
    unigram_scores,
)
from playtally.llm.words import lengths_to_run_ids, concat_ranges

# Size of a piece (unit of work): distinct events for training, text bytes and rows for scoring.
_PIECE_EVENTS = 1 << 19
_PIECE_BYTES = 1 << 23
_PIECE_TEXTS = 1 << 14
# Words below this count are cheaper to join than to broadcast to every executor.
_MIN_BROADCAST_COUNT = 3


@dataclass(frozen=True)
class LanguageModel:
    """Context counts, the mixer that combines their predictions, and the most frequent events."""

    counts: ContextCounts
    mixer: ContextMixer
    common_events: np.ndarray


def _partition_events(
    keys: np.ndarray, counts: np.ndarray, n_pieces: int
) -> pa.RecordBatch:
    """Hash-partition events into pieces, splitting hot keys so each piece is representative."""
    n_splits = np.minimum(np.sqrt(counts / 16).astype(np.int64) + 1, n_pieces)
    event_indices = lengths_to_run_ids(n_splits)
    salts = concat_ranges(0, n_splits)
    split_counts = (counts[event_indices] + salts) // n_splits[event_indices]
    piece_ids = (hash_to_shard(keys, n_pieces)[event_indices] + salts) % n_pieces
    order = np.argsort(piece_ids, kind="stable")
    return split_into_runs(
        piece_ids[order], keys=keys[event_indices[order]], counts=split_counts[order]
    )


def _train_mixer(events: StoredTally, counts: ContextCounts) -> ContextMixer:
    settings = counts.settings
    n_pieces = count_run_keys(events.runs) // _PIECE_EVENTS + 1

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_partition_events(*counted(batch), n_pieces) for batch in batches)

    def build_pieces(pack: PackFn) -> DataFrame:
        def pack_shard(runs: pa.Table) -> pa.Table:
            event_counts = Tally.merged([counted(runs)])
            return pack(
                pa.table(event_counts._asdict()), decode_event_keys(event_counts.keys)
            )

        return (
            events.runs.mapInArrow(partition_batches, RUN_SCHEMA)
            .groupBy("shard")
            .applyInArrow(pack_shard, PIECES_SCHEMA)
        )

    def train_on_piece(piece: pa.Table, log_odds: LogOddsFn) -> pa.Table:
        mixer = ContextMixer.untaught(settings)
        occurrences = piece["counts"].to_numpy()
        mixer.learn(decode_event_keys(piece["keys"].to_numpy()), occurrences, log_odds)
        params = np.r_[mixer.weights.ravel(), mixer.corrections].astype(np.float64)
        n_bytes = np.full(len(params), occurrences.sum())
        return pa.table(
            {"place": np.arange(len(params)), "value": params, "n_bytes": n_bytes}
        )

    schema = "place long, value double, n_bytes long"
    params_df = counts.map_pieces(
        build_pieces, train_on_piece, schema, counts.frequent(leave_out=True)
    )
    weighted_mean = F.sum(F.col("value") * F.col("n_bytes")) / F.sum("n_bytes")
    mean_params = np.float32(
        [
            value
            for _, value in sorted(
                params_df.groupBy("place").agg(weighted_mean).collect()
            )
        ]
    )
    initial_mixer = ContextMixer.untaught(settings)
    if not len(mean_params):
        return initial_mixer
    weights, corrections = np.split(mean_params, [initial_mixer.weights.size])
    return ContextMixer(
        settings, weights.reshape(initial_mixer.weights.shape), corrections
    )


def fit_language_model(
    documents: DataFrame,
    settings: ContextSettings = ContextSettings(),
    text: str = "text",
) -> LanguageModel:
    """Count contexts across all texts and fit the mixer's initial parameters on all their bytes.

    The input is scanned once. Training makes one online pass per piece, then averages the pieces'
    weights and corrections, weighted by size. The result is independent of input partitioning.
    Null text is treated as empty, and duplicates are counted each time. With empty input, the model
    assigns every bit a probability of 0.5.
    """
    with storing_each_step(documents.sparkSession):
        events = count_events(documents.select(F.col(text).alias("text")))
        counts = ContextCounts(count_cells(events, settings), settings)
        common_events = most_frequent_event_per_slot(events, settings.event_bits)
        return LanguageModel(counts, _train_mixer(events, counts), common_events)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    max_lexicon_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the language model score and a unigram baseline score for each input row.

    ``score`` is the model's log10 probability of the text's words and end-of-text marker, which
    span ``n_bytes`` at a cost of ``bits_per_byte``. ``base_score`` is the equivalent under the
    unigram vocabulary, which was built from ``train_tokens`` tokens and covers ``n_known`` of the
    text's ``n_tokens``.

    Null or empty text is scored as just the end-of-text marker. Texts are never truncated,
    identical texts get identical scores, other columns are ignored, and empty input returns no
    rows. ``max_lexicon_bytes`` caps the broadcast of frequent words and affects only performance.
    """
    spark, mixer = documents.sparkSession, model.mixer
    texts_df = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    key_type = texts_df.schema["doc_id"].dataType.simpleString()
    frequent_words_df = vocabulary.counts.filter(F.col("count") >= _MIN_BROADCAST_COUNT)
    lexicon_bc = share(
        spark, build_frequent_key_lexicon(frequent_words_df, max_lexicon_bytes)
    )
    frequent_contexts = model.counts.frequent()
    common_odds_bc = share(
        spark, frequent_contexts.event_odds(model.common_events, mixer.settings)
    )

    def build_pieces(pack: PackFn) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, chunk in iter_text_chunks(
                    batch["text"], 2 * _PIECE_BYTES, _PIECE_TEXTS
                ):
                    encoded_texts = pa.array(chunk).dictionary_encode()
                    piece = pa.table(
                        {"doc_id": batch["doc_id"][rows], "text": encoded_texts}
                    )
                    blocks = Blocks(list(dict.fromkeys(chunk)))
                    rare_events = blocks.events(
                        _PIECE_BYTES // 4, without=common_odds_bc.value.table
                    )
                    events = np.concatenate(
                        [Tally.of(event_batch).keys for event_batch in rare_events]
                    )
                    yield from pack(piece, events).to_batches()

        return texts_df.mapInArrow(pack_partition, PIECES_SCHEMA)

    def score_piece(piece: pa.Table, log_odds: LogOddsFn) -> pa.Table:
        texts = piece["text"].chunk(0)
        scores = mixer.score(
            texts.dictionary.to_pylist(), log_odds, common_odds_bc.value
        )
        chunks = iter_text_chunks(texts.dictionary, _PIECE_BYTES // 8)
        lookups = pa.concat_arrays(
            [look_up_tokens(chunk, lexicon_bc.value) for _, chunk in chunks]
        )
        results_by_text = pa.table({"coded": scores, "found": lookups})
        return results_by_text.take(texts.indices).add_column(
            0, "doc_id", piece["doc_id"]
        )

    schema = f"doc_id {key_type}, coded struct<bits:double,n_bytes:long>, found {LOOKUP_SCHEMA}"
    with storing_each_step(spark, _PIECE_BYTES):
        scored_df = model.counts.map_pieces(
            build_pieces, score_piece, schema, frequent_contexts
        )
    lexicon_bc.destroy()
    common_odds_bc.destroy()
    bits = F.col("carried.coded.bits")
    n_bytes = F.col("carried.coded.n_bytes")
    lookups_df = scored_df.select(F.struct("doc_id", "coded").alias("carried"), "found")
    return unigram_scores(lookups_df, vocabulary).select(
        "carried.doc_id",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        F.col("score").alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
        n_bytes.alias("n_bytes"),
        (bits / n_bytes).alias("bits_per_byte"),
    )
