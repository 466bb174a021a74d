"""Bit-level text model based on Mahoney, "Adaptive Weighing of Context Models" (2005).

Each bit is predicted from several hashed contexts. A mixer computes a weighted sum of their log
odds, with a gate selecting the weight set by bit position and by whether every context has been
seen. The sum is quantized to steps of 1/16, then calibrated by an adaptive probability map trained
on the outcomes of similar predictions.

The mixer learns online. Each text starts from a copy of the trained weights and updates it after
every block of bytes, so its score is its compressed size and is independent of other texts. Texts
are vectorized with one lane per text; arrays are shaped ``[bit, lane, context or gate, byte]``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playtally.llm.contexts import (
    BLOCK_SIZE,
    Blocks,
    ContextSettings,
    EventTable,
    get_event_bytes,
)
from playtally.llm.tallies import find_run_starts
from playtally.llm.tasks import to_struct_array
from playtally.llm.words import lengths_to_run_ids, concat_ranges, lengths_to_offsets

_LANES = 288
# Number of lanes whose working arrays fit in a single core's cache.
_CACHED_LANES = 24
_GATES = _UNSEEN, _SEEN = range(2)
_PSEUDO_COUNT = 0.1
_LOG_ODDS_UNIT = np.float32(1 / 12)
_MAX_LOGIT = 12
_MAP_STEPS = 24
_LEVELS_PER_STEP = 16
_LEVELS = _MAP_STEPS * _LEVELS_PER_STEP
_MIXER_RATE = 0.002
_MAP_RATE = 0.02
_MAX_STEP = 0.05
_MIN_TRAINING_LANES = 4
_MAX_TRAINING_LANES = 32
_TRAINING_STEPS = 512

# Right shift for each bit of a byte, most significant bit first.
_LATER_BITS = np.arange(7, -1, -1, dtype=np.int16)[:, None, None]

# Maps cells to packed log odds of the same shape; see ``pack_log_odds``.
LogOddsFn = Callable[[np.ndarray], np.ndarray]
# Maps a slice of lanes and their quantized mixer outputs to prediction errors.
_ErrorFn = Callable[[slice, np.ndarray], np.ndarray]


def pack_log_odds(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the log odds that each bit of a cell's byte is 1, given the preceding bits.

    ``counts[n]`` is how often the first ``n`` bits of the byte followed the context. The eight
    values are packed into one uint64 so that a single lookup fetches them all. A value is 0 only
    when there are no observations.
    """
    n_same = counts[1:].astype(np.float32)
    n_opposite = (counts[:-1] - counts[1:]).astype(np.float32)
    signs = (cells.astype(np.uint8) >> _LATER_BITS[:, 0] & 1) * 2 - 1
    quantized = np.rint(
        np.log((n_same + _PSEUDO_COUNT) / (n_opposite + _PSEUDO_COUNT)) / _LOG_ODDS_UNIT
    )
    quantized = (signs * quantized).clip(-127, 127).astype(np.int8)
    quantized += (quantized == 0) & (counts[:-1] > 0)
    return np.ascontiguousarray(quantized.T).view(np.uint64).ravel()


def _bytes_with_sentinel_bit(events: np.ndarray) -> np.ndarray:
    """Return each event's byte with a leading sentinel 1 bit."""
    return get_event_bytes(events).astype(np.int32) | 256


def _bit_prefixes(marked: np.ndarray) -> np.ndarray:
    """Return the prefix ending at each bit of each byte, including the sentinel bit."""
    return marked >> _LATER_BITS.astype(marked.dtype)


class EventOdds:
    """Cache of packed log odds ``[context, event]`` for frequent events, one lookup per event."""

    def __init__(
        self, events: np.ndarray, odds: np.ndarray, settings: ContextSettings
    ) -> None:
        self.table = EventTable(events, settings.event_bits)
        self._settings = settings
        self._known = np.zeros(len(self.table), f"V{8 * len(odds)}")
        self._known.put(
            self.table.find(events)[0], odds.T.ravel().view(self._known.dtype)
        )

    @classmethod
    def empty(cls, settings: ContextSettings) -> "EventOdds":
        """Create an empty cache."""
        no_events = np.empty(0, np.uint64)
        return cls(no_events, no_events.reshape(len(settings.orders) + 1, 0), settings)

    def of(self, events: np.ndarray, log_odds_fn: LogOddsFn) -> np.ndarray:
        """Return odds with a trailing context axis, using per-cell lookups for cache misses."""
        slots, miss_idx = self.table.find(events.ravel())
        odds = self._known.take(slots, mode="wrap")
        fallback_odds = log_odds_fn(self._settings.cells(events.take(miss_idx)))
        odds.put(miss_idx, fallback_odds.T.ravel().view(odds.dtype))
        return odds.view(np.uint64).reshape(*events.shape, -1)


def _compute_weight_gradients(
    odds: np.ndarray, weights: np.ndarray, error_fn: _ErrorFn
) -> np.ndarray:
    """Mix packed log odds ``[lane, byte, context]`` and return the weight gradients.

    Nearly all bits use the ``_SEEN`` gate, so it is computed for the whole block, and ``_UNSEEN``
    only for the bytes that need it. An unseen context stays unseen through the byte's last bit.
    The unpacked odds are large, so the forward and backward passes run a few lanes at a time.
    """
    n_lanes, width, n_contexts = odds.shape
    quantized = odds[..., None].view(np.int8)
    scaled_weights = weights * (_LOG_ODDS_UNIT * _LEVELS_PER_STEP)

    unseen_idx = np.flatnonzero(odds < np.uint64(1 << 56)) // n_contexts
    unseen_idx = unseen_idx[find_run_starts(unseen_idx)]
    unseen_lanes = unseen_idx // width
    unseen_odds = (
        quantized.reshape(-1, n_contexts, 8)
        .take(unseen_idx, axis=0)
        .transpose(2, 1, 0)
        .copy()
    )
    unseen_inputs = unseen_odds * (unseen_odds == 0).any(axis=1, keepdims=True)
    deltas = (
        (scaled_weights[:, :, _UNSEEN] - scaled_weights[:, :, _SEEN])
        .swapaxes(1, 2)
        .take(unseen_lanes, axis=2)
    )
    gate_adjustments = (deltas * unseen_inputs).sum(axis=1)

    gradients = np.zeros_like(scaled_weights)
    unseen_errors = np.empty_like(gate_adjustments)
    lane_starts = range(0, n_lanes, _CACHED_LANES)
    bounds = np.searchsorted(unseen_lanes, [*lane_starts, n_lanes]).tolist()
    for lane_start, (start, end) in zip(lane_starts, pairwise(bounds)):
        lanes = slice(lane_start, lane_start + _CACHED_LANES)
        positions = unseen_idx[start:end] - lane_start * width
        inputs = quantized[lanes].transpose(3, 0, 2, 1).copy().astype(np.float32)
        mixed = np.einsum(
            "blck,blc->blk", inputs, scaled_weights[:, lanes, _SEEN].copy()
        ).reshape(8, -1)
        mixed[:, positions] += gate_adjustments[:, start:end]
        mixed += _MAX_LOGIT * _LEVELS_PER_STEP + 0.5
        levels = mixed.astype(np.int32).reshape(8, -1, width)
        errors = error_fn(
            lanes, levels.clip(np.int32(0), np.int32(_LEVELS - 1), out=levels)
        )
        gradients[:, lanes, _SEEN] = np.einsum("blck,blk->blc", inputs, errors)
        unseen_errors[:, start:end] = errors.reshape(8, -1).take(positions, axis=1)
        del inputs, mixed, levels, errors

    starts = find_run_starts(unseen_lanes)
    byte_gradients = unseen_errors[:, None] * unseen_inputs
    gradients[:, unseen_lanes[starts], _UNSEEN] = np.add.reduceat(
        byte_gradients, starts, axis=2
    ).swapaxes(1, 2)
    gradients[:, :, _SEEN] -= gradients[:, :, _UNSEEN]
    return gradients * _LOG_ODDS_UNIT


def _accumulate_log_loss(
    outcomes: np.ndarray,
    marked: np.ndarray,
    bits: np.ndarray,
    lanes: slice,
    levels: np.ndarray,
) -> np.ndarray:
    """Add each lane's log loss to ``bits`` in place and return the prediction errors."""
    indices = _bit_prefixes(marked[lanes])
    indices *= _LEVELS
    indices += levels
    loss_and_error = outcomes.take(indices, mode="wrap")
    bits[lanes] += (
        loss_and_error.view(np.float32)
        .sum(axis=0)[:, ::2]
        .sum(axis=1, dtype=np.float64)
    )
    return loss_and_error.imag.copy()


def _map_cell_indices(prefixes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return (prefixes >> 1) * _MAP_STEPS + levels // _LEVELS_PER_STEP


def _clipped_step(learning_rate: float, gradients: np.ndarray) -> np.ndarray:
    return (learning_rate * gradients).clip(-_MAX_STEP, _MAX_STEP)


@dataclass(frozen=True)
class ContextMixer:
    """Mixer weights ``[bit, 1, gate, context]`` and adaptive probability map corrections."""

    settings: ContextSettings
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untaught(cls, settings: ContextSettings) -> "ContextMixer":
        """Create an untrained mixer with uniform weights and zero corrections."""
        n_contexts = len(settings.orders) + 1
        weights = np.full((8, 1, len(_GATES), n_contexts), 1 / n_contexts, np.float32)
        return cls(settings, weights, np.zeros(256 * _MAP_STEPS, np.float32))

    def _refined(self, map_cells: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds that a bit is 1."""
        logits = levels.astype(np.float32) / _LEVELS_PER_STEP - _MAX_LOGIT
        return logits + self.corrections.take(map_cells)

    def _outcomes(self) -> np.ndarray:
        """Precompute ``log_loss + 1j * error`` for each prefix and level. Prefix 0 is padding.

        Each prefix's levels are contiguous, so the few common prefixes stay in the CPU cache.
        """
        prefixes, levels = np.indices((512, _LEVELS), sparse=True)
        signs = (prefixes & 1) * 2.0 - 1
        odds_against = np.exp(
            -signs * self._refined(_map_cell_indices(prefixes, levels), levels)
        )
        loss_and_error = np.log2(1 + odds_against) + 1j * signs * odds_against / (
            1 + odds_against
        )
        return np.where(prefixes, loss_and_error, 0).astype(np.complex64).ravel()

    def score(
        self,
        texts: list[bytes],
        log_odds_fn: LogOddsFn,
        odds_cache: EventOdds | None = None,
    ) -> pa.StructArray:
        """Return each text's compressed size (``bits``) and normalized length (``n_bytes``).

        ``odds_cache`` only saves ``log_odds_fn`` lookups and does not affect the result.
        """
        blocks, outcomes = Blocks(texts), self._outcomes()
        odds_cache = odds_cache or EventOdds.empty(self.settings)
        # Assign lanes by descending text length. Process block 0 of every text, then block 1, etc.
        longest_first = np.argsort(-blocks.per_text)
        n_active = len(texts) - np.cumsum(np.bincount(blocks.per_text))
        block_numbers = lengths_to_run_ids(n_active)
        lanes = concat_ranges(0, n_active)
        block_order = (
            lengths_to_offsets(blocks.per_text)[longest_first[lanes]] + block_numbers
        )
        weights = np.repeat(self.weights, len(texts), axis=1)
        bits = np.zeros(len(texts))
        for start in range(0, len(block_order), _LANES):
            events, is_text = blocks[block_order[start : start + _LANES]]
            odds = odds_cache.of(events, log_odds_fn)
            marked = _bytes_with_sentinel_bit(events) * is_text
            for first, end in pairwise(
                [*find_run_starts(block_numbers[start : start + _LANES]), len(events)]
            ):
                active_lanes = slice(
                    lanes[start + first], lanes[start + first] + end - first
                )
                error_fn = partial(
                    _accumulate_log_loss,
                    outcomes,
                    marked[first:end],
                    bits[active_lanes],
                )
                gradients = _compute_weight_gradients(
                    odds[first:end], weights[:, active_lanes], error_fn
                )
                weights[:, active_lanes] += _clipped_step(_MIXER_RATE, gradients)
        return to_struct_array(
            bits=bits[np.argsort(longest_first)], n_bytes=blocks.n_bytes
        )

    def learn(
        self, events: np.ndarray, counts: np.ndarray, log_odds_fn: LogOddsFn
    ) -> None:
        """Train the weights and probability map in place, in one online pass over shuffled events.

        Identical events are identical training samples, so each is weighted by its ``counts``, with
        a frequent event's weight spread across the pass. ``log_odds_fn`` must use leave-one-out
        counts, or the mixer will overfit to rare contexts.
        """
        min_batch_size = _MIN_TRAINING_LANES * BLOCK_SIZE
        n_samples = -(
            -counts
            // max(
                counts.sum() // max(len(events), _TRAINING_STEPS * min_batch_size), 1
            )
        )
        sample_weights = (counts / n_samples * (n_samples.sum() / counts.sum())).astype(
            np.float32
        )
        chunks = np.array_split(
            events, len(events) // (_MAX_TRAINING_LANES * BLOCK_SIZE) + 1
        )
        odds = np.concatenate(
            [log_odds_fn(self.settings.cells(chunk)).T for chunk in chunks]
        )
        odds = np.ascontiguousarray(odds)
        order = np.random.default_rng(0).permutation(lengths_to_run_ids(n_samples))
        # The batch size grows with the data up to a cap; beyond that, the number of steps grows.
        batch_size = min(
            max(len(order) // _TRAINING_STEPS, min_batch_size),
            _MAX_TRAINING_LANES * BLOCK_SIZE,
        )
        learning_rate = _MIXER_RATE * min_batch_size / batch_size

        def update_corrections(
            batch_idx: np.ndarray, decay: float, lanes: slice, levels: np.ndarray
        ) -> np.ndarray:
            prefixes = _bit_prefixes(_bytes_with_sentinel_bit(events[batch_idx[lanes]]))
            map_cells = _map_cell_indices(prefixes, levels)
            probabilities = 0.5 + 0.5 * np.tanh(0.5 * self._refined(map_cells, levels))
            errors = (
                (prefixes & 1).astype(np.float32) - probabilities
            ) * sample_weights[batch_idx[lanes]]
            map_gradients = np.bincount(
                map_cells.ravel(), errors.ravel(), len(self.corrections)
            )
            self.corrections[:] += _clipped_step(decay * _MAP_RATE, map_gradients)
            return errors

        for start in range(0, len(order), batch_size):
            batch_idx, decay = order[None, start : start + batch_size], 1 - start / len(
                order
            )
            error_fn = partial(update_corrections, batch_idx, decay)
            gradients = _compute_weight_gradients(
                odds.take(batch_idx, axis=0), self.weights, error_fn
            )
            self.weights[:] += _clipped_step(decay * learning_rate, gradients)
