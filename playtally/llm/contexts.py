"""Context features for the byte-level text model.

An *event* packs a byte and the history its contexts need into 64 bits: the byte itself, the five
preceding bytes, and a 16-bit hash of up to three earlier bytes of the same word. A *cell* is a
56-bit context hash followed by the byte. Contexts are the preceding n-grams and the word prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playtally.llm.terms import WHITESPACE_TOKEN_TABLE
from playtally.llm.words import (
    HASH_MULTIPLIER,
    lengths_to_run_ids,
    concat_ranges,
    mix_bits,
    lengths_to_offsets,
)

END_OF_TEXT = b"\n"
BLOCK_SIZE = 256

_HISTORY, _MAX_ORDER = 8, 5
_BYTE_SHIFT = np.uint64(56)
_EXACT_HISTORY_MASK = np.uint64(0x00FF_FFFF_FFFF_0000)
_SALTS = mix_bits(np.arange(_MAX_ORDER + 1, dtype=np.uint64))
_BLOCKS_PER_BATCH = 256


@dataclass(frozen=True)
class ContextSettings:
    """Context lengths in bytes (``orders``) and the broadcast limit (2^``slot_bits`` cells).

    Up to a quarter as many frequent events are also broadcast. ``slot_bits`` affects performance
    only, because the remaining cells are looked up in the stored counts.
    """

    orders: tuple[int, ...] = (1, 3, 5)
    slot_bits: int = 21

    def __post_init__(self) -> None:
        if (
            not all(0 < order <= _MAX_ORDER for order in self.orders)
            or not 0 < self.slot_bits < 27
        ):
            raise ValueError(
                f"orders run from 1 to {_MAX_ORDER}, and slot_bits from 1 to 26"
            )

    @property
    def event_bits(self) -> int:
        """Log2 of the number of slots in the frequent event table."""
        return max(self.slot_bits - 2, 1)

    def cells(self, events: np.ndarray) -> np.ndarray:
        """Compute the cells for ``events``, adding a leading context axis."""
        cells = np.empty((len(self.orders) + 1, *events.shape), np.uint64)
        history = events & ~(np.uint64(255) << _BYTE_SHIFT)
        for i, order in enumerate(self.orders):
            np.right_shift(history, 56 - 8 * order, out=cells[i])
            cells[i] += _SALTS[order]
        # Flag the most recent word separator and every byte before it.
        flags = (events.view(np.uint8) <= ord(" ")).view(
            np.uint64
        ) & _EXACT_HISTORY_MASK
        for shift in (8, 16, 32):
            flags |= flags >> shift
        np.bitwise_and(
            history, ((flags >> 8).view(np.uint8) - 1).view(np.uint64), out=cells[-1]
        )
        cells *= HASH_MULTIPLIER
        cells.view(np.uint8)[..., ::8] = get_event_bytes(events)
        return cells


def get_event_bytes(events: np.ndarray) -> np.ndarray:
    """Extract the target byte from each event."""
    return (events >> _BYTE_SHIFT).astype(np.uint8)


class EventTable:
    """Direct-mapped hash table with 2^``bits`` slots. The stored events must not collide."""

    def __init__(self, events: np.ndarray, bits: int) -> None:
        self._unused_bits = 64 - bits
        self._events = np.zeros(1 << bits, np.uint64)
        # Empty slots must hold a key that hashes elsewhere. Event 0 would falsely match slot 0.
        self._events[0] = 1
        self._events[self.find(events)[0]] = events

    def __len__(self) -> int:
        return len(self._events)

    def find(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's slot and the indices of events missing from the table."""
        slots = events * HASH_MULTIPLIER
        slots >>= self._unused_bits
        slots = slots.view(np.int64)
        return slots, np.flatnonzero(self._events.take(slots, mode="wrap") != events)


def _single_spaced(text: bytes) -> bytes:
    text = text.translate(WHITESPACE_TOKEN_TABLE).strip()
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


class Blocks:
    """Texts in fixed-size blocks: ASCII-lowercased, single-spaced and ending in ``END_OF_TEXT``."""

    def __init__(self, texts: list[bytes]) -> None:
        normalized = [_single_spaced(text) + END_OF_TEXT for text in texts]
        self.n_bytes = np.array([len(text) for text in normalized], np.int64)
        self.per_text = -(-self.n_bytes // BLOCK_SIZE)
        data = np.frombuffer(
            (END_OF_TEXT * _HISTORY).join([b"", *normalized, bytes(BLOCK_SIZE)]),
            np.uint8,
        )
        self._views = sliding_window_view(data, _HISTORY + BLOCK_SIZE)
        text_idx = lengths_to_run_ids(self.per_text)
        offsets = concat_ranges(0, self.per_text) * BLOCK_SIZE
        self._starts = lengths_to_offsets(self.n_bytes + _HISTORY)[text_idx] + offsets
        self._filled = np.minimum(self.n_bytes[text_idx] - offsets, BLOCK_SIZE).astype(
            np.int16
        )

    def __getitem__(
        self, block_idx: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected blocks' events as ``[block, byte]`` and a mask excluding padding."""
        rows = np.ascontiguousarray(self._views[self._starts[block_idx]])
        n_rows = len(rows)
        flat = np.append(rows, np.zeros(_HISTORY, np.uint8))

        def lag(values: np.ndarray, distance: int) -> np.ndarray:
            return values[_HISTORY - distance : len(flat) - distance]

        is_word_byte = flat > ord(" ")
        same_word = lag(is_word_byte, 1).copy()
        digest = np.zeros(rows.size, np.uint16)
        for distance in range(2, _HISTORY + 1):
            if distance > _MAX_ORDER:
                # Base 40 encodes three letters without collisions.
                digest *= 40
                digest += lag(flat, distance) * same_word.view(np.uint8)
            same_word &= lag(is_word_byte, distance)
        events = np.ndarray((n_rows, BLOCK_SIZE), "<u8", flat, 1, rows.strides).copy()
        events.view("<u2")[:, ::4] = digest.reshape(n_rows, -1)[:, :BLOCK_SIZE]
        return (
            events,
            np.arange(BLOCK_SIZE, dtype=np.int16) < self._filled[block_idx, None],
        )

    def events(
        self, batch_size: int, without: EventTable | None = None
    ) -> Iterator[np.ndarray]:
        """Yield events in batches of roughly ``batch_size``, excluding those in ``without``."""
        pending, n_pending = [], 0
        for start in range(0, len(self._starts), _BLOCKS_PER_BATCH):
            events, is_text = self[start : start + _BLOCKS_PER_BATCH]
            events = events[is_text]
            pending.append(events.take(without.find(events)[1]) if without else events)
            if (n_pending := n_pending + len(pending[-1])) >= batch_size:
                yield np.concatenate(pending)
                pending, n_pending = [], 0
        if pending:
            yield np.concatenate(pending)
