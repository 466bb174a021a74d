"""Vectorized tokenization of texts into exact terms, without a Python object per term."""

from dataclasses import dataclass
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.words import (
    HASH_MULTIPLIER,
    lengths_to_run_ids,
    concat_ranges,
    mix_bits,
    lengths_to_offsets,
)

_SEPARATOR = b" "


def _build_translation_table(token_bytes: set[int]) -> bytes:
    """Build a table that lowercases A-Z and maps bytes outside ``token_bytes`` to the separator."""
    return bytes(
        byte if byte in token_bytes else _SEPARATOR[0] for byte in range(256)
    ).lower()


# Two tokenization modes: runs of ASCII letters and non-ASCII characters, or runs of non-whitespace.
LETTER_TOKEN_TABLE = _build_translation_table(
    {*ascii_letters.encode(), *range(128, 256)}
)
WHITESPACE_TOKEN_TABLE = _build_translation_table(
    set(range(256)) - set(whitespace.encode())
)


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms for a batch of texts.

    ``distinct`` is the dictionary, ``codes`` holds the dictionary index of every token in order,
    and ``per_text`` holds each text's token count.
    """

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> "Terms":
        """Tokenize UTF-8 texts using ``LETTER_TOKEN_TABLE`` or ``WHITESPACE_TOKEN_TABLE``."""
        normalized = _SEPARATOR.join([b"", *texts, b""]).translate(translation_table)
        in_token = np.frombuffer(normalized, np.uint8) != _SEPARATOR[0]
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        starts = boundaries[::2]
        offsets = np.r_[0, np.cumsum(boundaries[1::2] - starts)]
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(normalized.translate(None, _SEPARATOR)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        token_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return cls(
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy(),
            token_counts,
        )

    def occurrences(self) -> np.ndarray:
        """Return the total count of each distinct term."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def texts_with_term(self) -> np.ndarray:
        """Return the document frequency of each distinct term."""
        pairs = np.sort(lengths_to_run_ids(self.per_text) << 32 | self.codes)
        deduplicated_codes = pairs[np.diff(pairs, prepend=-1) != 0].astype(np.int32)
        return np.bincount(deduplicated_codes, minlength=len(self.distinct))


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary term, stable across processes. Terms must be non-empty."""
    lengths = pc.binary_length(terms).to_numpy()
    start = (
        np.frombuffer(terms.buffers()[1], np.int32)[terms.offset] if len(terms) else 0
    )
    data = np.frombuffer(terms.buffers()[2] or b"", np.uint8, lengths.sum(), start)
    powers = np.cumprod(np.full(lengths.max(initial=0), HASH_MULTIPLIER))
    sums = np.add.reduceat(
        data * powers.take(concat_ranges(0, lengths)), lengths_to_offsets(lengths)
    )
    return mix_bits(sums + lengths.astype(np.uint64))
