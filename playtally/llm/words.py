"""Vectorized tokenization and hashing of text batches using flat NumPy arrays."""

import re
import unicodedata
from dataclasses import dataclass

import numpy as np

# The odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mixer so that each output bit depends on every input bit."""
    values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    values = (values ^ (values >> 29)) * HASH_MULTIPLIER
    return values ^ (values >> 32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index for contiguous runs with the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths), lengths
    )


def split_long_text(texts: list[bytes]) -> list[bytes]:
    """Split a single long text into chunks at whitespace to keep intermediate arrays small.

    Return an empty list unless the batch has exactly one text and it needs splitting.
    """
    chunks = _CHUNK_PATTERN.findall(texts[0]) if len(texts) == 1 else []
    return chunks if len(chunks) > 1 else []


def normalize_code_points(
    texts: list[bytes], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and the count per text.

    Characters outside the major Unicode ``categories`` map to 0, and each text is padded with a 0
    at both ends. Invalid UTF-8 bytes are treated as symbols.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    occurrences = np.bincount(code_points)
    lookup_table = np.zeros(len(occurrences), np.uint32)
    for code_point in np.flatnonzero(occurrences).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points), np.array([len(text) for text in padded])


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are lowercased runs of letters, marks and digits."""

    characters: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Tokenize a non-empty batch. The 64-bit word hashes are deterministic across processes."""
        if parts := [cls.of([chunk]) for chunk in split_long_text(texts)]:
            arrays = zip(
                *((part.characters, part.lengths, part.hashes) for part in parts)
            )
            return cls(
                *map(np.concatenate, arrays), sum(part.per_text for part in parts)
            )
        code_points, text_lengths = normalize_code_points(texts, "LMN")
        is_word_char = code_points != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        lengths = boundaries[1::2] - boundaries[::2]
        characters = code_points[is_word_char]
        powers = np.cumprod(np.full(lengths.max(initial=0), HASH_MULTIPLIER))
        raw_hashes = np.add.reduceat(
            characters * powers.take(concat_ranges(0, lengths)),
            lengths_to_offsets(lengths),
        )
        word_counts = np.diff(
            np.searchsorted(boundaries[::2], np.cumsum(text_lengths)), prepend=0
        )
        return cls(characters, lengths, mix_bits(raw_hashes), word_counts)

    def take(self, indices: np.ndarray) -> "Words":
        """Return the words at the given indices as a single text."""
        lengths = self.lengths[indices]
        characters = self.characters[
            concat_ranges(lengths_to_offsets(self.lengths)[indices], lengths)
        ]
        return Words(
            characters, lengths, self.hashes[indices], np.array([len(indices)])
        )

    def spelled(self) -> bytes:
        """Serialize to space-separated UTF-8 text that tokenizes back to the same words."""
        delimited = np.insert(self.characters, np.cumsum(self.lengths), ord(" "))
        return delimited.astype("<u4").tobytes().decode("utf-32-le").encode()

    def character_grams(self, radius: int) -> np.ndarray:
        """Hash the n-gram within ``radius`` of each character, clipped to word boundaries."""
        return _rolling_hashes(
            self.characters, self.lengths, self.lengths, radius, 2 * radius + 1
        )

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return shingle hashes per text. A non-empty text under ``width`` words is one shingle."""
        counts = np.maximum(self.per_text - width + 1, self.per_text > 0)
        hashes = _rolling_hashes(self.hashes, self.per_text, counts, 0, width)
        return np.split(hashes, np.cumsum(counts)[:-1])


def _rolling_hashes(
    values: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    left_pad: int,
    width: int,
) -> np.ndarray:
    """Hash ``counts`` sliding windows per zero-padded run, starting at offset ``-left_pad``."""
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(len(values) + width * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts + left_pad, lengths)] = values
    hashes = padded
    for shift in range(1, width):
        hashes = hashes[:-1] * HASH_MULTIPLIER + padded[shift:]
    return mix_bits(hashes[concat_ranges(starts, counts)])


def hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to bucket indices in ``[0, n_buckets)``."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.intp)
