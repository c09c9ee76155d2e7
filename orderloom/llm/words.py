"""Compute 64-bit hashes of words and word n-grams. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from orderloom.llm.arrays import flatten_bytes, positions_within_segments

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers with well-distributed bits, taken from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)

# Hashing is vectorized across words, one chunk at a time. Words longer than `_MAX_PIECES` chunks
# are hashed individually.
_PIECE_BYTES, _MAX_PIECES = 7, 8
_PIECE_MASKS = (1 << 8 * np.arange(_PIECE_BYTES + 2).clip(max=_PIECE_BYTES)) - 1


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit integers into a single hash."""
    mixed = first.view(np.uint64) * _STEP + second.view(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _SCRAMBLE
    mixed ^= mixed >> 27
    return mixed.view(np.int64)


@dataclass(frozen=True)
class Words:
    """Flattened word `hashes` for a batch of texts, with each text's word count in `lengths`."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = flatten_bytes(texts.fill_null(""))
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        sizes = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts
        return cls(
            _hash_byte_ranges(data, starts, sizes),
            np.diff(np.searchsorted(starts, offsets)),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        return positions_within_segments(self.lengths)

    def ngrams(
        self, order: int, seeds: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to `order`, yield the hash of the n-gram ending at each word and a mask of
        the n-grams that lie fully within their text. Texts with different `seeds` share no n-grams.
        """
        prefix_hashes = (
            np.zeros_like(self.hashes)
            if seeds is None
            else np.repeat(seeds, self.lengths)
        )
        for context_length in range(order):
            ngram_hashes = chain(prefix_hashes, self.hashes)
            yield ngram_hashes, self.positions >= context_length
            prefix_hashes = np.roll(ngram_hashes, 1)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` for each text."""
        return np.bincount(self.owners, values, len(self.lengths)).astype(np.float64)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each byte range in chunks. A chunk's high byte holds its size, or 8 if more follow."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_windows = np.ndarray(len(data), "<i8", padded, strides=1)

    def read_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = np.minimum(remaining, _PIECE_BYTES + 1)
        return (
            int64_windows[offsets] & _PIECE_MASKS[remaining]
            | remaining << 8 * _PIECE_BYTES
        )

    hashes = chain(np.ones(1, np.int64), read_chunks(starts, sizes))
    pending = np.flatnonzero(sizes > _PIECE_BYTES)
    for offset in range(_PIECE_BYTES, _MAX_PIECES * _PIECE_BYTES, _PIECE_BYTES):
        remaining = sizes[pending] - offset
        hashes[pending] = chain(
            hashes[pending], read_chunks(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > _PIECE_BYTES]
    long_ranges = (
        padded.data[start : start + size]
        for start, size in zip(starts[pending], sizes[pending])
    )
    hashes[pending] = np.fromiter(
        map(xxh3_64_intdigest, long_ranges), np.uint64, len(pending)
    ).view(np.int64)
    return hashes
