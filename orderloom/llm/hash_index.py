"""Vectorized hash lookups in a task-local index."""

import numpy as np
import pandas as pd

_SLOTS_PER_KEY = 3


class HashIndex:
    """An index mapping distinct 64-bit hashes to their array positions.

    A key's low bits select its slot, which stores the position of the first key mapped to it. Most
    lookups therefore need only direct indexing, which is faster than probing. An entry's lowest
    bit flags a collision, meaning that the slot's remaining keys are in an overflow index.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = np.append(keys, 0)
        self._slots = np.full(
            1 << (_SLOTS_PER_KEY * len(keys)).bit_length(), -2, np.int32
        )
        slots = keys & len(self._slots) - 1
        entries = 2 * np.arange(len(keys), dtype=np.int32)
        self._slots.put(slots[::-1], entries[::-1])
        overflow_indices = np.flatnonzero(self._slots.take(slots) != entries)
        self._slots[slots[overflow_indices]] |= 1
        self._other_keys = pd.Index(keys[overflow_indices])
        self._other_places = np.append(overflow_indices, -1)

    def __reduce__(self) -> tuple:
        return HashIndex, (self._keys[:-1],)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        entries = self._slots.take(keys & len(self._slots) - 1)
        positions = (entries >> 1).astype(np.int64)
        is_mismatch = self._keys.take(positions) != keys
        positions |= -is_mismatch.view(np.int8)
        overflow_indices = np.flatnonzero((entries & is_mismatch).astype(bool))
        positions[overflow_indices] = self._other_places[
            self._other_keys.get_indexer(keys[overflow_indices])
        ]
        return positions
