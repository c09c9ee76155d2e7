"""Convert between Arrow batches and flat NumPy arrays without per-value Python objects."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.runtime import BATCH_BYTES

# Smaller batch size for steps whose working memory is roughly 40x the size of their input text.
SMALL_BATCH_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight, excluding the last element, is below `limit`."""
    bucket_ids = lengths_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def rebatch_by_text_size(
    batches: Batches, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of bounded `text` size, regardless of the session's batch size."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    binary = values.cast(pa.large_binary())
    _, offset_buf, data = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, measured in elements, not bytes."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
