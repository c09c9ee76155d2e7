"""Pack many records into one compressed row to reduce shuffle and table size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import zstandard

_INT64_DTYPE = np.dtype("<i8")

# Values below this go in the byte planes. It is also the sentinel for all other values, which are
# stored separately.
_LARGE_VALUE_THRESHOLD = (1 << 24) - 1

# Short matches within a plane are coincidental, and cost more as back-references than as literals.
_COMPRESSION = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)

Packet = list[bytes]


def pack(*arrays: np.ndarray) -> Packet:
    """Compress integer arrays of any shape. Small values and ascending sequences compress best."""
    compressor = zstandard.ZstdCompressor(compression_params=_COMPRESSION)
    return [_compress(compressor, _encode_array(values)) for values in arrays]


def unpack(packets: Iterable[Packet]) -> list[np.ndarray]:
    """Decompress one or more packets with the same layout and concatenate corresponding arrays."""
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        np.concatenate([_decode_array(decompress(f)) for f in frames])
        for frames in zip(*packets)
    ]


def pack_by_destination(
    destinations: np.ndarray, *arrays: np.ndarray
) -> Iterator[tuple[int, Packet]]:
    """Yield each destination with a packet of its records, preserving their input order."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts = np.flatnonzero(np.diff(destinations[order], prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(order)]):
        indices = order[start:stop]
        yield int(destinations[indices[0]]), pack(
            *(values.take(indices, 0) for values in arrays)
        )


def _compress(compressor: zstandard.ZstdCompressor, chunks: list[bytes]) -> bytes:
    """Compress chunks into one frame, flushing a block per chunk so each gets its own entropy code."""
    stream = compressor.compressobj(sum(map(len, chunks)))
    blocks = []
    for chunk in chunks[:-1]:
        blocks += stream.compress(chunk), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*blocks, stream.compress(chunks[-1]), stream.flush()])


def _encode_array(values: np.ndarray) -> list[bytes]:
    """Encode small values as byte planes, delta-encoding sorted 1-D arrays first.

    Large values such as hashes are stored unsplit, since only exact repeats of them compress.
    """
    flat = np.ascontiguousarray(values, _INT64_DTYPE).ravel()
    is_sorted = values.ndim == 1 and bool((flat[1:] >= flat[:-1]).all())
    if is_sorted:
        flat = np.concatenate([flat[:1], flat[1:] - flat[:-1]])
    clipped = np.minimum(flat.view("<u8"), _LARGE_VALUE_THRESHOLD)
    n_planes = (int(clipped.max(initial=1)).bit_length() + 7) // 8
    header = (
        bytes([values.ndim, n_planes, is_sorted])
        + np.array(values.shape, "<u4").tobytes()
    )
    body = [
        *_as_byte_matrix(clipped)[:, :n_planes].T.copy(),
        flat[clipped == _LARGE_VALUE_THRESHOLD],
    ]
    return [header, *(chunk.tobytes() for chunk in body if len(chunk))]


def _decode_array(data: bytes) -> np.ndarray:
    ndim, n_planes, is_delta_encoded = data[:3]
    shape = np.frombuffer(data, "<u4", ndim, 3)
    body = np.frombuffer(data, np.uint8, offset=3 + shape.nbytes)
    flat = np.zeros(shape, _INT64_DTYPE).ravel()
    plane_bytes = body[: n_planes * len(flat)]
    large_value_bytes = body[n_planes * len(flat) :]
    for byte_index, plane in enumerate(plane_bytes.reshape(n_planes, len(flat))):
        _as_byte_matrix(flat)[:, byte_index] = plane
    if len(large_value_bytes):
        flat[flat == _LARGE_VALUE_THRESHOLD] = large_value_bytes.view(_INT64_DTYPE)
    return (flat.cumsum() if is_delta_encoded else flat).reshape(shape)


def _as_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _INT64_DTYPE.itemsize)
