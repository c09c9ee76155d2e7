"""Bit-plane and byte-plane compression for 32-bit ids.

The high bits of ids are rarely set, and the low and middle bits have different distributions.
Each block of ids is therefore transposed into bit or byte planes, which are compressed separately.
"""

import numpy as np
import zstandard

_ID_DTYPE = np.dtype("<u4")


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Encode ids as compressed, checksummed planes of 1 or 8 bits, least significant first."""
    planes = ids.astype(_ID_DTYPE).view(np.uint8).reshape(-1, _ID_DTYPE.itemsize).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def from_planes(compressed: list[bytes], n_ids: int) -> np.ndarray:
    planes = np.array(
        [np.frombuffer(zstandard.decompress(p), np.uint8) for p in compressed]
    )
    if len(planes) > _ID_DTYPE.itemsize:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    return np.column_stack(tuple(planes)).view(_ID_DTYPE).ravel()
