"""Compact binary columns for sorted hashes, so that a shuffle of every window of a corpus stays small."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODEC = pa.Codec("zstd", compression_level=1)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned integers as compressed differences, byte planes apart."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(packed: bytes, count: int, dtype: type = np.uint64) -> np.ndarray:
    return np.cumsum(unpack(packed, count, dtype), dtype=dtype)


def pack(values: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return _CODEC.compress(planes.tobytes(), asbytes=True)


def unpack(packed: bytes, count: int, dtype: type = np.uint64) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(_CODEC.decompress(packed, decompressed_size=count * width), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(dtype).reshape(count)
