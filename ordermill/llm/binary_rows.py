"""Encode numeric arrays as binary values, to shuffle one row per array instead of one per number.

Each encoder splits an array into rows at the given ``starts``, and its decoder concatenates them
again. All operations are vectorized, so many short rows cost no more than a few long ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BinaryRows = pa.Array | pa.ChunkedArray


def pack_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` into binary rows, without copying the data."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_rows(rows: BinaryRows, dtype: type) -> np.ndarray:
    """Concatenate rows produced by :func:`pack_rows` into a single array."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype)


def row_sizes(rows: BinaryRows, dtype: type) -> np.ndarray:
    """Return the number of values in each row."""
    return pc.binary_length(rows).to_numpy() // np.dtype(dtype).itemsize


def _byte_plane_positions(sizes: np.ndarray, itemsize: int) -> Iterator[np.ndarray]:
    """For each of the ``itemsize`` byte planes, yield the encoded offset of every value's byte."""
    strides = np.repeat(sizes.astype(np.int32), sizes)
    positions = np.repeat(
        ((sizes.cumsum() - sizes) * (itemsize - 1)).astype(np.int32), sizes
    )
    positions += np.arange(len(positions), dtype=np.int32)
    for _ in range(itemsize):
        yield positions
        positions += strides


def encode_byte_planes(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode each row as byte planes: the first byte of every value, then the second, and so on.

    Unused bytes become runs of zeros, which shuffle compression removes.
    """
    itemsize = values.itemsize
    sizes = np.diff(starts, append=len(values))
    planes = np.empty(values.nbytes, np.uint8)
    for byte_index, positions in enumerate(_byte_plane_positions(sizes, itemsize)):
        planes[positions] = values.view(np.uint8)[byte_index::itemsize]
    return pack_rows(planes, starts * itemsize)


def decode_byte_planes(rows: BinaryRows, dtype: type) -> np.ndarray:
    planes = unpack_rows(rows, np.uint8)
    sizes = row_sizes(rows, dtype)
    values = np.empty(sizes.sum(), dtype)
    for byte_index, positions in enumerate(
        _byte_plane_positions(sizes, values.itemsize)
    ):
        values.view(np.uint8)[byte_index :: values.itemsize] = planes[positions]
    return values


def delta_encode(keys: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Delta-encode sorted 64-bit keys as byte planes; deltas need fewer bytes than the keys.

    Rows must not be empty.
    """
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return encode_byte_planes(deltas, starts)


def delta_decode(rows: BinaryRows) -> np.ndarray:
    deltas = decode_byte_planes(rows, np.uint64)
    sizes = row_sizes(rows, np.uint64)
    keys = deltas.cumsum()
    starts = sizes.cumsum() - sizes
    keys -= np.repeat(keys[starts] - deltas[starts], sizes)
    return keys
