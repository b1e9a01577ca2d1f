"""Round-trip tests for encoding arrays as binary rows."""

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.binary_rows import (
    delta_encode,
    encode_byte_planes,
    delta_decode,
    decode_byte_planes,
    pack_rows,
    row_sizes,
)

KEYS = np.sort(np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64))


@pytest.mark.parametrize("dtype", [np.uint8, np.uint32, np.int64])
def test_byte_planes_preserve_values_and_row_boundaries(dtype):
    values = KEYS[:10].astype(dtype)
    rows = encode_byte_planes(values, np.array([0, 1, 1, 7]))
    assert list(row_sizes(rows, dtype)) == [1, 0, 6, 3]
    np.testing.assert_array_equal(decode_byte_planes(rows, dtype), values)
    np.testing.assert_array_equal(decode_byte_planes(rows[2:3], dtype), values[1:7])


def test_delta_encoded_rows_decode_in_any_order():
    keys = np.concatenate(
        [np.zeros(2, np.uint64), KEYS, np.full(1, 2**64 - 1, np.uint64)]
    )
    offsets = np.array([0, 1, 30_000, len(keys) - 1])
    read_order = [3, 1, 3, 0, 2]
    rows = delta_encode(keys, offsets)
    keys_by_row = np.split(keys, offsets[1:])
    reordered = pa.chunked_array([rows.take(read_order[:2]), rows.take(read_order[2:])])
    np.testing.assert_array_equal(
        delta_decode(reordered), np.concatenate([keys_by_row[i] for i in read_order])
    )


def test_empty_input_encodes_to_no_rows():
    rows = delta_encode(KEYS[:0], np.empty(0, np.int64))
    assert len(rows) == len(delta_decode(rows)) == 0


def test_delta_encoding_roughly_halves_compressed_size_of_short_keys():
    def compressed_size(rows: pa.Array) -> int:
        return pa.compress(rows[0].as_py(), "lz4").size

    keys, offsets = KEYS >> 25 << 24, np.array([0])
    assert compressed_size(delta_encode(keys, offsets)) < 0.55 * compressed_size(
        pack_rows(keys, offsets)
    )
