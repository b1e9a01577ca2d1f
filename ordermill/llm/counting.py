"""Exact counting of billions of 64-bit hashes, using packed arrays instead of one row per hash.

Hashes are range-partitioned into shards, so sorted keys stay sorted. Tasks pre-aggregate before the
shuffle, so frequent keys do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.binary_rows import (
    delta_encode,
    encode_byte_planes,
    delta_decode,
    decode_byte_planes,
)
from ordermill.llm.runtime import Batches
from ordermill.llm.text import run_start_mask
from ordermill.sources.shipping import ship_package

_KEY_BUFFER_SIZE = 1 << 22


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> 32) * num_shards >> 32).view(np.int64)


def split_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of sorted ``keys`` and the start index of each shard."""
    shard_ids = get_shard_ids(keys, num_shards)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    return shard_ids[starts], starts


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = np.empty(_KEY_BUFFER_SIZE, np.uint64)
    offset = 0
    for keys in arrays:
        while len(keys):
            chunk_size = min(len(keys), len(buffer) - offset)
            buffer[offset : offset + chunk_size], keys = (
                keys[:chunk_size],
                keys[chunk_size:],
            )
            offset = (offset + chunk_size) % len(buffer)
            if not offset:
                yield buffer
    yield buffer[:offset]


def _merge_partial_counts(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts batch by batch, so memory scales with the number of distinct keys."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, delta_decode(batch["keys"])])
        counts = np.concatenate(
            [counts, decode_byte_planes(batch["counts"], np.uint32)]
        )
        order = keys.argsort()
        keys = keys[order]
        starts = np.flatnonzero(run_start_mask(keys))
        keys = keys[starts]
        counts = np.add.reduceat(counts[order], starts)
    return keys, counts


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_shards: int,
    summarize_shard: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Count the keys that ``extract_keys`` yields for ``df`` and return a summary of each shard.

    ``summarize_shard`` receives the shard id, its sorted distinct keys and their counts. It is not
    called for empty shards.
    """
    ship_package(df.sparkSession)

    def count_partition(batches: Batches) -> Batches:
        for keys in _buffer_arrays(
            keys for batch in batches for keys in extract_keys(batch)
        ):
            keys.sort()
            run_starts = np.flatnonzero(run_start_mask(keys)).astype(np.uint32)
            keys, counts = keys[run_starts], np.diff(
                run_starts, append=np.uint32(len(keys))
            )
            shard_ids, shard_starts = split_by_shard(keys, num_shards)
            columns = [
                shard_ids,
                delta_encode(keys, shard_starts),
                encode_byte_planes(counts, shard_starts),
            ]
            yield pa.record_batch(columns, names=["shard", "keys", "counts"])

    def aggregate_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield summarize_shard(key[0].as_py(), *_merge_partial_counts(batches))

    partial_counts = df.mapInArrow(
        count_partition, "shard long, keys binary, counts binary"
    )
    return partial_counts.groupBy("shard").applyInArrow(aggregate_shard, schema)
