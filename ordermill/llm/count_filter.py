"""A log-frequency Bloom filter: approximate counts in about a byte per key, without storing keys.

A key with count c is inserted once for each level from 1 to 1 + floor(log2 c). A lookup probes
successive levels until the first miss, so a level is never underestimated, and the probability of
overestimating it shrinks with each additional level (Talbot and Osborne, "Smoothed Bloom filter
language models", 2007).
"""

from collections.abc import Iterator

import numpy as np

from ordermill.llm.counting import get_shard_ids
from ordermill.llm.text import GOLDEN_GAMMA, scrambled

# Gives a false positive rate of about 1 in 40 per probe.
BITS_PER_ENTRY = 8
_NUM_HASHES = 4

_NUM_LEVELS = 63

# Level j covers the counts from 2^(j-1) to 2^j - 1. Small counts are more common, so the geometric
# mean of the two bounds estimates the average count better than the midpoint does.
_LEVEL_MIN_COUNTS = 2.0 ** np.arange(_NUM_LEVELS)
LEVEL_COUNT_ESTIMATES = np.append(
    0.0, np.sqrt(_LEVEL_MIN_COUNTS * (2 * _LEVEL_MIN_COUNTS - 1))
)


def _bit_positions(
    keys: np.ndarray, level: int, num_bits: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Yield the bit positions of ``keys`` at ``level`` for each hash, using double hashing."""
    hashes = scrambled(keys + level * GOLDEN_GAMMA % (1 << 64))
    step = hashes << 32
    for _ in range(_NUM_HASHES):
        yield ((hashes >> 32) * num_bits >> 32).view(np.int64)
        hashes += step


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter, as a byte array, sized for the distinct ``keys`` and positive ``counts``."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(8 * (int(levels.sum()) * BITS_PER_ENTRY // 8 + 1), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _bit_positions(keys, level, len(bits)):
            bits[positions] = True
    return np.packbits(bits, bitorder="little")


def probe_levels(
    filters: np.ndarray, offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the level of each key, or 0 if it is not in the filter.

    ``filters`` holds the concatenated per-shard filters, delimited by the byte ``offsets``.
    """
    shard_ids = get_shard_ids(keys, len(offsets) - 1)
    starts, num_bits = (
        offsets[shard_ids],
        8 * np.diff(offsets).view(np.uint64)[shard_ids],
    )
    levels, active_indices = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, _NUM_LEVELS + 1):
        present = np.ones(len(keys), np.uint8)
        for positions in _bit_positions(keys, level, num_bits):
            present &= filters.take(starts + (positions >> 3)) >> (
                positions.astype(np.uint8) & 7
            )
        hits = np.flatnonzero(present)
        if not len(hits):
            break
        keys, starts, num_bits, active_indices = (
            arr[hits] for arr in (keys, starts, num_bits, active_indices)
        )
        levels[active_indices] = level
    return levels
