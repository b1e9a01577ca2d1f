"""Link 64-bit fingerprints within a small Hamming distance by self-joining a binary trie.

Trie nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its
prefixes exceeds the distance budget. Spark expands the top of the trie a few bits at a time, until
a node pair holds few enough fingerprints for a single task to finish the search.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, count, expr

from ordermill.llm.runtime import apply_per_group
from ordermill.llm.text import run_start_mask
from ordermill.llm.union_find import union_components
from ordermill.operators.joins import lookup_join
from ordermill.sources.workspace import spill_to_parquet

FINGERPRINTS_PER_TASK = 1 << 17

_BITS = 64
_STRIDE = 4
_PAIR_BATCH_SIZE = 1 << 18


def _build_child_index(keys: np.ndarray, depth: int) -> np.ndarray:
    """Map (bit, node at ``depth``) to the child index, or -1, in the trie of sorted ``keys``."""
    prefixes = keys >> (_BITS - depth - 1)
    prefixes = prefixes[run_start_mask(prefixes)]
    parents = np.cumsum(run_start_mask(prefixes >> 1)) - 1
    child_index = np.full((2, parents[-1] + 1), -1, np.int32)
    child_index[prefixes & 1, parents] = np.arange(len(prefixes))
    return child_index


def _find_close_pairs(
    keys: np.ndarray, depth: int, budget: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of ``keys`` within Hamming distance ``budget``.

    All keys must fall under one node pair (or a single node) at ``depth``. Large frontiers are
    processed depth-first in batches to bound memory usage.
    """
    prefix_distance = int((keys[0] ^ keys[-1]) >> (_BITS - depth)).bit_count()
    stack = [
        (depth, np.array([[0], [prefix_distance > 0], [prefix_distance]], np.int32))
    ]
    while stack:
        depth, frontier = stack.pop()
        if depth == _BITS:
            yield frontier[:2]
            continue
        children = _build_child_index(keys, depth)
        lows = children.take(frontier[0], axis=1)
        highs = children.take(frontier[1], axis=1)
        child_pairs = []
        for low_bit, high_bit in product((0, 1), repeat=2):
            low = lows[low_bit]
            high = highs[high_bit]
            distances = frontier[2] + (low_bit ^ high_bit)
            valid_idx = np.flatnonzero(
                (low >= 0) & (low <= high) & (distances <= budget)
            )
            child_pairs.append([low[valid_idx], high[valid_idx], distances[valid_idx]])
        next_frontier = np.concatenate(child_pairs, axis=1)
        for start in range(0, next_frontier.shape[1], _PAIR_BATCH_SIZE):
            stack.append(
                (depth + 1, next_frontier[:, start : start + _PAIR_BATCH_SIZE])
            )


def _link_node_pair(depth: int, budget: int, rows: pa.Table) -> pa.Table:
    keys = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
    roots = np.arange(len(keys))
    for first, second in _find_close_pairs(keys, depth, budget):
        roots = union_components(roots, first, second)
    edges = np.stack([keys, keys[roots]]).view(np.int64)[:, keys != keys[roots]]
    return pa.table({"high": edges.max(axis=0), "low": edges.min(axis=0)})


def _expand_node_pairs(rows: DataFrame, depth: int, budget: int) -> DataFrame:
    """Pair each fingerprint's node at ``depth`` with every node within ``budget`` bits of it.

    ``flips`` is the XOR mask of the two prefixes, and ``node`` is the smaller prefix.
    """
    shift = _BITS - depth
    flip_exprs = ", ".join(
        f"flips | shiftleft({bits}L, {shift})" for bits in range(1 << _STRIDE)
    )
    return (
        rows.selectExpr("fingerprint", f"explode(array({flip_exprs})) AS flips")
        .filter(bit_count("flips") <= budget)
        .selectExpr("*", f"fingerprint >>> {shift} AS own")
        .selectExpr("*", f"least(own, own ^ (flips >>> {shift})) AS node")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges (``high``, ``low``) that span each connected component of near duplicates.

    Two fingerprints are near duplicates if they differ in at most ``max_distance`` bits.
    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. The search is
    exact: node pairs larger than ``fingerprints_per_task`` are expanded further, never truncated.
    """
    pair_keys = ["node", "flips"]
    rows = fingerprints.selectExpr("fingerprint", "0L AS flips")
    edge_dfs = []
    for depth in range(_STRIDE, _BITS + 1, _STRIDE):
        rows = _expand_node_pairs(rows, depth, max_distance)
        is_oversized = col("size") > max(2, fingerprints_per_task)
        candidate_pairs = spill_to_parquet(
            rows.groupBy(pair_keys)
            .agg(
                count("*").alias("size"), expr("min(own) != max(own) AS has_both_nodes")
            )
            .filter("has_both_nodes OR flips = 0 AND size > 1")
            .select(*pair_keys, is_oversized.alias("is_crowded"))
        )
        rows = lookup_join(
            rows.drop("own"), candidate_pairs, pair_keys, ["fingerprint"], "inner"
        )
        small_groups = (
            rows.filter("NOT is_crowded")
            .select(*pair_keys, "fingerprint")
            .groupBy(pair_keys)
        )
        edge_dfs.append(
            apply_per_group(
                small_groups,
                _link_node_pair,
                "high long, low long",
                depth,
                max_distance,
            )
        )
        if candidate_pairs.filter("is_crowded").isEmpty():
            break
        rows = rows.filter("is_crowded")
    return reduce(DataFrame.unionByName, edge_dfs)
