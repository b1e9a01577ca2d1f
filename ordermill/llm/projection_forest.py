"""A forest of random-projection spill trees that groups nearby unit vectors into shared leaves.

Each node projects its vectors onto a random direction and splits them at a threshold; vectors near
the threshold go to both children. Spark distributes nodes across tasks. A node that fits in one
task is split down to its leaves there. A larger node is partitioned into chunks, which all receive
the same sample of guide vectors and therefore compute the same few splits; its children are then
redistributed in the next round.

Random splits cannot separate a dense cluster of near-duplicates. Such a cluster becomes a *clique*:
a ball small enough that all members are within the link distance, so no pairwise comparison is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, shiftrightunsigned, xxhash64
from xxhash import xxh3_64_intdigest

from ordermill.llm.binary_rows import unpack_rows
from ordermill.llm.runtime import apply_per_group
from ordermill.operators.joins import lookup_join
from ordermill.sources.workspace import spill_to_parquet

# Vectors are shuffled as float16. This bounds the resulting rounding error in a vector or distance.
_ROUNDING_TOLERANCE = 0.002

# Accept a split if at most this fraction of a node's pairs remains; try up to this many directions.
_MAX_REMAINING_PAIR_RATIO = 0.8
_NUM_DIRECTIONS = 4
_NUM_SPLIT_POSITIONS = 32

_MIN_CLIQUE_SHARE = 0.25
_CHILDREN_PER_ROUND = 32

# A vector's current node assignment. ``point`` is non-null only while the node still needs splitting.
_NODE_MEMBER_SCHEMA = "id long, node long, clique long, point binary"


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the spill tree forest.

    ``spill`` is the overlap margin on each side of a split, as a fraction of the link distance.
    Each task handles up to roughly ``task_vectors`` vectors, and splits of larger nodes are fitted
    on a sample of about ``guide_vectors``. With the defaults, about 4.5% of splits separate a pair
    at exactly the link distance, which gives 90% recall across the forest even at a depth of 28.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 1 / 3
    task_vectors: int = 16384
    guide_vectors: int = 1024
    seed: int = 0


def _derive_node_id(parent_id: int, branch_key: bytes) -> int:
    return xxh3_64_intdigest(branch_key, parent_id) >> 1


def _find_random_split(
    node: int, guides: np.ndarray, margin: float
) -> tuple[np.ndarray, float] | None:
    """Return a random direction and the threshold leaving the fewest pairs, or None if none qualifies."""
    rng = np.random.default_rng(node)
    for _ in range(_NUM_DIRECTIONS if len(guides) else 0):
        direction = rng.standard_normal(guides.shape[1], np.float32)
        projections = np.sort(guides @ direction)
        thresholds = np.linspace(projections[0], projections[-1], _NUM_SPLIT_POSITIONS)
        num_below = projections.searchsorted(thresholds + margin, "right")
        num_above = len(projections) - projections.searchsorted(thresholds - margin)
        pair_counts = num_below**2 + num_above**2
        if pair_counts.min() <= _MAX_REMAINING_PAIR_RATIO * len(projections) ** 2:
            return direction, thresholds[pair_counts.argmin()]
    return None


def _has_neighbour(points: np.ndarray, distance: float) -> np.ndarray:
    cosines = points @ points.T
    np.fill_diagonal(cosines, -2)
    return cosines.max(axis=1) >= 1 - distance**2 / 2 - _ROUNDING_TOLERANCE


def _split_subtree(
    forest: ForestConfig,
    distance: float,
    root: int,
    points: np.ndarray,
    is_guide: np.ndarray | None,
) -> Iterator[tuple[int, np.ndarray, bool, int | None]]:
    """Split ``root``, yielding (node id, member indexes, is leaf, clique id or None) tuples.

    If ``is_guide`` is None, ``points`` holds the entire node. Otherwise splitting stops when too
    few guide vectors remain. Members of a small leaf with no neighbour in that leaf are dropped.
    """
    margin = forest.spill * distance + _ROUNDING_TOLERANCE
    stack = [(root, np.arange(len(points)))]
    while stack:
        node, members = stack.pop()
        node_points = points[members]
        guide_selector = slice(None) if is_guide is None else is_guide[members]
        guides = node_points[guide_selector]
        if not len(members):
            continue
        if is_guide is None and len(members) <= forest.leaf_size:
            yield node, members[_has_neighbour(node_points, distance)], True, None
        elif (
            is_guide is not None
            and node != root
            and (len(guides) * _CHILDREN_PER_ROUND <= forest.guide_vectors)
        ):
            yield node, members, False, None
        elif split := _find_random_split(node, guides, margin):
            offsets = node_points @ split[0] - split[1]
            stack.append((_derive_node_id(node, b"below"), members[offsets <= margin]))
            stack.append((_derive_node_id(node, b"above"), members[offsets >= -margin]))
        elif not len(guides):
            yield node, members, True, None
        else:
            centre = np.median(guides, axis=0)
            radii = np.linalg.norm(node_points - centre, axis=1)
            in_clique = radii <= distance / 2 - _ROUNDING_TOLERANCE
            if in_clique[guide_selector].mean() < _MIN_CLIQUE_SHARE:
                yield node, members, True, None
                continue
            yield node, members[in_clique], True, _derive_node_id(
                node, centre.tobytes()
            )
            yield node, members[~in_clique & (radii <= 1.5 * distance)], True, None
            stack.append((_derive_node_id(node, b"outside"), members[~in_clique]))


def _split_chunk(forest: ForestConfig, distance: float, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    points = (
        unpack_rows(rows["point"], np.float16).reshape(len(rows), -1).astype(np.float32)
    )
    in_home_chunk = rows["home"].to_numpy() == rows["chunk"].to_numpy()
    is_guide = rows["is_guide"].to_numpy() if rows["chunks"][0].as_py() > 1 else None
    subtree_nodes = _split_subtree(
        forest, distance, rows["node"][0].as_py(), points, is_guide
    )
    nodes, members, leaf_flags, cliques = zip(*subtree_nodes)
    members = [indexes[in_home_chunk[indexes]] for indexes in members]
    assigned = rows.take(np.concatenate(members))
    node_indexes = np.repeat(
        np.arange(len(nodes)), [len(indexes) for indexes in members]
    )
    is_leaf = np.array(leaf_flags)[node_indexes]
    return pa.table(
        {
            "id": assigned["id"],
            "node": np.array(nodes)[node_indexes],
            "clique": pa.array(cliques, pa.int64()).take(node_indexes),
            "point": assigned["point"].take(
                pa.array(np.arange(len(assigned)), mask=is_leaf)
            ),
        }
    )


def _assign_to_chunks(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Assign each member a ``home`` chunk of its node and replicate guide vectors to all its chunks."""
    large_nodes = spill_to_parquet(
        members.groupBy("node").count().filter(col("count") > forest.task_vectors)
    )
    return (
        lookup_join(members, large_nodes, ["node"], ["id"])
        .selectExpr(
            *members.columns,
            f"ceil(coalesce(count, 1) / {forest.task_vectors}) AS chunks",
            f"pmod(xxhash64(id, node), coalesce(count, 1)) < {forest.guide_vectors} AS is_guide",
        )
        .selectExpr("*", "pmod(xxhash64(node, id, 0), chunks) AS home")
        .selectExpr(
            "*", "explode(if(is_guide, sequence(0, chunks - 1), array(home))) AS chunk"
        )
    )


def assign_to_leaves(
    vectors: DataFrame, distance: float, forest: ForestConfig
) -> DataFrame:
    """Return ``id``, ``leaf`` and ``clique`` for vectors that may have a neighbour within ``distance``.

    ``vectors`` must be materialized and have an ``id``, a unit vector ``point`` as float16 bytes,
    and a ``space`` number. Each space has its own trees, and a vector is routed through all of them.
    """
    root = shiftrightunsigned(xxhash64("space", "tree", lit(forest.seed)), 1)
    vectors_per_tree = vectors.withColumn(
        "tree", explode(lit(list(range(forest.trees))))
    )
    members = vectors_per_tree.select("id", root.alias("node"), "point")
    leaves = []
    while not leaves or not members.isEmpty():
        chunks = _assign_to_chunks(members, forest).groupBy("node", "chunk")
        assigned = spill_to_parquet(
            apply_per_group(chunks, _split_chunk, _NODE_MEMBER_SCHEMA, forest, distance)
        )
        leaves.append(
            assigned.filter("point IS NULL").selectExpr("id", "node AS leaf", "clique")
        )
        members = assigned.filter("point IS NOT NULL").drop("clique")
    return reduce(DataFrame.unionByName, leaves)
