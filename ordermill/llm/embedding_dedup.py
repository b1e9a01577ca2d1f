"""Near-duplicate detection for embeddings.

A projection forest generates candidates, exact cosine similarity verifies them, and the resulting
links are merged into connected components.

Pairs are never materialized as rows. A task that compares the vectors in a leaf returns, for each
vector, its link count and a single link to the lowest id in its local component.
"""

from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    size,
    struct,
    xxhash64,
)

from ordermill.llm.binary_rows import pack_rows
from ordermill.llm.projection_forest import ForestConfig, assign_to_leaves
from ordermill.llm.runtime import apply_per_group
from ordermill.llm.union_find import union_components
from ordermill.operators.identity import connected_components
from ordermill.operators.joins import lookup_join
from ordermill.sources.shipping import ship_package
from ordermill.sources.workspace import spill_to_parquet


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors; return their flattened values and each vector's start index."""
    sizes = pc.list_value_length(vectors).to_numpy()
    starts = sizes.cumsum() - sizes
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    # Scale by the largest component first so that the squares do not overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), sizes),
        starts,
    )


def _to_float16_points(vectors: pa.Array) -> pa.Array:
    values, starts = _normalize_vectors(vectors)
    return pack_rows(values.astype(np.float16), starts)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows with an id, a label and a finite, non-zero embedding, deduplicated by id."""
    to_point_udf = arrow_udf(_to_float16_points, "binary")
    return spill_to_parquet(
        embeddings.selectExpr("bigint(vec_id) AS id", "label", "embedding")
        .filter("id IS NOT NULL AND label IS NOT NULL")
        .filter(
            "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        )
        .groupBy("id")
        .agg(F.max(struct("label", "embedding")).alias("vector"))
        .select("id", "vector.*")
        .withColumns(
            {
                "space": xxhash64("label", size("embedding")),
                "point": to_point_udf("embedding"),
            }
        )
    )


def _assign_to_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Replicate each candidate to the tiles (``first``, ``second``) of its leaves.

    A large leaf is split into blocks, and each tile compares a pair of blocks. The leaf's largest
    clique gets dedicated blocks, numbered after the ``mixed`` ones, which are never paired with
    each other.
    """
    leaf_members = candidates.withColumn("leaf", explode("leaves"))
    block_layouts = spill_to_parquet(
        leaf_members.groupBy("leaf", "clique")
        .count()
        .groupBy("leaf")
        .agg(
            F.sum("count").alias("size"),
            expr(
                "max(struct(count, clique)) FILTER (WHERE clique IS NOT NULL) AS main"
            ),
        )
        .filter(f"size > {block_size}")
        .selectExpr(
            "leaf",
            "main.clique AS main",
            f"ceil((size - coalesce(main.count, 0)) / {block_size}) AS mixed",
            f"ceil(main.count / {block_size}) AS pure",
        )
    )
    return (
        lookup_join(leaf_members, block_layouts, ["leaf"], ["id"])
        .fillna({"mixed": 1, "pure": 0})
        .filter("mixed > 0")
        .selectExpr(
            "*",
            "if(clique = main, mixed + pmod(hash(id), pure), pmod(hash(id), mixed)) AS block",
            "explode(sequence(0, if(clique = main, mixed, mixed + pure) - 1)) AS other",
        )
        .selectExpr(
            *leaf_members.columns,
            "block",
            "least(block, other) AS first",
            "greatest(block, other) AS second",
        )
    )


def _earlier_shared_leaves(rows: pa.Table) -> np.ndarray:
    """Return a row-by-leaf indicator matrix of shared leaves with ids below the current leaf's."""
    leaves = pc.list_flatten(rows["leaves"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["leaves"]).to_numpy()
    )
    unique_leaves, leaf_indices, counts = np.unique(
        leaves, return_inverse=True, return_counts=True
    )
    is_earlier_shared = (counts > 1) & (unique_leaves < rows["leaf"][0].as_py())
    matrix = np.zeros((len(rows), is_earlier_shared.sum()), np.float32)
    mask = is_earlier_shared[leaf_indices]
    matrix[row_indices[mask], is_earlier_shared.cumsum()[leaf_indices[mask]] - 1] = 1
    return matrix


def _verify_tile(threshold: float, rows: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs by cosine similarity in double precision.

    To avoid double counting, a pair is counted only in the lowest leaf that contains both vectors.
    """
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    blocks = rows["block"].to_numpy()
    tile = rows["first"][0].as_py(), rows["second"][0].as_py()
    left, right = (np.flatnonzero(blocks == block) for block in tile)
    unit_vectors = _normalize_vectors(rows["embedding"])[0].reshape(len(rows), -1)
    cliques = rows["clique"].fill_null(-1).to_numpy()
    earlier_leaves = _earlier_shared_leaves(rows)

    is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
    is_linked &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    is_linked &= earlier_leaves[left] @ earlier_leaves[right].T == 0
    if tile[0] == tile[1]:
        is_linked = np.triu(is_linked, 1)

    endpoints = [
        side[indices] for side, indices in zip((left, right), np.nonzero(is_linked))
    ]
    link_counts = np.bincount(np.concatenate(endpoints), minlength=len(rows))
    roots = union_components(np.arange(len(rows)), *endpoints)
    return pa.table({"id": ids, "n_links": link_counts, "least": ids[roots]}).filter(
        link_counts > 0
    )


def _find_similarity_links(
    vectors: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Return rows of ``id``, a partial link count, and the lowest id reached (``least``)."""
    candidates = spill_to_parquet(
        assign_to_leaves(vectors, sqrt(2 - 2 * threshold), forest)
        .groupBy("id")
        .agg(collect_set("leaf").alias("leaves"), F.min("clique").alias("clique"))
        .join(vectors.select("id", "label", "embedding"), "id")
    )
    tile_assignments = _assign_to_tiles(candidates, 2 * forest.leaf_size)
    tiles = tile_assignments.groupBy("label", "leaf", "first", "second")
    verified_links = apply_per_group(
        tiles, _verify_tile, "id long, n_links long, least long", threshold
    )
    clique_members = candidates.select("id", "clique").dropna()
    clique_stats = clique_members.groupBy("clique").agg(
        (count("*") - 1).alias("n_links"), F.min("id").alias("least")
    )
    clique_links = lookup_join(clique_members, clique_stats, ["clique"], ["id"]).drop(
        "clique"
    )
    return spill_to_parquet(verified_links.unionByName(clique_links))


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (lowest reachable id) and ``kept`` per row.

    Two rows are linked if they have the same ``label``, the forest makes them a candidate pair, and
    the cosine similarity of their ``embedding`` is at least ``threshold``. There are no false
    positives; see :class:`ForestConfig` for recall. A row has no links if its id or label is null,
    or its vector is null, zero or has a null or non-finite component. Vectors of different
    dimensions are never linked.

    Rows that share an id are deduplicated to the one with the greatest label and vector, and all
    receive its result. A row with a null id has a null component and is kept. Other columns are
    ignored.
    """
    if not -1 < threshold < 1:
        raise ValueError("The threshold must lie between -1 and 1.")
    ship_package(embeddings.sparkSession)
    links = _find_similarity_links(_select_valid_vectors(embeddings), threshold, forest)
    roots = connected_components(
        links.filter("id > least").selectExpr("id AS high", "least AS low")
    )
    link_summary = (
        links.selectExpr("id AS vec_id", "n_links", "id AS root")
        .unionByName(roots.selectExpr("node AS vec_id", "0L AS n_links", "root"))
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    )
    ids = embeddings.select(col("vec_id").cast("long"))
    return lookup_join(ids, spill_to_parquet(link_summary), ["vec_id"], []).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )
