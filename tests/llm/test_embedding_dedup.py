"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import jobs
from ordermill.llm.embedding_dedup import link_embeddings
from ordermill.llm.projection_forest import ForestConfig
from tests.builders import read_rows
from tests.compare import values
from tests.llm.corpus import find_connected_components, with_clashing_columns

SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "label": "int32"}
)
COLUMNS = ("vec_id", "n_links", "component_id", "kept")

# Small enough that a few thousand vectors take several rounds and dense clusters span blocks.
SMALL_TASK_FOREST = ForestConfig(leaf_size=32, task_vectors=500, guide_vectors=128)


def make_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosines(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with its original."""
    directions = rng.normal(size=vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    directions = normalise(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * directions


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalise(vectors) @ normalise(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def found(
    spark, vectors: np.ndarray, labels: np.ndarray, forest: ForestConfig
) -> list[tuple]:
    rows = zip(range(len(vectors)), vectors, labels)
    return values(
        link_embeddings(make_embeddings_df(spark, rows), forest=forest), *COLUMNS
    )


def test_job_matches_brute_force(spark, medium_dir):
    rows = sorted(read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    groups_df = jobs.embedding_groups(spark, medium_dir)
    assert values(groups_df, *COLUMNS) == brute_force_dedup(vectors, labels)


@pytest.mark.parametrize("forest", [ForestConfig(), SMALL_TASK_FOREST])
def test_links_pairs_just_above_threshold_but_not_below(spark, forest):
    rng = np.random.default_rng(1)
    originals = normalise(rng.normal(size=(3000, 48)))
    rotated = rotate_to_cosines(
        rng, originals, np.where(np.arange(3000) < 2000, 0.930001, 0.929999)
    )
    vectors = np.concatenate([originals, rotated]) * rng.uniform(0.1, 9, (6000, 1))
    labels = np.zeros(6000, int)
    actual_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (
            found(spark, vectors, labels, forest),
            brute_force_dedup(vectors, labels),
        )
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.98 * expected_counts.sum()


def test_counts_each_link_once_in_large_duplicate_clusters(spark, without_broadcasts):
    rng = np.random.default_rng(2)
    base_vectors = normalise(rng.normal(size=(900, 32)))
    exact_duplicates = np.tile(base_vectors[0], (300, 1))
    near_duplicates = rotate_to_cosines(
        rng, np.tile(base_vectors[1], (900, 1)), rng.uniform(0.995, 1, 900)
    )
    borderline = rotate_to_cosines(
        rng, np.tile(base_vectors[1], (150, 1)), rng.uniform(0.9, 0.99, 150)
    )
    vectors = rng.permutation(
        np.concatenate([base_vectors, exact_duplicates, near_duplicates, borderline])
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    high_recall_forest = ForestConfig(
        trees=12, leaf_size=32, spill=0.5, task_vectors=500, guide_vectors=128
    )
    assert found(spark, vectors, labels, high_recall_forest) == brute_force_dedup(
        vectors, labels
    )


def test_long_chain_forms_one_component(spark):
    angles = np.random.default_rng(3).permutation(18) * 0.3
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    labels = np.zeros(18, int)
    rows = found(spark, vectors, labels, ForestConfig())
    assert rows == brute_force_dedup(vectors, labels) and {row[2] for row in rows} == {
        0
    }


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    rows = [(-1, [1.0, 1.0], 0), (1, [1e300, 1e300], 0), (2, [1e-300, 1e-300], 0)] * 2
    rows += [(3, [1.0, 1.0], 1), (4, [1.0, 1.0], None), (5, [1.0, 1.0], None)]
    rows += [(6, [1.0, 1.0, 0.0], 0), (7, [-1.0, -1.0], 0), (None, [1.0, 1.0], 0)]
    rows += [(8 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    assert values(
        link_embeddings(with_clashing_columns(make_embeddings_df(spark, rows))),
        *COLUMNS
    ) == [
        (None, 0, None, True),
        *sorted([(-1, 2, -1, True), (1, 2, -1, False), (2, 2, -1, False)] * 2),
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 22)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).collect() == []
