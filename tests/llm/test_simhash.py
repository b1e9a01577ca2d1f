"""Compare SimHash groups with a brute-force pairwise comparison of fingerprints."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ordermill.llm import jobs
from ordermill.llm.hamming_trie import FINGERPRINTS_PER_TASK, find_spanning_edges
from ordermill.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.builders import read_rows
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


@cache
def fingerprint_of(text: str | None, length: int = 3) -> int:
    words = split_words(text)
    starts = range(max(len(words) - length + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + length]).encode(), 42)
        for start in starts
    ]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def cluster_fingerprints(fingerprints: list[int], max_distance: int) -> dict[int, int]:
    keys = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    close_pairs = np.argwhere(np.bitwise_count(keys[:, None] ^ keys) <= max_distance)
    return find_connected_components(
        fingerprints, ((fingerprints[a], fingerprints[b]) for a, b in close_pairs)
    )


def expected_rows(rows: list[dict]) -> Counter:
    fingerprints = [fingerprint_of(row["text"]) for row in rows]
    groups = cluster_fingerprints(fingerprints, 2)
    ids = [row["doc_id"] for row in rows]
    id_group_pairs = sorted(
        (id_, groups[fp]) for id_, fp in zip(ids, fingerprints) if id_ is not None
    )
    min_id_by_group = {group: id_ for id_, group in reversed(id_group_pairs)}
    return Counter(
        (id_, fp, min_id_by_group.get(groups[fp])) for id_, fp in zip(ids, fingerprints)
    )


def test_job_matches_brute_force(spark, medium_dir):
    rows = jobs.simhash_groups(spark, medium_dir).collect()
    expected = expected_rows(read_rows(medium_dir, "documents"))
    assert sorted(rows) == sorted(
        (id_, f"{fp:016x}", component_id) for id_, fp, component_id in expected
    )
    assert any(row.doc_id != row.component_id for row in rows)


@pytest.mark.parametrize("length", [1, 5])
def test_non_default_shingle_lengths(spark, length):
    actual = documents(spark, EDGE_CASE_TEXTS).select(simhash("text", length)).collect()
    assert [row[0] % 2**64 for row in actual] == [
        fingerprint_of(t, length) for t in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("distance", "task_size"),
    [(0, FINGERPRINTS_PER_TASK), (2, 150), (3, FINGERPRINTS_PER_TASK)],
)
def test_trie_join_components_match_brute_force(spark, distance, task_size):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1, 2**63 - 1}
    for walk in range(120):
        # A third of the random walks share a prefix, making one trie node too large for a task.
        key = rng.getrandbits(64 if walk % 3 else 56)
        for _ in range(10):
            fingerprints.add(key)
            key ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    edges = find_spanning_edges(fingerprints_df, distance, task_size).collect()
    assert all(edge.high > edge.low for edge in edges)
    assert find_connected_components(
        signed_fingerprints, edges
    ) == cluster_fingerprints(signed_fingerprints, distance)


def test_handles_edge_case_rows(odd_docs):
    actual = near_duplicate_groups(odd_docs).collect()
    assert Counter(
        (id_, fp % 2**64, component_id) for id_, fp, component_id in actual
    ) == expected_rows(make_edge_case_rows())
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(deduped_df.collect()) <= set(
        odd_docs.collect()
    )
    assert values(deduped_df, "doc_id") == [
        None,
        -7,
        -7,
        1000,
        1003,
        1004,
        *range(1006, 1012),
    ]


def test_transitive_and_exact_duplicate_groups_each_keep_one_document(
    spark, without_broadcasts
):
    words = generate_text(1, 9000).split()
    chain = [" ".join(words[start : start + 8000]) for start in range(60)]
    assert (fingerprint_of(chain[0]) ^ fingerprint_of(chain[-1])).bit_count() > 2
    rows = [
        {"doc_id": 30 - n, "text": t} for n, t in enumerate(chain + ["a b c d"] * 200)
    ]
    assert values(drop_near_duplicates(documents(spark, rows)), "doc_id") == [-229, -29]


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
    assert drop_near_duplicates(no_docs).collect() == []
