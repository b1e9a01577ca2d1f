"""Tests for sketch estimates against exact shingle sets."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordermill.llm import fingerprints
from ordermill.llm.fingerprints import (
    containment,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)
from tests.compare import values
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

CORPUS_WORDS = generate_text(1, 40_000).split()


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def make_pair_df(spark, text_a: str, text_b: str):
    return spark.createDataFrame(pa.table({"a": [text_a], "b": [text_b]}))


@pytest.mark.parametrize(("scale", "error"), [(1, 1e-12), (8, 0.08)])
def test_estimates_overlap_between_short_and_long_text(spark, scale, error):
    short_text = " ".join([*CORPUS_WORDS[-1500:], generate_text(2, 500)])
    long_text = " ".join(CORPUS_WORDS)
    a = sketch("a", scale=scale)
    b = sketch("b", scale=scale)
    estimates_df = make_pair_df(spark, short_text, long_text).select(
        containment(a, b), containment(b, a), estimate_jaccard(a, b), F.size(b)
    )
    shingles_a = get_shingles(short_text)
    shingles_b = get_shingles(long_text)
    *similarities, sketch_size = estimates_df.first()
    expected = [
        len(shingles_a & shingles_b) / len(s)
        for s in (shingles_a, shingles_b, shingles_a | shingles_b)
    ]
    assert similarities == pytest.approx(expected, abs=error)
    assert sketch_size == pytest.approx(len(shingles_b) / scale, rel=error)


def test_merged_sketches_of_overlapping_halves_equal_full_sketch(spark):
    halves_df = make_pair_df(
        spark, " ".join(CORPUS_WORDS[:20_004]), " ".join(CORPUS_WORDS[20_000:])
    )
    full_sketch = sketch(lit(" ".join(CORPUS_WORDS)))
    assert halves_df.select(
        fingerprints.merge_sketches(sketch("a"), sketch("b")) == full_sketch
    ).first()[0]


def test_downsampled_sketch_matches_sketch_built_at_same_scale(spark):
    downsampled = fingerprints.downsample_sketch(sketch("text"), 100)
    docs_df = documents(spark, [" ".join(CORPUS_WORDS)])
    actual, expected = docs_df.select(downsampled, sketch("text", scale=100)).first()
    assert actual == expected and 300 < len(expected) < 500


def test_estimates_containment_in_corpus(spark, without_broadcasts):
    corpus_df = documents(
        spark,
        [generate_text(1, 400), generate_text(2, 400), generate_text(2, 400), None],
    )
    texts = [
        generate_text(1, 400),
        f"{generate_text(1, 400)} {generate_text(2, 400)} {generate_text(3, 800)}",
        generate_text(4, 400),
        "",
    ]
    result_df = fingerprints.containment_in_corpus(
        fingerprint_documents(documents(spark, texts)), fingerprint_documents(corpus_df)
    )
    approx_half = pytest.approx(0.5, abs=0.1)
    assert values(result_df, "doc_id", "containment") == [
        (0, 1),
        (1, approx_half),
        (2, 0),
        (3, None),
    ]


def test_texts_with_empty_sketches_share_fingerprint_only_if_equal(spark):
    texts = [
        None,
        "",
        "yes",
        "yes",
        "no",
        generate_text(1, 9000),
        generate_text(1, 9000) + "\n",
    ]
    sketch_col = sketch("text", scale=1000)
    fingerprint_col = fingerprints.text_fingerprint(sketch_col, "text")
    sizes, fingerprint_values = zip(
        *documents(spark, texts).select(F.size(sketch_col), fingerprint_col).collect()
    )
    assert [size > 0 for size in sizes] == [False] * 5 + [True] * 2
    assert [fingerprint_values.index(value) for value in fingerprint_values] == [
        0,
        0,
        2,
        2,
        4,
        5,
        5,
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    sketched_df = fingerprint_documents(odd_docs, scale=1)
    sketch_col = col("sketch")
    rows = sketched_df.select(
        "text",
        sketch_col,
        fingerprints.digest(sketch_col),
        containment(sketch_col, sketch_col),
    ).collect()
    assert [row.text for row in rows] == [row["text"] for row in make_edge_case_rows()]
    for text, hashes, _, self_containment in rows:
        assert len(hashes) == len(get_shingles(text)) and hashes == sorted(hashes)
        assert self_containment == (1 if hashes else None)
    digests = {(frozenset(get_shingles(text)), digest) for text, _, digest, _ in rows}
    assert len(digests) == len(dict(digests)) == len(set(dict(digests).values()))
    assert fingerprint_documents(no_docs).collect() == []
