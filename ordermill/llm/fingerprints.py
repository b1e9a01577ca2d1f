"""Document fingerprints that retain every shingle hash below a fixed fraction of the hash space.

Unlike a fixed-size sketch, this sketch grows with its text, and two texts always sample the same
subset of their shared shingles. This supports containment queries, such as finding a paragraph in
a book, and makes the union of sketches exactly the sketch of the combined shingles (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash and minimum metagenome covers",
2022).

A sketch is a sorted array of non-negative longs. Sketches can only be compared or merged if they
were built with the same parameters.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    count,
    explode,
    explode_outer,
    lit,
    sha2,
    size,
    sort_array,
    try_divide,
    when,
)

from ordermill.llm.runtime import apply_text_udf, to_utf8_bytes
from ordermill.llm.text import distinct, followed_by, word_hashes
from ordermill.operators.joins import lookup_join
from ordermill.sources.workspace import spill_to_parquet

SHINGLE_WORDS = 5
SCALE = 8


def _max_sampled_hash(scale: int) -> int:
    if scale < 1:
        raise ValueError("The scale must be at least 1.")
    return (1 << 63) // scale - 1


def sketch(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Build a sketch that samples about one in ``scale`` of a text's distinct word shingles.

    ASCII case and the type of whitespace are ignored. A text shorter than ``shingle_words`` is
    treated as one shingle. Null or empty text gives an empty sketch, and very short text may too.
    """
    max_hash = _max_sampled_hash(scale)

    def sample_shingle_hashes(text: bytes) -> np.ndarray:
        words = word_hashes(text)
        length = max(1, min(shingle_words, len(words)))
        shifted_words = (
            words[start : len(words) - length + 1 + start] for start in range(length)
        )
        shingles = reduce(followed_by, shifted_words) >> 1
        return distinct(shingles[shingles <= max_hash]).view(np.int64)

    return apply_text_udf(sample_shingle_hashes, "array<long>", text)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add or replace the ``sketch`` column, computed from ``text`` without a shuffle."""
    return docs.withColumn("sketch", sketch("text", shingle_words, scale))


def merge_sketches(first: Column, second: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(first, second))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` without rereading the text."""
    return F.filter(hashes, lambda value: value <= _max_sampled_hash(scale))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; null if both sketches are empty."""
    intersection_size = size(array_intersect(first, second))
    return try_divide(intersection_size, size(first) + size(second) - intersection_size)


def digest(hashes: Column) -> Column:
    """Return the SHA-256 hex digest of a sketch, for use in equality comparisons."""
    return sha2(hashes.cast("string"), 256)


def text_fingerprint(hashes: Column, text: Column | str) -> Column:
    """Return the :func:`digest` of a text's sketch, or the text's SHA-256 if the sketch is empty.

    Identical texts always match. The fallback prevents unrelated texts that are too short to have
    a sampled hash from being treated as duplicates. Null text is treated as empty.
    """
    return when(size(hashes) > 0, digest(hashes)).otherwise(
        sha2(to_utf8_bytes(text), 256)
    )


def containment_in_corpus(sketched_docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute the ``containment`` of each ``doc_id`` in ``sketched_docs`` in the whole ``corpus``.

    Both inputs need a ``sketch`` column. The merged corpus sketch is unbounded in size, so it is
    stored as one row per hash. Rows with the same id are aggregated, and ids with no hashes get null.
    """
    corpus_hashes = corpus.select(
        explode("sketch").alias("hash"), lit(1).alias("found")
    ).distinct()
    doc_hashes = spill_to_parquet(
        sketched_docs.select("doc_id", explode_outer("sketch").alias("hash"))
    )
    return (
        lookup_join(doc_hashes, spill_to_parquet(corpus_hashes), ["hash"], ["doc_id"])
        .groupBy("doc_id")
        .agg(try_divide(count("found"), count("hash")).alias("containment"))
    )
