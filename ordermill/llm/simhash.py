"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ordermill.llm.hamming_trie import find_spanning_edges
from ordermill.llm.runtime import apply_text_udf
from ordermill.llm.text import iter_word_chunks
from ordermill.operators.identity import connected_components
from ordermill.operators.joins import lookup_join
from ordermill.sources.workspace import spill_to_parquet

_SEED = 42


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield XXH64 shingle hashes in chunks. Text shorter than ``shingle_words`` is one shingle."""
    words, is_short = [], True
    for chunk in iter_word_chunks(text):
        words += chunk
        if len(words) >= shingle_words:
            shingles = map(
                b" ".join, zip(*(words[start:] for start in range(shingle_words)))
            )
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), _SEED)], "<u8")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed long.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased
    and every occurrence of a repeated shingle counts. Text that is null or has no words hashes to 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for hashes in _shingle_hashes(text, shingle_words):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles), "little", signed=True
        )

    return apply_text_udf(compute_fingerprint, "long", text)


def _with_component_min(df: DataFrame, value_col: str, max_distance: int) -> DataFrame:
    """Add ``least``, the minimum of ``value_col`` over each connected component of fingerprints.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    df = spill_to_parquet(df)
    fingerprints = spill_to_parquet(
        df.groupBy("fingerprint").agg(
            F.min(value_col).alias("least"), count("*").alias("copies")
        )
    )
    roots = connected_components(find_spanning_edges(fingerprints, max_distance))
    fingerprint_roots = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = spill_to_parquet(
        fingerprints.join(fingerprint_roots, "fingerprint", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .select("fingerprint", "least", coalesce("root", "fingerprint").alias("root"))
    )
    component_mins = spill_to_parquet(
        duplicates.groupBy("root").agg(F.min("least").alias("least"))
    )
    members = lookup_join(
        duplicates.drop("least"), component_mins, ["root"], ["fingerprint"]
    ).drop("root")
    joined = lookup_join(df, members, ["fingerprint"], [value_col])
    return joined.withColumn("least", coalesce("least", value_col))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Null and empty texts have
    fingerprint 0, which links like any other. Duplicate rows are preserved. Rows with a null id are
    linked as usual, and ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    components = _with_component_min(fingerprints, "doc_id", max_distance)
    return components.withColumnRenamed("least", "component_id")


def _dedup_sort_key() -> Column:
    """Build a binary key that sorts by ``doc_id``, nulls last, and breaks ties by content hash."""
    content_hash = xxhash64("text", to_json(struct("*").dropFields("text")))
    unsigned_id = coalesce("doc_id", lit(0)).cast("long").bitwiseXOR(-(1 << 63))
    is_null_id = col("doc_id").isNull().cast("int")
    return unhex(format_string("%02x%016x%016x", is_null_id, unsigned_id, content_hash))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` component, with its columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a row hash.
    Texts are shuffled once, on that sort key, so large groups of duplicates do not cause skew.
    """
    sort_key = _dedup_sort_key().alias("precedence")
    fingerprints = docs.select(
        sort_key, simhash("text", shingle_words).alias("fingerprint")
    )
    retained_keys = _with_component_min(
        fingerprints, "precedence", max_distance
    ).filter("precedence = least")
    return (
        docs.select(sort_key, struct("*").alias("doc"))
        .dropDuplicates(["precedence"])
        .join(retained_keys, "precedence", "left_semi")
        .select("doc.*")
    )
