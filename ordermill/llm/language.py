"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Each
language is clustered into a few centroids, because a single mean is a poor fit for a language with
multiple scripts or registers. Texts that are too far from their nearest centroid are rejected.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ordermill.llm.frames import sample_texts, text_digest
from ordermill.llm.runtime import (
    Batches,
    broadcast_arrays,
    check_model_size,
    apply_text_udf,
    to_utf8_bytes,
)
from ordermill.llm.text import SPACE, extract_letters, run_start_mask
from ordermill.sources.shipping import ship_package
from ordermill.sources.workspace import spill_to_parquet

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_SIZE_BANDS = 2 * _BUCKET_BITS + 1

# The 32-bit golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1

# Clusters below this text count, or this share of their language's sample, are treated as noise.
_MIN_CLUSTER_TEXTS = 10
_MIN_CLUSTER_SHARE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``centroids`` has one column per centroid, and ``owners`` maps each one to its language index.
    ``floors`` holds the cosine similarity rejection thresholds by language and size band.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    floors: np.ndarray


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a text's n-grams and the count for each."""
    code_points = extract_letters(text)
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = [hashes[code_points != SPACE]]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes)
    buckets = np.sort(np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS))
    starts = np.flatnonzero(run_start_mask(buckets))
    return buckets[starts], np.diff(starts, append=len(buckets))


def _tfidf_vector(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / (np.linalg.norm(weights) or 1)


def _inverse_document_frequencies(train_df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each bucket.

    Each task emits partial document counts by bucket, with its total in an extra final bucket.
    """

    def count_documents(batches: Batches) -> Batches:
        doc_counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text in batch["text"]:
                doc_counts[_count_ngrams(text.as_py())[0]] += 1
        nonzero_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": doc_counts[nonzero_buckets]}
        )

    encoded_texts = train_df.select(to_utf8_bytes("text").alias("text"))
    partial_counts = encoded_texts.mapInArrow(
        count_documents, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_counts = np.zeros(_NUM_BUCKETS + 1)
    doc_counts[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], max_clusters: int
) -> np.ndarray:
    """Fit unit centroids to sparse unit vectors, starting from the first ones, until converged."""
    buckets, weights = map(np.concatenate, zip(*vectors))
    row_idx = np.repeat(
        np.arange(len(vectors)), [len(indices) for indices, _ in vectors]
    )

    def compute_centroid(is_member: np.ndarray) -> np.ndarray:
        total = np.bincount(buckets, weights * is_member[row_idx], _NUM_BUCKETS)
        return total / np.linalg.norm(total)

    min_cluster_size = max(_MIN_CLUSTER_TEXTS, _MIN_CLUSTER_SHARE * len(vectors))
    assignments, cluster_ids, objective = (
        np.arange(len(vectors)),
        range(min(max_clusters, len(vectors))),
        0.0,
    )
    while True:
        centroids = np.array(
            [compute_centroid(assignments == cluster_id) for cluster_id in cluster_ids]
        )
        cosines = np.array(
            [
                np.bincount(row_idx, weights * centroid[buckets])
                for centroid in centroids
            ]
        )
        assignments, prev_objective, objective = (
            cosines.argmax(axis=0),
            objective,
            cosines.max(axis=0).mean(),
        )
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        if objective - prev_objective < 1e-4:
            if len(centroids) == 1 or cluster_sizes.min() >= min_cluster_size:
                return centroids
            cosines[cluster_sizes.argmin()] = -1
            assignments, objective = cosines.argmax(axis=0), 0.0
        cluster_ids = np.unique(assignments)


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, max_clusters: int
) -> LanguageModel:
    """Cluster each language's sample in a single task, leaving rejection thresholds at zero."""

    def cluster_language(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        by_digest = {
            digest.as_py(): _tfidf_vector(text.as_py(), idf)
            for batch in batches
            for digest, text in zip(batch["digest"], batch["text"])
        }
        vectors = [
            by_digest[digest]
            for digest in sorted(by_digest)
            if len(by_digest[digest][0])
        ]
        if vectors:
            centroids = _spherical_kmeans(vectors, max_clusters).astype("<f4")
            yield pa.record_batch(
                {"lang": [key[0].as_py()], "centroids": [centroids.tobytes()]}
            )

    language_rows = sorted(
        sample.groupBy("label")
        .applyInArrow(cluster_language, "lang string, centroids binary")
        .collect()
    )
    centroids = np.frombuffer(b"".join(row.centroids for row in language_rows), "<f4")
    centroid_counts = np.array(
        [len(row.centroids) // (4 * _NUM_BUCKETS) for row in language_rows], int
    )
    return LanguageModel(
        languages=tuple(row.lang for row in language_rows),
        idf=idf,
        centroids=np.ascontiguousarray(centroids.reshape(-1, _NUM_BUCKETS).T),
        owners=np.repeat(np.arange(len(language_rows)), centroid_counts),
        floors=np.zeros((len(language_rows), _SIZE_BANDS)),
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    languages = model.languages
    broadcast_model = broadcast_arrays(
        spark, model.idf, model.centroids, model.owners, model.floors
    )

    def predict(text: bytes) -> tuple[str, float, bool, int]:
        idf, centroids, centroid_langs, thresholds = broadcast_model.value
        buckets, weights = _tfidf_vector(text, idf)
        if not len(buckets) or not languages:
            return UNDETERMINED, 0.0, not len(buckets), 0
        cosines = weights @ centroids.take(buckets, axis=0)
        lang_idx = centroid_langs[cosines.argmax()]
        score = min(1.0, float(cosines.max()))
        band = round(2 * np.log2(len(buckets)))
        return (
            languages[lang_idx],
            score,
            bool(score < thresholds[lang_idx, band]),
            band,
        )

    return apply_text_udf(
        predict, "lang_pred string, score double, rejected boolean, band int", "text"
    )


def _smooth_band_medians(medians: dict[int, float]) -> np.ndarray:
    """Estimate the baseline cosine similarity of every size band from the non-empty bands' medians.

    Duplicates or a single outlier can dominate a band, so a rolling median over neighbouring bands
    is applied. Short texts contain few of their language's n-grams, and similarity grows roughly
    with the square root of the n-gram count. Empty bands are interpolated on that scale.
    """
    bands = sorted(medians)
    smoothed = (
        np.median([medians[band] for band in bands[max(0, i - 2) : i + 3]])
        for i in range(len(bands))
    )
    scale = 2 ** (np.arange(_SIZE_BANDS) / 4)
    return np.interp(scale, [0, *scale[bands]], [0, *smoothed])


def _compute_baseline_cosines(train_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute baselines by language and size band from all correctly classified training texts."""
    score_if_correct = when(
        col("verdict.lang_pred") == col("label"), F.round("verdict.score", 3)
    )
    band_medians = (
        train_df.select(
            "label", _predict_language(train_df.sparkSession, model).alias("verdict")
        )
        .groupBy("label", "verdict.band")
        .agg(F.median(score_if_correct))
        .collect()
    )
    baselines = [
        _smooth_band_medians(
            {
                band: median
                for label, band, median in band_medians
                if label == language and median
            }
        )
        for language in model.languages
    ]
    return np.reshape(baselines, model.floors.shape)


def fit_languages(
    docs: DataFrame,
    max_clusters: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Train a language identifier on ``text`` and ``lang``, skipping rows where either is null.

    Up to ``max_clusters`` centroids are fitted on at most ``sample_per_language`` distinct texts
    per language. Document frequencies and rejection thresholds use all rows: a text is rejected if
    its cosine similarity is below ``tolerance`` times the baseline for its language and size.
    If there are no usable rows, the model has no languages.
    """
    ship_package(docs.sparkSession)
    train_df = docs.select(col("lang").alias("label"), "text").dropna()
    check_model_size(
        train_df.select("label").distinct().count() * max_clusters * _NUM_BUCKETS * 4
    )
    label_digests = spill_to_parquet(train_df.select("label", text_digest()).distinct())
    sample = sample_texts(train_df, label_digests, sample_per_language)
    model = _fit_centroids(
        sample, _inverse_document_frequencies(train_df), max_clusters
    )
    return replace(model, floors=tolerance * _compute_baseline_cosines(train_df, model))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, its cosine ``score`` and ``rejected``, using only ``text``.

    Rejected texts still report their nearest language, with ties broken by code point order. Text
    that is null or has no letters is labelled 'und', scores 0 and is rejected. A model with no
    languages labels all other texts 'und' too, but does not reject them. Every row, including
    duplicates, is classified on its full text without a shuffle.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows that :func:`identify_language` rejects, leaving the columns unchanged."""
    return docs.filter(~_predict_language(docs.sparkSession, model)["rejected"])
