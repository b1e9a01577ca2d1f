"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

It is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Per-feature learning rates let a rare slur be learned from a few examples, and L1
regularization leaves most weights at exactly zero, so the broadcast model is only a few kilobytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, tanh

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from ordermill.llm.counting import count_keys
from ordermill.llm.frames import sample_texts, text_digest
from ordermill.llm.runtime import broadcast_arrays, apply_per_group, apply_text_udf
from ordermill.llm.text import (
    distinct,
    followed_by,
    extract_letters,
    run_start_mask,
    word_hashes,
)
from ordermill.sources.workspace import spill_to_parquet

THRESHOLD = 0.5

_MAX_SKIP = 2
_SHARD_TEXT_BYTES = 1024 * 1024

# Critical value of the G-test for independence of a feature and the label, at p = 0.01.
_G_CRITICAL_VALUE = 6.63


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings. Each learning rate is ``alpha`` / (``beta`` + sqrt(sum of squared gradients))."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 8

    def fit(
        self, examples: list[np.ndarray], labels: list[int], num_features: int
    ) -> np.ndarray:
        """Fit on arrays of active feature indexes. Return the weights, then the bias (no L1 penalty)."""
        examples = [np.append(active, num_features) for active in examples]
        z = np.zeros(num_features + 1)
        n = np.zeros(num_features + 1)
        l1 = np.append(np.full(num_features, self.l1), 0)

        def compute_weights(
            z: np.ndarray, sqrt_n: np.ndarray, l1: np.ndarray
        ) -> np.ndarray:
            soft_thresholded = np.copysign(np.maximum(np.abs(z) - l1, 0), -z)
            return soft_thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)

        for epoch in range(self.epochs):
            for row in np.random.default_rng(epoch).permutation(len(examples)):
                active = examples[row]
                active_z, active_n = z[active], n[active]
                sqrt_n = np.sqrt(active_n)
                weights = compute_weights(active_z, sqrt_n, l1[active])
                gradient = _logistic(weights.sum()) - labels[row]
                n[active] = active_n = active_n + gradient**2
                sigma = (np.sqrt(active_n) - sqrt_n) / self.alpha
                z[active] = active_z + gradient - sigma * weights
        return compute_weights(z, np.sqrt(n), l1)


def _logistic(margin: float) -> float:
    return (1 + tanh(margin / 2)) / 2


def _extract_features(text: bytes) -> np.ndarray:
    """Return hashes of the unigrams, bigrams and skip-grams, with the lowest bit cleared.

    Words are lowercased runs of letters. A skip-gram's hash does not depend on the skip distance.
    """
    words = word_hashes(extract_letters(text).tobytes().decode("utf-32-le").encode())
    pairs = (
        followed_by(words[:-gap] + (gap > 1), words[gap:])
        for gap in range(1, _MAX_SKIP + 2)
    )
    return np.concatenate([words, *pairs]) >> 1 << 1


def _build_prefilter(vocab: np.ndarray) -> np.ndarray:
    """Build a bitmap of the hash prefixes in ``vocab``, so most features skip the binary search."""
    bitmap = np.zeros(1 << (len(vocab).bit_length() + 6), bool)
    bitmap[vocab >> (65 - len(bitmap).bit_length())] = True
    return bitmap


def _find_feature_indexes(
    text: bytes, vocab: np.ndarray, prefilter: np.ndarray
) -> np.ndarray:
    """Return the indexes in the sorted ``vocab`` of the features that occur in the text."""
    features = _extract_features(text)
    features = distinct(
        features[
            prefilter.take(
                (features >> (65 - len(prefilter).bit_length())).view(np.int64)
            )
        ]
    )
    indexes = np.minimum(vocab.searchsorted(features), len(vocab) - 1)
    return indexes[vocab[indexes] == features].astype(np.int32)


def _g_statistic(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, class_sizes: dict[int, int]
) -> np.ndarray:
    """Compute each feature's G statistic from its document frequencies in toxic and clean texts."""

    def entropy(*counts: np.ndarray | int) -> np.ndarray:
        total = np.maximum(sum(counts), 1)
        return sum(count * np.log(total / np.maximum(count, 1)) for count in counts)

    conditional_entropy = entropy(toxic_counts, clean_counts) + entropy(
        class_sizes[1] - toxic_counts, class_sizes[0] - clean_counts
    )
    return 2 * (entropy(class_sizes[1], class_sizes[0]) - conditional_entropy)


def _select_features(
    sample: DataFrame, class_sizes: dict[int, int], num_shards: int, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features most associated with the label, by G-test.

    A document has thousands of features, nearly all of them unique to it. Keeping them would let
    the model overfit the training examples instead of learning the few predictive words.
    """

    def extract_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            yield distinct(_extract_features(text.as_py())) | label

    def filter_significant(
        _: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        features = keys >> 1 << 1
        is_toxic = (keys & 1).astype(bool)
        starts = np.flatnonzero(run_start_mask(features))
        toxic_counts, clean_counts = (
            np.add.reduceat(counts * mask, starts) for mask in (is_toxic, ~is_toxic)
        )
        is_repeated = toxic_counts + clean_counts > 1
        g_scores = _g_statistic(
            toxic_counts[is_repeated], clean_counts[is_repeated], class_sizes
        )
        columns = {
            "feature": features[starts[is_repeated]].view(np.int64),
            "evidence": g_scores,
        }
        return pa.record_batch(columns).filter(g_scores >= _G_CRITICAL_VALUE)

    significant = count_keys(
        sample,
        extract_keys,
        num_shards,
        filter_significant,
        "feature long, evidence double",
    )
    top_features = significant.orderBy(desc("evidence"), "feature").limit(max_features)
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _train(sample: DataFrame, vocab: np.ndarray, learner: FtrlConfig) -> np.ndarray:
    """Convert the sample to feature indexes in parallel, then train online in a single task."""
    vocab_bc = broadcast_arrays(sample.sparkSession, vocab, _build_prefilter(vocab))
    feature_indexes = apply_text_udf(
        lambda text: _find_feature_indexes(text, *vocab_bc.value), "array<int>", "text"
    )

    def fit_weights(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("digest", "ascending"), ("label", "ascending")])
        examples = [indexes.values.to_numpy() for indexes in rows["present"]]
        weights = learner.fit(
            examples, rows["label"].to_pylist(), len(vocab_bc.value[0])
        )
        return pa.table({"weights": [weights]})

    examples = sample.select("digest", "label", feature_indexes.alias("present"))
    return np.array(
        apply_per_group(
            examples.groupBy(), fit_weights, "weights array<double>"
        ).collect()[0][0]
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 8000,
    max_features: int = 100_000,
    learner: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a classifier on document ``text``, joined on ``doc_id`` to ``toxic`` in ``labels``.

    At most ``sample_per_label`` distinct texts are sampled per label, and the bias is then corrected
    to the true class priors. Training uses up to ``max_features`` features, those most associated
    with the label. Null labels and labels with a null id are ignored; if an id has conflicting
    labels, toxic takes precedence. If either class is missing or no feature is significant, the
    model predicts the smoothed toxic rate. With no labels at all, it predicts nothing as toxic.
    """
    is_toxic = F.max(col("toxic").cast("boolean").cast("int")).alias("label")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    labelled = spill_to_parquet(
        docs.select("doc_id", text_digest())
        .join(doc_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    label_counts = {0: 0, 1: 0} | dict(labelled.groupBy("label").count().collect())
    vocab = np.empty(0, np.uint64)
    weights = np.array([log((label_counts[1] + 1) / (label_counts[0] + 2))])

    if all(label_counts.values()):
        sample = spill_to_parquet(sample_texts(docs, labelled, sample_per_label))
        sample_stats = (
            sample.groupBy("label")
            .agg(F.count("*"), F.sum(length("text") + 1))
            .collect()
        )
        sample_sizes = {label: num_texts for label, num_texts, _ in sample_stats}
        num_shards = ceil(
            sum(text_bytes for _, _, text_bytes in sample_stats) / _SHARD_TEXT_BYTES
        )
        vocab = _select_features(sample, sample_sizes, num_shards, max_features)
        if len(vocab):
            weights = _train(sample, vocab, learner)
            weights[-1] += log(label_counts[1] / sample_sizes[1]) - log(
                label_counts[0] / sample_sizes[0]
            )

    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(vocab[nonzero], weights[nonzero], float(weights[-1]))


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    model_bc = broadcast_arrays(
        spark, model.features, _build_prefilter(model.features), model.weights
    )
    bias = model.bias

    def score_text(text: bytes) -> float:
        vocab, prefilter, weights = model_bc.value
        return _logistic(
            bias + weights[_find_feature_indexes(text, vocab, prefilter)].sum()
        )

    return apply_text_udf(score_text, "double", "text")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that ``text`` is toxic, and ``predicted`` (1 if >= 0.5).

    Features are binary and position-independent, so document length does not dilute a toxic phrase.
    Text that is null or has no letters is scored by the bias alone. Rows are scored independently,
    without a shuffle.
    """
    score = _predict_toxicity(docs.sparkSession, model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= THRESHOLD).cast("int")}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts as toxic, leaving columns unchanged."""
    return docs.filter(_predict_toxicity(docs.sparkSession, model) < THRESHOLD)
