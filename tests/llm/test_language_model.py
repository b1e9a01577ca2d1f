"""Compare language model scores with a pure-Python reference implementation."""

import random
from collections import Counter
from math import log10, sqrt

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import counting, jobs
from ordermill.llm.count_filter import build_filter, probe_levels
from ordermill.llm.language_model import fit_ngram_model, score_documents
from ordermill.sources.inputs import table_path
from tests.builders import read_rows
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    split_words,
)

END = " "


def tokens_of(text: str | None) -> list[str]:
    return [*split_words(text), END]


def compute_exact_stats(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(t in counts for t in tokens),
            sum(log10((counts[t] + 1) / smoothed_total) for t in tokens),
        )
        for tokens in map(tokens_of, texts)
    ]


def get_ngrams_by_token(text: str, order: int) -> list[list[tuple]]:
    tokens = (END, *tokens_of(text))
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def compute_quantised_scores(
    train_texts: list, texts: list, order: int, prior: float
) -> list[float]:
    counts = Counter(
        g
        for text in train_texts
        for ngrams in get_ngrams_by_token(text, order)
        for g in ngrams
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def get_quantised_count(ngram: tuple) -> float:
        lower_bound = 1 << counts[ngram].bit_length() >> 1
        return sqrt(lower_bound * (2 * lower_bound - 1))

    def compute_probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        prob = (get_quantised_count(unigram) + 1) / smoothed_total
        for ngram in higher_order_ngrams:
            prob = (get_quantised_count(ngram) + prior * prob) / (
                get_quantised_count(ngram[:-1]) + prior
            )
        return prob

    return [
        sum(log10(compute_probability(*g)) for g in get_ngrams_by_token(text, order))
        for text in texts
    ]


def test_job_computes_exact_unigram_stats_and_beats_baseline(spark, medium_dir):
    docs = sorted(read_rows(medium_dir, "documents"), key=lambda row: row["doc_id"])
    train_texts = [row["text"] for row in docs if assign_fold(row["doc_id"], 7) != 2]
    scored = jobs.language_model_scores(spark, medium_dir).orderBy("doc_id").toPandas()
    expected = compute_exact_stats(train_texts, [row["text"] for row in docs])
    np.testing.assert_allclose(
        scored[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-12
    )
    assert list(scored.held_out) == [assign_fold(row["doc_id"], 7) == 2 for row in docs]
    assert set(scored.train_tokens) == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    held_out = scored[scored.held_out]
    assert held_out.base_score.sum() < held_out.score.sum() and (scored.score < 0).all()


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = rng.zipf(1.7, 100_000)
    counts[50_000:] = 0
    bits = build_filter(keys[:50_000], counts[:50_000])
    levels = probe_levels(bits, np.array([0, len(bits)]), keys)
    errors = levels - np.array([count.bit_length() for count in counts.tolist()])
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.03 and (errors > 1).mean() < 0.002
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_quantised_reference(spark, order):
    train_texts = [generate_text(seed % 30, 10 * seed) for seed in range(60)]
    texts = [*train_texts[20:], *(generate_text(seed, 300) for seed in range(100, 120))]
    model = fit_ngram_model(
        documents(spark, train_texts), order, shard_text_bytes=20_000
    )
    scored = score_documents(documents(spark, texts), model, prior=200).collect()
    expected = compute_quantised_scores(train_texts, texts, order, 200)
    np.testing.assert_allclose([row.score for row in scored], expected, rtol=0.03)


def test_word_order_affects_score(spark):
    words = generate_text(1, 200).split()
    model = fit_ngram_model(documents(spark, [" ".join(words)] * 50))
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    ordered, shuffled = score_documents(documents(spark, texts), model).collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > shuffled.score + 50


@pytest.mark.parametrize("shard_text_bytes", [10**9, 30_000])
def test_edge_case_scores_match_with_and_without_broadcast(odd_docs, shard_text_bytes):
    model = fit_ngram_model(odd_docs.where("doc_id % 2 = 1"), 3, shard_text_bytes)
    broadcast_rows, shuffle_rows = (
        score_documents(odd_docs, model, broadcast_bytes=b).collect()
        for b in (10**8, 0)
    )
    assert Counter(broadcast_rows) == Counter(shuffle_rows)
    train_texts = [
        row["text"]
        for row in make_edge_case_rows()
        if row["doc_id"] in range(1001, 2000, 2)
    ]
    expected = compute_exact_stats(
        train_texts, [row["text"] for row in make_edge_case_rows()]
    )
    np.testing.assert_allclose(
        [row[1:4] for row in broadcast_rows], expected, rtol=1e-12
    )


def test_multi_block_scores_match_with_and_without_broadcast(spark, large_dir):
    docs = spark.read.parquet(table_path(large_dir, "documents"))
    model = fit_ngram_model(docs.where("doc_id % 2 = 1"), shard_text_bytes=500_000)
    broadcast_rows, shuffle_rows = (
        score_documents(docs, model, broadcast_bytes=b).collect() for b in (10**8, 0)
    )
    assert len(broadcast_rows) == docs.count() and Counter(broadcast_rows) == Counter(
        shuffle_rows
    )


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_handles_empty_shards_models_and_tables(spark, no_docs, broadcast_bytes):
    docs = documents(spark, ["a b", generate_text(1, 99)])
    sparse_model = fit_ngram_model(docs.where("doc_id = 0"), 9, 1)
    empty_model = fit_ngram_model(no_docs)

    def collect_scores(df, model):
        return sorted(
            score_documents(df, model, broadcast_bytes=broadcast_bytes).collect()
        )

    assert [row.n_known for row in collect_scores(docs, sparse_model)] == [3, 1]
    assert collect_scores(docs, empty_model) == [(0, 3, 0, 0, 0), (1, 100, 0, 0, 0)]
    assert collect_scores(no_docs, sparse_model) == []


def test_counts_are_correct_when_keys_exceed_task_buffer(spark):
    def generate_keys(batch):
        return (
            np.arange(3_000_000, dtype=np.uint64) % 5 << 61 for _ in range(len(batch))
        )

    def to_record_batch(shard, keys, counts):
        return pa.record_batch({"key": (keys >> 61).view(np.int64), "count": counts})

    df = spark.range(6, numPartitions=2)
    counts_df = counting.count_keys(
        df, generate_keys, 3, to_record_batch, "key long, count long"
    )
    assert sorted(counts_df.collect()) == [(key, 3_600_000) for key in range(5)]
