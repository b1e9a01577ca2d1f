"""Evaluate the toxicity classifier on held-out texts. All insults are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.llm import jobs
from ordermill.llm.toxicity import FtrlConfig, drop_toxic, fit_toxicity, score_toxicity
from tests.builders import read_rows
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})


def labels(spark, *pairs):
    rows = [dict(zip(LABELS_SCHEMA.names, pair)) for pair in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, LABELS_SCHEMA))


def example(number: int) -> tuple[str, int]:
    """Return (text, label). One unigram, bigram and skip-gram are toxic; reversed pairs are not."""
    filler = generate_text(number + 5000, 1)
    phrases = ["Grobnik!", "sour wombat", f"you {filler} turnip"]
    phrases += ["wombat sour", f"turnip {filler} you", ""]
    return (
        f"{generate_text(number, 20)} {phrases[number % 6]} {generate_text(-number, 20)}",
        int(number % 6 < 3),
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, targets = zip(*map(example, range(600)))
    docs = with_clashing_columns(documents(spark, [*texts, *make_edge_case_rows()]))
    edge_case_labels = [
        (None, 1),
        (3, None),
        (0, 0),
        (0, 1),
        (-7, 0),
        (1000, 0),
        (1011, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        docs,
        with_clashing_columns(labels(spark, *enumerate(targets), *edge_case_labels)),
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, targets = zip(*map(example, range(600, 900)))
    scored = score_toxicity(documents(spark, texts), model).collect()
    assert tuple(row.predicted for row in scored) == targets
    assert len(model.weights) < 50


def test_detects_insult_at_end_of_long_text(spark, model):
    texts = ["harmless " * 100_000 + suffix for suffix in ("", "GROBNIK")]
    scored = score_toxicity(documents(spark, texts), model).collect()
    assert [row.predicted for row in scored] == [0, 1]


def test_held_out_accuracy(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")
    }
    scored = jobs.toxicity_scores(spark, large_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.85 and np.mean(clean_predictions) <= 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (assign_fold(row["doc_id"], 5) == 0)}
        for row in read_rows(small_dir, "labels")
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels[::-1]), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    before, after = (
        jobs.toxicity_scores(spark, data_dir) for data_dir in (small_dir, tmp_path)
    )
    assert before.collect() == after.collect()


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    examples = [np.flatnonzero(rng.random(6) < 0.4) for _ in range(50)]
    targets = [int(0 in features) for features in examples]
    learner = FtrlConfig(l1=1.0, epochs=1)
    z, n = [0.0] * 7, [0.0] * 7

    def compute_weight(i: int) -> float:
        l1 = learner.l1 if i < 6 else 0
        scale = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return 0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / scale

    for row in np.random.default_rng(0).permutation(50):
        weights = {i: compute_weight(i) for i in [*examples[row], 6]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - targets[row]
        for i, weight in weights.items():
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / learner.alpha
            z[i], n[i] = z[i] + gradient - sigma * weight, n[i] + gradient**2
    np.testing.assert_allclose(
        learner.fit(examples, targets, 6), list(map(compute_weight, range(7)))
    )


def test_downsampling_majority_class_preserves_calibration(spark):
    # 20% of the texts containing "maybe" are toxic.
    texts = [
        generate_text(doc_id, 8) + " maybe" * (doc_id < 1000) for doc_id in range(4000)
    ]
    labels_df = labels(spark, *((doc_id, int(doc_id < 200)) for doc_id in range(4000)))
    ftrl_config = FtrlConfig(alpha=0.3, l1=1.0)
    model = fit_toxicity(
        documents(spark, texts), labels_df, sample_per_label=400, learner=ftrl_config
    )
    assert 0.1 < score_toxicity(documents(spark, ["maybe"]), model).first().score < 0.3


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    scored = score_toxicity(odd_docs, model).collect()
    assert [row.predicted for row in scored] == [0] * len(make_edge_case_rows())
    (blank_score,) = {row.score for row in scored if not (row.text or "").strip()}
    assert blank_score == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert drop_toxic(odd_docs, model).collect() == odd_docs.collect()
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1 / 3), ([0, 0], 1 / 5), ([1, 1], 3 / 5), ([0, 1], 2 / 5)]
)
def test_score_is_smoothed_prior_without_informative_features(spark, marks, score):
    docs = documents(spark, ["some text", None])
    scored = score_toxicity(docs, fit_toxicity(docs, labels(spark, *enumerate(marks))))
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 2)
