"""Tests for language identification: held-out accuracy and rejection of unknown languages."""

from string import ascii_lowercase

import numpy as np
import pytest

from ordermill.llm import jobs, runtime
from ordermill.llm.language import drop_rejected, fit_languages, identify_language
from tests.builders import read_rows
from tests.llm.corpus import documents, assign_fold, make_edge_case_rows, generate_text

# Synthetic languages; the second is written in two scripts.
SYLLABLES = [
    ("aa", "ba ko ri tu men sal dor pe"),
    ("bb", "zhi vl sky ych ew ugh iz"),
    ("bb", "жи вл ски ыч ев уг из"),
]


@pytest.fixture(scope="module")
def training(spark):
    rows = (
        {"lang": lang, "text": generate_text(seed, 5 + 3 * seed, syllables)}
        for seed in range(60)
        for lang, syllables in SYLLABLES
    )
    return documents(spark, rows)


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    predictions = jobs.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in predictions)
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.02


def test_accepts_unseen_texts_of_any_length_in_either_script(spark, model):
    rows = (
        {
            "lang": lang,
            "text": generate_text(100 + num_words, num_words, syllables).title(),
        }
        for num_words in (4, 40, 4000)
        for lang, syllables in SYLLABLES
    )
    predictions = identify_language(documents(spark, rows), model).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)
    # A single centroid shared by both scripts could not exceed sqrt(0.5) similarity to both.
    assert all(row.score > 0.85 for row in predictions if len(row.text) > 9000)


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, model):
    unknown_texts = [
        generate_text(1, 80, "λο γος κα τι μη"),
        generate_text(2, 80, "qx jf wq ffj xx"),
    ]
    predictions = identify_language(documents(spark, unknown_texts), model).collect()
    assert all(row.rejected and row.lang_pred in ("aa", "bb") for row in predictions)


def test_rejects_noise_even_if_present_in_training_data(spark, training):
    noise_texts = [
        generate_text(num_words, num_words, " ".join(ascii_lowercase))
        for num_words in (40, 3000)
    ]
    noise_df = documents(spark, ({"lang": "aa", "text": text} for text in noise_texts))
    assert (
        drop_rejected(noise_df, fit_languages(training.union(noise_df))).collect() == []
    )


def test_many_near_duplicates_do_not_cause_rejection_of_other_short_texts(spark):
    syllables = " ".join(a + b for a in "bdfgklmnprstvz" for b in "aeiou")
    distinct_texts = [generate_text(seed, 5, syllables) for seed in range(1, 300)]
    near_duplicates = [f"{generate_text(0, 5, syllables)} {i}" for i in range(3000)]
    model = fit_languages(
        documents(
            spark, ({"lang": "aa", "text": t} for t in distinct_texts + near_duplicates)
        )
    )
    assert drop_rejected(documents(spark, distinct_texts), model).count() >= 0.99 * len(
        distinct_texts
    )


def test_model_is_independent_of_row_order_and_partitioning(training, model):
    refitted_model = fit_languages(training.repartition(5, "text"))
    for name in ("idf", "centroids", "floors"):
        np.testing.assert_array_equal(
            getattr(refitted_model, name), getattr(model, name)
        )


def test_handles_edge_case_rows(odd_docs, model):
    predictions = identify_language(odd_docs, model).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("aa", "bb") and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    accepted_df = drop_rejected(odd_docs, model)
    assert accepted_df.schema == odd_docs.schema
    assert [row.text for row in accepted_df.collect()] == [
        row.text for row in predictions if not row.rejected
    ]


@pytest.mark.parametrize("rows", [[], [{"text": "abc"}, {"lang": "aa", "text": "12"}]])
def test_model_without_usable_training_data_rejects_only_texts_without_letters(
    spark, rows
):
    model = fit_languages(documents(spark, rows))
    predictions = identify_language(documents(spark, ["abc", "12"]), model).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_raises_if_model_is_too_large_to_broadcast(training, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(runtime.ModelTooLargeError):
        fit_languages(training)
