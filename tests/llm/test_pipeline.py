"""End-to-end pipeline tests on a corpus seeded with known cases. Texts and insults are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordermill.sources.workspace import spill_to_parquet
from tests.llm.corpus import (
    make_documents_table,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

CLEAN = range(200)
TOXIC = range(200, 240)
COPIES = range(240, 250)
FOREIGN = range(250, 255)


def write_corpus(data_dir, rows, labelled_ids) -> str:
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    toxic_flags = pa.array(
        [int(doc_id in TOXIC) for doc_id in labelled_ids], pa.int32()
    )
    labels = pa.table(
        {"doc_id": pa.array(labelled_ids, pa.int64()), "toxic": toxic_flags}
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the pipeline's input rows and each stage's output rows, keyed by stage name."""
    texts = [generate_text(100 + doc_id, 30 + doc_id) for doc_id in CLEAN]
    texts += [
        f"{generate_text(100 + doc_id, 50)} grobnik {generate_text(-doc_id, 50)}"
        for doc_id in TOXIC
    ]
    texts += [
        texts[doc_id - COPIES.start].upper().replace(" ", "\n") for doc_id in COPIES
    ]
    rows = [
        {"text": text, "lang": "aa", "source": f"s{n % 3}"}
        for n, text in enumerate(texts)
    ]
    rows += [
        {"text": generate_text(doc_id, 80, "λο γος κα τι μη")} for doc_id in FOREIGN
    ]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        rows + make_edge_case_rows(),
        range(0, 240, 2),
    )

    docs = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = spill_to_parquet(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def get_planted_doc_ids(rows) -> list[int]:
    return sorted(row.doc_id for row in rows if row.doc_id in range(FOREIGN.stop))


def test_each_filter_removes_only_targeted_documents(outputs):
    assert get_planted_doc_ids(outputs["language_id"]) == [*CLEAN, *TOXIC, *COPIES]
    assert get_planted_doc_ids(outputs["toxicity"]) == [*CLEAN, *COPIES]
    assert get_planted_doc_ids(outputs["simhash_near_dedup"]) == [*CLEAN]


def test_stages_before_packing_preserve_row_values_and_columns(outputs):
    *stage_outputs, _ = outputs.values()
    for before, after in zip(stage_outputs, stage_outputs[1:]):
        assert set(after) <= set(before) and after[0].__fields__ == before[0].__fields__


def test_mixing_upsamples_and_every_copy_is_packed(outputs, encode):
    assert max(Counter(get_planted_doc_ids(outputs["mixing"])).values()) == 3
    expected_counts = Counter()
    packed_counts = Counter()
    for row in outputs["mixing"]:
        expected_counts[row.doc_id] += len(encode(row.text)) + 1
    for piece in outputs["packing"]:
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert "sequence_id" in pieces.columns and pieces.collect() == []
