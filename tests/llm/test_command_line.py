"""Tests for chaining corpus jobs through the CLI, each reading the previous job's output."""

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill import cli
from ordermill.llm.__main__ import build_parser
from tests.compare import values
from tests.llm.corpus import make_documents_table


def test_chains_token_count_edit_and_sketch_jobs(spark, tmp_path, monkeypatch, encode):
    def run_job(job: str, input_dir: str, output_dir: str, *options: str):
        output_path = f"{tmp_path}/{output_dir}/documents.parquet"
        cli.main(
            [job, f"{tmp_path}/{input_dir}", *options, "--save", output_path],
            build_parser(),
        )
        return spark.read.parquet(output_path)

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    edits = {"doc_id": [0], "start": [2], "end": [5], "replacement": ["much longer"]}
    pq.write_table(pa.table(edits), tmp_path / "edits.parquet")
    pq.write_table(make_documents_table(["A wee text"]), tmp_path / "documents.parquet")

    run_job("token_counts", "", "counted")
    edited_df = run_job(
        "edit_documents", "counted", "edited", "--edits", f"{tmp_path}/edits.parquet"
    )
    expected_text = "A much longer text"
    assert values(edited_df, "text", "n_tokens") == [
        (expected_text, len(encode(expected_text)))
    ]
    assert (
        len(
            run_job("document_sketches", "edited", "sketched", "--scale", "1")
            .first()
            .sketch
        )
        == 1
    )
