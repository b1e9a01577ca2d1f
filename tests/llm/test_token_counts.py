"""Compare incremental token counts with a full re-encoding of the edited text."""

import json
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from ordermill.llm.token_counts import apply_edits, count_tokens, with_edits
from ordermill.llm.tokenizer import DEFAULT_FILE, broadcast_encoder
from ordermill.sources.workspace import spill_to_parquet
from tests.builders import read_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

EDITS_SCHEMA = pa.schema(
    {"doc_id": "int64", "start": "int32", "end": "int32", "replacement": "string"}
)

# Fragments that change pre-token boundaries when concatenated.
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\x1c",
    "'",
    "s",
    "'ll",
    "the",
    "ing",
]
TEXT_FRAGMENTS += [
    "7",
    "20",
    ".",
    "é",
    "語",
    "\N{GRINNING FACE}",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def create_edits_df(spark, edits):
    rows = [dict(zip(EDITS_SCHEMA.names, edit)) for edit in edits]
    return spark.createDataFrame(pa.Table.from_pylist(rows, EDITS_SCHEMA))


def generate_random_text(rng: random.Random, num_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=num_fragments))


def test_encoder_matches_tokenizers_library(spark, encode, small_dir):
    encoder = broadcast_encoder(spark).value
    rng = random.Random(0)
    code_points = [
        cp for cp in range(0, sys.maxunicode, 7) if not 0xD800 <= cp <= 0xDFFF
    ]
    texts = [row["text"] for row in read_rows(small_dir, "documents")]
    texts += [generate_random_text(rng, 12) for _ in range(5000)]
    texts += ["".join(f"a{chr(cp)}'s 1{chr(cp)}  " for cp in code_points[:40_000])]
    texts += [f"a{filler * 1_100_000}b" for filler in " x"]
    assert all(encoder.encode(text).tolist() == encode(text) for text in texts)


def test_rejects_unsupported_tokenizers(no_docs, tmp_path):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, str(tokenizer_dir / "word_bpe_49k.json"))
    spec = json.loads((tokenizer_dir / DEFAULT_FILE).read_bytes())
    spec["model"]["merges"].reverse()
    (tmp_path / "reordered.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="order of its merges"):
        count_tokens(no_docs, str(tmp_path / "reordered.json"))


def test_counts_stay_exact_across_rounds_of_random_edits(spark, encode):
    rng = random.Random(1)
    texts = [
        generate_random_text(rng, rng.choice([0, 1, 30, 90, 900])) for _ in range(300)
    ]
    counts_df = count_tokens(documents(spark, texts))
    for _ in range(4):
        edits = []
        for doc_id, text in enumerate(texts):
            max_end = len(text)
            while max_end >= 0 and rng.random() < 0.85:
                end = rng.choice(
                    [max_end, rng.randint(0, max_end), max(0, max_end - 150)]
                )
                start = max(0, end - rng.choice([0, 1, 1, 5, 700]))
                replacement = generate_random_text(rng, rng.choice([0, 1, 1, 3, 400]))
                edits.append((doc_id, start, end, replacement))
                text, max_end = text[:start] + replacement + text[end:], start - 1
            texts[doc_id] = text
        counts_df = spill_to_parquet(
            apply_edits(with_edits(counts_df, create_edits_df(spark, edits)))
        )
        rows = counts_df.orderBy("doc_id").select("text", "n_tokens").collect()
        assert rows == [(text, len(encode(text))) for text in texts]


def test_reencodes_only_text_near_edits(spark, encode):
    counts_df = count_tokens(documents(spark, [generate_text(1, 50_000)] * 2))
    edits = create_edits_df(
        spark, [(0, offset, offset + 3, "new") for offset in (0, 99_999, 200_000)]
    )
    edited, unedited = (
        apply_edits(with_edits(counts_df, edits)).orderBy("doc_id").collect()
    )
    assert edited.n_tokens == len(encode(edited.text))
    assert 0 < edited.reencoded_chars < 1300 and unedited.reencoded_chars == 0


def test_handles_edge_case_edits(spark, encode):
    cases = {
        "0X3456789": [(1, 3, "X"), (1, 3, "X")],
        "0XY6789": [(3, 6, "Y"), (1, 4, "X")],
        "01AB23456789": [(2, None, "B"), (2, 0, "A")],
        "<123456789>": [(-5, 1, "<"), (50, 60, ">")],
        "0156789": [(2, 5, None), (None, 9, "ignored")],
    }
    edits = [
        (doc_id, *edit)
        for doc_id, doc_edits in enumerate(cases.values())
        for edit in doc_edits
    ]
    edits += [(None, 0, 1, "no id"), (99, 0, 1, "unknown id")]
    counts_df = count_tokens(documents(spark, ["0123456789"] * len(cases)))
    rows = (
        apply_edits(with_edits(counts_df, create_edits_df(spark, edits)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_tokens) for row in rows] == [
        (t, len(encode(t))) for t in cases
    ]


def test_rebuilds_missing_or_stale_token_tree(spark, encode):
    counts_df = count_tokens(documents(spark, ["old", "old"])).withColumns(
        {
            "text": lit("quite new"),
            "token_tree": expr("if(doc_id = 0, token_tree, NULL)"),
        }
    )
    rows = apply_edits(with_edits(counts_df, create_edits_df(spark, []))).collect()
    assert [row.n_tokens for row in rows] == [len(encode("quite new"))] * 2


def test_handles_edge_case_rows(spark, odd_docs, no_docs, encode):
    counts_df = count_tokens(odd_docs)
    edits = create_edits_df(spark, [(-7, 0, 0, "a"), (1000, 0, 0, "b")])
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(encode(row["text"])) for row in make_edge_case_rows()
    ]
    edited = apply_edits(with_edits(counts_df, edits)).collect()
    assert len(edited) == len(make_edge_case_rows())
    assert all(
        row.n_tokens == len(encode(row.text)) and row.row == "extra" for row in edited
    )
    assert apply_edits(with_edits(count_tokens(no_docs), edits)).collect() == []
