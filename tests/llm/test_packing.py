"""Check that every document's token IDs can be recovered from the packed sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from ordermill.llm import jobs
from ordermill.llm.packing import assemble_sequences, pack_documents
from tests.builders import read_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def decode_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


def test_job_packs_every_token_once_without_gaps(spark, medium_dir, encode):
    ids_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 0]
        for row in read_rows(medium_dir, "documents")
    }
    position, packed_counts = 0, defaultdict(int)
    for piece in (
        jobs.packed_pieces(spark, medium_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert 0 < piece.length <= 1024 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_edge_case_rows_round_trip(odd_docs, encode):
    pieces = pack_documents(odd_docs, sequence_length=100, end_id=50256)
    restored = []
    for sequence in assemble_sequences(pieces, 100).orderBy("sequence_id").collect():
        for offset, doc_id, start, length in sequence.boundaries:
            if start == 0:
                restored.append((doc_id, []))
            restored[-1][1].extend(
                decode_token_ids(sequence.ids)[offset : offset + length]
            )
    assert restored == [
        (row["doc_id"], [*encode(row["text"]), 50256]) for row in make_edge_case_rows()
    ]


def test_packing_sorted_input_is_independent_of_partition_count(
    spark, without_broadcasts
):
    docs = documents(spark, (generate_text(seed, seed) for seed in range(40)))
    single_partition_df, multi_partition_df = (
        pack_documents(
            docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id"), 16
        )
        for n in (1, 13)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())


@pytest.mark.parametrize(
    ("rows", "sequences"),
    [(0, []), (3, [[0, 0, 0, 9, 9, 9]]), (6, [[0] * 6]), (10, [[0] * 6, [0] * 4])],
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, rows, sequences):
    pieces = pack_documents(documents(spark, [""] * rows), sequence_length=6)
    assembled = assemble_sequences(pieces, 6, pad_id=9).orderBy("sequence_id").collect()
    assert [decode_token_ids(sequence.ids) for sequence in assembled] == sequences
