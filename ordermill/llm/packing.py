"""Pack documents into training sequences by concatenating token ids and splitting at a fixed length.

Token ids are stored as binary values of little-endian uint32, which Spark can slice and
``numpy.frombuffer(ids, "<u4")`` can decode.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from ordermill.llm.frames import with_global_position
from ordermill.llm.runtime import Batches, to_utf8_bytes
from ordermill.llm.tokenizer import broadcast_encoder
from ordermill.sources.workspace import spill_to_parquet

_ID_BYTES = 4
_ROW_BATCH_SIZE = 512


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer: str | None, end_id: int
) -> DataFrame:
    """Return each row's token ``ids``, token count and ``position`` in the global token stream.

    The first pass tokenizes each partition and computes partition-local offsets. Its output is
    materialized, so losing an executor cannot shift positions or make the second pass re-tokenize.
    """
    encoder_bc = broadcast_encoder(docs.sparkSession, tokenizer)
    end_id_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def encode_partition(batches: Batches) -> Batches:
        encoder = encoder_bc.value
        partition_id = TaskContext.get().partitionId()
        position = 0
        for batch in batches:
            for rows in pa.table(batch).to_batches(_ROW_BATCH_SIZE):
                texts = (text.as_py().decode(errors="replace") for text in rows["text"])
                ids = [encoder.encode(text).tobytes() + end_id_bytes for text in texts]
                token_counts = np.array(
                    [len(id_bytes) // _ID_BYTES for id_bytes in ids], np.int64
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "ids": pa.array(ids, pa.binary()),
                        "doc_tokens": token_counts,
                        "part": np.full(len(ids), partition_id),
                        "position": position + token_counts.cumsum() - token_counts,
                    }
                )
                position += token_counts.sum()

    encoded = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).mapInArrow(
        encode_partition,
        "doc_id long, ids binary, doc_tokens long, part long, position long",
    )
    return with_global_position(spill_to_parquet(encoded), col("doc_tokens"))


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Split documents into segments, one row per document and sequence, without shuffling token ids.

    Each segment has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, a ``sequence_id``, an ``offset`` within that sequence, and its token ``ids``. Every
    sequence except the last is full.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_id``; null or
    empty text produces only ``end_id``. Long documents span multiple sequences. Documents are
    packed in input partition and row order, so sort first if a specific order is needed. Every row
    is packed, including duplicates and rows with a null id. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    length_sql = f"{sequence_length}L"
    return (
        _tokenize_with_offsets(docs, tokenizer, end_id)
        .selectExpr(
            "*",
            f"explode(sequence(position div {length_sql}, (position + doc_tokens - 1) div {length_sql}))"
            " AS sequence_id",
        )
        .selectExpr("*", f"greatest(0, sequence_id * {length_sql} - position) AS start")
        .selectExpr("*", f"(position + start) % {length_sql} AS offset")
        .selectExpr("*", f"least(doc_tokens - start, {length_sql} - offset) AS length")
        .selectExpr(
            *("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"),
            f"substring(ids, int({_ID_BYTES} * start + 1), int({_ID_BYTES} * length)) AS ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, token ``ids`` and segment ``boundaries``.

    A sequence is padded to ``sequence_length`` unless its own length is a power of two.
    """
    segment = struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids, _ID_BYTES * sequence_length, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )
