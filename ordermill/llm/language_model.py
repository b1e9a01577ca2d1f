"""Score documents with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the
context for the first word. Tokens are identified by their hashes. All training n-grams are counted
without pruning, so the model grows with the corpus. It is stored in shards and broadcast if it is
small enough; otherwise, lookups are shuffled to the shards. Both strategies give the same results.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    monotonically_increasing_id,
    octet_length,
)
from xxhash import xxh3_64_intdigest

from ordermill.llm.binary_rows import (
    delta_encode,
    encode_byte_planes,
    delta_decode,
    decode_byte_planes,
    row_sizes,
)
from ordermill.llm.count_filter import LEVEL_COUNT_ESTIMATES, build_filter, probe_levels
from ordermill.llm.counting import split_by_shard, count_keys
from ordermill.llm.runtime import (
    MAX_MODEL_BYTES,
    Batches,
    broadcast_arrays,
    to_utf8_bytes,
)
from ordermill.llm.text import distinct, followed_by, word_hashes
from ordermill.sources.shipping import ship_package
from ordermill.sources.workspace import spill_to_parquet

SHARD_TEXT_BYTES = 8 * 1024 * 1024

# Small blocks score fastest. Large blocks deduplicate more keys, so fewer lookups are shuffled.
_BLOCK_BYTES = 512 * 1024
_SHUFFLED_BLOCK_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 16

# Unigram keys start at this offset and longer n-gram keys fall below it, so they share few shards.
_UNIGRAM_KEY_OFFSET = np.uint64(1 << 63)

# A space is never a word, so its hash is safe to use as the end token.
_END_TOKEN_HASH = np.array([xxh3_64_intdigest(b" ")], np.uint64)

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# A lookup result packs the key's filter level in the low byte and a unigram's exact count above it.
_LEVEL_BITS = 8


@dataclass(frozen=True)
class NgramHashConfig:
    """The maximum n-gram order and the number of hash bytes in a multi-word n-gram key."""

    order: int
    key_bytes: int


@dataclass(frozen=True)
class TokenTotals:
    """Total and distinct token counts of the training data."""

    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model that is range-partitioned by key into ``shard_count`` shards.

    ``shards`` is materialized and has one row per non-empty shard, containing its ``filter`` and
    its ``words`` with their exact ``counts``.
    """

    shards: DataFrame
    shard_count: int
    size_bytes: int
    hashing: NgramHashConfig
    totals: TokenTotals


def _split_into_blocks(
    batch: pa.RecordBatch, block_bytes: int = _BLOCK_BYTES
) -> Batches:
    """Split a batch into blocks of whole documents, so each key is looked up once per block."""
    sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
    start = 0
    for _, rows in groupby(sizes.cumsum() // block_bytes):
        length = len(list(rows))
        yield batch.slice(start, length)
        start += length


def _compute_ngram_keys(
    texts: pa.Array, hash_config: NgramHashConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the keys of the n-grams ending at each token, with one row per n-gram order.

    Also returns a mask of the n-grams that lie within their document, and document start offsets.
    """
    words_by_doc = [word_hashes(text.as_py()) for text in texts]
    tokens = (
        np.concatenate(
            [part for words in words_by_doc for part in (words, _END_TOKEN_HASH)]
        )
        | _UNIGRAM_KEY_OFFSET
    )
    lengths = np.array([len(words) + 1 for words in words_by_doc])
    starts = lengths.cumsum() - lengths
    keys = [tokens]
    hashes = tokens
    dropped_bits = 64 - 8 * hash_config.key_bytes
    for _ in range(1, hash_config.order):
        hashes = followed_by(np.roll(hashes, 1), tokens)
        keys.append(hashes >> (dropped_bits + 1) << dropped_bits)
    token_positions = np.arange(len(tokens)) - np.repeat(starts, lengths)
    return (
        np.array(keys),
        token_positions >= np.arange(hash_config.order)[:, None] - 1,
        starts,
    )


def _choose_key_bytes(max_ngrams: int) -> int:
    """Choose a key width with a collision rate under 1 in 250, well below the filter error rate."""
    return min(8, max_ngrams.bit_length() // 8 + 2)


def fit_ngram_model(
    docs: DataFrame, order: int = 2, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> NgramModel:
    """Count all n-grams up to ``order`` in the ``text`` column, treating null as empty.

    Duplicate rows are counted each time. The model has ``order`` shards per ``shard_text_bytes``
    of text, which bounds per-task memory regardless of corpus size.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    shard_count = ceil(order * text_bytes / shard_text_bytes)
    hash_config = NgramHashConfig(order, _choose_key_bytes(order * text_bytes))

    def extract_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in _split_into_blocks(batch):
            keys, is_within_doc, _ = _compute_ngram_keys(block["text"], hash_config)
            yield keys[is_within_doc]

    def build_shard(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        is_unigram = keys >= _UNIGRAM_KEY_OFFSET
        row = {
            "shard": shard,
            "filter": build_filter(keys, counts).tobytes(),
            "words": keys[is_unigram].tobytes(),
            "counts": counts[is_unigram].tobytes(),
            "tokens": int(counts[is_unigram].sum()),
        }
        return pa.RecordBatch.from_pylist([row])

    schema = "shard long, filter binary, words binary, counts binary, tokens long"
    shards = spill_to_parquet(
        count_keys(texts, extract_keys, shard_count, build_shard, schema)
    )
    sums = shards.selectExpr(
        "sum(length(filter) + length(words) + length(counts))",
        "sum(tokens)",
        "sum(length(words)) div 8",
    )
    size_bytes, num_tokens, vocab_size = (total or 0 for total in sums.first())
    return NgramModel(
        shards,
        shard_count,
        size_bytes,
        hash_config,
        TokenTotals(num_tokens, vocab_size),
    )


def _build_lookup_tables(
    shards: Iterable[dict], shard_count: int
) -> tuple[np.ndarray, ...]:
    """Concatenate shards into lookup arrays. Shard ids must be sorted and below ``shard_count``."""
    filters = bytearray()
    words = bytearray()
    counts = bytearray()
    filter_sizes = np.ones(shard_count, np.int64)
    next_shard = 0
    for shard in shards:
        # Pad each empty shard with a filter of one zero byte.
        filters += bytes(shard["shard"] - next_shard) + shard["filter"]
        words += shard["words"]
        counts += shard["counts"]
        filter_sizes[shard["shard"]], next_shard = (
            len(shard["filter"]),
            shard["shard"] + 1,
        )
    filters += bytes(shard_count - next_shard)
    return (
        np.frombuffer(filters, np.uint8),
        np.append(0, filter_sizes.cumsum()),
        np.frombuffer(words, np.uint64),
        np.frombuffer(counts, np.int64),
    )


def _lookup_keys(tables: tuple[np.ndarray, ...], keys: np.ndarray) -> np.ndarray:
    filters, offsets, words, counts = tables
    results = probe_levels(filters, offsets, keys).astype(np.int64)
    if len(words):
        unigram_idx = np.flatnonzero(keys >= _UNIGRAM_KEY_OFFSET)
        vocab_idx = np.minimum(words.searchsorted(keys[unigram_idx]), len(words) - 1)
        results[unigram_idx] |= (
            np.where(words[vocab_idx] == keys[unigram_idx], counts[vocab_idx], 0)
            << _LEVEL_BITS
        )
    return results


def _score_block(
    block: pa.RecordBatch,
    lookup_fn: Callable,
    hash_config: NgramHashConfig,
    totals: TokenTotals,
    prior: float,
) -> pa.RecordBatch:
    """Score a block of documents, calling ``lookup_fn`` on their sorted distinct keys."""
    keys, is_within_doc, starts = _compute_ngram_keys(block["text"], hash_config)
    unique_keys, inverse_idx = np.unique(keys, return_inverse=True)
    results = lookup_fn(unique_keys)[inverse_idx]
    exact_counts = results[0] >> _LEVEL_BITS
    counts = LEVEL_COUNT_ESTIMATES[results % (1 << _LEVEL_BITS)]

    smoothed_total = totals.tokens + totals.vocabulary + 1
    probability = np.minimum(1, (counts[0] + 1) / smoothed_total)
    for n in range(1, hash_config.order):
        context_counts = np.roll(counts[n - 1], 1) * is_within_doc[n]
        # An n-gram's count cannot exceed its prefix's or suffix's; this fixes many false positives.
        counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
        probability = (counts[n] + prior * probability) / (context_counts + prior)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(starts, append=len(exact_counts)),
            "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + 1) / smoothed_total), starts
            ),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )


def _score_by_broadcast(texts: DataFrame, model: NgramModel, prior: float) -> DataFrame:
    sorted_shards = model.shards.orderBy("shard").toLocalIterator()
    broadcast_tables = broadcast_arrays(
        texts.sparkSession, *_build_lookup_tables(sorted_shards, model.shard_count)
    )
    scoring_args = model.hashing, model.totals, prior

    def lookup(keys: np.ndarray) -> np.ndarray:
        return _lookup_keys(broadcast_tables.value, keys)

    def score(batches: Batches) -> Batches:
        for batch in batches:
            for block in _split_into_blocks(batch):
                yield _score_block(block, lookup, *scoring_args)

    return texts.mapInArrow(score, _SCORE_SCHEMA)


def _compress_blocks(batches: Batches) -> Batches:
    """Serialize each block as one row, compressing it once to cut both storage and shuffle size."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        for block in _split_into_blocks(batch, _SHUFFLED_BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def _decompress_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_py()).read_next_batch()


def _lookup_in_shards(batches: Batches) -> Batches:
    """Resolve lookup requests. Input must be sorted by shard, with each shard's model row first."""
    current_shard = tables = None
    for batch in batches:
        for shard_id in pc.unique(batch["shard"]):
            rows = batch.filter(pc.equal(batch["shard"], shard_id))
            if shard_id != current_shard:
                model_rows = rows.filter(rows["block"].is_null()).to_pylist()
                current_shard = shard_id
                tables = _build_lookup_tables(
                    (row | {"shard": 0} for row in model_rows), 1
                )
            requests = rows.filter(rows["block"].is_valid())
            sizes = row_sizes(requests["keys"], np.uint64)
            results = encode_byte_planes(
                _lookup_keys(tables, delta_decode(requests["keys"])),
                sizes.cumsum() - sizes,
            )
            yield requests.select(["block", "shard"]).append_column("answers", results)


def _score_by_shuffle(texts: DataFrame, model: NgramModel, prior: float) -> DataFrame:
    hash_config = model.hashing
    totals = model.totals
    shard_count = model.shard_count
    compressed = texts.mapInArrow(_compress_blocks, "content binary")
    blocks = spill_to_parquet(
        compressed.withColumn("block", monotonically_increasing_id())
    )

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, content in zip(batch["block"], batch["content"]):
                keys = distinct(
                    _compute_ngram_keys(
                        _decompress_block(content)["text"], hash_config
                    )[0].ravel()
                )
                shard_ids, starts = split_by_shard(keys, shard_count)
                columns = [
                    pa.repeat(block_id, len(shard_ids)),
                    shard_ids,
                    delta_encode(keys, starts),
                ]
                yield pa.record_batch(columns, names=["block", "shard", "keys"])

    def score(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        results = decode_byte_planes(responses.sort_by("shard")["answers"], np.int64)
        block = _decompress_block(block_rows["content"][0])
        return pa.table(
            _score_block(block, lambda _: results, hash_config, totals, prior)
        )

    responses = (
        blocks.mapInArrow(build_requests, "block long, shard long, keys binary")
        .unionByName(model.shards, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_first("block"))
        .mapInArrow(_lookup_in_shards, "block long, shard long, answers binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score, _SCORE_SCHEMA)
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    prior: float = 2000.0,
    broadcast_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of its text.

    A token's probability is (c(context, token) + ``prior`` * p) / (c(context) + ``prior``), where p
    is the next lower-order probability, down to add-one smoothed unigrams. All of these counts are
    read from the filter. As a baseline, ``base_score`` uses only exact unigram counts with add-one
    smoothing. ``n_known`` is the number of tokens that were seen in training.

    Null or empty text consists of just the end token. A model trained on no documents scores every
    text 0. Duplicate rows and rows with null ids are scored normally, and other columns are
    ignored. Models larger than ``broadcast_bytes`` are not broadcast.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    if model.size_bytes + _ROW_BYTES * (model.shard_count + 1) <= broadcast_bytes:
        return _score_by_broadcast(texts, model, prior)
    return _score_by_shuffle(texts, model, prior)
