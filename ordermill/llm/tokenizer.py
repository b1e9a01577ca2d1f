"""Tokenize text in Spark tasks with a pretrained byte-level BPE vocabulary."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ordermill.llm.runtime import check_model_size
from ordermill.sources.shipping import ship_package

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenization regex. BPE merges never cross pre-token boundaries.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In a vocabulary file these bytes map to themselves; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_LONG_RUN_THRESHOLD = 2000


class Encoder:
    """Produces the same token ids as ``tokenizers`` for a vocabulary, without adding special tokens.

    Most text is encoded with ``tiktoken``, which is several times faster. Its regex engine cannot
    handle very long words or whitespace runs, so such texts fall back to ``tokenizers``. Both
    backends are initialized lazily on each worker.
    """

    def __init__(self, tokenizer_json: str):
        _check_supported(json.loads(tokenizer_json))
        self._definition = tokenizer_json

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        spec = json.loads(self._definition)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = dict(enumerate(unprintable_bytes, start=0x100))
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids as a uint32 array."""
        for end in range(_LONG_RUN_THRESHOLD, len(text) + 1, _LONG_RUN_THRESHOLD):
            if len(text[end - _LONG_RUN_THRESHOLD : end].split(maxsplit=1)) < 2:
                return np.array(
                    self._general.encode(text, add_special_tokens=False).ids, "<u4"
                )
        return self._fast.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(spec[step] for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
    ranks = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if ranks != sorted(ranks):
        raise ValueError("The tokenizer's ids must follow the order of its merges.")


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast an encoder for a ``tokenizers`` file, defaulting to the one in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    check_model_size(tokenizer_path.stat().st_size)
    ship_package(spark)
    return spark.sparkContext.broadcast(
        Encoder(tokenizer_path.read_text(encoding="utf-8"))
    )
