"""Word splitting, letter normalization and hashing helpers shared by the text operators."""

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_64_intdigest

# Words are delimited by ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield ASCII-lowercased words in chunks to limit memory use on very large texts."""
    return (match[0].lower().split() for match in _CHUNK_PATTERN.finditer(text))


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(iter_word_chunks(text))), np.uint64
    )


def scrambled(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit keys with full avalanche."""
    keys = (keys ^ (keys >> 30)) * _MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _MIX_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def followed_by(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine prefix hashes (``first``) and last-word hashes (``second``) into n-gram hashes."""
    return scrambled(first * GOLDEN_GAMMA + second)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return sorted distinct keys. For hashes, sorting is several times faster than ``np.unique``."""
    keys = np.sort(keys)
    return keys[run_start_mask(keys)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: lowercase form (space unless letter or mark) and is-letter."""
    lowercase = np.full(sys.maxunicode + 1, SPACE, "<u4")
    is_letter = np.zeros(len(lowercase), bool)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(lowercase))))
    ):
        if category[0] in "LM":
            lowercase[code_point] = ord(chr(code_point).lower()[0])
            is_letter[code_point] = category[0] == "L"
    return lowercase, is_letter


def extract_letters(text: bytes) -> np.ndarray:
    """Return the code points of the lowercased letters, with one space around each run of letters.

    Combining marks are kept with their letters. The result is empty if the text has no letters.
    """
    lowercase, is_letter = _build_letter_tables()
    normalized = unicodedata.normalize("NFC", text.decode(errors="replace"))
    code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), "<u4")
    if not is_letter.take(code_points).any():
        return code_points[:0]
    code_points = lowercase.take(code_points)
    return code_points[(code_points != SPACE) | run_start_mask(code_points)]
