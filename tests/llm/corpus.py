"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row doc key part position size count copies rate seed weight target Score predicted rejected"
    " lang_pred label toxic digest fingerprint least precedence root sketch n_tokens ids block host"
    " path rule verdict id leaf point space _salt _slot _right_source pos col"
).split() + ["a.b", "c d"]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko ri tu men sal dor pe"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "two words",
    "12 345 !?",
    "Élan über\N{NO-BREAK SPACE}straße İ \N{GRINNING FACE} 日本語のテキスト",
    "a\x00b \x1c c\x85d\N{LINE SEPARATOR}  e's  \n\n",
    "same same same same same same same",
    "x" * 300_000,
    generate_text(1, 60_000),
]


def make_documents_table(rows: Iterable[str | None | Mapping]) -> pa.Table:
    """Build a documents table from texts or partial rows; ``doc_id`` defaults to the row index."""
    partial_rows = [row if isinstance(row, Mapping) else {"text": row} for row in rows]
    records = [
        {"doc_id": i, "source": "web", **row} for i, row in enumerate(partial_rows)
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[str | None | Mapping]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def make_edge_case_rows() -> list[dict]:
    """Return edge-case texts, a duplicate row, an id with two texts, and null ids and sources."""
    rows = [
        {"doc_id": 1000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return rows + [
        {"doc_id": -7, "text": generate_text(2, 40)},
        {"doc_id": -7, "text": generate_text(2, 40)},
        {"doc_id": -7, "text": generate_text(3, 40)},
        {"doc_id": None, "text": generate_text(4, 40), "source": None},
        {"doc_id": None, "text": None, "source": None},
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the minimum node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
