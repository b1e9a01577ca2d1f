import os

import pytest
from tokenizers import Tokenizer

from ordermill.llm.tokenizer import DEFAULT_FILE
from ordermill.operators import joins
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force lookups to use shuffle joins with salted hot keys, as they would at scale."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_PART_ROWS", 5)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps a whole text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
