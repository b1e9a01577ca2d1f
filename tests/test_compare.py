"""Tests that the table comparison helper used by most other tests detects small differences."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_table

TABLE = pa.table({"id": ["a", "a", None], "usd": [1.0, 9_000_000.01, None]})


def test_ignores_row_order():
    assert_same_table(TABLE, TABLE.take([2, 1, 0]))


def test_ignores_row_order_for_nearly_equal_rows():
    table = pa.table(
        {"a": [1.000001, 1.0000005, None, 2.0], "b": [1.0, 1.0, 2.0, None]}
    )
    assert_same_table(table, table.take([1, 0, 3, 2]))


@pytest.mark.parametrize(
    "other",
    [
        pytest.param(
            {"id": ["a", "a", None], "usd": [1.0, 9_000_000.02, None]}, id="one cent"
        ),
        pytest.param(
            {"id": ["a", "a", ""], "usd": [1.0, 9_000_000.01, None]},
            id="empty for null",
        ),
        pytest.param(
            {"id": ["a", "a", None], "usd": [1.0, 9_000_000.01, 0.0]},
            id="zero for null",
        ),
        pytest.param(
            {"id": ["a", "a", None], "usd": [1.0, 1.0, None]}, id="repeated row"
        ),
        pytest.param({"id": ["a", "a"], "usd": [1.0, 9_000_000.01]}, id="missing row"),
        pytest.param(
            {"usd": [1.0, 9_000_000.01, None], "id": ["a", "a", None]},
            id="column order",
        ),
    ],
)
def test_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(TABLE, pa.table(other))
