"""Fault injection helpers that interrupt a job at a chosen commit."""

from contextlib import contextmanager

import pytest

from ordermill.sources import files


@contextmanager
def _fail_at_commit(table: str, number: int, committed: bool):
    original_touch = files.touch

    def failing_touch(spark, path: str) -> None:
        is_target = f"/{table}/_commits/{number:08d}" in path
        if committed or not is_target:
            original_touch(spark, path)
        if is_target:
            raise InterruptedError("planned stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned stop"
    ):
        patch.setattr(files, "touch", failing_touch)
        yield


def stop_before_commit(table: str, number: int):
    """Inject and expect a failure after the data files are written, before commit ``number``."""
    return _fail_at_commit(table, number, committed=False)


def stop_after_commit(table: str, number: int):
    """Inject and expect a failure immediately after commit ``number`` to ``table``."""
    return _fail_at_commit(table, number, committed=True)
