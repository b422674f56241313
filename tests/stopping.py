"""Fault injection helpers that interrupt a job just before or after a table commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from citeshelf.sources.files import Location
from citeshelf.sources.tables import COMMIT_MARKER


@contextmanager
def _fail_at_commit_marker(table: str, publish: bool) -> Iterator[None]:
    original_create = Location.create

    def create_or_fail(file: Location, text: str = "") -> None:
        should_fail = file.name == COMMIT_MARKER and file.parent.parent.name == table
        if publish or not should_fail:
            original_create(file, text)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Location, "create", create_or_fail)
        yield


def fail_before_commit(table: str):
    """Inject and expect a failure after the table's next version is fully written but before it is committed."""
    return _fail_at_commit_marker(table, publish=False)


def fail_after_commit(table: str):
    """Inject and expect a failure right after the table's next version commits, before other state is updated."""
    return _fail_at_commit_marker(table, publish=True)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}
