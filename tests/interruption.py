"""Fault injection that stops a job after it writes a table's data but before it commits."""

import re
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from holdfast.sources.folders import Folder
from holdfast.streaming.memory import COMPLETE


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at(table: str, write: int = 1):
    """Raise `Stopped` just before commit number `write` (1-based) to the named table, journal or inbox."""
    original_touch = Folder.touch
    original_adopt = Folder.adopt
    commit_counter = count(1)
    commit_pattern = re.compile(
        rf"/{re.escape(table)}/(commits/[^/]+|[^/]+/{COMPLETE}|\d+\.parquet)$"
    )

    def maybe_fail(folder: Folder, name: str) -> None:
        if (
            commit_pattern.search(f"{folder.location}/{name}")
            and next(commit_counter) == write
        ):
            raise Stopped(table)

    def patched_touch(folder: Folder, name: str) -> None:
        maybe_fail(folder, name)
        original_touch(folder, name)

    def patched_adopt(
        folder: Folder, source: Folder, name: str, new_name: str, modified: int
    ) -> None:
        maybe_fail(folder, new_name)
        original_adopt(folder, source, name, new_name, modified)

    with patch.multiple(Folder, touch=patched_touch, adopt=patched_adopt):
        yield
