"""Helpers that corrupt stored files for fault tolerance tests."""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources.payloads import PayloadStore


def data_file(store: PayloadStore, condition: str) -> Path:
    """Return the path of the payload file for the first manifest row that matches `condition`."""
    return Path(
        store.payloads.location,
        "data",
        store.manifest.read().where(condition).first().data_file,
    )


def garble(file: Path) -> None:
    """Corrupt the file by overwriting 200 bytes of its first data pages."""
    content = file.read_bytes()
    _remove_checksum_files(file).write_bytes(
        content[:40] + b"\xff" * 200 + content[240:]
    )


def truncate(file: Path) -> None:
    """Truncate the file to half its size, removing the footer but leaving Hadoop's checksum file unchanged."""
    file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])


def rewrite_file(file: Path, transform: Callable[[list[dict]], list[dict]]) -> None:
    """Rewrite the file as valid Parquet with `transform` applied to its rows."""
    table = pq.read_table(file)
    pq.write_table(
        pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
        _remove_checksum_files(file),
    )


def _remove_checksum_files(file: Path) -> Path:
    """Delete Hadoop's `.crc` sidecar file to simulate an object store, which has none."""
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    return file
