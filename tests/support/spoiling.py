"""Helpers that deliberately corrupt files to verify that a job does not read them."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

# Hadoop verifies local file checksums in chunks of this many bytes.
_CHECKSUM_CHUNK_BYTES = 512


def _overwrite_preserving_mtime(file: Path, content: bytes) -> None:
    original_stat = file.stat()
    file.write_bytes(content)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def spoilt_rows(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt Parquet row data, preserving footer statistics for data skipping."""
    originals = {file: file.read_bytes() for file in files}
    corrupted_bytes = 0
    for file, content in originals.items():
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        size = (
            (len(content) - footer_size)
            // _CHECKSUM_CHUNK_BYTES
            * _CHECKSUM_CHUNK_BYTES
        )
        _overwrite_preserving_mtime(file, bytes(size) + content[size:])
        corrupted_bytes += size
    assert corrupted_bytes, "the files are too small to spoil"
    yield
    for file, content in originals.items():
        _overwrite_preserving_mtime(file, content)
