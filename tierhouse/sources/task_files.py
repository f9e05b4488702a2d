"""Executor-side listing and reading of files that Spark's built-in readers skip."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_COLUMNS = "path string, is_file boolean, size bigint, millis bigint"
TEXT_COLUMNS = "path string, content string, millis bigint"


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of each ``path`` as ``ENTRY_COLUMNS``. All paths are relative to ``root``."""
    fs, base_path = resolve_file_system(root)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        if entries := fs.get_file_info(FileSelector(f"{base_path}/{folder}")):
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{entry.base_name}" for entry in entries],
                    "is_file": [entry.is_file for entry in entries],
                    "size": [entry.size or 0 for entry in entries],
                    "millis": [(entry.mtime_ns or 0) // 10**6 for entry in entries],
                }
            )


def read_texts(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each listed file into a ``TEXT_COLUMNS`` row. Invalid UTF-8 bytes are replaced with U+FFFD."""
    fs, base_path = resolve_file_system(root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{base_path}/{entry['path']}") as file:
            content = file.read().decode(errors="replace")
        yield pa.record_batch(
            {"path": [entry["path"]], "content": [content], "millis": [entry["millis"]]}
        )
