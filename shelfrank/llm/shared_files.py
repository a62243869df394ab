"""Open binary files from within a task, on any file system that PyArrow supports (local, HDFS, S3, GCS)."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from shelfrank.sources.filesystem import resolve_hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and host, so that tasks resolve it the same way Spark does."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return (
        (LocalFileSystem(), path)
        if ":/" not in path
        else FileSystem.from_uri(quote(path, safe=":/@"))
    )


def open_for_reading(path: str) -> pa.NativeFile:
    """Open ``path`` for random access. Local files are memory-mapped for zero-copy reads."""
    fs, fs_path = _resolve_filesystem(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(fs_path)
    )


def open_for_writing(path: str) -> pa.NativeFile:
    """Open ``path`` for writing, creating parent directories as needed."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return fs.open_output_stream(fs_path, compression=None)
