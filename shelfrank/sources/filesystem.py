"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_last_file_name(spark: SparkSession, folder: str) -> str | None:
    """Return the lexicographically last file name in ``folder``, or ``None`` if it is empty or missing."""
    fs, pattern = resolve_hadoop_path(
        spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", folder) + "/*"
    )
    sorted_statuses = fs.globStatus(pattern)
    return (
        sorted_statuses[len(sorted_statuses) - 1].getPath().getName()
        if sorted_statuses
        else None
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def publish(spark: SparkSession, path: str, content: bytes, draft: str) -> None:
    """Create ``path`` atomically by writing the temporary file ``draft`` and renaming it. Never overwrites a file."""
    fs, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, draft)
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer has already created {path}")
