"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return an Arrow-compatible URI for a path, resolving any Hadoop mount table."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    qualify = (
        filesystem.resolvePath
        if filesystem.exists(hadoop_path)
        else filesystem.makeQualified
    )
    return re.sub(r"^s3[an]:", "s3:", qualify(hadoop_path).toUri().toASCIIString())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at a path has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def write_note(spark: SparkSession, path: str, content: dict[str, Any] | None) -> None:
    """Write a small JSON metadata file. Pass ``None`` to invalidate existing metadata."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON metadata file. Return ``None`` if it is missing, invalidated or truncated."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
