"""Read-only path utilities that use the same file system as Spark."""

import re
import string
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, using the default file system if the path has no scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and the path within it, for use in Python tasks."""
    uri = qualify_path(spark, path).replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether an existing folder is empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return not file_system.listStatusIterator(hadoop_path).hasNext()


def iter_file_groups(
    spark: SparkSession, path: str, max_files: int
) -> Iterator[list[str]]:
    """Split ``path`` into disjoint groups of input paths, each with at most ``max_files`` files.

    Subfolders are only split if they exceed the limit, and only one group is in memory at a time.
    At least one group is always yielded: a glob or missing path is passed through unchanged for the
    reader to expand or reject.
    """
    if max_files < 1:
        raise ValueError("a group must have room for a file")
    if not exists(spark, path):
        yield [path]
        return
    group, remaining_capacity = [], max_files
    for subtree_path, file_count in _iter_subtrees(
        *_resolve_hadoop_path(spark, path), max_files
    ):
        if file_count > remaining_capacity:
            yield group
            group, remaining_capacity = [], max_files
        group.append(_GLOB_CHARACTER.sub(r"\\\g<0>", subtree_path))
        remaining_capacity -= file_count
    yield group


def _iter_subtrees(
    file_system, hadoop_path, max_files: int
) -> Iterator[tuple[str, int]]:
    """Yield (path, file count) for the largest non-hidden subtrees within ``max_files``."""
    file_count = file_system.getContentSummary(hadoop_path).getFileCount()
    if file_count <= max_files:
        yield hadoop_path.toString(), file_count
        return
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        child = entry.getPath()
        if child.getName().startswith(("_", ".")):
            continue
        if entry.isFile():
            yield child.toString(), 1
        else:
            yield from _iter_subtrees(file_system, child, max_files)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
