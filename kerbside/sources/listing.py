"""Distributed file listing as a DataFrame, without collecting paths on the driver."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources import folders
from kerbside.sources.tables import literal_table

# `path` is a PyArrow file system path, and `modified` is in epoch milliseconds.
FILE_LISTING_SCHEMA = "path string, size bigint, modified bigint"

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


@contextmanager
def listed_files(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Recursively list the files Spark would read from the folder, using `FILE_LISTING_SCHEMA`.

    The traversal is breadth-first, with each level's folders distributed across tasks. The listing
    stays cached until the context exits.
    """
    file_system, root = folders.resolve_arrow_path(spark, folder)

    def is_hidden(name: str) -> bool:
        is_marker = name.startswith("_") and "=" not in name
        return is_marker or name.startswith(".") or name.endswith("._COPYING_")

    def iter_entries(parent: str) -> Iterator[tuple]:
        for entry in file_system.get_file_info(
            FileSelector(parent, allow_not_found=True)
        ):
            is_folder = entry.type == FileType.Directory
            # Skip names that cannot be decoded, as Spark's readers do.
            with suppress(UnicodeDecodeError):
                if (is_folder or entry.size) and not is_hidden(entry.base_name):
                    yield entry.path, entry.size, (
                        entry.mtime_ns or 0
                    ) // 10**6, is_folder

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parent in batch["path"].to_pylist():
                entries = pa.array(iter_entries(parent), pa.struct(_ENTRY_SCHEMA))
                yield from pa.Table.from_struct_array(entries).to_batches(10_000)

    parents_df = literal_table(spark, [(root,)], "path string")
    num_parents = 1
    file_dfs = []
    with ExitStack() as stack:
        while num_parents:
            num_partitions = min(num_parents, spark.sparkContext.defaultParallelism)
            level_df = parents_df.repartition(num_partitions, "path")
            level_df = level_df.mapInArrow(
                list_children, f"{FILE_LISTING_SCHEMA}, is_folder boolean"
            ).persist()
            stack.callback(level_df.unpersist)
            file_dfs.append(level_df.filter("NOT is_folder").drop("is_folder"))
            parents_df = level_df.filter("is_folder").select("path")
            num_parents = parents_df.count()
        yield reduce(DataFrame.union, file_dfs)
