"""Readers for raw JSON input: whole-file uploads and line-delimited feeds.

A path can be a single file or a folder, which is read recursively.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.schema import FIELDS, JSON_RECORD_SCHEMA, STRICT_JSON_OPTIONS
from kerbside.sources import folders
from kerbside.sources.bundles import SEPARATOR, BundleStore
from kerbside.sources.listing import listed_files
from kerbside.sources.tables import max_file_age
from kerbside.sources.workspace import has_shared_folder, new_workspace_path

# In PERMISSIVE mode, a corrupt file would yield partial records with missing fields.
_WHOLE_FILE_OPTIONS = {
    **STRICT_JSON_OPTIONS,
    "multiLine": "true",
    "mode": "DROPMALFORMED",
    "recursiveFileLookup": "true",
}
# Each upload in a bundle is read as one "line" and parsed the same way as a whole file.
_BUNDLED_FILE_OPTIONS = {
    **_WHOLE_FILE_OPTIONS,
    "multiLine": "false",
    "lineSep": SEPARATOR,
}


def read_json_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files that each contain one JSON object or array of objects, with all fields as strings.

    Only the first JSON value in each file is read, and malformed files are dropped; use
    `kerbside.operators.json_records.audit_files` to find such files. Raises if the path is missing.
    Files are not splittable, so very large inputs should be line-delimited.
    """
    return (
        spark.read.schema(JSON_RECORD_SCHEMA)
        .options(**_WHOLE_FILE_OPTIONS)
        .json(path)
        .toDF(*FIELDS)
    )


def scan_json_files(
    spark: SparkSession, path: str, files_per_group: int
) -> Iterator[DataFrame]:
    """Yield the records of `read_json_files` in one or more chunks, for very large file counts.

    Executors list the files and bundle them in the shared folder. Files that cannot be bundled
    must be listed on the driver, so they are read ``files_per_group`` at a time.
    """
    if has_shared_folder(spark):
        bundles = BundleStore(spark, path, new_workspace_path(spark, "uploads"))
        if bundles.create():
            with listed_files(spark, path) as files_df:
                if (assigned_df := bundles.assign(files_df)) is not None:
                    bundles.write(assigned_df)
            reader = spark.read.schema(JSON_RECORD_SCHEMA).options(
                **_BUNDLED_FILE_OPTIONS
            )
            yield reader.json(bundles.packed).toDF(*FIELDS)
            if folders.is_empty(spark, bundles.single):
                return
            path = bundles.single
    for paths in folders.iter_file_groups(spark, path, files_per_group):
        yield read_json_files(spark, paths)


def stream_json_files(
    spark: SparkSession, path: str, *, batch_files: int = 100_000
) -> DataFrame:
    """Like `read_json_files`, but stream each file once, up to ``batch_files`` per trigger."""
    reader = spark.readStream.schema(JSON_RECORD_SCHEMA).options(**_WHOLE_FILE_OPTIONS)
    reader = reader.options(
        maxFilesPerTrigger=batch_files, maxFileAge=max_file_age(spark)
    )
    return reader.json(path).toDF(*FIELDS)


def stream_bundles(bundles: BundleStore, *, batch_files: int = 1_000) -> DataFrame:
    """Stream JSON from bundles and standalone files, up to ``batch_files`` of each per trigger."""
    spark = bundles.spark
    reader = spark.readStream.schema(JSON_RECORD_SCHEMA).options(
        **_BUNDLED_FILE_OPTIONS
    )
    reader = reader.options(
        maxFilesPerTrigger=batch_files, maxFileAge=max_file_age(spark)
    )
    standalone_df = stream_json_files(spark, bundles.single, batch_files=batch_files)
    return reader.json(bundles.packed).toDF(*FIELDS).union(standalone_df)


def read_file_contents(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file as one row with its path (``file_id``) and text (``content``)."""
    df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return df.select(
        F.col("_metadata.file_path").alias("file_id"), df.value.alias("content")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of text files into a ``payload`` column."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF("payload")


@contextmanager
def tuned_for_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read thousands of small files per task.

    By default Spark counts each file as at least 4 MB, so a task would read only 32 uploads and
    write a tiny Parquet file. A stream would also launch one listing task per file. Options that
    the user has already set are not overridden.
    """
    small_file_conf = {
        "spark.sql.files.openCostInBytes": 32 * 2**10,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
    }
    unset_keys = [key for key in small_file_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, small_file_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
