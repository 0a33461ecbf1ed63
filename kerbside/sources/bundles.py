"""Small-file compaction: packs uploads into a few large bundles to keep scan planning cheap.

Spark's readers collect the name, size and location of every file on the driver, and streaming
readers do so several times. Here, executors list the uploads and copy them unchanged into bundles
of thousands, so the driver only tracks the bundles.

Uploads that are large, compressed, encoded as UTF-16 or UTF-32, or contain the record separator
cannot be bundled and are copied as standalone files.
"""

import gzip
import hashlib
import math
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources import folders

# RFC 7464 record separator, written before each bundled upload. Valid JSON always escapes it.
SEPARATOR = "\x1e"

_BUNDLE_BYTES = 64 * 2**20
_MIN_BUNDLE_BYTES = 2**20
_MAX_UPLOAD_BYTES = 16 * 2**20
# Estimated cost of opening a file. This also caps the number of uploads per bundle.
_FILE_OPEN_COST_BYTES = 8 * 2**10
_CODEC_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


@dataclass(frozen=True)
class BundleStore:
    """Stores bundled copies of the uploads under ``source`` in ``folder``."""

    spark: SparkSession
    source: str
    folder: str

    @property
    def packed(self) -> str:
        """The output folder for bundles."""
        return f"{self.folder}/packed"

    @property
    def single(self) -> str:
        """The output folder for uploads copied as standalone files."""
        return f"{self.folder}/single"

    def create(self) -> bool:
        """Create both output folders and return whether bundling is supported.

        Bundling requires a plain source directory and PyArrow access to both source and target.
        """
        if not folders.exists(self.spark, self.source):
            return False
        if folders.exists(self.spark, f"{self.source}/_spark_metadata"):
            return False
        try:
            source_fs, path = folders.resolve_arrow_path(self.spark, self.source)
            if source_fs.get_file_info(path).type != FileType.Directory:
                return False
            for folder in (self.packed, self.single):
                target_fs, path = folders.resolve_arrow_path(self.spark, folder)
                target_fs.create_dir(path)
        except (OSError, pa.ArrowException):
            return False
        return True

    def assign(self, files_df: DataFrame) -> DataFrame | None:
        """Add a ``bundle`` ID column to a file listing, or return None if the listing is empty."""
        file_cost = F.least("size", F.lit(_BUNDLE_BYTES)) + _FILE_OPEN_COST_BYTES
        total_bytes = files_df.agg(F.sum(file_cost)).first()[0]
        if total_bytes is None:
            return None
        bytes_per_core = total_bytes / self.spark.sparkContext.defaultParallelism
        num_bundles = math.ceil(
            total_bytes / min(max(bytes_per_core, _MIN_BUNDLE_BYTES), _BUNDLE_BYTES)
        )
        return files_df.withColumn(
            "bundle", F.pmod(F.xxhash64("path"), num_bundles).cast("int")
        )

    def write(self, assigned_df: DataFrame, batch_id: int = 0) -> None:
        """Copy the files returned by `assign`, writing one bundle per task.

        Output files have deterministic names, appear atomically and are skipped if they exist. A
        stream can therefore read concurrently, and an interrupted write can safely be retried.
        """
        source_fs, _ = folders.resolve_arrow_path(self.spark, self.source)
        target_fs, packed_dir = folders.resolve_arrow_path(self.spark, self.packed)
        _, single_dir = folders.resolve_arrow_path(self.spark, self.single)
        skip_missing = (
            self.spark.conf.get("spark.sql.files.ignoreMissingFiles").lower() == "true"
        )
        separator = SEPARATOR.encode()

        def read_if_bundleable(path: str) -> bytes | None:
            with source_fs.open_input_file(path) as file:
                if file.size() > _MAX_UPLOAD_BYTES:
                    return None
                content = file.read()
            # UTF-16 and UTF-32 JSON has a null byte within its first four bytes.
            return None if separator in content or b"\0" in content[:4] else content

        def copy_upload(path: str, bundle: gzip.GzipFile) -> None:
            codec = next(filter(path.endswith, _CODEC_SUFFIXES), "")
            if not codec and (content := read_if_bundleable(path)) is not None:
                bundle.write(separator + content)
                return
            target_path = f"{single_dir}/{batch_id}-{hashlib.sha256(path.encode()).hexdigest()}.json{codec}"
            if not target_fs.get_file_info(target_path).is_file:
                temp_path = f"{single_dir}/.draft-{uuid.uuid4().hex}"
                with source_fs.open_input_file(
                    path
                ) as file, target_fs.open_output_stream(temp_path) as out:
                    while chunk := file.read(2**20):
                        out.write(chunk)
                target_fs.move(temp_path, target_path)

        def write_bundle(files: pa.Table) -> pa.Table:
            target_path = f"{packed_dir}/{batch_id}-{files['bundle'][0]}.json-seq.gz"
            if not target_fs.get_file_info(target_path).is_file:
                temp_path = f"{packed_dir}/.draft-{uuid.uuid4().hex}"
                with target_fs.open_output_stream(temp_path) as out, gzip.open(
                    out, "wb", 1
                ) as bundle:
                    for path in sorted(files["path"].to_pylist()):
                        try:
                            copy_upload(path, bundle)
                        except FileNotFoundError:
                            if (
                                not skip_missing
                                or source_fs.get_file_info(path).is_file
                            ):
                                raise
                target_fs.move(temp_path, target_path)
            return pa.table({"files": [files.num_rows]})

        max_bundle_id = assigned_df.agg(F.max("bundle")).first()[0] or 0
        partitioned_df = assigned_df.select("path", "bundle").repartitionById(
            max_bundle_id + 1, "bundle"
        )
        partitioned_df.groupBy("bundle").applyInArrow(
            write_bundle, "files bigint"
        ).count()
