"""Restore archived raw data to a landing folder for re-ingestion."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources import folders

# File systems limit the entries per folder, and Spark can list multiple folders in parallel.
_IDS_PER_SUBFOLDER = 1_000


def write_upload_files(
    uploads_df: DataFrame, folder: str, *, watched: bool = False
) -> int:
    """Write each ``content`` to ``<folder>/<subfolder>/<file_id>.json`` and return the file count.

    Tasks write the files directly because Spark's writers cannot set file names or omit the
    trailing newline. File names are deterministic, so task retries are idempotent. Set ``watched``
    if a stream is reading the folder: each file is then written to a temporary path and renamed
    into place, which costs an extra copy on object stores.
    """
    file_system, path = folders.resolve_arrow_path(uploads_df.sparkSession, folder)
    file_system.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        for batch in batches:
            file_ids = batch["file_id"].to_pylist()
            for subfolder in {file_id // _IDS_PER_SUBFOLDER for file_id in file_ids}:
                file_system.create_dir(f"{path}/{subfolder}")
            for file_id, content in zip(file_ids, batch["content"]):
                target_path = f"{path}/{file_id // _IDS_PER_SUBFOLDER}/{file_id}.json"
                with file_system.open_output_stream(
                    temp_path if watched else target_path
                ) as file:
                    file.write(content.as_buffer() if content.is_valid else b"")
                if watched:
                    file_system.move(temp_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = uploads_df.select("file_id", "content").mapInArrow(
        write_partition, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def write_feed_lines(feed_df: DataFrame, folder: str) -> None:
    """Append the feed's ``payload`` values to the folder as line-delimited files."""
    feed_df.select("payload").write.mode("append").text(folder)
