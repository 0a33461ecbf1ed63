"""A Parquet table with idempotent writes keyed by batch ID."""

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources import folders
from kerbside.sources.tables import literal_table

MergeFunction = Callable[[list[DataFrame]], DataFrame]


class BatchTable:
    """A merge-on-read table that stores batches 0, 1, 2 ... in separate folders.

    ``merge`` receives parts of the table, oldest first, and may for example sum counts or keep the
    latest version of each row. Writes are atomic: adding a batch never modifies an earlier folder,
    and a folder is only visible once Spark has written its ``_SUCCESS`` marker.

    Compaction is tiered: every ``fan_in``-th folder also includes the batches since the previous
    such folder, and likewise at multiples of ``fan_in ** 2`` and so on. After n batches, both the
    rewrites per row and the folders opened per read are O(log n). Folders not in `live_paths` can
    be cleaned up at any time, provided their ``_SUCCESS`` markers are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        *,
        fan_in: int = 8,
    ) -> None:
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, got {fan_in}")
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in

    def batch_count(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        bound = 1
        while self._is_complete(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound), True, key=lambda batch_id: not self._is_complete(batch_id)
        )

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write ``batch_df`` as batch ``batch_id``. Rows within the batch must already be merged.

        Replaying the latest batch, as a stream does after a restart, is a no-op.
        """
        next_id = self.batch_count()
        if batch_id not in (next_id - 1, next_id):
            raise ValueError(
                f"{self._path} holds {next_id} batches and cannot take batch {batch_id}"
            )
        if batch_id < next_id:
            return
        paths_to_compact = self._cover(batch_id + 1 - self._span(batch_id), batch_id)
        merged_df = self._combine([*map(self._read_folder, paths_to_compact), batch_df])
        writer = merged_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        dfs = [self._read_folder(path) for path in self.live_paths()]
        return (
            self._combine(dfs) if dfs else literal_table(self._spark, [], self._schema)
        )

    def live_paths(self) -> list[str]:
        """Return the folders in the current table snapshot, oldest first."""
        return self._cover(0, self.batch_count())

    def _cover(self, start: int, stop: int) -> list[str]:
        """Return the minimal list of folders covering the batches in ``range(start, stop)``."""
        paths = []
        while stop > start:
            paths.append(self._folder(stop - 1))
            stop -= self._span(stop - 1)
        return paths[::-1]

    def _span(self, batch_id: int) -> int:
        """Return the number of batches compacted into this batch's folder, including itself."""
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _combine(self, dfs: list[DataFrame]) -> DataFrame:
        return dfs[0] if len(dfs) == 1 else self._merge(dfs).select(*dfs[0].columns)

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch-{batch_id:08d}"

    def _is_complete(self, batch_id: int) -> bool:
        return folders.exists(self._spark, f"{self._folder(batch_id)}/_SUCCESS")

    def _read_folder(self, path: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(path)
