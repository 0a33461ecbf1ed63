"""Base classes for streaming jobs with exactly-once micro-batch writes.

Each job has its own folder containing its ``checkpoint`` and state ``table``. Spark replays a
micro-batch with the same ID and rows, and the table commits each batch ID once, so a restart
neither loses nor duplicates input.

Most jobs must count every record, however late it arrives. No watermark could evict their state,
so they keep it in the state table and aggregate only the rows of each batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.operators.counts import merge_counts
from kerbside.sources.batch_table import BatchTable
from kerbside.sources.results import write_results
from kerbside.sources.tables import literal_table, table_path


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. ``"1 minute"``).

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class StreamJob(ABC):
    """A streaming job that incrementally maintains a state table with the given `schema`."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = BatchTable(spark, f"{folder}/table", self.schema, self.merge)

    def start(
        self, source_df: DataFrame, *, interval: str | None = None
    ) -> StreamingQuery:
        """Start the job or resume from its checkpoint; see `start_stream` for ``interval``."""
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        return start_stream(writer, f"{self.folder}/checkpoint", interval)

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available source data and return the updated state table."""
        self.start(source_df).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the state table as of the last committed micro-batch."""
        return self.table.read()

    def results(self) -> dict[str, DataFrame]:
        """Read the stored results of `derive`, which are empty before the first micro-batch."""
        empty_results = self.derive(literal_table(self.spark, [], self.schema))
        if self.table.batch_count() == 0:
            return empty_results
        return {
            name: self.spark.read.schema(empty_df.schema).parquet(
                table_path(self.folder, name)
            )
            for name, empty_df in empty_results.items()
        }

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Source columns can only be pruned in this step."""
        return source_df

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to add to the state table for one micro-batch of `prepare` output."""
        return batch_df

    @abstractmethod
    def merge(self, dfs: list[DataFrame]) -> DataFrame:
        """Merge the partial results of several micro-batches, ordered oldest first."""

    def derive(self, state_df: DataFrame) -> dict[str, DataFrame]:
        """Return the named results to overwrite in the job's folder after each micro-batch."""
        return {}

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch and refresh the derived results. This operation is idempotent."""
        self.table.add(batch_id, self.summarise(batch_df))
        write_results(self.derive(self.read()), self.folder)


class CountingJob(StreamJob):
    """A streaming job whose state table holds sums grouped by `keys`."""

    keys: tuple[str, ...]

    def merge(self, dfs: list[DataFrame]) -> DataFrame:
        return merge_counts(dfs, self.keys)
