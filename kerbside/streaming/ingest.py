"""Streaming ingestion of incoming files and raw records into cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.cleaning import clean
from kerbside.operators.counts import union_all
from kerbside.operators.versions import get_latest_deliveries
from kerbside.schema import CLEANED_SCHEMA, FIELDS
from kerbside.sources import folders, json_files
from kerbside.sources.arrivals import IncrementalBundler
from kerbside.sources.bundles import BundleStore
from kerbside.streaming.runner import StreamJob, start_stream


def ingest_arriving_files(
    spark: SparkSession,
    input_path: str,
    cleaned_path: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> None:
    """Append the cleaned records of each JSON file that lands in a folder to a Parquet table.

    Returns when the stream ends; see `start_stream` for the interval. Spark's file sink logs the
    files of each finished batch, and readers see no others.

    Tasks find the new files and bundle them within the checkpoint, where the stream reads them, so
    a file may wait for two intervals. Spark's file source watches the input itself if that cannot
    be bundled, and a checkpoint always goes on in the way it began.
    """

    def start_query(records_df: DataFrame) -> StreamingQuery:
        writer = (
            clean(records_df).writeStream.format("parquet").option("path", cleaned_path)
        )
        return start_stream(writer, checkpoint, interval)

    bundles = BundleStore(spark, input_path, f"{checkpoint}/uploads")
    with json_files.tuned_for_small_files(spark):
        if not _should_use_bundles(checkpoint, bundles):
            start_query(
                json_files.stream_json_files(spark, input_path)
            ).awaitTermination()
            return
        bundler = IncrementalBundler(bundles)
        bundler.take_new()
        query = start_query(json_files.stream_bundles(bundles))
        try:
            while interval and not query.awaitTermination(
                _trigger_interval_seconds(spark, interval)
            ):
                bundler.take_new()
            query.awaitTermination()
        finally:
            query.stop()


def _should_use_bundles(checkpoint: str, bundles: BundleStore) -> bool:
    if folders.exists(bundles.spark, bundles.single):
        return True
    return (
        not folders.exists(bundles.spark, f"{checkpoint}/metadata") and bundles.create()
    )


def _trigger_interval_seconds(spark: SparkSession, interval: str) -> float:
    trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
        interval.strip()
    )
    return max(trigger.intervalMs(), 1) / 1_000


class LatestViolations(StreamJob):
    """Keeps the latest row per violation ID from raw records with duplicates and corrections.

    Each row retains ``received_at`` and ``record_id`` so that an older version processed out of
    order cannot overwrite a newer one.
    """

    schema = f"{CLEANED_SCHEMA}, record_id bigint, received_at timestamp"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return clean(source_df).select(*FIELDS, "record_id", "received_at")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_deliveries(batch_df)

    def merge(self, dfs: list[DataFrame]) -> DataFrame:
        return get_latest_deliveries(union_all(dfs))
