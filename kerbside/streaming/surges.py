"""Streaming alerts for locations with many violations within a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.operators.cleaning import clean
from kerbside.operators.counts import count_by, union_all
from kerbside.schema import TOTAL, UNKNOWN
from kerbside.sources import folders
from kerbside.sources.tables import literal_table
from kerbside.streaming.runner import StreamJob

_RECORD_SCHEMA = "record_id bigint, second bigint, location string"


class LocationSurges(StreamJob):
    """Detect one-hour windows with at least ``min_violations`` at a known location.

    Windows slide every 15 minutes. Only *live* records, which arrive within ``live_seconds`` of the
    violation, are counted, each ``record_id`` once. Each micro-batch appends its live records to a
    table partitioned by day and recomputes the affected windows from that table. No state is held
    in memory, and out-of-order files cause no data loss. An alert is written as soon as it reaches
    the threshold and updated as its count grows.
    """

    schema = f"location string, window_start timestamp, {TOTAL} bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_violations: int = 5,
        live_seconds: int = clock.HOUR,
    ) -> None:
        super().__init__(spark, folder)
        self._min_violations = min_violations
        self._live_seconds = live_seconds
        self._records = f"{folder}/live_records"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("timestamp")
        is_live = delay_micros.between(0, self._live_seconds * 1_000_000)
        live_df = clean(source_df).filter(is_live & (F.col("location") != UNKNOWN))
        second = F.unix_seconds("timestamp")
        day = clock.epoch_day("timestamp")
        return live_df.select(
            "record_id", second.alias("second"), "location", day.alias("day")
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        days, min_second, max_second = self._keep(batch_df)
        if not days:
            return literal_table(self.spark, [], self.schema)
        paths = {
            f"{self._records}/day={day + offset}"
            for day in days
            for offset in (-1, 0, 1)
        }
        existing_paths = [
            path for path in sorted(paths) if folders.exists(self.spark, path)
        ]
        in_range = F.col("second").between(
            min_second - clock.HOUR, max_second + clock.HOUR
        )
        records_df = (
            self.spark.read.schema(_RECORD_SCHEMA)
            .parquet(*existing_paths)
            .filter(in_range)
            .distinct()
        )

        # Windows unaffected by this batch may be undercounted here; `merge` keeps the maximum.
        window = F.window(F.timestamp_seconds("second"), "1 hour", "15 minutes")
        return (
            count_by(records_df, "location", window)
            .filter(F.col(TOTAL) >= self._min_violations)
            .select("location", F.col("window.start").alias("window_start"), TOTAL)
        )

    def merge(self, summaries: list[DataFrame]) -> DataFrame:
        return (
            union_all(summaries)
            .groupBy("location", "window_start")
            .agg(F.max(TOTAL).alias(TOTAL))
        )

    def _keep(self, batch_df: DataFrame) -> tuple[list[int], int, int]:
        """Append a batch's records and return their distinct days and min and max epoch seconds.

        Replaying a batch only appends duplicates, which are removed on read.
        """
        records_df = (
            batch_df.distinct()
            .hint("rebalance", "day")
            .sortWithinPartitions("day", "second")
        )
        records_df.write.partitionBy("day").mode("append").parquet(self._records)
        return batch_df.agg(
            F.collect_set("day"), F.min("second"), F.max("second")
        ).first()
