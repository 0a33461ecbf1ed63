"""Incremental count aggregations over the live feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.functions.grid import CELL
from kerbside.functions.outliers import THREE_SIGMA, OutlierRule
from kerbside.operators import hotspots, tally
from kerbside.operators.cleaning import clean, normalise
from kerbside.operators.detections import hourly_vehicle_counts
from kerbside.operators.json_records import parse_lines
from kerbside.operators.quality import quality_counters
from kerbside.operators.ranking import count_desc_order
from kerbside.schema import POINT_COLUMNS, TOTAL
from kerbside.streaming.runner import CountingJob, StreamJob


class StandardResults(StreamJob):
    """Overwrites the four standard results in the job's folder after each batch of feed lines."""

    schema = tally.STANDARD_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, *, top_n: int = 10) -> None:
        super().__init__(spark, folder)
        self._top_n = top_n

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return clean(parse_lines(source_df)).select(
            "timestamp", "location", "violation_type"
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return tally.summarise_violations(batch_df)

    def merge(self, dfs: list[DataFrame]) -> DataFrame:
        return tally.merge(dfs)

    def derive(self, state_df: DataFrame) -> dict[str, DataFrame]:
        return tally.standard_results(state_df, self._top_n)


class Hotspots(CountingJob):
    """Counts violations per grid cell from raw records and derives ``significant_hotspots``."""

    schema = f"lat_rounded double, long_rounded double, {TOTAL} bigint"
    keys = CELL

    def __init__(
        self, spark: SparkSession, folder: str, rule: OutlierRule = THREE_SIGMA
    ) -> None:
        super().__init__(spark, folder)
        self._rule = rule

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return clean(source_df).select(*POINT_COLUMNS)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return hotspots.cell_counts(batch_df)

    def derive(self, state_df: DataFrame) -> dict[str, DataFrame]:
        hotspots_df = hotspots.format_cell_counts(
            hotspots.filter_hotspot_cells(state_df, self._rule)
        )
        return {
            "significant_hotspots": hotspots_df.orderBy(
                *count_desc_order("geo_grid_cell")
            )
        }


class QualityCounters(CountingJob):
    """Counts malformed, dropped, retained and valid-coordinate feed lines per arrival hour."""

    schema = (
        "arrival_hour timestamp, line_count bigint, broken_lines bigint, rows_dropped bigint, "
        "final_count bigint, valid_coord_count bigint"
    )
    keys = ("arrival_hour",)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return (
            normalise(parse_lines(batch_df))
            .groupBy(
                clock.truncate_timestamp("received_at", clock.HOUR).alias(
                    "arrival_hour"
                )
            )
            .agg(
                F.count_if(~F.col("is_record")).alias("broken_lines"),
                *quality_counters(),
            )
            .select(
                "arrival_hour",
                F.col("initial_count").alias("line_count"),
                "broken_lines",
                (F.col("rows_dropped") - F.col("broken_lines")).alias("rows_dropped"),
                "final_count",
                "valid_coord_count",
            )
        )


class WindowCounts(CountingJob):
    """Counts total and late violations per type and 3-hour event-time window.

    A violation is late if it is received after its window ends.
    """

    schema = f"window_start timestamp, violation_type string, {TOTAL} bigint, late_violations bigint"
    keys = ("window_start", "violation_type")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return clean(source_df).select("timestamp", "violation_type", "received_at")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        event_window = clock.truncate_timestamp("timestamp", 3 * clock.HOUR)
        arrival_window = clock.truncate_timestamp("received_at", 3 * clock.HOUR)
        return batch_df.groupBy(
            event_window.alias("window_start"), "violation_type"
        ).agg(
            F.count("*").alias(TOTAL),
            F.count_if(arrival_window > event_window).alias("late_violations"),
        )


class DetectedVehicles(CountingJob):
    """Counts vehicles per location, hour and type from a stream of detection bounding boxes.

    ``read_images`` is called for each batch to pick up images added since the stream started.
    """

    schema = "location string, hour_start timestamp, vehicle_type string, vehicle_count bigint"
    keys = ("location", "hour_start", "vehicle_type")

    def __init__(
        self, spark: SparkSession, folder: str, read_images: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self._read_images = read_images

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("image_id", "class_id")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        # A batch mostly refers to recent images, so filtering on its ID range enables data skipping.
        min_id, max_id = batch_df.agg(F.min("image_id"), F.max("image_id")).first()
        images_df = self._read_images().filter(
            F.col("image_id").between(min_id, max_id)
        )
        return hourly_vehicle_counts(images_df, batch_df)
