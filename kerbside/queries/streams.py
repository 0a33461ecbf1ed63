"""Streaming jobs that run until all available input has been processed.

Each job's final result matches the equivalent batch query, regardless of micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.queries import shared_sql as sql
from kerbside.queries.jobs import INGEST_JSON_FILES_SQL
from kerbside.queries.maintenance import LATEST_DELIVERIES_SQL
from kerbside.queries.stacking import union_results
from kerbside.schema import CLEANED_SCHEMA
from kerbside.sources import landing
from kerbside.sources.tables import read_table, stream_table
from kerbside.sources.workspace import new_workspace_path
from kerbside.streaming import counters, ingest
from kerbside.streaming.centres import StreamingKMeans
from kerbside.streaming.surges import LocationSurges


def stream_ingest_files(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest uploads as they arrive in a landing directory and return the cleaned table."""
    workspace = new_workspace_path(spark, "stream-ingest")
    source = f"{workspace}/landing"
    sink = f"{workspace}/cleaned"
    landing.write_upload_files(
        read_table(spark, tables, "violation_files"), source, watched=True
    )
    ingest.ingest_arriving_files(spark, source, sink, f"{workspace}/checkpoint")
    return spark.read.schema(CLEANED_SCHEMA).parquet(sink)


STREAM_INGEST_FILES_SQL = INGEST_JSON_FILES_SQL


def stream_standard_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the four standard results from the live JSON feed."""
    job = counters.StandardResults(spark, new_workspace_path(spark, "stream-standard"))
    job.catch_up(stream_table(spark, tables, "violation_lines"))
    return union_results(job.results()).drop("sub_label")


STREAM_STANDARD_ANALYSIS_SQL = (
    f"FROM {sql.standard_results(sql.cleaned(sql.LINE_RECORDS))}"
)


def stream_quality_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Compute data quality metrics for the live feed by arrival hour."""
    job = counters.QualityCounters(spark, new_workspace_path(spark, "stream-quality"))
    return job.catch_up(stream_table(spark, tables, "violation_lines"))


STREAM_QUALITY_COUNTERS_SQL = f"""
    SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS line_count,
        count(*) FILTER (NOT is_record) AS broken_lines,
        count(*) FILTER (is_record AND NOT is_kept) AS rows_dropped,
        count(*) FILTER (is_kept) AS final_count,
        count(latitude + longitude) FILTER (is_kept) AS valid_coord_count
    FROM {sql.parse_records(sql.LINE_RECORDS)} GROUP BY ALL"""


def stream_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations by type in 3-hour event-time windows, including late-arriving records."""
    job = counters.WindowCounts(spark, new_workspace_path(spark, "stream-windows"))
    return job.catch_up(stream_table(spark, tables, "raw_violations"))


STREAM_WINDOW_COUNTS_SQL = f"""
    SELECT window_start, violation_type, count(*) AS total_violations,
        count(*) FILTER (received_at >= window_start + INTERVAL 3 HOURS) AS late_violations
    FROM (SELECT *, time_bucket(INTERVAL 3 HOURS, timestamp) AS window_start FROM {sql.DELIVERIES})
    GROUP BY ALL"""


def stream_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the statistical hotspots as new records arrive."""
    job = counters.Hotspots(spark, new_workspace_path(spark, "stream-hotspots"))
    job.catch_up(stream_table(spark, tables, "raw_violations"))
    return job.results()["significant_hotspots"]


STREAM_HOTSPOTS_SQL = f"""
    SELECT geo_grid_cell, total_violations FROM {sql.cell_hotspot_stats(sql.DELIVERIES)} WHERE is_hot"""


def stream_latest_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the latest record per violation ID from a stream with duplicates and corrections."""
    job = ingest.LatestViolations(spark, new_workspace_path(spark, "stream-latest"))
    return job.catch_up(stream_table(spark, tables, "raw_violations")).drop(
        "received_at"
    )


STREAM_LATEST_VIOLATIONS_SQL = LATEST_DELIVERIES_SQL


def stream_location_surges(spark: SparkSession, tables: str) -> DataFrame:
    """Flag locations with five or more on-time records in a one-hour sliding window."""
    job = LocationSurges(spark, new_workspace_path(spark, "stream-surges"))
    return job.catch_up(stream_table(spark, tables, "raw_violations"))


STREAM_LOCATION_SURGES_SQL = f"""
    SELECT location, window_start, count(DISTINCT record_id) AS total_violations
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, timestamp)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {sql.DELIVERIES}
        WHERE location <> 'Unknown'
            AND received_at BETWEEN timestamp AND timestamp + INTERVAL 1 HOUR)
    GROUP BY ALL HAVING total_violations >= 5"""


def stream_detected_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """Count vehicles by location, hour and type from the stream of object detections."""
    read_images = partial(read_table, spark, tables, "images")
    job = counters.DetectedVehicles(
        spark, new_workspace_path(spark, "stream-vehicles"), read_images
    )
    return job.catch_up(stream_table(spark, tables, "detections"))


STREAM_DETECTED_VEHICLES_SQL = f"""
    SELECT location, date_trunc('hour', captured_at) AS hour_start, vehicle_type,
        count(*) AS vehicle_count
    FROM {sql.VEHICLES} JOIN {sql.IMAGES} USING (image_id)
    WHERE captured_at IS NOT NULL GROUP BY ALL"""


def stream_kmeans_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Update five streaming k-means centroids, weighting records with a one-week half-life."""
    job = StreamingKMeans(spark, new_workspace_path(spark, "stream-centres"))
    return job.catch_up(stream_table(spark, tables, "raw_violations"))
