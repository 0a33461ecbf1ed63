"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.plans import ingest
from kerbside.queries import shared_sql, streams
from kerbside.queries.stacking import union_results
from kerbside.sources.tables import FILE_AGE_SETTING, read_table, stream_table
from kerbside.streaming import counters
from kerbside.streaming.centres import StreamingKMeans
from kerbside.streaming.ingest import LatestViolations, ingest_arriving_files
from kerbside.streaming.surges import LocationSurges
from tests import odd_rows
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import timestamp_at, delivery, make_json_record, write_files, write_rows


class IncrementalFileSource:
    """A streaming source table that is appended to one Parquet file at a time."""

    def __init__(self, spark, folder, name="raw_violations"):
        self._spark = spark
        self._folder = folder
        self._name = name
        self._files = 0

    def add(self, rows):
        """Write the rows to a new file and return the table as a streaming DataFrame."""
        self._files += 1
        write_rows(
            self._folder / f"{self._name}.parquet/{self._files}.parquet",
            self._name,
            rows,
        )
        return stream_table(self._spark, str(self._folder), self._name)


def crash_before_checkpoint_commit(job, source):
    """Fail the job after a batch is written but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(source)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Provide a function that runs a job over the edge-case rows in three batches.

    The function crashes the job during the second batch and returns the recovered job.
    """

    def run_with_crash(job_factory, name):
        rows = odd_rows.tables()[name][::-1]
        batch_size = len(rows) // 3
        source = IncrementalFileSource(spark, tmp_path, name)
        make_job = partial(job_factory, spark, f"{tmp_path}/job")
        make_job().catch_up(source.add(rows[:batch_size]))
        crash_before_checkpoint_commit(
            make_job(), source.add(rows[batch_size:-batch_size])
        )
        make_job().catch_up(source.add(rows[-batch_size:]))
        return make_job()

    return run_with_crash


def test_standard_results(interrupted, odd_tables):
    results = interrupted(counters.StandardResults, "violation_lines").results()
    combined_df = union_results(results).drop("sub_label")
    assert_matches_sql(combined_df, odd_tables, streams.STREAM_STANDARD_ANALYSIS_SQL)


@pytest.mark.parametrize("spelling", ["tion", r"\u0074ion"])
def test_file_line_and_stream_ingestion_preserve_raw_json_text(
    spark, tmp_path, spelling
):
    location_json = '{"a": 1.50, "b": [ "}\\",", {"Location": 1} ]}'
    record = (
        f'{{"Violation_ID": 1e3, "Timestamp": "2025-01-06 00:00:00", "Location" : {location_json} ,'
        '"Vehicle_Type": 7, "Vehicle_Type": "🚗", "Violation_Type":12.50, "x": {"Location": 2}}'
    )
    location_json, record = (
        text.replace("tion", spelling) for text in (location_json, record)
    )
    folder = write_files(tmp_path / "in", [record])
    ingest.ingest_json_files(spark, folder, f"{tmp_path}/by_file")
    ingest.ingest_json_lines(
        spark, folder, f"{tmp_path}/by_line", f"{tmp_path}/quarantine"
    )
    for output_name in ("by_file", "by_line"):
        expected = (
            "1e3",
            timestamp_at(),
            location_json,
            "12.50",
            "🚗",
            None,
            None,
            None,
        )
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{output_name}"), [expected])

    job = counters.StandardResults(spark, f"{tmp_path}/job")
    job.catch_up(
        IncrementalFileSource(spark, tmp_path, "violation_lines").add(
            [{"payload": record}]
        )
    )
    assert_same_rows(job.results()["top_10_locations"], [(location_json, 1)])
    assert_same_rows(job.results()["type_counts"], [("12.50", 1)])


def test_quality_counters(interrupted, odd_tables):
    job = interrupted(counters.QualityCounters, "violation_lines")
    assert_matches_sql(job.read(), odd_tables, streams.STREAM_QUALITY_COUNTERS_SQL)


def test_window_counts(interrupted, odd_tables):
    job = interrupted(counters.WindowCounts, "raw_violations")
    assert_matches_sql(job.read(), odd_tables, streams.STREAM_WINDOW_COUNTS_SQL)


def test_hotspots(interrupted, odd_tables):
    results = interrupted(counters.Hotspots, "raw_violations").results()
    assert_matches_sql(
        results["significant_hotspots"], odd_tables, streams.STREAM_HOTSPOTS_SQL
    )


def test_latest_violations(interrupted, odd_tables):
    latest_df = (
        interrupted(LatestViolations, "raw_violations").read().drop("received_at")
    )
    assert_matches_sql(latest_df, odd_tables, streams.STREAM_LATEST_VIOLATIONS_SQL)


def test_detected_vehicles(spark, interrupted, odd_tables):
    read_images = partial(read_table, spark, odd_tables, "images")
    job = interrupted(
        partial(counters.DetectedVehicles, read_images=read_images), "detections"
    )
    assert_matches_sql(job.read(), odd_tables, streams.STREAM_DETECTED_VEHICLES_SQL)


def test_location_surges(interrupted, odd_tables):
    job = interrupted(LocationSurges, "raw_violations")
    assert_matches_sql(job.read(), odd_tables, streams.STREAM_LOCATION_SURGES_SQL)


def test_surges_ignore_duplicates_and_clock_skew_but_count_late_records(
    spark, tmp_path
):
    source = IncrementalFileSource(spark, tmp_path)
    job = LocationSurges(spark, f"{tmp_path}/job", min_violations=2)
    future_dated = delivery(9, timestamp="2036-01-01 00:00:00")
    next_month = delivery(
        3, timestamp=str(timestamp_at(days=30)), received_at=timestamp_at(days=30)
    )
    assert job.catch_up(
        source.add([delivery(1), delivery(1), future_dated, next_month])
    ).isEmpty()

    late_record = delivery(2, timestamp=str(timestamp_at(minutes=-1)))
    query = job.start(source.add([late_record, late_record]))
    query.awaitTermination()
    expected_alerts = [
        ("Mill Road", timestamp_at(minutes=minutes), 2) for minutes in (-45, -30, -15)
    ]
    assert_same_rows(job.read(), expected_alerts)
    assert query.lastProgress.stateOperators == []
    assert_same_rows(job.catch_up(source.add([delivery(1)])), expected_alerts)


def test_new_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, odd_tables
):
    contents = [row["content"] or "" for row in odd_rows.tables()["violation_files"]]
    input_path = tmp_path / "watched"
    output_path = f"{tmp_path}/cleaned"
    run_ingestion = partial(
        ingest_arriving_files,
        spark,
        str(input_path),
        output_path,
        f"{tmp_path}/progress",
    )

    write_files(input_path, contents[:3])
    run_ingestion()
    for file in Path(write_files(input_path, contents[3:])).iterdir():
        os.utime(file, (86_400, 86_400))
    run_ingestion()
    run_ingestion()
    assert_matches_sql(
        spark.read.parquet(output_path), odd_tables, streams.STREAM_INGEST_FILES_SQL
    )


def test_stream_skips_files_older_than_max_file_age(spark, tmp_path, settings):
    settings({FILE_AGE_SETTING: "90d"})
    input_path = tmp_path / "watched"
    output_path = f"{tmp_path}/cleaned"
    for index, day in enumerate([200, 150, 100]):
        write_files(input_path, [make_json_record(Location=f"Day {day}")])
        os.utime(input_path / f"{index}.json", (day * 86_400, day * 86_400))
        ingest_arriving_files(
            spark, str(input_path), output_path, f"{tmp_path}/progress"
        )
    assert_same_rows(
        spark.read.parquet(output_path).select("location"), [("Day 200",), ("Day 150",)]
    )


def make_deliveries(day, *latitudes):
    return [
        delivery(latitude=str(degrees), received_at=timestamp_at(days=day))
        for degrees in latitudes
    ]


def test_centroids_move_towards_new_records_as_weights_decay(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path)
    make_job = partial(StreamingKMeans, spark, f"{tmp_path}/job", k=2)
    make_job().catch_up(source.add(make_deliveries(0, 10, 10, 50, 50)))
    crash_before_checkpoint_commit(make_job(), source.add(make_deliveries(7, 12)))
    centroids_df = make_job().catch_up(source.add(make_deliveries(8, "NaN", 91)))
    assert_same_rows(
        centroids_df.select("centre_latitude", "recent_violations", "updated_at"),
        [(11.0, 2.0, timestamp_at(days=7)), (50.0, 1.0, timestamp_at(days=7))],
    )


def test_decayed_centroid_is_reseeded_from_new_records(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path)
    job = StreamingKMeans(spark, f"{tmp_path}/job", k=2)
    for rows in (
        make_deliveries(0, 10, -80),
        make_deliveries(350, 10),
        make_deliveries(350, 10, 30),
    ):
        centroids_df = job.catch_up(source.add(rows))
    assert_same_rows(centroids_df.select("centre_latitude"), [(10.0,), (30.0,)])


def test_centroids_preserve_total_decayed_weight_and_weighted_mean(spark, tables):
    reference_sql = f"""
        SELECT 5, sum(weight), sum(weight * latitude), sum(weight * longitude) FROM (
            SELECT *, epoch_us(received_at) // 1000000 AS arrival,
                0.5 ** ((max(arrival) OVER () - arrival) / (7 * 86400)) AS weight
            FROM {shared_sql.DELIVERIES} WHERE {shared_sql.VALID_POINT})"""
    totals_df = streams.stream_kmeans_centres(spark, tables).selectExpr(
        "count(*)",
        "sum(recent_violations)",
        "sum(recent_violations * centre_latitude)",
        "sum(recent_violations * centre_longitude)",
    )
    assert_same_rows(totals_df, run_sql(tables, reference_sql))
