"""Tests for batch job outputs and failure handling. All malformed input is synthetic."""

import logging
import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kerbside.models.geo_clusters import cluster_density
from kerbside.operators import hotspots
from kerbside.operators.dashboard import build_panel_rows
from kerbside.plans import analysis, batch_run, ingest
from kerbside.plans.batch_run import OutputFolders, run_batch
from kerbside.plans.dashboard import Dashboard
from kerbside.plans.ingest import IngestReport
from kerbside.queries.stacking import sizes
from kerbside.schema import JSON_KEYS, POINT_COLUMNS
from kerbside.sources import folders, landing
from kerbside.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.rows import (
    timestamp_at,
    delivery,
    make_json_record,
    make_violations_at,
    make_violation,
    write_files,
)


@pytest.fixture
def cleaned(make_tables):
    return lambda rows: table_path(make_tables(violations=rows), "violations")


@pytest.fixture
def uploads(tmp_path):
    records = [make_json_record(Latitude=str(latitude)) for latitude in range(6)]
    return write_files(tmp_path / "uploads", [f"[{','.join(records)}]"])


def read_table_columns(spark, output_dir):
    return {
        path.stem: spark.read.parquet(str(path)).columns
        for path in Path(output_dir).iterdir()
    }


def fail(*_arguments, **_options):
    raise RuntimeError("stopped")


def test_ingest_tolerates_malformed_files_and_invalid_values(spark, tmp_path):
    valid = make_json_record()
    bad_latitude = make_json_record(Latitude="n/a")
    missing_timestamp = make_json_record(Timestamp="")
    files = [
        f"[{valid}, {bad_latitude}, {missing_timestamp}]",
        f"{valid}\n{valid}",
        f"[{valid}, {{",
        "",
        "<html>",
    ]
    report = ingest.ingest_json_files(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert report == IngestReport(4, final_count=3, rows_dropped=1, valid_coord_count=2)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


@pytest.mark.parametrize(("group_files", "least_groups"), [(1, 6), (3, 2), (100, 1)])
def test_grouped_ingest_reads_each_file_exactly_once(
    spark, tmp_path, group_files, least_groups
):
    names = [
        "loose",
        "odd [1] {a,b}*",
        "day 1/a",
        "day 1/b",
        "day 1/late/c",
        "day [2]/a",
    ]
    for name in [*names, ".draft", "_temporary/a"]:
        file = tmp_path / "in" / f"{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(make_json_record(Violation_ID=name))
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    assert (
        len(list(folders.iter_file_groups(spark, input_dir, group_files)))
        >= least_groups
    )

    ingest.ingest_json_files(spark, f"{input_dir}/loo*.json", output_dir)
    report = ingest.ingest_json_files(
        spark, input_dir, output_dir, group_files=group_files
    )
    assert report == IngestReport(6, final_count=6, rows_dropped=0, valid_coord_count=6)
    assert_same_rows(
        spark.read.parquet(output_dir).select("violation_id"),
        [(name,) for name in names],
    )


def test_missing_input_fails_without_overwriting_cleaned_table(
    spark, uploads, tmp_path
):
    output = OutputFolders.under(str(tmp_path))
    ingest.ingest_json_files(spark, uploads, output.cleaned)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_batch(spark, f"{tmp_path}/absent", output)
    assert spark.read.parquet(output.cleaned).count() == 6


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    malformed_lines = [make_json_record()[:50], " ping\r", "42"]
    input_dir = write_files(
        tmp_path / "in",
        ["\n".join([*malformed_lines, "", "  ", "{}", make_json_record()])],
    )
    report = ingest.ingest_json_lines(
        spark, input_dir, f"{tmp_path}/out", f"{tmp_path}/quarantine"
    )
    assert report == IngestReport(2, final_count=1, rows_dropped=1, valid_coord_count=1)
    quarantine_df = spark.read.text(f"{tmp_path}/quarantine", lineSep="\n")
    assert_same_rows(quarantine_df, [(line,) for line in malformed_lines])


def test_rejected_rows_are_quarantined_with_all_original_values(frame, tmp_path):
    raw_df = frame(
        [delivery(violation_id=" ", severity=" High", image_id=4)], "raw_violations"
    )
    quarantine_df = ingest.quarantine_rejected(raw_df, f"{tmp_path}/quarantine")
    assert [tuple(row) for row in quarantine_df.collect()] == [
        (*raw_df.first(), "missing_id")
    ]


@pytest.mark.parametrize("watched", [False, True])
def test_uploads_are_restored_byte_for_byte(frame, tmp_path, watched):
    contents = {1: "[\r\n]", 2: None, -30_000: "Café"}
    rows = [
        {"file_id": file_id, "content": content}
        for file_id, content in contents.items()
    ]
    landing_dir = tmp_path / "landing zone"
    assert (
        landing.write_upload_files(
            frame(rows, "violation_files"), str(landing_dir), watched=watched
        )
        == 3
    )
    assert {file.name: file.read_bytes() for file in landing_dir.rglob("*.*")} == {
        f"{file_id}.json": (content or "").encode()
        for file_id, content in contents.items()
    }


@pytest.mark.parametrize(
    "job", [analysis.run_standard_analysis, analysis.run_advanced_analysis]
)
def test_analysis_fails_without_cleaned_table(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, f"{tmp_path}/absent", f"{tmp_path}/out")


def test_standard_analysis_writes_expected_tables_and_columns(spark, cleaned, tmp_path):
    rows = [make_violation(location=name) for name in "abbccc"]
    results = analysis.run_standard_analysis(
        spark, cleaned(rows), f"{tmp_path}/out", top_n=2
    )
    assert_same_rows(results["top_2_locations"], [("c", 3), ("b", 2)])
    assert read_table_columns(spark, tmp_path / "out") == {
        "hourly_counts": ["violation_hour", "total_violations"],
        "dayofweek_counts": ["violation_dayofweek", "total_violations"],
        "type_counts": ["violation_type", "total_violations"],
        "top_2_locations": ["location", "total_violations"],
    }


def test_advanced_analysis_respects_parameters_and_overwrites_stale_results(
    spark, cleaned, tmp_path
):
    output_dir = f"{tmp_path}/out"
    rows = make_violations_at((float(cell), 0.0) for cell in [*range(12), *range(4)])
    results = analysis.run_advanced_analysis(
        spark, cleaned(rows), output_dir, clusters=2, deviations=1
    )
    assert results["significant_hotspots"].count() == 4
    assert results["kmeans_cluster_density"].count() == 2

    analysis.run_advanced_analysis(
        spark, cleaned([make_violation(latitude=None)]), output_dir
    )
    for name in ("geo_grid_counts", "significant_hotspots", "kmeans_cluster_density"):
        assert spark.read.parquet(table_path(output_dir, name)).isEmpty()


def test_advanced_analysis_scans_input_once_each_for_temporal_and_spatial_results(
    spark, frame, metered, tmp_path, monkeypatch
):
    violations_df, rows_read = metered(
        frame(make_violations_at((float(cell), 0.0) for cell in range(20)))
    )
    monkeypatch.setattr(analysis, "read_cleaned", lambda *_: violations_df)
    analysis.run_advanced_analysis(spark, "cleaned", f"{tmp_path}/out")
    assert rows_read.value == 2 * 20


@pytest.mark.parametrize("ordinary", [0, 30])
def test_spatial_results_from_shared_points_match_standalone_operators(
    spark, cleaned, tmp_path, ordinary
):
    edge_case_points = [
        (None, 1.0),
        (1.0, None),
        (None, None),
        (math.nan, 1.0),
        (1.0, -math.inf),
        (-0.0, 0.0),
    ]
    path = cleaned(
        make_violations_at(
            [*edge_case_points, *((step / 2_000, 1.0) for step in range(ordinary))] * 2
        )
    )
    violations_df = spark.read.parquet(path)
    results = analysis.run_advanced_analysis(spark, path, f"{tmp_path}/out")
    assert_same_rows(
        results["geo_grid_counts"], hotspots.geo_grid_counts(violations_df)
    )
    assert_same_rows(
        results["significant_hotspots"], hotspots.significant_hotspots(violations_df)
    )
    assert (
        results["kmeans_cluster_density"].collect()
        == cluster_density(violations_df).collect()
    )
    assert results["kmeans_cluster_density"].count() == (5 if ordinary else 0)


def test_advanced_analysis_skips_spatial_results_without_coordinate_columns(
    spark, frame, tmp_path
):
    frame([make_violation()]).toDF(*JSON_KEYS).drop(*POINT_COLUMNS).write.parquet(
        f"{tmp_path}/cleaned"
    )
    analysis.run_advanced_analysis(spark, f"{tmp_path}/cleaned", f"{tmp_path}/out")
    assert set(read_table_columns(spark, tmp_path / "out")) == {
        "type_3hr_crosstab",
        "type_daytype_counts",
    }


def test_batch_continues_after_standard_analysis_failure(
    spark, uploads, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_run, "run_standard_analysis", fail)
    report = run_batch(spark, uploads, OutputFolders.under(str(tmp_path)))
    assert str(report.standard_failure) == "stopped"
    assert len(report.results) == 5


def test_rerun_recovers_from_partial_failure(spark, uploads, tmp_path, monkeypatch):
    output = OutputFolders.under(str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(analysis.geo_clusters, "cluster_density", fail)
        run_batch(spark, uploads, output)
    results = run_batch(spark, uploads, output).results
    assert [row.total_violations for row in sizes(results).collect()] == [6] * 9


def test_dashboard_is_empty_without_results(spark, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(dashboard.headline(), [(None, "N/A", "N/A")])
    assert dashboard.panels().collect() == []


@pytest.mark.parametrize("partitions", [1, 4])
def test_hotspot_ranking_is_independent_of_partition_count(spark, partitions):
    cells_df = spark.range(10, 50, numPartitions=partitions)
    hotspots_df = cells_df.selectExpr(
        "string(id) AS geo_grid_cell", "id % 3 AS total_violations"
    )
    expected_order = sorted(range(10, 50), key=lambda cell: -(cell % 3))
    assert_same_rows(
        build_panel_rows({"hotspots": hotspots_df}),
        [
            ("hotspots", str(cell), rank, cell % 3, None)
            for rank, cell in enumerate(expected_order, 1)
        ],
    )


def test_unreadable_result_empties_only_its_own_panel(spark, cleaned, tmp_path, caplog):
    output_dir = tmp_path / "out"
    rows = [make_violation(timestamp=timestamp_at(days=4, hours=9))] * 10 + [
        make_violation(timestamp=timestamp_at(hours=10))
    ]
    analysis.run_standard_analysis(spark, cleaned(rows), str(output_dir))
    for file in (output_dir / "type_counts.parquet").glob("part-*"):
        file.write_text("not Parquet")

    dashboard = Dashboard(spark, str(output_dir), str(output_dir))
    with caplog.at_level(logging.WARNING):
        assert_same_rows(dashboard.headline(), [(None, "N/A", "Mill Road")])
    assert "type_counts" in caplog.text
    assert_same_rows(
        dashboard.panels(),
        [
            ("hourly", "9", 1, 10, 12.0),
            ("hourly", "10", 2, 1, 12.0),
            ("dayofweek", "Mon", 1, 1, 12.0),
            ("dayofweek", "Fri", 2, 10, 12.0),
            ("locations", "Mill Road", 1, 11, 13.1),
        ],
    )
