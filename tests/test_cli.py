"""CLI tests that run commands in the shared test Spark session."""

import pytest
from pyspark.errors import AnalysisException

from kerbside.cli import main
from kerbside.plans.day_table import read_day_table
from kerbside.plans.upsert import ViolationStore
from kerbside.queries.catalogue import QUERIES
from tests.catalogue import SQL_STATEMENTS
from tests.compare import assert_matches_sql
from tests.rows import make_json_record, write_files


@pytest.fixture
def kerbside(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run


def test_dashboard_shows_batch_results(kerbside, tmp_path):
    input_dir = write_files(
        tmp_path / "in", [make_json_record(), make_json_record(Location="Zoo Gate")]
    )
    kerbside("run", input_dir, tmp_path / "out", "--top", 1)
    output = kerbside("dashboard", tmp_path / "out", "--top", 1)
    assert "Mill Road" in output and "10.0_20.0" in output and "Zoo Gate" not in output


@pytest.mark.parametrize(
    ("ingest", "analysis", "result"),
    [
        ("ingest-files", "standard", "type_counts"),
        ("ingest-lines", "advanced", "geo_grid_counts"),
        ("watch", "standard", "hourly_counts"),
    ],
)
def test_ingest_and_analysis_run_separately(
    spark, kerbside, tmp_path, ingest, analysis, result
):
    kerbside(
        ingest, write_files(tmp_path / "in", [make_json_record()] * 2), tmp_path / "out"
    )
    kerbside(analysis, tmp_path / "out")
    stored_df = spark.read.parquet(f"{tmp_path}/out/{analysis}/{result}.parquet")
    assert stored_df.first().total_violations == 2


def test_append_is_idempotent_per_delivery(spark, kerbside, tmp_path):
    input_dir = write_files(tmp_path / "in", [make_json_record()])
    for delivery_id in ("monday", "monday", "tuesday"):
        kerbside("append", input_dir, tmp_path, delivery_id)
    assert read_day_table(spark, f"{tmp_path}/by_day").count() == 2


def test_upsert(spark, kerbside, odd_tables, tmp_path):
    kerbside("upsert", odd_tables, tmp_path)
    stored_df = ViolationStore(spark, f"{tmp_path}/by_id").read()
    assert_matches_sql(stored_df, odd_tables, SQL_STATEMENTS["upsert_violations"])


def test_audit(kerbside, tmp_path):
    assert "malformed" in kerbside(
        "audit", write_files(tmp_path / "in", ["[{"]), tmp_path / "out"
    )


@pytest.mark.parametrize(
    ("job", "column"), [("quality", "line_count"), ("vehicles", "hour_start")]
)
def test_stream(kerbside, odd_tables, tmp_path, job, column):
    assert column in kerbside("stream", job, odd_tables, tmp_path)


def test_dashboard_shows_streaming_results(kerbside, odd_tables, tmp_path):
    for job in ("standard", "hotspots"):
        kerbside("stream", job, odd_tables, tmp_path)
    output = kerbside("dashboard", tmp_path)
    assert "hourly" in output and "hotspots" in output and "N/A" not in output


def test_query_save_rejects_existing_path(spark, kerbside, odd_tables, tmp_path):
    assert "Signal Jump" in kerbside(
        "query", "type_counts", odd_tables, "--save", tmp_path / "out"
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        kerbside("query", "hourly_counts", odd_tables, "--save", tmp_path)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), odd_tables, SQL_STATEMENTS["type_counts"]
    )


def test_help_lists_one_query_per_line(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    query_lines = capsys.readouterr().out.splitlines()[-len(QUERIES) :]
    assert [line.split()[0] for line in query_lines] == list(QUERIES)
