"""Check that uploads are listed and read on executors. All corrupted input is synthetic."""

import bz2
import gzip
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.operators.cleaning import clean
from kerbside.plans.batch_run import OutputFolders, run_batch
from kerbside.plans.ingest import IngestReport, ingest_json_files, write_cleaned
from kerbside.schema import CLEANED_SCHEMA
from kerbside.sources.bundles import BundleStore
from kerbside.sources.json_files import (
    read_json_files,
    scan_json_files,
    stream_json_files,
)
from kerbside.streaming.ingest import ingest_arriving_files
from kerbside.streaming.runner import start_stream
from tests.rows import make_json_record, write_files
from tests.test_damaged_json import CORRUPTED_FILE_CONTENTS as DAMAGED

FILE_NUMBERS = range(2_000)


def make_json_records(ids):
    return [make_json_record(Violation_ID=str(violation_id)) for violation_id in ids]


def read_stored_ids(spark, table_path):
    return sorted(
        int(row[0])
        for row in spark.read.schema(CLEANED_SCHEMA).parquet(table_path).collect()
    )


def assert_matches_whole_file_read(spark, table_path, input_dir):
    expected = sorted(clean(read_json_files(spark, input_dir)).collect(), key=str)
    assert {"large", "gzip", "bzip2", "utf-16", "deep", "1e3"} <= {
        row[0] for row in expected
    }
    assert sorted(spark.read.parquet(table_path).collect(), key=str) == expected


@pytest.fixture
def places(tmp_path):
    """Return the input, cleaned table and checkpoint directories."""
    return f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress"


@pytest.fixture(scope="module")
def awkward_uploads(tmp_path_factory):
    def encode_record(violation_id, encoding="utf-8"):
        return (
            make_json_record(Violation_ID=violation_id)
            .replace("Mill", "Hà Nội")
            .encode(encoding)
        )

    unquoted_record = (
        make_json_record(Location={"a": [1.5]}).replace('"v"', "1e3").encode()
    )
    files = {
        "large.json": encode_record("large") + b" " * 17 * 2**20,
        "a.json.gz": gzip.compress(encode_record("gzip")),
        "a.json.bz2": bz2.compress(encode_record("bzip2")),
        "separator.json": encode_record("first") + b"\x1e" + encode_record("second"),
        "utf-16.json": encode_record("utf-16", "utf-16"),
        "utf-32.json": make_json_record().encode("utf-32"),
        "bad bytes.json": make_json_record().encode().replace(b"Mill", b"\xff"),
        "bare.json": unquoted_record,
        "bare.json.gz": gzip.compress(unquoted_record),
        "bare utf-16.json": make_json_record(Severity=3).encode("utf-16"),
        "marked.json": b"\xef\xbb\xbf" + unquoted_record,
        "a/b [1]/_day=2/é%20": encode_record("deep"),
        **{
            name: encode_record("hidden")
            for name in (".a", "_a", "_b/a.json", "a.json._COPYING_")
        },
    }
    input_dir = tmp_path_factory.mktemp("uploads") / "café 100%"
    write_files(input_dir, DAMAGED)
    for name, content in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
    return str(input_dir)


def test_stream_avoids_full_file_listing_on_driver(
    spark, tmp_path, places, files_on_driver
):
    for ids in (FILE_NUMBERS[:1_500], FILE_NUMBERS[1_500:]):
        write_files(tmp_path / "in", make_json_records(ids))
        assert (
            0 < files_on_driver(ingest_arriving_files, *places) < len(FILE_NUMBERS) / 10
        )
    assert read_stored_ids(spark, places[1]) == list(FILE_NUMBERS)


def test_bundled_stream_matches_whole_file_read(
    spark, awkward_uploads, places, files_on_driver
):
    assert files_on_driver(ingest_arriving_files, awkward_uploads, *places[1:]) < len(
        DAMAGED
    )
    assert_matches_whole_file_read(spark, places[1], awkward_uploads)


@pytest.mark.parametrize("copied", ["false", "bundle = 0", "true"])
def test_restart_after_bundling_failure_ingests_exactly_once(
    spark, tmp_path, places, monkeypatch, copied
):
    original_write = BundleStore.write

    def write_then_fail(store, assigned_df, batch):
        original_write(store, assigned_df.filter(copied), batch)
        raise RuntimeError("stopped")

    write_files(tmp_path / "in", make_json_records(range(300)))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(BundleStore, "write", write_then_fail)
        ingest_arriving_files(spark, *places)
    write_files(tmp_path / "in", make_json_records([300]))
    ingest_arriving_files(spark, *places)
    assert read_stored_ids(spark, places[1]) == list(range(301))


def test_unbundled_checkpoint_resumes_without_bundling(spark, tmp_path, places):
    input_dir, table_path, checkpoint_dir = places
    write_files(tmp_path / "in", make_json_records([1]))
    writer = clean(stream_json_files(spark, input_dir)).writeStream.option(
        "path", table_path
    )
    start_stream(writer, checkpoint_dir, None).awaitTermination()
    write_files(tmp_path / "in", make_json_records([2]))
    ingest_arriving_files(spark, *places)
    assert read_stored_ids(spark, table_path) == [1, 2]


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path, places):
    write_files(tmp_path / "in", make_json_records([1]))
    (tmp_path / "out").mkdir()

    def wait_for_ids(expected_ids):
        deadline = time.monotonic() + 60
        while read_stored_ids(spark, places[1]) != expected_ids:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            ingest_arriving_files, spark, *places, interval="200 milliseconds"
        )
        try:
            wait_for_ids([1])
            write_files(tmp_path / "late", make_json_records([2]))
            (tmp_path / "late").rename(tmp_path / "in/late")
            wait_for_ids([1, 2])
        finally:
            for query in spark.streams.active:
                query.stop()
        stream_future.result(timeout=60)


def test_batch_run_avoids_full_file_listing_on_driver(spark, tmp_path, files_on_driver):
    input_dir = write_files(tmp_path / "in", make_json_records(FILE_NUMBERS))
    output_dirs = OutputFolders.under(str(tmp_path))
    assert (
        0 < files_on_driver(run_batch, input_dir, output_dirs) < len(FILE_NUMBERS) / 10
    )
    assert read_stored_ids(spark, output_dirs.cleaned) == list(FILE_NUMBERS)


def test_ingest_avoids_full_file_listing_on_driver(
    spark, tmp_path, places, files_on_driver
):
    for subdir in range(40):
        write_files(
            tmp_path / f"in/{subdir}", make_json_records(FILE_NUMBERS[subdir::40])
        )
    assert 0 < files_on_driver(ingest_json_files, *places[:2]) < len(FILE_NUMBERS) / 10
    assert read_stored_ids(spark, places[1]) == list(FILE_NUMBERS)


def test_bundled_ingest_rows_and_report_match_whole_file_read(
    spark, awkward_uploads, tmp_path
):
    report = ingest_json_files(spark, awkward_uploads, f"{tmp_path}/out")
    assert report == write_cleaned(
        read_json_files(spark, awkward_uploads), f"{tmp_path}/direct"
    )
    assert_matches_whole_file_read(spark, f"{tmp_path}/out", awkward_uploads)


def test_hadoop_only_filesystem_is_read_in_file_groups(spark, tmp_path):
    write_files(tmp_path / "in", make_json_records(range(5)))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.uploads.link./a", tmp_path.as_uri()
    )
    input_uri = "viewfs://uploads/a/in"
    table_path = f"{tmp_path}/out"
    assert [group_df.count() for group_df in scan_json_files(spark, input_uri, 2)] == [
        2,
        2,
        1,
    ]
    assert ingest_json_files(
        spark, input_uri, table_path, group_files=2
    ) == IngestReport(5, 5, 0, 5)
    assert read_stored_ids(spark, table_path) == list(range(5))
