"""Tests for cleaning rules and data quality audits. All malformed input is synthetic."""

import pytest
from pyspark.errors import PySparkException

from kerbside.operators import cleaning, json_records, quality
from kerbside.schema import FIELDS
from tests.compare import assert_same_rows
from tests.rows import MONDAY, timestamp_at, delivery, make_json_record, make_violation


@pytest.fixture
def raw(frame):
    return lambda *rows: frame(list(rows), "raw_violations")


def test_trims_spaces_but_preserves_tabs(raw):
    padded_row = delivery(
        violation_id=" a ",
        location="  ",
        violation_type="\t",
        vehicle_type="",
        severity="High",
    )
    assert_same_rows(
        cleaning.clean(raw(padded_row)).select(*FIELDS),
        [("a", MONDAY, "Unknown", "\t", None, None, 10.0, 20.0)],
    )


def test_each_row_is_kept_or_rejected_with_all_reasons(raw):
    raw_df = raw(
        delivery(1, latitude="north"),
        delivery(2, violation_id=None, violation_type=" ", timestamp=""),
        delivery(3, timestamp="yesterday"),
    )
    assert_same_rows(cleaning.clean(raw_df).select("record_id"), [(1,)])
    assert_same_rows(
        cleaning.get_rejected_rows(raw_df).select("record_id", "reasons"),
        [(2, "missing_id,missing_type,missing_timestamp"), (3, "bad_timestamp")],
    )


def test_parses_extra_timestamp_formats(raw):
    raw_df = raw(delivery(timestamp="06/01/2025 07:30"), delivery())
    cleaned_df = cleaning.clean(raw_df, extra_time_formats=["dd/MM/yyyy HH:mm"])
    assert_same_rows(
        cleaned_df.select("timestamp"), [(timestamp_at(hours=7.5),), (MONDAY,)]
    )


def test_strict_mode_raises_on_invalid_numbers_but_allows_blanks(raw):
    assert (
        cleaning.clean(raw(delivery(severity=" ")), strict=True).first().severity
        is None
    )
    with pytest.raises(PySparkException, match="severity is not a number: 3.7"):
        cleaning.clean(raw(delivery(severity="3.7")), strict=True).collect()


def test_valid_line_requires_exactly_one_json_object(frame):
    record = make_json_record()
    valid_payloads = [record, f" {record}\r", "{}"]
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        '"text"',
        record[:-1],
        f"{record} x",
        f"{record},{record}",
        f"[{record}]",
    ]
    invalid_payloads += [
        "{'Violation_ID': 'v'}",
        '{"Latitude": NaN}',
        f'{record}],"end":true}} x',
    ]
    lines_df = frame(
        [{"payload": payload} for payload in valid_payloads + invalid_payloads],
        "violation_lines",
    )
    assert_same_rows(
        json_records.parse_lines(lines_df).select("payload", "is_record"),
        [
            (payload, payload in valid_payloads)
            for payload in valid_payloads + invalid_payloads
        ],
    )


def test_json_values_are_cast_to_strings_and_keys_are_case_sensitive(frame):
    payload = '{"Violation_ID": 17, "Location": {"a":1}, "Severity": true, "vehicle_type": "Car"}'
    parsed_df = json_records.parse_lines(
        frame([{"payload": payload}], "violation_lines")
    )
    assert_same_rows(
        parsed_df.select("violation_id", "location", "severity", "vehicle_type"),
        [("17", '{"a":1}', "true", None)],
    )


def test_file_audit_reports_parse_status_and_record_counts(frame):
    valid = make_json_record()
    invalid = make_json_record(Timestamp="soon")
    expected_by_content = {
        f"[{valid}, {invalid}]\r\n": ("ok", 2, 1),
        f"\ufeff{valid}": ("ok", 1, 1),
        "[]": ("ok", 0, 0),
        f"{valid}\n{valid}": ("trailing", 1, 1),
        f"{valid},{valid}": ("trailing", 1, 1),
        f"[{valid}]]": ("trailing", 1, 1),
        f"[{valid}, {valid[:40]}": ("malformed", 0, 0),
        f"[{valid}, 3]": ("malformed", 0, 0),
        f"[[{valid}]]": ("malformed", 0, 0),
        "null": ("malformed", 0, 0),
        " \n": ("empty", 0, 0),
        None: ("empty", 0, 0),
    }
    uploads = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(expected_by_content)
    ]
    assert_same_rows(
        json_records.audit_files(frame(uploads, "violation_files")),
        [
            (file_id, *expected)
            for file_id, expected in enumerate(expected_by_content.values())
        ],
    )


def test_label_variants_map_to_most_frequent_spelling(frame):
    canonical = "Café Row"
    variants = ["CAFÉ ROW", "Cafe\u0301 Row", "\tCafé\u00a0Row"]
    names = [canonical, canonical, *variants, "Cafe Row"]
    assert_same_rows(
        quality.label_variants(
            frame([make_violation(location=name) for name in names])
        ),
        [("location", variant, 1, canonical, 2) for variant in variants],
    )


def test_clock_faults_exclude_minor_drift_and_late_arrivals(raw):
    raw_df = raw(
        delivery(location="drifting", received_at=timestamp_at(minutes=-5)),
        delivery(location="late", received_at=timestamp_at(days=40)),
        delivery(location="wrong", received_at=timestamp_at(minutes=-6)),
        delivery(location="wrong", received_at=timestamp_at(days=400)),
        delivery(location="wrong"),
    )
    faults_df = quality.clock_faults(cleaning.clean(raw_df))
    assert_same_rows(faults_df, [("wrong", 3, 1, 1, timestamp_at(days=400))])
