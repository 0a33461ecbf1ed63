"""Fuzz tests that compare every reader with Python's JSON parser on corrupted input."""

import json
import random
from collections import Counter

from kerbside.operators.json_records import audit_files, parse_lines
from kerbside.sources.json_files import read_json_files
from tests.rows import make_json_record, write_files

RECORD = make_json_record(
    Severity=3, Vehicle_Type={"axles": [2, None]}, Note={"seen": [True, "a\\b"]}
)
JSON_WHITESPACE = " \t\r\n"


def generate_corrupted_variants(text, num_mutations):
    """Return every prefix of the text, plus random single-character deletions, insertions and replacements."""
    rng = random.Random(1)
    variants = [text[:end] for end in range(len(text) + 1)]
    for _ in range(num_mutations):
        position = rng.randrange(len(text) + 1)
        new_char = rng.choice(["", *'{}[]",:\\ 1x\t'])
        variants.append(
            text[:position] + new_char + text[position + rng.randrange(2) :]
        )
    return variants


def get_expected_parse_result(text):
    """Return the expected status and record count for a file's contents."""
    text = text.strip(JSON_WHITESPACE)
    try:
        value, end = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return "malformed" if text else "empty", 0
    records = value if isinstance(value, list) else [value]
    if not all(isinstance(record, dict) for record in records):
        return "malformed", 0
    return "trailing" if text[end:] else "ok", len(records)


CORRUPTED_FILE_CONTENTS = generate_corrupted_variants(
    f"[{RECORD},\n{RECORD}]", 1_000
) + generate_corrupted_variants(RECORD, 500)


def test_file_audit(frame):
    uploads = [
        {"file_id": file_id, "content": text}
        for file_id, text in enumerate(CORRUPTED_FILE_CONTENTS)
    ]
    audit_rows = audit_files(frame(uploads, "violation_files")).collect()
    actual = {
        CORRUPTED_FILE_CONTENTS[row.file_id]: (row.status, row.records_read)
        for row in audit_rows
    }
    assert [
        (text, actual[text])
        for text in CORRUPTED_FILE_CONTENTS
        if actual[text] != get_expected_parse_result(text)
    ] == []


def test_file_reader(spark, tmp_path):
    records_df = read_json_files(spark, write_files(tmp_path, CORRUPTED_FILE_CONTENTS))
    file_names = records_df.selectExpr("_metadata.file_name").collect()
    record_counts = Counter(int(name.removesuffix(".json")) for (name,) in file_names)
    assert [
        text
        for file_id, text in enumerate(CORRUPTED_FILE_CONTENTS)
        if record_counts[file_id] != get_expected_parse_result(text)[1]
    ] == []


def test_line_parser(frame):
    lines_df = frame(
        [{"payload": text} for text in generate_corrupted_variants(RECORD, 3_000)],
        "violation_lines",
    )
    parsed_rows = parse_lines(lines_df).select("payload", "is_record").collect()
    assert [
        text
        for text, is_record in parsed_rows
        if is_record != (get_expected_parse_result(text) == ("ok", 1))
    ] == []
