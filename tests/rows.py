"""Builders for small input tables. All records are synthetic."""

import datetime as dt
import json
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from kerbside.schema import INPUT_TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}

MONDAY = dt.datetime(2025, 1, 6)


def timestamp_at(**offset: float) -> dt.datetime:
    """Return a naive UTC timestamp at the given offset from the start of `MONDAY`."""
    return MONDAY + dt.timedelta(**offset)


def make_violation(**overrides) -> dict:
    return {
        "violation_id": "v",
        "timestamp": MONDAY,
        "location": "Mill Road",
        "violation_type": "Signal Jump",
        "vehicle_type": "Car",
        "severity": 3,
        "latitude": 10.0,
        "longitude": 20.0,
    } | overrides


def make_violations_at(points) -> list[dict]:
    """Build one violation for each (latitude, longitude) pair."""
    return [
        make_violation(latitude=latitude, longitude=longitude)
        for latitude, longitude in points
    ]


def delivery(record_id: int = 1, **overrides) -> dict:
    raw_fields = {name: str(value) for name, value in make_violation().items()}
    return (
        raw_fields
        | {"record_id": record_id, "received_at": timestamp_at(minutes=1)}
        | overrides
    )


def make_json_record(**overrides) -> str:
    return json.dumps(
        {
            "Violation_ID": "v",
            "Timestamp": "2025-01-06T00:00:00Z",
            "Location": "Mill Road",
            "Violation_Type": "Signal Jump",
            "Vehicle_Type": "Car",
            "Severity": "3",
            "Latitude": "10.0",
            "Longitude": "20.0",
        }
        | overrides
    )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    columns = [column.split() for column in INPUT_TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    for table_name in INPUT_TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def read_rows(tables_dir: str, table_name: str = "violations") -> pd.DataFrame:
    """Read an input table into pandas, converting timestamps to naive UTC."""
    df = pq.read_table(Path(tables_dir, f"{table_name}.parquet")).to_pandas()
    for column in df.select_dtypes("datetimetz"):
        df[column] = df[column].dt.tz_convert(None)
    return df


def write_files(folder: Path, contents: list[str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for file_index, content in enumerate(contents, start=len(list(folder.iterdir()))):
        (folder / f"{file_index}.json").write_bytes(content.encode())
    return str(folder)
