"""Parse raw string records into typed violations.

All transformations here are row-wise, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import parsing
from kerbside.schema import POINT_COLUMNS, UNKNOWN

PARSERS = {
    "timestamp": parsing.parse_timestamp,
    "severity": parsing.parse_integer,
    "latitude": parsing.parse_double,
    "longitude": parsing.parse_double,
}


def normalise(
    raw: DataFrame, *, extra_time_formats: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Trim and parse the eight violation fields; other columns pass through.

    Blank and unparseable values become null, and a missing location becomes ``Unknown``. With
    ``strict``, a non-numeric severity or coordinate fails the job instead.
    """
    timestamp = parsing.parse_timestamp(F.trim("timestamp"), extra_time_formats)
    return raw.withColumn("timestamp", parsing.pushdown_barrier(timestamp)).withColumns(
        {
            "violation_id": parsing.blank_to_null("violation_id"),
            "location": F.coalesce(parsing.blank_to_null("location"), F.lit(UNKNOWN)),
            "violation_type": parsing.blank_to_null("violation_type"),
            "vehicle_type": parsing.blank_to_null("vehicle_type"),
            **{
                name: _parse_numeric_field(name, strict)
                for name in ("severity", *POINT_COLUMNS)
            },
        }
    )


def has_required_fields() -> Column:
    """Return whether a normalised row has the id, type and timestamp that every analysis needs."""
    return (
        F.isnotnull("violation_id")
        & F.isnotnull("violation_type")
        & F.isnotnull("timestamp")
    )


def clean(
    raw: DataFrame, *, extra_time_formats: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Apply `normalise` and drop rows missing a required field. Does not deduplicate."""
    return normalise(raw, extra_time_formats=extra_time_formats, strict=strict).filter(
        has_required_fields()
    )


def rejection_reasons(
    violation_id: Column, violation_type: Column, timestamp: Column
) -> Column:
    """Return the comma-separated reasons `clean` rejects a raw record; empty if it is valid."""
    timestamp_str = parsing.blank_to_null(timestamp)
    return F.concat_ws(
        ",",
        F.when(parsing.blank_to_null(violation_id).isNull(), "missing_id"),
        F.when(parsing.blank_to_null(violation_type).isNull(), "missing_type"),
        F.when(timestamp_str.isNull(), "missing_timestamp").when(
            parsing.parse_timestamp(timestamp_str).isNull(), "bad_timestamp"
        ),
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean` rejects, with an added ``reasons`` column."""
    reasons = rejection_reasons(
        raw["violation_id"], raw["violation_type"], raw["timestamp"]
    )
    return raw.withColumn("reasons", reasons).filter(F.col("reasons") != "")


def _parse_numeric_field(name: str, strict: bool) -> Column:
    value = PARSERS[name](F.col(name))
    if not strict:
        return value
    parse_error = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), name))
    return F.when(
        parsing.blank_to_null(name).isNotNull(), F.coalesce(value, parse_error)
    )
