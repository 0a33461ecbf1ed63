"""Shared DuckDB SQL fragments for building the ``*_SQL`` statements in the query modules.

Relation constants are parenthesised for use in a FROM clause. Their timestamps are naive UTC.
"""

from kerbside.schema import FIELDS, JSON_KEYS

FIELD_LIST = ", ".join(FIELDS)
VALID_POINT = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def to_utc(column: str) -> str:
    """Convert a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def round_coordinate(column: str, decimals: int = 3) -> str:
    """Round a coordinate half away from zero, using its shortest decimal representation."""
    rounded = f"round({column}::VARCHAR::DECIMAL(38, 22), {decimals})::VARCHAR::DOUBLE"
    return f"CASE WHEN abs({column}) < 1e15 THEN {rounded} ELSE {column} END"


def format_coordinate(column: str) -> str:
    """Format a rounded coordinate for use in a grid cell label."""
    return rf"""CASE WHEN isnan({column}) THEN 'NaN'
        WHEN isinf({column}) THEN replace({column}::VARCHAR, 'inf', 'Infinity')
        WHEN abs({column}) >= 1e7
            THEN regexp_replace(printf('%.14e', {column}), '(\.\d+?)0*e\+0*', '\1E')
        ELSE {column}::VARCHAR END"""


def normalise_label(column: str) -> str:
    """Normalise the case, whitespace and Unicode form of a string column."""
    return (
        rf"lower(nfc_normalize(trim(regexp_replace({column}, '[\s\xA0]+', ' ', 'g'))))"
    )


def great_circle_m(left: str, right: str) -> str:
    """Compute the great-circle distance in metres between the coordinates of two relations."""
    return f"""2 * 6371000 * asin(least(1, sqrt(
        sin(radians({right}.latitude - {left}.latitude) / 2) ** 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
            * sin(radians({right}.longitude - {left}.longitude) / 2) ** 2)))"""


def with_features(relation: str) -> str:
    """Add time features and the grid cell to a relation of violations."""
    return f"""(
        SELECT *, hour(timestamp)::INTEGER AS violation_hour,
            strftime(timestamp, '%a') AS violation_dayofweek,
            (hour(timestamp) // 3 * 3)::VARCHAR AS time_window_3hr,
            if(isodow(timestamp) >= 6, 'Weekend', 'Weekday') AS day_type,
            timestamp::DATE AS violation_date,
            date_trunc('week', timestamp)::DATE AS week_start,
            {round_coordinate("latitude")} AS lat_rounded,
            {round_coordinate("longitude")} AS long_rounded,
            {format_coordinate("lat_rounded")} || '_' || {format_coordinate("long_rounded")} AS geo_grid_cell
        FROM {relation})"""


def parse_field(name: str) -> str:
    """Trim and cast a raw string field. Blank or unparseable values become null."""
    trimmed = f"nullif(trim({name}, ' '), '')"
    number_pattern = r"\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*"
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    field_formats = {
        "timestamp": (
            rf"\d{{4}}-\d\d-\d\d( {time_pattern}|T{time_pattern}Z)",
            "TIMESTAMP",
        ),
        "severity": (r"\s*[+-]?\d+\s*", "INTEGER"),
        "latitude": (number_pattern, "DOUBLE"),
        "longitude": (number_pattern, "DOUBLE"),
    }
    if name not in field_formats:
        return trimmed
    regex, data_type = field_formats[name]
    return f"if(regexp_full_match({trimmed}, '{regex}'), try_cast({trimmed} AS {data_type}), NULL)"


def parse_records(relation: str) -> str:
    """Parse raw records into typed fields and flag valid rows with ``is_kept``."""
    fields = ", ".join(f"{parse_field(name)} AS {name}" for name in FIELDS)
    return f"""(
        SELECT * REPLACE (coalesce(location, 'Unknown') AS location),
            violation_id IS NOT NULL AND violation_type IS NOT NULL AND timestamp IS NOT NULL
                AS is_kept
        FROM (SELECT * REPLACE ({fields}) FROM {relation}))"""


def cleaned(relation: str) -> str:
    """Parse raw records, drop invalid rows and add feature columns."""
    return with_features(f"(SELECT * FROM {parse_records(relation)} WHERE is_kept)")


def with_hotspot_stats(
    counts: str, partition_by: str = "", count: str = "total_violations"
) -> str:
    """Add per-partition statistics and the ``is_hot`` hotspot flag to a relation of counts."""
    return f"""(
        SELECT *, count(*) OVER slice AS cell_count,
            avg({count}) OVER slice AS mean_violations,
            coalesce(stddev_samp({count}) OVER slice, 0) AS stddev_violations,
            if(cell_count > 10, mean_violations + 3 * stddev_violations, NULL) AS hotspot_threshold,
            coalesce({count} >= hotspot_threshold - 1e-9, true) AS is_hot
        FROM {counts} WINDOW slice AS ({partition_by and f"PARTITION BY {partition_by}"}))"""


def cell_hotspot_stats(relation: str, partition_by: str = "") -> str:
    """Count `with_features` rows by partition and grid cell, then apply `with_hotspot_stats`."""
    counts = f"""(
        SELECT {partition_by and f"{partition_by},"} geo_grid_cell, count(*) AS total_violations
        FROM {relation} WHERE geo_grid_cell IS NOT NULL GROUP BY ALL)"""
    return with_hotspot_stats(counts, partition_by)


def standard_results(relation: str) -> str:
    """Compute and union the four standard results from violations with feature columns."""
    return f"""(
        WITH counted AS MATERIALIZED (SELECT * FROM {relation})
        SELECT 'hourly_counts' AS result_table, violation_hour::VARCHAR AS label,
            count(*) AS total_violations FROM counted GROUP BY ALL
        UNION ALL SELECT 'dayofweek_counts', violation_dayofweek, count(*) FROM counted GROUP BY ALL
        UNION ALL SELECT 'type_counts', violation_type, count(*) FROM counted GROUP BY ALL
        UNION ALL (SELECT 'top_10_locations', location, count(*) FROM counted GROUP BY ALL
            ORDER BY 3 DESC, 2 LIMIT 10))"""


VIOLATIONS = with_features(
    f"(SELECT * REPLACE ({to_utc('timestamp')} AS timestamp) FROM violations)"
)
DELIVERIES = cleaned(
    f"(SELECT * REPLACE ({to_utc('received_at')} AS received_at) FROM raw_violations)"
)

_RECORD_FIELDS = ", ".join(f"record ->> '{key}' AS {key.lower()}" for key in JSON_KEYS)

# DuckDB cannot stop parsing after the first JSON value, so try the whole file, then its first line.
FILES = """(
    SELECT *, CASE WHEN json_valid(content) THEN content
            WHEN json_valid(split_part(content, chr(10), 1)) THEN split_part(content, chr(10), 1)
        END::JSON AS first_value,
        CASE json_type(first_value) WHEN 'OBJECT' THEN [first_value]
            WHEN 'ARRAY' THEN json_extract(first_value, '$[*]') END AS items,
        CASE WHEN len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
            THEN items END AS records
    FROM violation_files)"""

FILE_RECORDS = f"""(
    SELECT file_id, {_RECORD_FIELDS}
    FROM (SELECT file_id, unnest(records) AS record FROM {FILES}))"""

LINE_RECORDS = f"""(
    SELECT {to_utc("received_at")} AS received_at, record IS NOT NULL AS is_record, {_RECORD_FIELDS}
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND ltrim(payload, e' \\t\\r') LIKE '{{%'
            THEN payload END::JSON AS record
        FROM violation_lines))"""

VEHICLES = """(
    SELECT image_id, CASE class_id
        WHEN 2 THEN 'Car' WHEN 3 THEN 'Motorcycle' WHEN 5 THEN 'Bus' WHEN 7 THEN 'Truck'
    END AS vehicle_type
    FROM detections WHERE vehicle_type IS NOT NULL)"""

IMAGES = f"""(
    SELECT image_id, coalesce(location, 'Unknown') AS location, {to_utc("captured_at")} AS captured_at
    FROM images)"""
