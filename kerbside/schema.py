"""Column names and table schemas shared across the library."""

from pyspark.sql.types import StringType, StructField, StructType

TOTAL = "total_violations"
UNKNOWN = "Unknown"
POINT_COLUMNS = ("latitude", "longitude")
SEVERITY_SCALE = (1, 5)

# Keys of an incoming JSON record. Column names are the same keys in lower case.
JSON_KEYS = (
    "Violation_ID",
    "Timestamp",
    "Location",
    "Violation_Type",
    "Vehicle_Type",
    "Severity",
    "Latitude",
    "Longitude",
)
FIELDS = tuple(key.lower() for key in JSON_KEYS)
JSON_RECORD_SCHEMA = StructType([StructField(key, StringType()) for key in JSON_KEYS])

# Spark's JSON reader accepts single quotes and unquoted NaN unless these options are set.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

CLEANED_SCHEMA = (
    "violation_id string, timestamp timestamp, location string, violation_type string, "
    "vehicle_type string, severity int, latitude double, longitude double"
)

INPUT_TABLE_SCHEMAS = {
    "violations": CLEANED_SCHEMA,
    "raw_violations": (
        "record_id bigint, violation_id string, timestamp string, location string, "
        "violation_type string, vehicle_type string, severity string, latitude string, "
        "longitude string, image_id bigint, received_at timestamp"
    ),
    "violation_files": "file_id bigint, received_at timestamp, content string",
    "violation_lines": "line_id bigint, received_at timestamp, payload string",
    "images": "image_id bigint, location string, captured_at timestamp, width int, height int",
    "detections": (
        "image_id bigint, class_id int, confidence double, "
        "box_x int, box_y int, box_width int, box_height int"
    ),
    "sites": (
        "location string, province string, district string, road_kind string, "
        "latitude double, longitude double"
    ),
}
