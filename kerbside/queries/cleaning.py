"""Queries for cleaning raw records and auditing data quality."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import cleaning, json_records, quality, versions
from kerbside.operators.features import with_features
from kerbside.plans.ingest import quarantine_rejected
from kerbside.queries import shared_sql as sql
from kerbside.schema import FIELDS
from kerbside.sources.tables import read_table
from kerbside.sources.workspace import new_workspace_path


def clean_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Trim and cast raw records, dropping those without an id, type or valid timestamp."""
    return cleaning.clean(read_table(spark, tables, "raw_violations")).select(*FIELDS)


CLEAN_VIOLATIONS_SQL = f"SELECT {sql.FIELD_LIST} FROM {sql.DELIVERIES}"


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the raw records received, kept, dropped, and kept with coordinates."""
    return quality.quality_report(read_table(spark, tables, "raw_violations"))


QUALITY_REPORT_SQL = f"""
    SELECT count(*) AS initial_count,
        count(*) FILTER (is_kept) AS final_count,
        initial_count - final_count AS rows_dropped,
        count(latitude + longitude) FILTER (is_kept) AS valid_coord_count
    FROM {sql.parse_records("raw_violations")}"""


def rejected_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine and return rejected records, with reasons so they can be fixed upstream."""
    raw = read_table(spark, tables, "raw_violations")
    quarantine = quarantine_rejected(raw, new_workspace_path(spark, "quarantine"))
    return quarantine.select(
        "record_id", "violation_id", "timestamp", "violation_type", "reasons"
    )


REJECTED_VIOLATIONS_SQL = f"""
    SELECT record_id, violation_id, timestamp, violation_type, concat_ws(',',
        CASE WHEN coalesce(trim(violation_id, ' '), '') = '' THEN 'missing_id' END,
        CASE WHEN coalesce(trim(violation_type, ' '), '') = '' THEN 'missing_type' END,
        CASE WHEN coalesce(trim(timestamp, ' '), '') = '' THEN 'missing_timestamp'
            WHEN ({sql.parse_field("timestamp")}) IS NULL THEN 'bad_timestamp' END) AS reasons
    FROM raw_violations WHERE reasons <> ''"""


def field_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count null, blank, unparsable (silently cast to null) and usable values per raw field."""
    return quality.field_quality_profile(read_table(spark, tables, "raw_violations"))


FIELD_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name,
        count(*) FILTER ({name} IS NULL) AS null_count,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
        count(*) FILTER (trim({name}, ' ') <> '' AND parsed IS NULL) AS unparsable_count,
        count(parsed) AS usable_count
    FROM (SELECT {name}, {sql.parse_field(name)} AS parsed FROM raw_violations)"""
    for name in FIELDS
)


def json_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each uploaded file's parse status and record counts, to trace data loss."""
    return json_records.audit_files(read_table(spark, tables, "violation_files"))


JSON_FILE_AUDIT_SQL = rf"""
    SELECT file_id,
        CASE WHEN coalesce(trim(content, e' \t\r\n'), '') = '' THEN 'empty'
            WHEN records IS NULL THEN 'malformed'
            WHEN json_valid(content) THEN 'ok' ELSE 'trailing' END AS status,
        coalesce(len(records), 0) AS records_read,
        coalesce(kept, 0) AS records_kept
    FROM {sql.FILES} LEFT JOIN (
        SELECT file_id, count(*) AS kept FROM {sql.cleaned(sql.FILE_RECORDS)} GROUP BY ALL
    ) USING (file_id)"""


def resent_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return duplicate uploads with the original file id and number of double-counted records."""
    return versions.resent_files(read_table(spark, tables, "violation_files"))


RESENT_FILES_SQL = f"""
    SELECT file_id, {sql.to_utc("received_at")} AS received_at, records_kept,
        first(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id) AS original_file_id
    FROM violation_files JOIN ({JSON_FILE_AUDIT_SQL}) USING (file_id) WHERE records_kept > 0
    QUALIFY file_id <> original_file_id"""


def violation_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the hour, weekday, 3-hour window, day type and grid cell of each stored violation."""
    return with_features(read_table(spark, tables, "violations")).drop(*FIELDS[2:])


VIOLATION_FEATURES_SQL = f"""
    SELECT violation_id, timestamp, violation_hour, violation_dayofweek, time_window_3hr, day_type,
        lat_rounded, long_rounded, geo_grid_cell
    FROM {sql.VIOLATIONS}"""


def repeated_id_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate violation ids, distinguishing exact duplicates from conflicting versions."""
    return versions.repeated_ids(read_table(spark, tables, "violations"))


REPEATED_ID_AUDIT_SQL = f"""
    SELECT violation_id, count(*) AS row_count,
        count(DISTINCT ({sql.FIELD_LIST})) AS version_count,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
    FROM {sql.VIOLATIONS} GROUP BY violation_id HAVING row_count > 1"""


def label_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Find spelling variants that split the counts of a location, violation type or vehicle type."""
    return quality.label_variants(read_table(spark, tables, "violations"))


LABEL_VARIANTS_SQL = f"""
    SELECT field_name, spelling, count(*) AS total_violations,
        first(spelling) OVER alike AS usual_spelling, max(count(*)) OVER alike AS usual_violations
    FROM (
        UNPIVOT violations ON location, violation_type, vehicle_type
        INTO NAME field_name VALUE spelling)
    GROUP BY field_name, spelling
    WINDOW alike AS (
        PARTITION BY field_name, {sql.normalise_label("spelling")}
        ORDER BY count(*) DESC, spelling)
    QUALIFY spelling <> usual_spelling"""


def clock_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Find locations with clock skew: event times in the future or over a year old on arrival."""
    return quality.clock_faults(
        cleaning.clean(read_table(spark, tables, "raw_violations"))
    )


CLOCK_FAULTS_SQL = f"""
    SELECT location, count(*) AS total_violations,
        count(*) FILTER (delay < -300) AS future_violations,
        count(*) FILTER (delay > 365 * 86400) AS ancient_violations,
        max(received_at) FILTER (delay NOT BETWEEN -300 AND 365 * 86400) AS last_fault_at
    FROM (SELECT *, floor(epoch(received_at - timestamp)) AS delay FROM {sql.DELIVERIES})
    GROUP BY location HAVING future_violations + ancient_violations > 0"""
