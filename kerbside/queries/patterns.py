"""Patterns in the stored violations by time, type and location."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import associations, counts, profiles
from kerbside.queries.shared_sql import VIOLATIONS
from kerbside.sources.tables import read_table


def hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations by hour of day."""
    return counts.hourly_counts(read_table(spark, tables, "violations"))


HOURLY_COUNTS_SQL = f"""
    SELECT violation_hour, count(*) AS total_violations FROM {VIOLATIONS} GROUP BY ALL"""


def dayofweek_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations by day of week."""
    return counts.dayofweek_counts(read_table(spark, tables, "violations"))


DAYOFWEEK_COUNTS_SQL = f"""
    SELECT violation_dayofweek, count(*) AS total_violations FROM {VIOLATIONS} GROUP BY ALL"""


def type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations by type."""
    return counts.type_counts(read_table(spark, tables, "violations"))


TYPE_COUNTS_SQL = (
    "SELECT violation_type, count(*) AS total_violations FROM violations GROUP BY ALL"
)


def location_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations by location."""
    return counts.location_counts(read_table(spark, tables, "violations"))


LOCATION_COUNTS_SQL = (
    "SELECT location, count(*) AS total_violations FROM violations GROUP BY ALL"
)


def top_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten locations with the most violations."""
    return counts.top_locations(read_table(spark, tables, "violations"))


TOP_LOCATIONS_SQL = (
    f"{LOCATION_COUNTS_SQL} ORDER BY total_violations DESC, location LIMIT 10"
)


def type_3hr_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-tabulate violation types against the eight 3-hour windows of the day."""
    return counts.type_window_crosstab(read_table(spark, tables, "violations"))


TYPE_3HR_CROSSTAB_SQL = f"""
    PIVOT (
        SELECT violation_type AS violation_type_time_window_3hr, time_window_3hr FROM {VIOLATIONS})
    ON time_window_3hr IN ('0', '12', '15', '18', '21', '3', '6', '9') USING count(*)"""


def type_daytype_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations by type and day type (weekday or weekend)."""
    return counts.type_daytype_counts(read_table(spark, tables, "violations"))


TYPE_DAYTYPE_COUNTS_SQL = f"""
    SELECT violation_type, day_type, count(*) AS total_violations FROM {VIOLATIONS} GROUP BY ALL"""


def weekday_hour_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations by type, day of week and hour, filling missing combinations with zero."""
    return counts.weekday_hour_heatmap(read_table(spark, tables, "violations"))


WEEKDAY_HOUR_HEATMAP_SQL = f"""
    WITH days AS (
        SELECT violation_type,
            unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS violation_dayofweek
        FROM (SELECT DISTINCT violation_type FROM violations))
    SELECT violation_type, violation_dayofweek, violation_hour,
        count(timestamp) AS total_violations,
        total_violations / sum(total_violations) OVER (PARTITION BY violation_type) AS share
    FROM (SELECT *, unnest(range(24))::INTEGER AS violation_hour FROM days)
    LEFT JOIN {VIOLATIONS} USING (violation_type, violation_dayofweek, violation_hour)
    GROUP BY 1, 2, 3"""


def violation_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Build a cube of counts over type, vehicle, severity and day type for dashboard filters."""
    return counts.violation_cube(read_table(spark, tables, "violations"))


VIOLATION_CUBE_SQL = f"""
    SELECT grouping(violation_type, vehicle_type, severity, day_type)::INTEGER AS rolled_up,
        violation_type, vehicle_type, severity, day_type,
        count(*) AS total_violations, count(DISTINCT location) AS location_count
    FROM {VIOLATIONS} GROUP BY CUBE (violation_type, vehicle_type, severity, day_type)
    HAVING total_violations > 0"""


def top_locations_per_type(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten locations by count for each violation type."""
    return profiles.top_locations_per_type(read_table(spark, tables, "violations"))


TOP_LOCATIONS_PER_TYPE_SQL = """
    SELECT violation_type, location,
        row_number() OVER (kind ORDER BY count(*) DESC, location)::INTEGER AS location_rank,
        count(*) AS total_violations, count(*) / sum(count(*)) OVER kind AS share
    FROM violations GROUP BY violation_type, location
    WINDOW kind AS (PARTITION BY violation_type) QUALIFY location_rank <= 10"""


def location_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise violation counts, timing, types and severity for each location."""
    return profiles.location_profiles(read_table(spark, tables, "violations"))


LOCATION_PROFILES_SQL = f"""
    SELECT location, count(*) AS total_violations, count(DISTINCT violation_id) AS violation_ids,
        min(timestamp) AS first_seen, max(timestamp) AS last_seen,
        first(violation_type ORDER BY of_type DESC, violation_type) AS top_violation_type,
        first(vehicle_type ORDER BY of_vehicle DESC, vehicle_type) AS top_vehicle_type,
        first(violation_hour ORDER BY of_hour DESC, violation_hour) AS peak_hour,
        avg((day_type = 'Weekend')::INTEGER) AS weekend_share,
        median(severity) FILTER (severity BETWEEN 1 AND 5) AS median_severity
    FROM (
        SELECT *, count(*) OVER (PARTITION BY location, violation_type) AS of_type,
            count(vehicle_type) OVER (PARTITION BY location, vehicle_type) AS of_vehicle,
            count(*) OVER (PARTITION BY location, violation_hour) AS of_hour
        FROM {VIOLATIONS})
    GROUP BY location"""


def type_window_association(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the association between violation type and 3-hour window (lift and chi-square)."""
    return associations.type_window_association(read_table(spark, tables, "violations"))


TYPE_WINDOW_ASSOCIATION_SQL = f"""
    WITH seen AS (
        SELECT violation_type, time_window_3hr, count(*) AS n FROM {VIOLATIONS} GROUP BY ALL),
    windows AS (SELECT time_window_3hr, sum(n) AS of_window FROM seen GROUP BY ALL),
    pairs AS (
        SELECT *, unnest((SELECT list(time_window_3hr) FROM windows)) AS time_window_3hr
        FROM (SELECT violation_type, sum(n) AS of_type FROM seen GROUP BY ALL))
    SELECT violation_type, time_window_3hr, coalesce(n, 0) AS total_violations,
        of_type * of_window / sum(n) OVER () AS expected_violations,
        total_violations / expected_violations AS lift,
        sum(n) OVER () * (sum(n * n / of_type / of_window) OVER () - 1) AS chi_square
    FROM pairs JOIN windows USING (time_window_3hr)
    LEFT JOIN seen USING (violation_type, time_window_3hr)"""


def violation_type_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Mine association rules that predict violation type from location, vehicle and time."""
    return associations.violation_type_rules(read_table(spark, tables, "violations"))


VIOLATION_TYPE_RULES_SQL = f"""
    WITH supports AS (
        SELECT location, vehicle_type, time_window_3hr, day_type, violation_type,
            count(*) AS support_count
        FROM {VIOLATIONS}
        GROUP BY CUBE (location, vehicle_type, time_window_3hr, day_type), violation_type
        HAVING grouping(location, vehicle_type, time_window_3hr, day_type) < 15
            AND (grouping(vehicle_type) = 1 OR vehicle_type IS NOT NULL)),
    types AS (
        SELECT violation_type, count(*) AS of_type, sum(count(*)) OVER () AS all_rows
        FROM violations GROUP BY violation_type)
    SELECT supports.*, support_count / sum(support_count) OVER (
            PARTITION BY location, vehicle_type, time_window_3hr, day_type) AS confidence,
        confidence / (of_type / all_rows) AS lift
    FROM supports JOIN types USING (violation_type)
    QUALIFY support_count * 1000 >= all_rows AND confidence >= 0.5"""
