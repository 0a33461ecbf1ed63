"""Queries for geographic hotspots and clusters of violations."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import density, hotspots, profiles, zones
from kerbside.operators.cleaning import clean
from kerbside.queries import shared_sql as sql
from kerbside.queries.shared_sql import VIOLATIONS
from kerbside.sources.tables import read_table


def geo_grid_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations per 0.001-degree grid cell."""
    return hotspots.geo_grid_counts(read_table(spark, tables, "violations"))


GEO_GRID_COUNTS_SQL = (
    f"SELECT geo_grid_cell, total_violations FROM {sql.cell_hotspot_stats(VIOLATIONS)}"
)


def significant_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Return cells at least 3 standard deviations above the mean count, or all cells if 10 or fewer."""
    return hotspots.significant_hotspots(read_table(spark, tables, "violations"))


SIGNIFICANT_HOTSPOTS_SQL = f"{GEO_GRID_COUNTS_SQL} WHERE is_hot"


def hotspot_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cell statistics, the hotspot threshold and hotspot counts at five grid resolutions."""
    return hotspots.hotspot_thresholds(read_table(spark, tables, "violations"))


_FIVE_GRIDS = " UNION ALL ".join(
    f"""
    SELECT {decimals} AS grid_decimals, count(*) AS total_violations FROM violations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY {sql.round_coordinate("latitude", decimals)}, {sql.round_coordinate("longitude", decimals)}"""
    for decimals in range(5)
)

HOTSPOT_THRESHOLDS_SQL = f"""
    SELECT grid_decimals, cell_count, mean_violations, stddev_violations, hotspot_threshold,
        count(*) FILTER (is_hot) AS hotspot_count,
        sum(if(is_hot, total_violations, 0))::BIGINT AS hotspot_violations
    FROM {sql.with_hotspot_stats(f"({_FIVE_GRIDS})", "grid_decimals")} GROUP BY ALL"""


def hotspots_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Find hotspots per violation type, which a global threshold can miss."""
    return hotspots.hotspots_by_type(read_table(spark, tables, "violations"))


HOTSPOTS_BY_TYPE_SQL = f"""
    SELECT violation_type, geo_grid_cell, total_violations, hotspot_threshold
    FROM {sql.cell_hotspot_stats(VIOLATIONS, "violation_type")} WHERE is_hot"""


def hotspots_by_time_window(spark: SparkSession, tables: str) -> DataFrame:
    """Rank hotspots per 3-hour window and day type (weekday or weekend), for patrol planning."""
    return hotspots.hotspots_by_time_window(read_table(spark, tables, "violations"))


HOTSPOTS_BY_TIME_WINDOW_SQL = f"""
    SELECT day_type, time_window_3hr, geo_grid_cell, total_violations,
        rank() OVER (PARTITION BY day_type, time_window_3hr ORDER BY total_violations DESC)::INTEGER
            AS hotspot_rank
    FROM {sql.cell_hotspot_stats(VIOLATIONS, "day_type, time_window_3hr")} QUALIFY is_hot"""


def hotspot_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hotspot's most frequent location and violation type, peak hour and mean severity."""
    return profiles.hotspot_profiles(read_table(spark, tables, "violations"))


HOTSPOT_PROFILES_SQL = f"""
    SELECT geo_grid_cell, count(*) AS total_violations,
        first(location ORDER BY of_location DESC, location) AS top_location,
        first(violation_type ORDER BY of_type DESC, violation_type) AS top_violation_type,
        first(violation_hour ORDER BY of_hour DESC, violation_hour) AS peak_hour,
        count(DISTINCT violation_date) AS active_days,
        avg(severity) FILTER (severity BETWEEN 1 AND 5) AS mean_severity
    FROM (
        SELECT *, count(*) OVER (PARTITION BY geo_grid_cell, location) AS of_location,
            count(*) OVER (PARTITION BY geo_grid_cell, violation_type) AS of_type,
            count(*) OVER (PARTITION BY geo_grid_cell, violation_hour) AS of_hour
        FROM {VIOLATIONS} SEMI JOIN ({SIGNIFICANT_HOTSPOTS_SQL}) USING (geo_grid_cell))
    GROUP BY geo_grid_cell"""


def hotspot_persistence(spark: SparkSession, tables: str) -> DataFrame:
    """Track hotspots by week to distinguish persistent hotspots from transient ones."""
    return hotspots.hotspot_persistence(read_table(spark, tables, "violations"))


HOTSPOT_PERSISTENCE_SQL = f"""
    WITH RECURSIVE hot AS MATERIALIZED (
        SELECT geo_grid_cell, week_start FROM {sql.cell_hotspot_stats(VIOLATIONS, "week_start")} WHERE is_hot),
    streaks AS (
        SELECT *, 1::BIGINT AS weeks FROM hot
        UNION ALL SELECT hot.*, weeks + 1 FROM streaks JOIN hot USING (geo_grid_cell)
        WHERE hot.week_start = streaks.week_start + 7)
    SELECT geo_grid_cell, count(DISTINCT week_start) AS hot_weeks, min(week_start) AS first_week,
        max(week_start) AS last_week, max(weeks) AS longest_streak
    FROM streaks GROUP BY ALL"""


def hotspot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Compare incoming and historical hotspots, labelling each ``new``, ``lasting`` or ``faded``."""
    incoming = clean(read_table(spark, tables, "raw_violations"))
    return hotspots.hotspot_changes(read_table(spark, tables, "violations"), incoming)


HOTSPOT_CHANGES_SQL = f"""
    SELECT geo_grid_cell, coalesce(history.total_violations, 0) AS stored_violations,
        coalesce(recent.total_violations, 0) AS new_violations,
        CASE WHEN history.is_hot AND recent.is_hot THEN 'lasting'
            WHEN history.is_hot THEN 'faded' ELSE 'new' END AS status
    FROM {sql.cell_hotspot_stats(VIOLATIONS)} AS history
    FULL JOIN {sql.cell_hotspot_stats(sql.DELIVERIES)} AS recent USING (geo_grid_cell)
    WHERE history.is_hot OR recent.is_hot"""


def neighbourhood_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Find hotspots that span cell boundaries by summing each cell with its eight neighbours."""
    return zones.neighbourhood_hotspots(read_table(spark, tables, "violations"))


_VALID_CELLS = f"""
    SELECT geo_grid_cell, round(lat_rounded * 1000) AS y, round(long_rounded * 1000) AS x,
        count(*) AS total_violations
    FROM {VIOLATIONS} WHERE {sql.VALID_POINT} GROUP BY ALL"""

_TOUCHING = "b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1"

NEIGHBOURHOOD_HOTSPOTS_SQL = f"""
    WITH occupied AS ({_VALID_CELLS}),
    around AS (
        SELECT a.geo_grid_cell, a.total_violations,
            sum(b.total_violations)::BIGINT AS neighbourhood_violations
        FROM occupied AS a JOIN occupied AS b ON {_TOUCHING} GROUP BY ALL)
    SELECT geo_grid_cell, total_violations, neighbourhood_violations
    FROM {sql.with_hotspot_stats("around", count="neighbourhood_violations")} WHERE is_hot"""


def violation_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Group adjacent high-count cells into zones, so a stretch of road is reported as one area."""
    return zones.violation_zones(read_table(spark, tables, "violations"))


VIOLATION_ZONES_SQL = f"""
    WITH RECURSIVE busy AS MATERIALIZED ({_VALID_CELLS} HAVING total_violations >= 3),
    links AS MATERIALIZED (
        SELECT a.geo_grid_cell AS here, b.geo_grid_cell AS there
        FROM busy AS a JOIN busy AS b ON {_TOUCHING}),
    reach AS (
        SELECT * FROM links
        UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there)
    SELECT a.geo_grid_cell, a.total_violations,
        first(b.geo_grid_cell ORDER BY b.y, b.x) AS zone_cell,
        count(*) AS zone_size, sum(b.total_violations)::BIGINT AS zone_violations
    FROM reach JOIN busy AS a ON a.geo_grid_cell = here JOIN busy AS b ON b.geo_grid_cell = there
    GROUP BY ALL"""


def density_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster points with DBSCAN (no grid or preset cluster count), labelling outliers as noise."""
    return density.density_clusters(read_table(spark, tables, "violations"))


DENSITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY latitude, longitude) AS id, latitude, longitude,
            count(*) AS total_violations
        FROM violations WHERE {sql.VALID_POINT} GROUP BY latitude, longitude),
    near AS MATERIALIZED (
        SELECT a.id AS here, b.id AS there, b.total_violations
        FROM points AS a JOIN points AS b
            ON b.latitude BETWEEN a.latitude - 0.0005 AND a.latitude + 0.0005
        WHERE {sql.great_circle_m("a", "b")} <= 50),
    core AS MATERIALIZED (
        SELECT here AS id FROM near GROUP BY ALL HAVING sum(total_violations) >= 20),
    to_core AS MATERIALIZED (SELECT here, there FROM near SEMI JOIN core ON there = id),
    reach AS (
        SELECT here AS origin, here AS id FROM to_core GROUP BY here HAVING min(there) = here
        UNION SELECT origin, here FROM reach JOIN to_core ON there = id)
    SELECT point.latitude, point.longitude, point.total_violations,
        CASE WHEN point.id IN (FROM core) THEN 'core'
            WHEN origin IS NOT NULL THEN 'border' ELSE 'noise' END AS point_role,
        named.latitude AS cluster_latitude, named.longitude AS cluster_longitude
    FROM points AS point
    LEFT JOIN (SELECT id, min(origin) AS origin FROM reach GROUP BY id) USING (id)
    LEFT JOIN points AS named ON named.id = origin"""
