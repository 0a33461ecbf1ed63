"""Queries that join the stored violations to the site register."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import sites
from kerbside.queries.shared_sql import VALID_POINT, normalise_label, great_circle_m
from kerbside.sources.tables import read_tables


def district_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up violation counts by district and province, with a grand total."""
    return sites.district_rollup(*read_tables(spark, tables, "violations", "sites"))


DISTRICT_ROLLUP_SQL = """
    SELECT CASE grouping(p, d) WHEN 0 THEN 'district' WHEN 1 THEN 'province' ELSE 'total' END
            AS area_level,
        coalesce(p, 'All') AS province, coalesce(d, 'All') AS district,
        count(*) AS total_violations, count(DISTINCT location) AS location_count,
        count(*) / (SELECT count(*) FROM violations) AS share
    FROM (
        SELECT location, coalesce(province, 'Unknown') AS p, coalesce(district, 'Unknown') AS d
        FROM violations LEFT JOIN sites USING (location))
    GROUP BY ROLLUP (p, d) HAVING count(*) > 0"""


def nearest_site_for_unknown(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest site within 500 m for each violation whose location is ``Unknown``."""
    return sites.nearest_site_for_unknown(
        *read_tables(spark, tables, "violations", "sites")
    )


NEAREST_SITE_FOR_UNKNOWN_SQL = f"""
    SELECT violation_id, latitude, longitude, nearest_location, distance_m
    FROM (SELECT * FROM violations WHERE location = 'Unknown' AND {VALID_POINT}) AS here
    LEFT JOIN LATERAL (
        SELECT site.location AS nearest_location, {great_circle_m("here", "site")} AS distance_m
        FROM (SELECT * FROM sites WHERE {VALID_POINT}) AS site
        WHERE distance_m <= 500 ORDER BY round(distance_m, 3), nearest_location LIMIT 1
    ) ON true"""


def site_coordinate_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the distances between each site's violations and its registered coordinates."""
    return sites.site_coordinate_audit(
        *read_tables(spark, tables, "violations", "sites")
    )


SITE_COORDINATE_AUDIT_SQL = f"""
    WITH distances AS (
        SELECT location, {great_circle_m("here", "site")} AS distance
        FROM (SELECT * FROM violations WHERE {VALID_POINT}) AS here
        JOIN (SELECT * FROM sites WHERE {VALID_POINT}) AS site USING (location))
    SELECT location, coalesce(total, 0) AS total_violations,
        coalesce(located, 0) AS located_violations, median_distance_m, far_violations
    FROM sites
    LEFT JOIN (
        SELECT location, count(*) AS total, count(*) FILTER ({VALID_POINT}) AS located
        FROM violations GROUP BY ALL) USING (location)
    LEFT JOIN (
        SELECT location, median(distance) AS median_distance_m,
            count(*) FILTER (distance > 500) AS far_violations
        FROM distances GROUP BY ALL) USING (location)"""


def coordinate_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing, non-finite, zero, swapped and out-of-range coordinates per location."""
    return sites.coordinate_faults(*read_tables(spark, tables, "violations", "sites"))


COORDINATE_FAULTS_SQL = f"""
    SELECT location, fault, count(*) AS total_violations FROM (
        SELECT location, CASE
            WHEN here.latitude IS NULL OR here.longitude IS NULL THEN 'missing'
            WHEN NOT (isfinite(here.latitude) AND isfinite(here.longitude)) THEN 'not_finite'
            WHEN here.latitude = 0 AND here.longitude = 0 THEN 'zero'
            WHEN abs(mirror.latitude) <= 90 AND abs(mirror.longitude) <= 180
                AND {great_circle_m("mirror", "site")} <= 500 AND {great_circle_m("here", "site")} > 500
                THEN 'swapped'
            WHEN abs(here.latitude) > 90 OR abs(here.longitude) > 180 THEN 'out_of_range'
        END AS fault
        FROM (SELECT *, {{latitude: longitude, longitude: latitude}} AS mirror FROM violations) here
        LEFT JOIN (SELECT * FROM sites WHERE {VALID_POINT}) AS site USING (location))
    WHERE fault IS NOT NULL GROUP BY ALL"""


def unregistered_sites(spark: SparkSession, tables: str) -> DataFrame:
    """List unregistered locations with suggested coordinates and spelling corrections."""
    return sites.unregistered_sites(*read_tables(spark, tables, "violations", "sites"))


UNREGISTERED_SITES_SQL = f"""
    SELECT location, count(*) AS total_violations, usual.latitude, usual.longitude,
        registered_spelling
    FROM violations ANTI JOIN sites USING (location)
    LEFT JOIN (
        SELECT {normalise_label("location")} AS spelling, min(location) AS registered_spelling
        FROM sites GROUP BY ALL) ON spelling = {normalise_label("location")}
    LEFT JOIN (
        SELECT location, latitude, longitude FROM violations WHERE {VALID_POINT} GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (
            PARTITION BY location ORDER BY count(*) DESC, latitude, longitude) = 1
    ) AS usual USING (location)
    WHERE location <> 'Unknown' GROUP BY ALL"""
