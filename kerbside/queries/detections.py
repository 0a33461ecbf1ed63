"""Queries that analyse object detections and compare them with violations."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import detections
from kerbside.operators.cleaning import clean
from kerbside.queries.shared_sql import DELIVERIES, IMAGES, VEHICLES
from kerbside.sources.tables import read_table, read_tables


def image_vehicle_pools(spark: SparkSession, tables: str) -> DataFrame:
    """Return the vehicles detected in each image, falling back to a default list if there are none."""
    return detections.image_vehicle_pools(
        *read_tables(spark, tables, "images", "detections")
    )


IMAGE_VEHICLE_POOLS_SQL = f"""
    SELECT image_id, vehicle_type, true AS detected FROM {VEHICLES}
    UNION ALL
    SELECT image_id, unnest(['Car', 'Truck', 'Motorcycle']), false
    FROM (SELECT image_id FROM images UNION SELECT image_id FROM detections)
    ANTI JOIN {VEHICLES} USING (image_id)"""


def distinct_vehicle_types(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct vehicle types in each image's vehicle pool."""
    return detections.distinct_vehicle_types(
        *read_tables(spark, tables, "images", "detections")
    )


DISTINCT_VEHICLE_TYPES_SQL = f"""
    SELECT image_id, string_agg(DISTINCT vehicle_type, ',' ORDER BY vehicle_type) AS vehicle_types,
        detected
    FROM ({IMAGE_VEHICLE_POOLS_SQL}) GROUP BY ALL"""


def detector_fallback_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of images with no detected vehicle per camera location."""
    return detections.detector_fallback_rates(
        *read_tables(spark, tables, "images", "detections")
    )


DETECTOR_FALLBACK_RATES_SQL = f"""
    SELECT location, count(*) AS image_count,
        count(*) FILTER (image_id NOT IN (SELECT image_id FROM detections)) AS empty_images,
        count(*) FILTER (vehicles IS NULL) AS fallback_images,
        fallback_images / image_count AS fallback_rate,
        coalesce(sum(vehicles), 0)::BIGINT AS vehicle_count
    FROM {IMAGES}
    LEFT JOIN (SELECT image_id, count(*) AS vehicles FROM {VEHICLES} GROUP BY ALL) USING (image_id)
    GROUP BY location"""


def detector_reruns(spark: SparkSession, tables: str) -> DataFrame:
    """Find images that the detector processed more than once, which inflates traffic counts."""
    return detections.detector_reruns(read_table(spark, tables, "detections"))


DETECTOR_RERUNS_SQL = """
    SELECT image_id, max(nth) AS runs, count(*) AS surplus_boxes,
        count(*) FILTER (class_id IN (2, 3, 5, 7)) AS surplus_vehicles
    FROM (SELECT *, row_number() OVER (PARTITION BY box) AS nth FROM detections AS box)
    WHERE nth > 1 GROUP BY image_id"""


def vehicle_evidence_check(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each delivered record's vehicle type against the detections in its source image."""
    raw, boxes = read_tables(spark, tables, "raw_violations", "detections")
    return detections.vehicle_evidence(clean(raw), boxes)


VEHICLE_EVIDENCE_CHECK_SQL = f"""
    SELECT record_id, violation_id, image_id, record.vehicle_type,
        count(*) FILTER (seen.vehicle_type = record.vehicle_type) AS matching_boxes,
        CASE WHEN image_id IS NULL THEN 'no_image'
            WHEN count(seen.vehicle_type) = 0 THEN 'no_vehicle_seen'
            WHEN matching_boxes > 0 THEN 'confirmed' ELSE 'unconfirmed' END AS verdict
    FROM (
        SELECT DISTINCT record_id, violation_id, image_id, vehicle_type FROM {DELIVERIES}
    ) AS record
    LEFT JOIN {VEHICLES} AS seen USING (image_id)
    GROUP BY 1, 2, 3, 4"""


def violations_per_detected_vehicle(spark: SparkSession, tables: str) -> DataFrame:
    """Compute violations per detected vehicle, to compare sites regardless of traffic volume."""
    raw, images, boxes = read_tables(
        spark, tables, "raw_violations", "images", "detections"
    )
    return detections.violations_per_detected_vehicle(clean(raw), images, boxes)


VIOLATIONS_PER_DETECTED_VEHICLE_SQL = f"""
    SELECT location, vehicle_type, detected_vehicles, coalesce(offences, 0) AS total_violations,
        total_violations / detected_vehicles AS violation_rate
    FROM (
        SELECT location, vehicle_type, count(*) AS detected_vehicles
        FROM {VEHICLES} JOIN {IMAGES} USING (image_id) GROUP BY ALL)
    LEFT JOIN (SELECT location, vehicle_type, count(*) AS offences FROM {DELIVERIES} GROUP BY ALL)
        USING (location, vehicle_type)"""
