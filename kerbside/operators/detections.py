"""Vehicle types and counts per camera image, derived from object detection bounding boxes."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.operators.counts import count_by
from kerbside.operators.skew import join_lookup
from kerbside.schema import TOTAL, UNKNOWN
from kerbside.sources.workspace import checkpoint

# COCO vehicle classes, and the fallback types for images with no detected vehicles.
VEHICLE_CLASSES = MappingProxyType({2: "Car", 3: "Motorcycle", 5: "Bus", 7: "Truck"})
DEFAULT_VEHICLES = ("Car", "Truck", "Motorcycle")

ClassMapping = Mapping[int, str]


def with_vehicle_type(
    detections: DataFrame, classes: ClassMapping = VEHICLE_CLASSES
) -> DataFrame:
    """Add the ``vehicle_type`` of each bounding box, or null for non-vehicle classes."""
    type_by_class = F.map_from_arrays(
        F.lit(list(classes)), F.lit(list(classes.values()))
    )
    return detections.withColumn(
        "vehicle_type", F.try_element_at(type_by_class, F.col("class_id"))
    )


def filter_vehicle_boxes(
    detections: DataFrame, classes: ClassMapping = VEHICLE_CLASSES
) -> DataFrame:
    """Filter detections to vehicle classes and add their ``vehicle_type``."""
    return with_vehicle_type(
        detections.filter(F.col("class_id").isin(*classes)), classes
    )


def count_vehicles_per_image(
    detections: DataFrame, classes: ClassMapping = VEHICLE_CLASSES
) -> DataFrame:
    """Return each image's ``vehicle_count`` and a ``vehicles`` map of box counts for every type."""
    types = sorted(set(classes.values()))
    type_counts = F.array(
        *[F.count_if(F.col("vehicle_type") == name) for name in types]
    )
    return (
        with_vehicle_type(detections, classes)
        .groupBy("image_id")
        .agg(
            F.count("vehicle_type").alias("vehicle_count"),
            F.map_from_arrays(F.lit(types), type_counts).alias("vehicles"),
        )
    )


def image_vehicle_pools(
    images: DataFrame,
    detections: DataFrame,
    classes: ClassMapping = VEHICLE_CLASSES,
    defaults: Sequence[str] = DEFAULT_VEHICLES,
) -> DataFrame:
    """Return one row per detected vehicle, falling back to ``defaults`` for images with none."""
    detected_vehicles = filter_vehicle_boxes(detections, classes).select(
        "image_id", "vehicle_type", F.lit(True).alias("detected")
    )
    fallback_vehicles = (
        _count_vehicles_for_all_images(images, detections, classes)
        .filter(F.col("vehicle_count") == 0)
        .select(
            "image_id",
            F.explode(F.lit(list(defaults))).alias("vehicle_type"),
            F.lit(False).alias("detected"),
        )
    )
    return detected_vehicles.unionByName(fallback_vehicles)


def distinct_vehicle_types(
    images: DataFrame,
    detections: DataFrame,
    classes: ClassMapping = VEHICLE_CLASSES,
    defaults: Sequence[str] = DEFAULT_VEHICLES,
) -> DataFrame:
    """Return each image's detected or fallback types as a sorted, comma-separated string."""
    has_vehicles = F.col("vehicle_count") > 0
    detected_types = [
        F.when(F.col("vehicles")[name] > 0, name)
        for name in sorted(set(classes.values()))
    ]
    types = F.when(has_vehicles, F.concat_ws(",", *detected_types)).otherwise(
        ",".join(sorted(set(defaults)))
    )
    return _count_vehicles_for_all_images(images, detections, classes).select(
        "image_id", types.alias("vehicle_types"), has_vehicles.alias("detected")
    )


def detector_fallback_rates(
    images: DataFrame, detections: DataFrame, classes: ClassMapping = VEHICLE_CLASSES
) -> DataFrame:
    """Report how often images have no vehicles, or no detections at all, per camera location."""
    vehicle_count = F.coalesce("vehicle_count", F.lit(0))
    fallback_count = F.count_if(vehicle_count == 0)
    return (
        _fill_missing_location(images)
        .join(count_vehicles_per_image(detections, classes), "image_id", "left")
        .groupBy("location")
        .agg(
            F.count("*").alias("image_count"),
            F.count_if(F.isnull("vehicle_count")).alias("empty_images"),
            fallback_count.alias("fallback_images"),
            (fallback_count / F.count("*")).alias("fallback_rate"),
            F.sum(vehicle_count).alias("vehicle_count"),
        )
    )


def detector_reruns(
    detections: DataFrame, classes: ClassMapping = VEHICLE_CLASSES
) -> DataFrame:
    """Find images with exact duplicate boxes and count the extra vehicles the duplicates add."""
    box_counts = with_vehicle_type(count_by(detections, *detections.columns), classes)
    duplicate_vehicles = F.when(
        F.isnotnull("vehicle_type"), F.col(TOTAL) - 1
    ).otherwise(0)
    return (
        box_counts.filter(F.col(TOTAL) > 1)
        .groupBy("image_id")
        .agg(
            F.max(TOTAL).alias("runs"),
            F.sum(F.col(TOTAL) - 1).alias("surplus_boxes"),
            F.sum(duplicate_vehicles).alias("surplus_vehicles"),
        )
    )


def vehicle_evidence(
    cleaned_records: DataFrame,
    detections: DataFrame,
    classes: ClassMapping = VEHICLE_CLASSES,
) -> DataFrame:
    """Check whether each cleaned record's vehicle type was detected in its source image."""
    records = cleaned_records.select(
        "record_id", "violation_id", "image_id", "vehicle_type"
    )
    vehicle_counts = checkpoint(
        count_vehicles_per_image(filter_vehicle_boxes(detections, classes), classes)
    )
    match_count = F.coalesce(F.try_element_at("vehicles", "vehicle_type"), F.lit(0))
    verdict = (
        F.when(F.isnull("image_id"), "no_image")
        .when(F.isnull("vehicles"), "no_vehicle_seen")
        .when(match_count > 0, "confirmed")
        .otherwise("unconfirmed")
    )
    return (
        join_lookup(
            records, vehicle_counts.select("image_id", "vehicles"), ["image_id"], "left"
        )
        .select(
            *records.columns,
            match_count.alias("matching_boxes"),
            verdict.alias("verdict")
        )
        .distinct()
    )


def violations_per_detected_vehicle(
    violations: DataFrame,
    images: DataFrame,
    detections: DataFrame,
    classes: ClassMapping = VEHICLE_CLASSES,
) -> DataFrame:
    """Compute violations per detected vehicle for each location and vehicle type."""
    join_keys = ["location", "vehicle_type"]
    vehicle_counts = (
        _with_box_counts(images, detections, classes)
        .groupBy(*join_keys)
        .agg(F.sum("boxes").alias("detected_vehicles"))
    )
    violation_counts = count_by(
        violations.filter(F.col("vehicle_type").isin(*classes.values())), *join_keys
    )
    total = F.coalesce(TOTAL, F.lit(0))
    return vehicle_counts.join(violation_counts, join_keys, "left").withColumns(
        {TOTAL: total, "violation_rate": total / F.col("detected_vehicles")}
    )


def hourly_vehicle_counts(
    images: DataFrame, detections: DataFrame, classes: ClassMapping = VEHICLE_CLASSES
) -> DataFrame:
    """Count detected vehicles per location, capture hour and type."""
    hour = clock.truncate_timestamp("captured_at", clock.HOUR).alias("hour_start")
    return (
        _with_box_counts(images.filter(F.isnotnull("captured_at")), detections, classes)
        .groupBy("location", hour, "vehicle_type")
        .agg(F.sum("boxes").alias("vehicle_count"))
    )


def _fill_missing_location(images: DataFrame) -> DataFrame:
    return images.fillna({"location": UNKNOWN})


def _with_box_counts(
    images: DataFrame, detections: DataFrame, classes: ClassMapping
) -> DataFrame:
    """Join images to their ``boxes`` count per vehicle type, pre-aggregated to avoid join skew."""
    grouped_boxes = filter_vehicle_boxes(detections, classes).groupBy(
        "image_id", "vehicle_type"
    )
    return _fill_missing_location(images).join(
        grouped_boxes.agg(F.count("*").alias("boxes")), "image_id"
    )


def _count_vehicles_for_all_images(
    images: DataFrame, detections: DataFrame, classes: ClassMapping
) -> DataFrame:
    """Apply `count_vehicles_per_image` to images in either table, with one shuffle and no join."""
    boxes = detections.select("image_id", "class_id")
    image_ids = images.select("image_id")
    return count_vehicles_per_image(
        boxes.unionByName(image_ids, allowMissingColumns=True), classes
    )
