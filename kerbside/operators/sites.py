"""Enrichment and validation of violations against the registry of monitored sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import grid, sphere
from kerbside.functions.parsing import normalise_text
from kerbside.operators.counts import count_by, location_counts
from kerbside.operators.proximity import DENSE_THRESHOLD, find_nearest_candidates
from kerbside.operators.ranking import (
    most_frequent_label,
    weighted_median,
    with_running_total,
)
from kerbside.operators.skew import join_lookup
from kerbside.schema import POINT_COLUMNS, TOTAL, UNKNOWN
from kerbside.sources.workspace import checkpoint

_ALL = "All"

# Distances are compared to the nearest millimetre, so the search must cover that rounding margin.
_TIE_TOLERANCE_M = 0.002


def district_rollup(violations: DataFrame, sites: DataFrame) -> DataFrame:
    """Count violations and locations per district, per province and overall, with violation shares.

    Violations are pre-aggregated by location, so that the join with the registry is one-to-one.
    """
    areas = (
        location_counts(violations)
        .join(sites.select("location", "province", "district"), "location", "left")
        .fillna(UNKNOWN, ["province", "district"])
        .rollup("province", "district")
        .agg(
            F.lit(["district", "province", None, "total"])[F.grouping_id()].alias(
                "area_level"
            ),
            F.sum(TOTAL).alias(TOTAL),
            F.count("*").alias("location_count"),
        )
        .fillna(_ALL, ["province", "district"])
    )
    share = F.col(TOTAL) / count_by(violations).scalar()
    return areas.select(
        "area_level",
        "province",
        "district",
        TOTAL,
        "location_count",
        share.alias("share"),
    )


def nearest_site_for_unknown(
    violations: DataFrame,
    sites: DataFrame,
    *,
    radius_m: float = 500.0,
    crowd: int = DENSE_THRESHOLD,
) -> DataFrame:
    """Match each ``Unknown`` violation with a valid point to the nearest site within ``radius_m``.

    Distance ties, to the millimetre, are broken by site name. Each distinct point is looked up
    once. ``crowd`` is the density threshold of the search; it affects performance, not the result.
    """
    unknown = violations.filter((F.col("location") == UNKNOWN) & grid.has_valid_point())
    unknown = checkpoint(unknown.select("violation_id", *POINT_COLUMNS))
    points = (
        unknown.select(*POINT_COLUMNS)
        .distinct()
        .withColumn("position", sphere.cartesian_position())
    )
    site_positions = checkpoint(
        sites.filter(grid.has_valid_point())
        .groupBy(sphere.cartesian_position().alias("position"))
        .agg(F.min(F.struct("location", *POINT_COLUMNS)).alias("site"))
    )

    site_name = F.col("other.site.location")
    distance = F.col("distance_m")
    candidate = F.struct(
        F.round(distance, 3), site_name.alias("nearest_location"), distance
    )
    nearest = checkpoint(
        find_nearest_candidates(
            points,
            site_positions,
            radius_m + _TIE_TOLERANCE_M,
            _TIE_TOLERANCE_M,
            crowd=crowd,
        )
        .withColumn("distance_m", _distance_to("other.site"))
        .filter(distance <= radius_m)
        .groupBy(*POINT_COLUMNS)
        .agg(F.min(candidate).alias("choice"))
        .select(*POINT_COLUMNS, "choice.nearest_location", "choice.distance_m")
    )
    return join_lookup(unknown, nearest, POINT_COLUMNS, "left").select(
        "violation_id", *nearest.columns
    )


def site_coordinate_audit(
    violations: DataFrame, sites: DataFrame, *, far_m: float = 500.0
) -> DataFrame:
    """Compute, per site, the exact median distance of its violations from the registered point
    and the number beyond ``far_m``. Both are null if no distance can be computed.
    """
    point_counts = count_by(
        _nullify_invalid_points(violations), "location", *POINT_COLUMNS
    )
    site_points = _registered_points(sites)

    distance = F.col("distance")
    row_count = F.col(TOTAL)
    distances = join_lookup(
        point_counts, site_points, ["location"], census=violations
    ).select(*point_counts.columns, _distance_to("site").alias("distance"))
    weight = F.when(distance.isNotNull(), row_count).otherwise(0)
    site_stats = (
        with_running_total(
            distances, ["location"], ["distance", *POINT_COLUMNS], weight
        )
        .groupBy("location")
        .agg(
            F.sum(row_count).alias(TOTAL),
            F.sum(F.when(grid.has_point(), row_count)).alias("located_violations"),
            weighted_median("distance").alias("median_distance_m"),
            F.sum((distance > far_m).cast("long") * row_count).alias("far_violations"),
        )
    )
    all_sites = sites.select("location").join(site_stats, "location", "left")
    return all_sites.fillna(0, [TOTAL, "located_violations"])


def coordinate_faults(
    violations: DataFrame, sites: DataFrame, *, far_m: float = 500.0
) -> DataFrame:
    """Count violations by location and coordinate ``fault``.

    A fault is ``missing``, ``not_finite``, ``zero`` (e.g. a GPS receiver with no fix), ``swapped``
    or else ``out_of_range``. A point is swapped if it lies within ``far_m`` of its site only when
    latitude and longitude are exchanged. Rows are pre-aggregated by point before the registry join.
    """
    basic_fault = (
        F.when(~grid.has_point(), "missing")
        .when(~grid.has_finite_point(), "not_finite")
        .when((F.col("latitude") == 0) & (F.col("longitude") == 0), "zero")
    )
    point_cols = [
        F.when(basic_fault.isNull(), F.col(name)).alias(name) for name in POINT_COLUMNS
    ]
    point_counts = count_by(
        violations, "location", basic_fault.alias("evident"), *point_cols
    )

    swapped_distance = sphere.great_circle_m(
        "longitude", "latitude", "site.latitude", "site.longitude"
    )
    matches_if_swapped = (
        (F.abs("longitude") <= 90)
        & (F.abs("latitude") <= 180)
        & (swapped_distance <= far_m)
    )
    fault = (
        F.when(F.isnotnull("evident"), F.col("evident"))
        .when(matches_if_swapped & (_distance_to("site") > far_m), "swapped")
        .when(~grid.has_valid_point(), "out_of_range")
    )
    joined = join_lookup(
        point_counts, _registered_points(sites), ["location"], "left", census=violations
    )
    return count_by(joined, "location", fault.alias("fault")).filter(
        F.isnotnull("fault")
    )


def unregistered_sites(violations: DataFrame, sites: DataFrame) -> DataFrame:
    """Return known locations missing from the registry, each with its most frequent valid point.

    ``registered_spelling`` is the registered site name, if any, that differs only in case,
    whitespace or Unicode form. Unregistered locations are found from the location column alone, and
    only their rows are aggregated by point.
    """
    known_locations = location_counts(
        violations.filter(F.col("location") != UNKNOWN)
    ).drop(TOTAL)
    unregistered = checkpoint(known_locations.join(sites, "location", "left_anti"))
    unmatched_rows = _nullify_invalid_points(
        join_lookup(violations, unregistered, ["location"], "left_semi")
    )
    spellings = sites.groupBy(normalise_text("location").alias("spelling")).agg(
        F.min("location").alias("registered_spelling")
    )
    return (
        count_by(unmatched_rows, "location", *POINT_COLUMNS)
        .withColumn("point", F.when(grid.has_point(), F.struct(*POINT_COLUMNS)))
        .groupBy("location")
        .agg(F.sum(TOTAL).alias(TOTAL), most_frequent_label("point").alias("usual"))
        .join(spellings, normalise_text("location") == F.col("spelling"), "left")
        .select("location", TOTAL, "usual.*", "registered_spelling")
    )


def _nullify_invalid_points(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.when(grid.has_valid_point(), F.col(name)) for name in POINT_COLUMNS}
    )


def _registered_points(sites: DataFrame) -> DataFrame:
    return _nullify_invalid_points(sites).select(
        "location", F.struct(*POINT_COLUMNS).alias("site")
    )


def _distance_to(site_col: str) -> Column:
    return sphere.great_circle_m(
        *POINT_COLUMNS, f"{site_col}.latitude", f"{site_col}.longitude"
    )
