"""Summary statistics for locations and hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock, grid
from kerbside.functions.grid import CELL
from kerbside.functions.outliers import THREE_SIGMA, OutlierRule
from kerbside.operators import hotspots
from kerbside.operators.counts import count_by
from kerbside.operators.features import time_feature
from kerbside.operators.ranking import (
    most_frequent_label,
    count_desc_order,
    top_per_group,
    value_counts,
)
from kerbside.operators.skew import join_lookup
from kerbside.schema import SEVERITY_SCALE, TOTAL
from kerbside.sources.workspace import checkpoint


def top_locations_per_type(violations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` locations per violation type, with their share of the type's total."""
    counts = count_by(violations, "violation_type", "location")
    order = count_desc_order("location")
    top_locations = top_per_group(counts, ["violation_type"], order, n, "location_rank")
    totals = count_by(counts, "violation_type").withColumnRenamed(TOTAL, "type_total")
    return top_locations.join(totals, "violation_type").select(
        "violation_type",
        "location",
        "location_rank",
        TOTAL,
        (F.col(TOTAL) / F.col("type_total")).alias("share"),
    )


def location_profiles(violations: DataFrame) -> DataFrame:
    """Summarise each location: counts, time span, top type, vehicle and hour, and median severity.

    The three aggregations read different columns and are all partitioned by location, so joining
    them requires no additional shuffle.
    """
    hourly_counts = F.array(
        *[F.expr(f"count_if(violation_hour = {hour})") for hour in range(24)]
    )
    with_hour = violations.select("*", time_feature("violation_hour"))
    location_stats = with_hour.groupBy("location").agg(
        F.count("*").alias(TOTAL),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        (F.array_position(hourly_counts, F.array_max(hourly_counts)) - 1)
        .cast("int")
        .alias("peak_hour"),
        (F.count_if(clock.is_weekend("timestamp")) / F.count("*")).alias(
            "weekend_share"
        ),
        _median_severity().alias("median_severity"),
    )
    distinct_id_counts = violations.groupBy("location").agg(
        F.count_distinct("violation_id").alias("violation_ids")
    )
    top_types = (
        value_counts(violations, ["location"], ["violation_type", "vehicle_type"])
        .groupBy("location")
        .agg(
            most_frequent_label("violation_type").alias("top_violation_type"),
            most_frequent_label("vehicle_type").alias("top_vehicle_type"),
        )
    )
    return (
        location_stats.join(distinct_id_counts, "location")
        .join(top_types, "location")
        .select(
            "location",
            TOTAL,
            "violation_ids",
            "first_seen",
            "last_seen",
            "top_violation_type",
            "top_vehicle_type",
            "peak_hour",
            "weekend_share",
            "median_severity",
        )
    )


def hotspot_profiles(
    violations: DataFrame, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Summarise each hotspot: top location, type and hour, active days and mean severity."""
    hotspot_cells = checkpoint(
        hotspots.filter_hotspot_cells(hotspots.cell_counts(violations), rule).select(
            *CELL
        )
    )
    geolocated = violations.filter(grid.has_point()).withColumns(grid.cell_columns())
    hotspot_violations = join_lookup(
        geolocated, hotspot_cells, CELL, "left_semi"
    ).select(
        *CELL,
        "location",
        "violation_type",
        time_feature("violation_hour"),
        time_feature("violation_date"),
        _valid_severity().alias("severity"),
    )
    frequencies = value_counts(
        hotspot_violations, CELL, hotspot_violations.drop(*CELL).columns
    )

    def count_non_null(column: str) -> Column:
        return F.sum(F.when(F.isnotnull(column), F.col(TOTAL)))

    profiles = frequencies.groupBy(*CELL).agg(
        count_non_null("violation_hour").alias(TOTAL),
        most_frequent_label("location").alias("top_location"),
        most_frequent_label("violation_type").alias("top_violation_type"),
        most_frequent_label("violation_hour").alias("peak_hour"),
        F.count("violation_date").alias("active_days"),
        (F.sum(F.col("severity") * F.col(TOTAL)) / count_non_null("severity")).alias(
            "mean_severity"
        ),
    )
    return profiles.select(grid.cell_label(), *profiles.drop(*CELL).columns)


def _valid_severity() -> Column:
    return F.when(F.col("severity").between(*SEVERITY_SCALE), F.col("severity"))


def _median_severity() -> Column:
    """Compute the exact median of valid severities from one cumulative count per level."""
    lowest, highest = SEVERITY_SCALE
    cumulative_counts = {
        level: F.count_if(_valid_severity() <= level)
        for level in range(lowest, highest + 1)
    }
    valid_count = cumulative_counts[highest]
    lower = F.coalesce(
        *[
            F.when(count * 2 >= valid_count, level)
            for level, count in cumulative_counts.items()
        ]
    )
    upper = F.coalesce(
        *[
            F.when(count * 2 > valid_count, level)
            for level, count in cumulative_counts.items()
        ]
    )
    return (lower + upper) / 2
