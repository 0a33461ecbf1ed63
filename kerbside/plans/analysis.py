"""Analysis jobs on the cleaned table. Each writes its results and returns them, read back, by name."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions import clock, grid
from kerbside.functions.outliers import OutlierRule
from kerbside.models import geo_clusters, kmeans
from kerbside.operators import counts, hotspots, tally
from kerbside.operators.ranking import count_desc_order
from kerbside.schema import POINT_COLUMNS
from kerbside.sources.results import run_concurrently, write_results
from kerbside.sources.tables import read_cleaned
from kerbside.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def run_standard_analysis(
    spark: SparkSession, cleaned_path: str, results_folder: str, *, top_n: int = 10
) -> dict[str, DataFrame]:
    """Overwrite the counts by hour, weekday and type and the ``top_n`` locations, using one scan."""
    summary = checkpoint(tally.summarise_violations(read_cleaned(spark, cleaned_path)))
    return write_results(tally.standard_results(summary, top_n), results_folder)


def run_advanced_analysis(
    spark: SparkSession,
    cleaned_path: str,
    results_folder: str,
    *,
    clusters: int = 5,
    deviations: float = 3.0,
) -> dict[str, DataFrame]:
    """Overwrite the crosstab, day-type counts, grid counts, hotspots and cluster density.

    Without coordinate columns, only the first two results are written. If too few rows have
    coordinates, the geographic results are written empty rather than left stale.
    """
    violations = read_cleaned(spark, cleaned_path)
    if not set(POINT_COLUMNS) <= set(violations.columns):
        log.warning(
            "%s has no coordinates, so there are no geographic results", cleaned_path
        )
        return write_time_results(violations, results_folder)

    time_results, geo_results = run_concurrently(
        spark,
        partial(write_time_results, violations, results_folder),
        partial(
            write_place_results,
            violations,
            results_folder,
            OutlierRule(deviations),
            clusters,
        ),
    )
    return time_results | geo_results


def write_dashboard_results(
    violations: DataFrame, results_folder: str
) -> dict[str, DataFrame]:
    """Overwrite only the five results that the dashboard reads, using one scan."""
    summary = checkpoint(tally.summarise_violations(violations, with_cells=True))
    hotspot_results = {"significant_hotspots": tally.hotspot_result(summary)}
    return write_results(
        tally.standard_results(summary) | hotspot_results, results_folder
    )


def write_time_results(
    violations: DataFrame, results_folder: str
) -> dict[str, DataFrame]:
    """Overwrite the crosstab and day-type counts, sharing one aggregation by hour of week."""
    hour_of_week = clock.hour_of_week("timestamp").alias("timestamp")
    hourly_counts = checkpoint(
        counts.count_by(violations, "violation_type", hour_of_week)
    )
    by_day_type = counts.type_daytype_counts(hourly_counts)
    results = {
        "type_3hr_crosstab": counts.type_window_crosstab(hourly_counts),
        "type_daytype_counts": by_day_type.orderBy(
            *count_desc_order("violation_type", "day_type")
        ),
    }
    return write_results(results, results_folder)


def write_place_results(
    violations: DataFrame, results_folder: str, rule: OutlierRule, clusters: int
) -> dict[str, DataFrame]:
    """Overwrite the grid counts, hotspots and clusters, sharing one aggregation by point."""
    point_counts = kmeans.count_points(
        violations.filter(grid.has_point()), POINT_COLUMNS
    )
    grid_results, cluster_results = run_concurrently(
        violations.sparkSession,
        partial(write_grid_results, point_counts.table, results_folder, rule),
        partial(
            write_cluster_result, violations, results_folder, clusters, point_counts
        ),
    )
    return grid_results | cluster_results


def write_grid_results(
    violations: DataFrame, results_folder: str, rule: OutlierRule
) -> dict[str, DataFrame]:
    """Overwrite the grid counts, then the hotspots derived from the written counts."""
    cells = hotspots.geo_grid_counts(violations)
    grid_results = write_results({"geo_grid_counts": cells}, results_folder)
    hotspot_cells = hotspots.filter_hotspot_cells(grid_results["geo_grid_counts"], rule)
    sorted_hotspots = hotspot_cells.orderBy(*count_desc_order("geo_grid_cell"))
    return grid_results | write_results(
        {"significant_hotspots": sorted_hotspots}, results_folder
    )


def write_cluster_result(
    violations: DataFrame,
    results_folder: str,
    clusters: int,
    counted: kmeans.PointCounts | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the sizes and centroids of the geographic clusters."""
    density = geo_clusters.cluster_density(violations, clusters, counted=counted)
    return write_results({"kmeans_cluster_density": density}, results_folder)
