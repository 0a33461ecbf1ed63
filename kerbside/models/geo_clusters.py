"""Geographic clusters of violations: k-means on unrounded degrees of latitude and longitude."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.centres import nearest_centre
from kerbside.functions.grid import has_finite_point
from kerbside.models import kmeans
from kerbside.models.many_kmeans import fit_kmeans_per_group
from kerbside.schema import POINT_COLUMNS
from kerbside.sources.tables import literal_table

DENSITY_SCHEMA = "prediction int, violation_count bigint, centre_latitude double, centre_longitude double"


def cluster_density(
    violations: DataFrame,
    k: int = 5,
    *,
    seed: int = 1,
    counted: kmeans.PointCounts | None = None
) -> DataFrame:
    """Return the size and centre of each cluster, largest first.

    The result is empty if fewer than ``k`` rows have finite coordinates. It fully describes the
    model, so it can be stored and passed to `with_cluster` to assign new rows. Pass precomputed
    point counts as ``counted`` to avoid rescanning the violations.
    """
    valid_df = violations.filter(has_finite_point())
    clusters = kmeans.fit_kmeans(
        valid_df, POINT_COLUMNS, k, seed=seed, min_rows=k, counted=counted
    )
    rows = [
        (index, cluster.size, *cluster.centre) for index, cluster in enumerate(clusters)
    ]
    rows.sort(key=lambda row: -row[1])
    return literal_table(violations.sparkSession, rows, DENSITY_SCHEMA)


def with_cluster(violations: DataFrame, model: DataFrame) -> DataFrame:
    """Return the rows with finite coordinates, adding the nearest centre and the distance to it.

    ``model`` is the output of `cluster_density`. An empty model gives an empty result.
    """
    centres = [
        (row.centre_latitude, row.centre_longitude) for row in sorted(model.collect())
    ]
    if not centres:
        violations = violations.limit(0)
        centres = [(0.0, 0.0)]
    nearest = nearest_centre(POINT_COLUMNS, centres)
    latitudes, longitudes = zip(*centres)
    return violations.filter(has_finite_point()).withColumns(
        {
            "prediction": nearest["prediction"],
            "centre_latitude": F.get(F.lit(list(latitudes)), nearest["prediction"]),
            "centre_longitude": F.get(F.lit(list(longitudes)), nearest["prediction"]),
            "centre_distance": nearest["centre_distance"],
        }
    )


def clusters_by_type(violations: DataFrame, k: int = 5, *, seed: int = 1) -> DataFrame:
    """Fit ``k`` clusters per violation type having at least ``k`` rows with finite coordinates."""
    return (
        fit_kmeans_per_group(violations, F.col("violation_type"), [k], seed=seed)
        .withColumnsRenamed(
            {"group": "violation_type", "group_violations": "type_violations"}
        )
        .drop("k", "total_cost")
    )


def k_sweep(
    violations: DataFrame, ks: Sequence[int] = range(2, 9), *, seed: int = 1
) -> DataFrame:
    """Return the clusters and ``total_cost`` for each k, to help choose the number of clusters."""
    return fit_kmeans_per_group(violations, F.lit(""), ks, seed=seed).drop(
        "group", "group_violations"
    )
