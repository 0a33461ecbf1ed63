"""Cluster locations by the time-of-day distribution of their violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.functions.centres import distance, nearest_centre
from kerbside.models import kmeans
from kerbside.operators.counts import window_counts_by
from kerbside.schema import TOTAL, UNKNOWN
from kerbside.sources.tables import literal_table
from kerbside.sources.workspace import checkpoint

_SCHEMA = f"location string, {TOTAL} bigint, prediction int, profile_distance double"


def location_rhythm_clusters(
    violations: DataFrame, k: int = 5, *, min_violations: int = 50, seed: int = 1
) -> DataFrame:
    """Cluster known locations with at least ``min_violations`` by their time-of-day profile.

    A location's profile is the share of its violations in each 3-hour window of the day. Locations
    are weighted equally. ``profile_distance`` is the distance to the cluster's mean profile.
    """
    windows = clock.window_labels()
    profiles = checkpoint(
        window_counts_by(violations.filter(F.col("location") != UNKNOWN), "location")
        .withColumn(TOTAL, sum(map(F.col, windows)))
        .filter(F.col(TOTAL) >= min_violations)
        .withColumns({window: F.col(window) / F.col(TOTAL) for window in windows})
    )
    clusters = kmeans.fit_kmeans(profiles.select(*windows), windows, k, seed=seed)
    if not clusters:
        return literal_table(violations.sparkSession, [], _SCHEMA)

    means = F.lit([list(cluster.mean) for cluster in clusters])
    distance_to_mean = distance(
        windows, [f"mean[{index}]" for index in range(len(windows))]
    )
    return (
        profiles.withColumns(
            nearest_centre(windows, [cluster.centre for cluster in clusters])
        )
        .withColumn("mean", means[F.col("prediction")])
        .select(
            "location", TOTAL, "prediction", distance_to_mean.alias("profile_distance")
        )
    )
