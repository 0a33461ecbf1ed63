"""Deterministic fitting of a single k-means model with MLlib.

The source is scanned once and aggregated into distinct points weighted by row count. Both the fit
and the final cluster counts use all of these points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbside.functions.centres import nearest_centre
from kerbside.operators.counts import count_by
from kerbside.schema import TOTAL
from kerbside.sources.workspace import checkpoint

Point = tuple[float, ...]

# A fit has converged when moving every centre to its mean cuts the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 100

_POINTS_PER_PARTITION = 200_000
_SQUARABLE_BITS = (
    490  # weighted sums of squares do not overflow for values below 2**490
)


@dataclass(frozen=True)
class Cluster:
    """The centre of a non-empty cluster and summary statistics of the rows assigned to it.

    ``spread`` is their root mean square distance to the centre.
    """

    centre: Point
    size: float
    mean: Point
    farthest: Point
    spread: float


@dataclass(frozen=True)
class PointCounts:
    """Row counts per distinct point: ``table`` has all points, ``finite`` those used for fitting.

    For the finite points, ``distinct`` is the number of points, ``total`` is the row count and
    ``largest`` is the maximum absolute feature value.
    """

    table: DataFrame
    finite: DataFrame
    distinct: int
    total: float | None
    largest: float | None


def count_points(df: DataFrame, features: Sequence[str]) -> PointCounts:
    """Checkpoint the row counts per distinct point and collect summary metrics in the same pass."""
    magnitude = F.array_max(F.array(*map(F.abs, features)))
    is_finite = magnitude < math.inf  # Spark sorts NaN above infinity
    metrics = Observation()
    observed = count_by(df, *features).observe(
        metrics,
        F.count_if(is_finite).alias("distinct"),
        F.sum(F.when(is_finite, F.col(TOTAL))).alias("total"),
        F.max(F.when(is_finite, magnitude)).alias("largest"),
    )
    counts = checkpoint(observed)
    return PointCounts(counts, counts.filter(is_finite), **metrics.get)


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    seed: int = 1,
    min_rows: float = 0,
    counted: PointCounts | None = None,
) -> list[Cluster]:
    """Fit ``k`` clusters to rows with finite features, or one per distinct point if that is fewer.

    Returns no clusters for fewer than ``min_rows`` such rows. Raises if the fit does not converge.
    Pass the output of `count_points` as ``counted`` to avoid rescanning ``df``.
    """
    counted = counted or count_points(df, features)
    num_points = counted.distinct
    if not num_points or counted.total < min_rows:
        return []

    # The scale is 1 unless squares would overflow. Scaling by a power of two loses no precision.
    scale = 2.0 ** max(math.frexp(counted.largest)[1] - _SQUARABLE_BITS, 0)
    points = counted.finite.withColumns(
        {name: F.col(name) / scale for name in features}
    )
    estimator = KMeans(k=k, seed=seed, weightCol=TOTAL, solver="row")
    model = estimator.fit(_as_vectors(points, features, num_points))
    centres = [tuple(centre.tolist()) for centre in model.clusterCenters()]

    # MLlib stops at a fixed tolerance, and extreme outliers can make it return too few clusters.
    for _ in range(MAX_ITERATIONS):
        clusters = _summarise_clusters(points, features, centres)
        if len(clusters) == min(k, num_points) and _has_converged(clusters):
            return [_rescale_cluster(cluster, scale) for cluster in clusters]
        clusters.sort(key=lambda cluster: -cluster.spread)
        centres = [*(c.mean for c in clusters), *(c.farthest for c in clusters)][:k]
    raise RuntimeError(
        f"k-means did not settle on {k} clusters in {MAX_ITERATIONS} passes"
    )


def _as_vectors(
    points: DataFrame, features: Sequence[str], num_points: int
) -> DataFrame:
    """Assemble feature vectors, partitioned and sorted by value for reproducibility.

    MLlib's initialisation depends on partitioning and row order.
    """
    num_partitions = math.ceil(num_points / _POINTS_PER_PARTITION)
    sorted_points = points.repartition(num_partitions, *features).sortWithinPartitions(
        *features
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return checkpoint(assembler.transform(sorted_points).select("features", TOTAL))


def _summarise_clusters(
    points: DataFrame, features: Sequence[str], centres: list[Point]
) -> list[Cluster]:
    weight = F.col(TOTAL)
    distance = F.col("centre_distance")
    size = F.sum(weight)
    summary = (
        points.withColumns(nearest_centre(features, centres))
        .groupBy("prediction")
        .agg(
            size,
            F.array(*[F.sum(weight * F.col(name)) / size for name in features]),
            F.max(F.array(distance, *features)),
            F.sqrt(F.sum(weight * distance * distance) / size),
        )
    )
    return [
        Cluster(centres[index], row_count, tuple(mean), tuple(farthest[1:]), spread)
        for index, row_count, mean, farthest, spread in sorted(
            summary.collect()
        )  # at most k rows
    ]


def _has_converged(clusters: list[Cluster]) -> bool:
    gain = 0.0
    for cluster in clusters:
        shift = math.dist(cluster.centre, cluster.mean)
        if shift > 1e-9 * math.hypot(
            *cluster.centre
        ):  # smaller shifts are floating-point error
            gain += cluster.size * shift * shift
    return gain <= CONVERGENCE_TOLERANCE * sum(
        c.size * c.spread * c.spread for c in clusters
    )


def _rescale_cluster(cluster: Cluster, scale: float) -> Cluster:
    points = {
        name: tuple(scale * value for value in getattr(cluster, name))
        for name in ("centre", "mean", "farthest")
    }
    return replace(cluster, spread=scale * cluster.spread, **points)
