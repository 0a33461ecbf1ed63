"""Exact density-based clustering (DBSCAN) of violations on the sphere.

Uses the grid-based algorithm of Gunawan (2013) and Gan and Tao (2015). Space is partitioned into
cells small enough that any two points in a cell are neighbours. All points in a cell with enough
violations are then core points without any distance checks, and clusters are connected components
of a graph of cells rather than points. Points are joined pairwise only where one side is known to
be sparse, so dense areas such as busy junctions remain cheap to process.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import grid, sphere
from kerbside.functions.lattice import Lattice
from kerbside.operators.components import connected_components
from kerbside.operators.counts import count_by
from kerbside.operators.proximity import (
    DENSE_THRESHOLD,
    join_within_distance,
    find_adjacent_groups,
)
from kerbside.operators.skew import join_lookup
from kerbside.schema import POINT_COLUMNS, TOTAL
from kerbside.sources.workspace import checkpoint

_LATTICE_3D = Lattice(dimensions=3)

# Below this radius the Earth spans more cells per axis than the lattice can index.
MIN_RADIUS_M = 11.0


def density_clusters(
    violations: DataFrame,
    *,
    radius_m: float = 50.0,
    min_violations: int = 20,
    crowd: int = DENSE_THRESHOLD,
) -> DataFrame:
    """Return each distinct valid point with its violation count, DBSCAN role and cluster.

    A point is ``core`` if at least ``min_violations`` lie within ``radius_m``, ``border`` if it is
    within that radius of a core point, and ``noise`` otherwise. A cluster is labelled by its
    minimum core point, ordered by latitude then longitude, and a border point takes the minimum
    label within the radius. Cells with more than ``crowd`` points are searched using bounding
    boxes; this threshold never changes the result.
    """
    if radius_m < MIN_RADIUS_M:
        raise ValueError(f"radius_m must be at least {MIN_RADIUS_M}, got {radius_m}")
    max_chord_m = sphere.chord_m(radius_m)
    points = _mark_core_points(
        _assign_points_to_cells(violations, max_chord_m),
        max_chord_m,
        min_violations,
        crowd,
    )
    core = points.filter("is_core")

    # Find the core cells in range of each point not flagged is_crowded. Core points yield edges
    # between cells; non-core points with a match are border points.
    neighbour = F.col("other")
    query_points = points.filter(~F.col("is_crowded")).select(
        *POINT_COLUMNS, "position", "cell", "is_core"
    )
    cell_neighbours = checkpoint(
        join_within_distance(core.select("position", "cell"), query_points, max_chord_m)
        .select(
            "cell",
            F.when(neighbour["is_core"], neighbour["cell"]).alias("core_cell"),
            *[
                F.when(~neighbour["is_core"], neighbour[name]).alias(name)
                for name in POINT_COLUMNS
            ],
        )
        .distinct()
    )
    cluster_labels = _assign_cluster_names(
        core, _build_cell_edges(core, cell_neighbours, max_chord_m)
    )

    candidate_labels = cell_neighbours.filter(F.isnull("core_cell")).join(
        cluster_labels, "cell"
    )
    border_labels = candidate_labels.groupBy(*POINT_COLUMNS).agg(
        F.min("name").alias("name")
    )
    non_core = points.filter(~F.col("is_core")).join(
        border_labels, list(POINT_COLUMNS), "left"
    )
    role = (
        F.when(F.col("is_core"), "core")
        .when(F.isnotnull("name"), "border")
        .otherwise("noise")
    )
    return (
        join_lookup(core, cluster_labels, ["cell"])
        .unionByName(non_core)
        .select(
            *POINT_COLUMNS,
            TOTAL,
            role.alias("point_role"),
            F.col("name.latitude").alias("cluster_latitude"),
            F.col("name.longitude").alias("cluster_longitude"),
        )
    )


def _assign_points_to_cells(violations: DataFrame, max_chord_m: float) -> DataFrame:
    """Assign each distinct point a ``position`` and a ``cell`` with diagonal ``max_chord_m``."""
    cell_size = max_chord_m / math.sqrt(3)
    cell = _LATTICE_3D.node(
        *[F.floor(F.col("position")[axis] / cell_size) for axis in sphere.AXES]
    )
    points = checkpoint(
        count_by(violations.filter(grid.has_valid_point()), *POINT_COLUMNS)
    )
    return points.withColumn("position", sphere.cartesian_position()).withColumn(
        "cell", cell
    )


def _mark_core_points(
    points: DataFrame, max_chord_m: float, min_violations: int, crowd: int
) -> DataFrame:
    """Add ``is_core``, and ``is_crowded`` for points in dense cells with over ``crowd`` points."""
    dense_cells = checkpoint(
        points.groupBy("cell")
        .agg(F.sum(TOTAL).alias(TOTAL), (F.count("*") > crowd).alias("is_crowded"))
        .filter(F.col(TOTAL) >= min_violations)
        .drop(TOTAL)
    )
    points = checkpoint(join_lookup(points, dense_cells, ["cell"], "left"))
    dense_points = points.filter(F.isnotnull("is_crowded")).withColumn(
        "is_core", F.lit(True)
    )

    # The remaining cells have fewer than min_violations points, so counting neighbours is linear.
    sparse_points = points.filter(F.isnull("is_crowded")).drop("is_crowded")
    classified_points = (
        join_within_distance(
            points.select("position", TOTAL), sparse_points, max_chord_m
        )
        .groupBy("other")
        .agg((F.sum(TOTAL) >= min_violations).alias("is_core"))
        .select("other.*", "is_core", F.lit(False).alias("is_crowded"))
    )
    return dense_points.unionByName(checkpoint(classified_points))


def _build_cell_edges(
    core: DataFrame, cell_neighbours: DataFrame, max_chord_m: float
) -> DataFrame:
    """Build edges between cells that have core points within ``max_chord_m`` of each other."""
    edges = cell_neighbours.filter(F.col("core_cell") != F.col("cell")).select(
        F.col("core_cell").alias("source"), F.col("cell").alias("target")
    )
    crowded_points = core.filter("is_crowded").select(
        "position", F.col("cell").alias("group")
    )
    return (
        edges
        if crowded_points.isEmpty()
        else edges.unionByName(find_adjacent_groups(crowded_points, max_chord_m))
    )


def _assign_cluster_names(core: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``cell`` that contains core points to its cluster label, ``name``."""
    cells = checkpoint(
        core.groupBy("cell")
        .agg(F.min(F.struct(*POINT_COLUMNS)).alias("least"))
        .join(
            connected_components(edges, _LATTICE_3D).toDF("cell", "cluster"),
            "cell",
            "left",
        )
        .withColumn("cluster", F.coalesce("cluster", "cell"))
    )
    clusters = cells.groupBy("cluster").agg(F.min("least").alias("name"))
    return checkpoint(
        join_lookup(cells, checkpoint(clusters), ["cluster"]).select("cell", "name")
    )
