"""Hotspots that span grid cells: 3x3 neighbourhoods and connected zones of adjacent cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import grid
from kerbside.functions.lattice import Lattice
from kerbside.functions.outliers import THREE_SIGMA, OutlierRule
from kerbside.operators import hotspots
from kerbside.operators.components import connected_components
from kerbside.operators.counts import count_by
from kerbside.operators.skew import join_lookup
from kerbside.schema import TOTAL
from kerbside.sources.workspace import checkpoint

_LATTICE_2D = Lattice(dimensions=2)
_CELLS_PER_DEGREE = 10**grid.GRID_DECIMALS
_ORIGIN = 180 * _CELLS_PER_DEGREE + 1

# Adjacency is symmetric, so four of the eight neighbour offsets cover every edge.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def neighbourhood_hotspots(
    violations: DataFrame, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Return non-empty cells whose 3x3 neighbourhood count is a hotspot under ``rule``.

    Each cell's count is replicated to the grid rows above and below, then summed over a sliding
    window along each row. This avoids a join, and the grid width bounds the partition size.
    """
    exploded = _count_valid_cells(violations).withColumn(
        "shift", F.explode(F.lit([-1, 0, 1]))
    )
    row_window = Window.partitionBy(F.col("row") + F.col("shift")).orderBy("column")
    cells = exploded.withColumn(
        "neighbourhood_violations", F.sum(TOTAL).over(row_window.rangeBetween(-1, 1))
    ).filter(F.col("shift") == 0)
    return hotspots.filter_hotspot_cells(
        cells, rule, "neighbourhood_violations"
    ).select(
        _cell_label(F.col("row"), F.col("column")), TOTAL, "neighbourhood_violations"
    )


def violation_zones(violations: DataFrame, *, min_violations: int = 3) -> DataFrame:
    """Assign each cell with at least ``min_violations`` to a connected zone of such cells.

    A zone is labelled by its cell with the lowest latitude, breaking ties by lowest longitude.
    """
    node = _LATTICE_2D.node(F.col("row") + _ORIGIN, F.col("column") + _ORIGIN).alias(
        "node"
    )
    nodes = checkpoint(
        _count_valid_cells(violations)
        .filter(F.col(TOTAL) >= min_violations)
        .select(node, TOTAL)
    )
    neighbours = F.array(
        *[
            F.col("node") + _LATTICE_2D.offset(*steps)
            for steps in _FORWARD_NEIGHBOUR_OFFSETS
        ]
    )
    edges = nodes.select(
        F.col("node").alias("source"), F.explode(neighbours).alias("target")
    ).join(nodes.select(F.col("node").alias("target")), "target", "left_semi")
    members = checkpoint(
        nodes.join(connected_components(edges, _LATTICE_2D), "node", "left").select(
            "node", TOTAL, F.coalesce("component", "node").alias("zone")
        )
    )
    zones = members.groupBy("zone").agg(
        F.count("*").alias("zone_size"), F.sum(TOTAL).alias("zone_violations")
    )
    return join_lookup(members, zones, ["zone"]).select(
        _node_label("node"),
        TOTAL,
        _node_label("zone").alias("zone_cell"),
        "zone_size",
        "zone_violations",
    )


def _count_valid_cells(violations: DataFrame) -> DataFrame:
    return count_by(
        violations.filter(grid.has_valid_point()),
        grid.grid_index("latitude").alias("row"),
        grid.grid_index("longitude").alias("column"),
    )


def _cell_label(row: Column, column: Column) -> Column:
    return grid.cell_label(row / _CELLS_PER_DEGREE, column / _CELLS_PER_DEGREE)


def _node_label(node: str) -> Column:
    return _cell_label(
        *[coordinate - _ORIGIN for coordinate in _LATTICE_2D.coordinates(F.col(node))]
    )
