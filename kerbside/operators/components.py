"""Connected components of a graph whose edges join nearby nodes of a lattice."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.lattice import Lattice
from kerbside.sources.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TILE_GROWTH_BITS = 4


def connected_components(
    edges: DataFrame, lattice: Lattice, *, tile_bits: int = 8
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node ID.

    The lattice is partitioned into tiles ``2 ** tile_bits`` nodes wide, and each task merges the
    edges (``source``, ``target``) of a tile. A boundary node then belongs to local components in
    several tiles. The edges between those form a much smaller graph, which is merged in tiles
    sixteen times as wide, and so on. Work per task is bounded by the tile area at the first level
    and by the boundaries within a tile at later levels. The number of levels is bounded by the
    lattice size, regardless of the graph's diameter.
    """
    levels = []
    for bits in [*range(tile_bits, lattice.bits, _TILE_GROWTH_BITS), lattice.bits]:
        local_components = (
            edges.withColumn("tile", lattice.tile(F.col("source"), bits))
            .groupBy("tile")
            .applyInArrow(_merge_tile, "node bigint, piece bigint")
        )
        level = checkpoint(
            local_components.groupBy("node").agg(
                F.min("piece").alias("component"),
                F.collect_set("piece").alias("pieces"),
            )
        )
        levels.append(level.select("node", "component"))
        boundary_nodes = level.filter(F.size("pieces") > 1)
        if boundary_nodes.isEmpty():
            break
        next_edges = boundary_nodes.select(
            F.explode("pieces").alias("source"), level.component.alias("target")
        )
        edges = next_edges.distinct()

    components = levels.pop()
    for level in reversed(levels):
        components = level.join(
            components.toDF("component", "merged"), "component", "left"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return components


def _merge_tile(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "piece": nodes[roots]})


def find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, using vectorised union-find."""
    parent = np.arange(num_nodes)
    while (unmerged := sources != targets).any():
        sources = sources[unmerged]
        targets = targets[unmerged]
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        sources = parent[sources]
        targets = parent[targets]
    return parent
