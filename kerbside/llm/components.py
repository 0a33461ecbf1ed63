"""Connected components of an arbitrary graph, by iterative per-partition contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.components import find_component_roots
from kerbside.operators.skew import join_lookup
from kerbside.sources.workspace import checkpoint


def connected_components(
    edges: DataFrame, *, links_per_task: int = 250_000
) -> DataFrame:
    """Map each ``node`` to a representative node of its ``component``.

    ``edges`` has two ``bigint`` columns. It is split into partitions of about ``links_per_task``
    edges, and each task contracts its partition into local components. A node shared by several
    local components connects them, and those edges form the next, smaller graph. Representatives
    are chosen in a new random order each time, so even a path shrinks by a constant factor per level.
    """
    edges = checkpoint(edges.toDF("one", "other"))
    levels = []
    while num_edges := edges.count():
        num_partitions = -(-num_edges // links_per_task)
        level = checkpoint(
            _partition_edges(
                edges.coalesce(num_partitions),
                num_partitions,
                links_per_task,
                seed=len(levels),
            )
            .groupBy("part")
            .applyInArrow(_contract_components, "node bigint, piece bigint")
            .groupBy("node")
            .agg(
                F.min("piece").alias("component"),
                F.collect_set("piece").alias("pieces"),
            )
            .coalesce(num_partitions)
        )
        levels.append(level.select("node", "component"))
        pairs = level.select(
            F.col("component").alias("one"), F.explode("pieces").alias("other")
        )
        edges = checkpoint(
            pairs.filter(F.col("one") != F.col("other"))
            .distinct()
            .coalesce(num_partitions)
        )

    components = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        merged = join_lookup(
            level, components.toDF("component", "merged"), ["component"], "left"
        )
        components = checkpoint(
            merged.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return components


def _partition_edges(
    edges: DataFrame, num_partitions: int, links_per_task: int, seed: int
) -> DataFrame:
    """Emit edges in both directions and assign ``part`` by source, salting high-degree nodes."""
    arcs = edges.select(
        F.stack(F.lit(2), "one", "other", "other", "one").alias("one", "other")
    )
    salt_counts = arcs.groupBy("one").agg(
        F.ceil(F.count("*") / links_per_task).alias("salts")
    )
    skewed_nodes = checkpoint(
        salt_counts.filter(F.col("salts") > 1).coalesce(num_partitions)
    )
    salt = F.coalesce(F.pmod("other_lot", "salts"), F.lit(0))
    return (
        join_lookup(arcs, skewed_nodes, ["one"], "left")
        .withColumns(
            {
                f"{column}_lot": F.xxhash64(column, F.lit(seed))
                for column in arcs.columns
            }
        )
        .withColumn("part", F.pmod(F.xxhash64("one_lot", salt), F.lit(num_partitions)))
    )


def _contract_components(arcs: pa.Table) -> pa.Table:
    endpoints = np.append(arcs["one"], arcs["other"])
    hashes = np.append(arcs["one_lot"], arcs["other_lot"])
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices])
    nodes = nodes[hash_order]
    node_indices = np.argsort(hash_order)[node_indices]
    roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "piece": nodes[roots]})
