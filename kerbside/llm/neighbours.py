"""Approximate nearest neighbour search by inner product, using sharded robust-pruned graphs."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.buffers import (
    list_column,
    list_lengths,
    list_values,
    concat_ranges,
    run_starts,
    to_bounds,
)
from kerbside.llm.pruned_graph import beam_search, build_graph
from kerbside.operators.ranking import top_per_group
from kerbside.sources.workspace import checkpoint

_INDEX_SCHEMA = (
    "shard bigint, dimensions int, node int, "
    "embedding array<double>, vec_ids array<bigint>, edges array<int>"
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 2048


def build_index(
    embeddings: DataFrame,
    *,
    shard_size: int = 4096,
    degree: int = 32,
    beam: int = 48,
    relaxation: float = 1.2,
) -> DataFrame:
    """Build a persistable index over (``vec_id``, ``embedding``), with one row per graph node.

    Vectors are hash-partitioned by id into shards of about ``shard_size``, so a frequent vector
    does not cause skew. Identical vectors within a shard share a node. See
    `pruned_graph.build_graph` for the other parameters.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. For duplicate ids, the lexicographically greatest vector is kept.
    Other columns are ignored. Empty input produces an empty index, which returns no search results.
    """
    vectors = _filter_valid_embeddings(embeddings)
    num_shards = max(-(-vectors.count() // shard_size), 1)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        ids, points = _deduplicate_vectors(shard)
        points, nodes, counts = np.unique(
            points, axis=0, return_inverse=True, return_counts=True
        )
        edges = build_graph(points, degree, beam, relaxation)
        return pa.table(
            {
                "shard": shard["shard"][: len(points)],
                "dimensions": shard["dimensions"][: len(points)],
                "node": np.arange(len(points), dtype=np.int32),
                "embedding": _from_matrix(points),
                "vec_ids": list_column(
                    ids[np.lexsort((ids, nodes.ravel()))], to_bounds(counts)
                ),
                "edges": _from_matrix(edges.astype(np.int32)),
            }
        )

    sharded = vectors.withColumn("shard", _hash_partition_id(num_shards)).groupBy(
        "shard", "dimensions"
    )
    return checkpoint(sharded.applyInArrow(build_shard_index, _INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    beam: int = 96,
    block_size: int = 32_768,
    rack_shards: int = 8,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` are filtered and deduplicated as in `build_index`. Each query searches every shard
    with beam width ``beam``. Candidates are rescored by exact inner product in double precision,
    with ties broken by the smaller id. A query only matches vectors of the same dimension, and
    never the row with its own id.

    Each task processes a block of about ``block_size`` queries against a group (``rack``) of up to
    ``rack_shards`` shards, and emits only the top ``k`` hits per query. Larger blocks and groups
    use more memory and shuffle less data; neither setting changes the result.
    """
    queries = _filter_valid_embeddings(queries)
    num_shards = (index.select(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(-(-queries.count() // block_size), 1)
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_shard_groups = max(
        -(-num_shards // rack_shards), min(num_shards, 2 * parallelism // num_blocks)
    )
    keys = ["rack", "block", "dimensions"]
    graphs = index.withColumn("rack", F.col("shard") % num_shard_groups).withColumn(
        "block", _explode_partition_ids(num_blocks)
    )
    query_blocks = queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("rack", _explode_partition_ids(num_shard_groups))
    hits = (
        graphs.groupBy(*keys)
        .cogroup(query_blocks.groupBy(*keys))
        .applyInArrow(
            lambda shard_group, query_block: _search_shard_group(
                shard_group, query_block, k, max(beam, k + 1)
            ),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    top_hits = top_per_group(
        hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>"),
        F.size("embedding").alias("dimensions"),
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_partitions - 1)))


def _search_shard_group(
    shard_group: pa.Table, query_block: pa.Table, k: int, beam: int
) -> pa.Table:
    if not len(shard_group) or not len(query_block):
        return _HITS_SCHEMA.empty_table()
    shard_group = shard_group.sort_by([("shard", "ascending"), ("node", "ascending")])
    shard_bounds = [
        *run_starts(shard_group["shard"].to_numpy()).tolist(),
        len(shard_group),
    ]
    graphs = [shard_group[start:end] for start, end in pairwise(shard_bounds)]
    query_ids, queries = _deduplicate_vectors(query_block)
    top_hits = []
    for batch_start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
        hits = [
            _search_shard(graph, query_ids[batch], queries[batch], k, beam)
            for graph in graphs
        ]
        top_hits.append(
            pa.table(
                _top_k_hits(*map(np.concatenate, zip(*hits)), k), schema=_HITS_SCHEMA
            )
        )
    return pa.concat_tables(top_hits)


def _search_shard(
    graph: pa.Table, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
) -> list[np.ndarray]:
    points = _to_matrix(graph["embedding"])
    candidates = beam_search(points, _to_matrix(graph["edges"]), queries, beam)
    query_idx, beam_idx = np.nonzero(candidates >= 0)
    nodes = candidates[query_idx, beam_idx]
    # Sum in coordinate order so identical vectors get exactly the same score in every shard.
    scores = sum(
        query[query_idx] * point[nodes] for query, point in zip(queries.T, points.T)
    )

    # Only a node's first k ids, excluding the query's own id, can be in the top k.
    ids_per_node = list_lengths(graph["vec_ids"])
    counts = np.minimum(ids_per_node, k + 1)[nodes]
    vec_ids = list_values(graph["vec_ids"])[
        concat_ranges(to_bounds(ids_per_node)[nodes], counts)
    ]
    return _top_k_hits(
        np.repeat(query_ids[query_idx], counts), vec_ids, np.repeat(scores, counts), k
    )


def _top_k_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Filter the three arrays to the top ``k`` hits per query, excluding self-matches."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[vec_ids[order] != query_ids[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return [query_ids[top_k], vec_ids[top_k], scores[top_k]]


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table["embedding"])
    descending_order = np.lexsort(-vectors.T[::-1])
    ids, first_idx = np.unique(ids[descending_order], return_index=True)
    return ids, vectors[descending_order[first_idx]]


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return list_values(column).reshape(len(column), -1)


def _from_matrix(matrix: np.ndarray) -> pa.Array:
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
