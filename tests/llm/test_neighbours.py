"""Test graph-based nearest-neighbour search against a brute-force ranking by inner product."""

import math

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.corpus import read_corpus
from kerbside.llm.neighbours import build_index, search_index
from kerbside.llm.pruned_graph import robust_prune
from tests.compare import assert_same_rows


def as_rows(vectors):
    return [
        {"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors.tolist())
    ]


def recall(neighbours, vectors, k=20):
    """Validate ranks and scores, and return mean recall@k with every 20th vector as a query."""
    neighbours = neighbours.toPandas().sort_values("rank")
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        true_top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        hits = neighbours[neighbours.query_id == query_id]
        assert (
            list(hits["rank"]) == list(range(1, k + 1))
            and hits.score.is_monotonic_decreasing
        )
        assert hits.score.to_numpy() == pytest.approx(scores[hits.vec_id], rel=1e-12)
        recalls.append(hits.vec_id.isin(true_top_k).mean())
    return np.mean(recalls)


def test_recall_on_sample_data(spark, sample_tables):
    rows = read_corpus(spark, sample_tables, "embeddings").orderBy("vec_id").toPandas()
    assert (
        recall(
            queries.nearest_embeddings(spark, sample_tables), np.stack(rows.embedding)
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "kind", ["uneven lengths", "tight clusters", "one common vector"]
)
def test_recall_across_multiple_shards_and_query_blocks(table, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2_400, 32))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (len(vectors), 1))
    elif kind == "tight clusters":
        vectors = vectors[rng.integers(12, size=len(vectors))] + 0.02 * vectors
    else:
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    embeddings_df = table(as_rows(vectors), "embeddings")
    index_df = build_index(embeddings_df, shard_size=800)
    assert index_df.selectExpr(
        "sum(size(vec_ids))", "count(DISTINCT shard)"
    ).first() == (2_400, 3)
    neighbours_df = search_index(
        index_df, embeddings_df.where("vec_id % 20 = 0"), block_size=50
    )
    assert recall(neighbours_df, vectors) > 0.95


def test_results_are_independent_of_shard_group_and_block_sizes(table):
    vectors = np.random.default_rng(1).integers(1, 4, (2_100, 4)).astype(np.float32)
    embeddings_df = table(as_rows(vectors), "embeddings")
    index_df = build_index(embeddings_df, shard_size=30)
    scores = vectors.astype(float) @ vectors.T - np.diag([np.inf] * len(vectors))
    expected = [
        (query_id, rank + 1, vec_id, scores[query_id, vec_id].item())
        for query_id, neighbour_ids in enumerate(
            np.argsort(-scores, kind="stable")[:, :3].tolist()
        )
        for rank, vec_id in enumerate(neighbour_ids)
    ]
    for options in ({"rack_shards": 1, "block_size": 1_100}, {"rack_shards": 50}):
        assert_same_rows(search_index(index_df, embeddings_df, 3, **options), expected)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, make_corpus):
    vectors = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [2.0, -7.0]),
        (6, [-1.0, 0.0]),
        (6, [-9.0, 0.0]),
        (7, [1.0, 2.0, 3.0]),
        (None, [9.0, 0.0]),
        (20, None),
        (40, [0.0, -0.0]),
        (60, [1.0, None]),
        (80, [math.nan, 1.0]),
        (100, [math.inf, 1.0]),
        (120, []),
    ]
    tables_dir = make_corpus(
        embeddings=[{"vec_id": n, "embedding": vector} for n, vector in vectors]
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, tables_dir),
        [(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0), (0, 4, 6, -1.0)],
    )


@pytest.mark.parametrize(
    ("relaxation", "edges"), [(1.0, [1, 3, 0, 0]), (1.2, [1, 3, 4, 0])]
)
def test_pruning_keeps_diverse_edges_and_relaxation_adds_long_edge(relaxation, edges):
    points = np.array([[0, 0], [1, 0], [2, 0], [0, -3], [30, 0]], np.float32)
    candidates = np.array([[4, 3, 2, 2, 1, 0, -1]])
    assert robust_prune(points, np.array([0]), candidates, 4, relaxation).tolist() == [
        edges
    ]
