"""Tests for SimHash, Hamming distance search and near-duplicate grouping against brute force."""

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
import xxhash

from kerbside.llm import fingerprints, queries
from kerbside.llm.components import connected_components
from kerbside.llm.hamming import find_close_pairs
from kerbside.llm.near_duplicates import drop_near_duplicates
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    generate_text,
    texts_by_id,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def simhash(weights: dict[int, int]) -> int:
    def sum_signed_weights(bit):
        return sum(
            weight if hash_value >> bit & 1 else -weight
            for hash_value, weight in weights.items()
        )

    return sum(1 << bit for bit in range(64) if sum_signed_weights(bit) > 0)


def shingle_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    return simhash(Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles))


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def expected_groups(rows):
    simhashes = {
        doc_id: shingle_simhash(text) for doc_id, text in texts_by_id(rows).items()
    }
    pairs = itertools.combinations(simhashes, 2)
    edges = [(a, b) for a, b in pairs if (simhashes[a] ^ simhashes[b]).bit_count() <= 2]
    roots = find_component_roots(simhashes, edges)
    return [
        (doc_id, f"{simhashes[doc_id]:016x}", roots[doc_id]) for doc_id in simhashes
    ]


def make_clustered_fingerprints():
    """Generate scattered fingerprints and a dense cluster differing in a few bits across all blocks."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    neighbours = [
        centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for centre in centres * 3
    ]
    bit_flips = (rng.sample(range(3, 64, 5), rng.randint(0, 4)) for _ in range(300))
    dense_cluster = [centres[0] ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    return [to_signed_int64(value) for value in centres + neighbours + dense_cluster]


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force_for_edge_case_and_sliding_window_texts(
    spark, make_corpus, as_if_large
):
    words = generate_text("drift", 1_000).split()
    rows = make_documents(
        make_edge_case_texts() + [" ".join(words[n : n + 900]) for n in range(40)]
    )
    expected = expected_groups(rows)
    assert (
        len({root for _, _, root in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 10
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, make_corpus(documents=rows)), expected
    )


def test_deduplication_keeps_one_unchanged_row_per_group(table):
    texts = {
        1: generate_text(1),
        2: generate_text(1),
        3: generate_text(3),
        4: None,
        5: "",
        None: generate_text(6),
    }
    documents_df = table(
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()] * 2
    )
    expected_df = documents_df.where("doc_id IN (1, 3, 4)").distinct()
    assert_same_rows(drop_near_duplicates(documents_df), expected_df)


@pytest.mark.parametrize(
    ("radius", "blocks", "crowd"), [(0, 1, 1), (2, 3, 40), (3, None, 24)]
)
def test_finds_each_close_pair_once_despite_key_skew(spark, radius, blocks, crowd):
    values = make_clustered_fingerprints()
    pairs = itertools.combinations(sorted(set(values)), 2)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": [*values, None]}))
    assert_same_rows(
        find_close_pairs(fingerprints_df, radius, blocks=blocks, crowd=crowd),
        [
            (a, b, hamming_distance(a, b))
            for a, b in pairs
            if hamming_distance(a, b) <= radius
        ],
    )


def test_near_duplicate_counts_include_exact_duplicates(spark, as_if_large):
    values = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": [*values, None]}))
    counts = [(a, sum(hamming_distance(a, b) <= 3 for b in values) - 1) for a in values]
    assert_same_rows(
        fingerprints.with_near_duplicate_counts(fingerprints_df),
        [*counts, (None, None)],
    )


def test_connected_components_of_chain_and_star_exceeding_task_edge_limit(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 90)]
        + [(500, 501)]
    )
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )
    components = connected_components(edges_df, links_per_task=30).toPandas()
    roots = dict(
        zip(components.node, components.groupby("component").node.transform("min"))
    )
    assert components.node.is_unique and roots == find_component_roots(
        itertools.chain(*edges), edges
    )


def test_weighted_fingerprints_handle_edge_cases_without_python_udfs(table):
    rows = make_documents(make_edge_case_texts()) + [{"doc_id": None, "text": "no id"}]
    rows.append(rows[10])
    terms = [
        set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (row["text"] or "").lower()))
        for row in rows
    ]
    hashes = [
        [xxhash.xxh64_intdigest(term.encode(), 42) for term in doc_terms]
        for doc_terms in terms
    ]
    num_slots = fingerprints.WEIGHT_SLOTS
    doc_freq = Counter(
        slot
        for doc_hashes in hashes
        for slot in {term_hash % num_slots for term_hash in doc_hashes}
    )

    def compute_idf(term_hash):
        return math.ceil(math.log2((len(rows) + 1) / doc_freq[term_hash % num_slots]))

    documents_df = table(rows)
    result_df = fingerprints.fingerprint_documents(
        documents_df, fingerprints.term_weights(documents_df)
    )
    expected = {
        (
            row["doc_id"],
            to_signed_int64(
                simhash({term_hash: compute_idf(term_hash) for term_hash in doc_hashes})
            ),
        )
        for row, doc_hashes in zip(rows, hashes)
    }
    assert_same_rows(result_df, list(expected))
    assert not regex.search("Python|Arrow|Pandas", get_physical_plan(result_df))
