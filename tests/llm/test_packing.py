"""Test that sequence packing preserves all tokens, fills windows and groups related documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import bm25, queries
from kerbside.llm.buffers import flatten
from kerbside.llm.packing import pack_context_windows, pack_documents
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    generate_text,
    texts_by_id,
)


def assert_contiguous(pieces, group_col, offset_col):
    ordered = pieces.sort_values([group_col, offset_col])
    assert (
        ordered.groupby(group_col).length.cumsum() - ordered.length
        == ordered[offset_col]
    ).all()


def test_pieces_cover_every_token_once_and_fill_sequences(
    spark, make_corpus, tokenizer
):
    rows = make_documents(make_edge_case_texts())
    pieces = queries.packed_pieces(spark, make_corpus(documents=rows)).toPandas()
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in texts_by_id(rows).items()
    }

    assert_contiguous(pieces, "doc_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids_by_doc[doc_id]) for doc_id in ids_by_doc
    }
    for piece in pieces.itertuples():
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    *full_lengths, last_length = pieces.groupby("sequence_id").length.sum()
    assert set(full_lengths) == {1024} and last_length <= 1024


def test_packs_same_topic_documents_together(table):
    topics = [[consonant + vowel for vowel in "aeiou"] for consonant in "bdfgklmnprst"]
    rows = [
        {"doc_id": n, "text": generate_text(n, 15, topics[n % 12])} for n in range(360)
    ]
    pieces = pack_documents(table(rows), window=128).toPandas()
    topics_per_sequence = (pieces.doc_id % 12).groupby(pieces.sequence_id).nunique()
    assert (topics_per_sequence == 1).mean() > 0.85


def test_sharding_balances_duplicates_and_is_independent_of_partitioning(
    table, as_if_large
):
    rows = make_documents(
        [generate_text("hot")] * 400 + [generate_text(seed) for seed in range(400)]
    )
    pieces_df = pack_documents(table(rows), shard_bytes=80_000)
    documents = pieces_df.toPandas().drop_duplicates("doc_id")
    assert (
        len(documents) == 800
        and (documents.sequence_id // 2**32).value_counts().max() < 130
    )
    repacked_df = pack_documents(table(rows[::-1]).repartition(5), shard_bytes=80_000)
    assert sorted(repacked_df.collect()) == sorted(pieces_df.collect())


def test_packs_duplicate_rows_and_drops_null_ids(table):
    rows = [{"doc_id": 1, "text": None}] * 2 + [{"doc_id": None, "text": "lost"}]
    pieces_df = pack_documents(table(rows), separator_id=9).select(
        "doc_id", "offset", "token_ids"
    )
    assert sorted(pieces_df.collect()) == [(1, 0, b"\x09\0\0\0"), (1, 1, b"\x09\0\0\0")]


def test_packs_best_unused_neighbour_and_seeds_next_window_with_overflow():
    scores = {0: np.array([9.0, 1, 5, 5]), 3: np.zeros(4)}
    assert list(pack_context_windows([2, 1, 1, 3], 4, scores.__getitem__)) == [
        (0, 0, 2, 0, 0),
        (2, 0, 1, 0, 2),
        (3, 0, 1, 0, 3),
        (3, 1, 2, 1, 0),
        (1, 0, 1, 1, 2),
    ]


def test_index_scores_match_bm25_formula():
    texts = ["", "Ba, BA; ba!", *(generate_text(n, 5 + n) for n in range(30))]
    term_counts = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    mean_length = np.mean([counts.total() for counts in term_counts])

    terms = sorted(set().union(*term_counts))
    slot_by_term = dict(zip(terms, bm25.count_terms(*flatten(pa.array(terms))).slots()))
    doc_freq_by_slot = Counter(
        slot_by_term[term] for counts in term_counts for term in counts
    )

    def bm25_weight(term, counts):
        doc_freq = doc_freq_by_slot[slot_by_term[term]]
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 0.3 + 0.9 * counts.total() / mean_length)
        )

    postings = bm25.count_terms(*flatten(pa.array(texts)))
    doc_freqs = np.bincount(postings.slots(), minlength=bm25.TERM_SLOTS)
    corpus_stats = bm25.CorpusStatistics(len(texts), mean_length, doc_freqs)
    index = bm25.InvertedIndex(postings, len(texts), corpus_stats)
    for query_doc in (0, 1, 20):
        expected = [
            sum(bm25_weight(term, counts) for term in term_counts[query_doc])
            for counts in term_counts
        ]
        assert index.scores(query_doc, query_terms=100) == pytest.approx(expected)
