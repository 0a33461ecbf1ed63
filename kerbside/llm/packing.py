"""Pack documents into training sequences, grouping them by BM25 similarity.

The corpus is partitioned into evenly sized shards, each with a BM25 index weighted by corpus-wide
statistics. Documents are range-partitioned by their minimum term hash (MinHash). The probability
that two documents share it is their Jaccard similarity, so related ones tend to be co-located.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import bm25
from kerbside.llm.bm25 import TERM_SLOTS, CorpusStatistics, InvertedIndex, TermCounts
from kerbside.llm.buffers import (
    binary_column,
    flatten,
    run_starts,
    slice_batches,
    to_bounds,
)
from kerbside.llm.corpus import select_texts_with_id
from kerbside.llm.vocabulary import broadcast_vocabulary

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)
_SLOT_STAT_COLUMNS = ("holders", "occurrences", "documents", "load")
_DOCUMENT_OVERHEAD_BYTES = 512  # added to each document's text size when sizing shards
_SEQUENCE_BITS = 32


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    window: int = 1024,
    separator_id: int = 0,
    shard_bytes: int = 2**23,
    query_terms: int = 32,
) -> DataFrame:
    """Pack each document's token ids plus ``separator_id`` into sequences of ``window`` tokens.

    The first document in a sequence is its seed. The seed's ``query_terms`` highest-weighted terms
    rank the shard's unused documents, and the top matches fill the sequence, with ties broken by
    the smaller id. A document that overflows is split, and its remainder seeds the next sequence,
    so only the last sequence of a shard can be short.

    Each output row is one chunk: ``length`` tokens of ``doc_id``, beginning at ``start`` of its
    ``doc_tokens`` tokens and placed at ``offset`` in ``sequence_id``. ``token_ids`` stores them as
    little-endian 32-bit integers.

    A null or empty text produces only the separator. Rows with a null ``doc_id`` are dropped; all
    others are packed, including duplicates. Sequence ids are unique but not consecutive. A long
    text spans multiple sequences. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a sequence must have room for a token")
    get_vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    texts = select_texts_with_id(documents)
    statistics, slot_bytes = _compute_corpus_statistics(texts)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, bounds = flatten(shard["text"])
        token_ids, token_bounds = get_vocabulary().encode(data, bounds)
        token_ids = np.insert(token_ids.astype("<u4"), token_bounds[1:], separator_id)
        token_counts = np.diff(token_bounds) + 1
        index = InvertedIndex(bm25.count_terms(data, bounds), len(shard), statistics)
        chunks = pack_context_windows(
            token_counts.tolist(), window, lambda seed: index.scores(seed, query_terms)
        )
        rows, starts, lengths, sequences, offsets = np.array(sorted(chunks)).T
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[rows],
                "sequence_id": (shard["shard"][0].as_py() << _SEQUENCE_BITS)
                + sequences,
                "offset": offsets,
                "token_ids": binary_column(token_ids, to_bounds(lengths)).cast(
                    pa.binary()
                ),
            }
        )

    sharded = texts.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id"), F.lit(2**48)) / 2**48
    ).mapInArrow(
        lambda batches: _assign_shards(batches, slot_bytes, shard_bytes),
        "doc_id bigint, text string, shard bigint",
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECES_SCHEMA)


def pack_context_windows(
    lengths: list[int], window: int, score_documents: Callable[[int], np.ndarray]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack documents, yielding (document, start, length, sequence, offset) per chunk.

    ``score_documents`` returns the score of every document against a given seed.
    """
    unused = np.ones(len(lengths), bool)
    sequence = offset = 0
    seed = scores = None
    for _ in lengths:
        if offset == 0:
            document = int(unused.argmax())
        else:
            if scores is None:
                scores = np.where(unused, score_documents(seed), -np.inf)
            document = int(scores.argmax())
            scores[document] = -np.inf
        unused[document] = False
        start = 0
        while start < lengths[document]:
            if offset == 0:
                seed, scores = document, None
            length = min(lengths[document] - start, window - offset)
            yield document, start, length, sequence, offset
            start += length
            num_completed, offset = divmod(offset + length, window)
            sequence += num_completed


def _compute_corpus_statistics(texts: DataFrame) -> tuple[CorpusStatistics, np.ndarray]:
    """Return the BM25 corpus statistics and document bytes (with overhead) per MinHash slot."""
    schema = ", ".join(f"{name} bigint" for name in ("slot", *_SLOT_STAT_COLUMNS))
    totals = (
        texts.mapInArrow(_compute_slot_statistics, schema)
        .groupBy("slot")
        .sum(*_SLOT_STAT_COLUMNS)
        .toArrow()
    )
    slot_stats = np.zeros((len(_SLOT_STAT_COLUMNS), TERM_SLOTS), np.int64)
    slot_stats[:, totals["slot"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    doc_freqs, term_freqs, doc_counts, slot_bytes = slot_stats
    num_docs = int(doc_counts.sum())
    mean_length = term_freqs.sum() / max(num_docs, 1)
    return (
        CorpusStatistics(num_docs, mean_length, np.minimum(doc_freqs, num_docs)),
        slot_bytes,
    )


def _compute_slot_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slot_stats = np.zeros((len(_SLOT_STAT_COLUMNS), TERM_SLOTS), np.int64)
    doc_freqs, term_freqs, doc_counts, slot_bytes = slot_stats
    for batch in slice_batches(batches, "text"):
        data, bounds = flatten(batch["text"])
        term_counts = bm25.count_terms(data, bounds)
        slots = term_counts.slots()
        min_slots = _min_hash_slots(term_counts, len(batch))
        np.add.at(doc_freqs, slots, 1)
        np.add.at(term_freqs, slots, term_counts.counts)
        np.add.at(doc_counts, min_slots, 1)
        np.add.at(slot_bytes, min_slots, np.diff(bounds) + _DOCUMENT_OVERHEAD_BYTES)
    used_slots = np.flatnonzero(slot_stats.any(axis=0))
    yield pa.record_batch(
        [used_slots, *slot_stats[:, used_slots]], names=["slot", *_SLOT_STAT_COLUMNS]
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], slot_bytes: np.ndarray, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Assign shards by cumulative slot size, salting with ``lot`` to split hot slots."""
    slot_starts = to_bounds(slot_bytes)
    for batch in slice_batches(batches, "text"):
        min_slots = _min_hash_slots(
            bm25.min_hash_terms(*flatten(batch["text"])), len(batch)
        )
        byte_offsets = (
            slot_starts[min_slots] + slot_bytes[min_slots] * batch["lot"].to_numpy()
        )
        shard_ids = pa.array(byte_offsets.astype(np.int64) // shard_bytes)
        yield batch.drop_columns("lot").append_column("shard", shard_ids)


def _min_hash_slots(term_counts: TermCounts, num_texts: int) -> np.ndarray:
    """Return the slot of each text's minimum term hash, or zero for a text with no terms."""
    min_slots = np.zeros(num_texts, np.int64)
    first_idx = run_starts(term_counts.texts)
    min_slots[term_counts.texts[first_idx]] = term_counts.slots()[first_idx]
    return min_slots
