"""Term frequency counting and a per-shard BM25 inverted index."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from kerbside.llm.buffers import split_by_size, concat_ranges, run_starts, span_hashes

_SLOT_BITS = 17
TERM_SLOTS = 2**_SLOT_BITS
BM25_K1 = 1.2  # Term frequency saturation
BM25_B = 0.75  # Document length normalisation

_BYTES_PER_BATCH = 2**18
# Translation table: lowercase ASCII letters, keep digits and non-ASCII bytes, map the rest to zero.
_TERM_BYTES = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)


class TermCounts(NamedTuple):
    """Term frequencies per text, sorted by text and then term. Terms are 32-bit hashes."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def slots(self) -> np.ndarray:
        """Return each term's hash bucket in the fixed-size, corpus-wide count tables."""
        return self.terms >> 32 - _SLOT_BITS


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics for BM25. ``holders`` is the document frequency per term slot."""

    documents: int
    mean_length: float
    holders: np.ndarray


def count_terms(data: np.ndarray, offsets: np.ndarray) -> TermCounts:
    """Count the terms (runs of letters and digits) in each text, ignoring ASCII case."""
    keys = [np.zeros(0, np.int64)]
    counts = [np.zeros(0, np.int64)]
    for text_indices, terms in _hashed_terms(data, offsets):
        sorted_keys = np.sort(text_indices << 32 | terms)
        starts = run_starts(sorted_keys)
        keys.append(sorted_keys[starts])
        counts.append(np.diff(starts, append=len(sorted_keys)))
    keys = np.concatenate(keys)
    return TermCounts(keys >> 32, keys & 0xFFFFFFFF, np.concatenate(counts))


def min_hash_terms(data: np.ndarray, offsets: np.ndarray) -> TermCounts:
    """Return each text's minimum term hash (its first in `count_terms`), with a count of 1."""
    min_hashes = np.full(len(offsets) - 1, -1)
    for text_indices, terms in _hashed_terms(data, offsets):
        starts = run_starts(text_indices)
        min_hashes[text_indices[starts]] = np.minimum.reduceat(terms, starts)
    texts_with_terms = np.flatnonzero(min_hashes >= 0)
    return TermCounts(
        texts_with_terms, min_hashes[texts_with_terms], np.ones_like(texts_with_terms)
    )


def _hashed_terms(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every term, in batches that fit the CPU cache."""
    for batch_start, batch_end in split_by_size(np.diff(offsets), _BYTES_PER_BATCH):
        texts = [
            data[start:end]
            for start, end in pairwise(offsets[batch_start : batch_end + 1].tolist())
        ]
        normalised = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(_TERM_BYTES), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(normalised != 0))
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = (
            offsets[batch_start : batch_end + 1]
            - offsets[batch_start]
            + np.arange(batch_end - batch_start + 1)
        )
        text_indices = np.repeat(
            np.arange(batch_start, batch_end),
            np.diff(np.searchsorted(starts, text_starts)),
        )
        yield text_indices, span_hashes(normalised, starts, ends).astype(np.uint32)


class InvertedIndex:
    """Maps each term to a posting list of the shard's texts that contain it, with BM25 weights."""

    def __init__(self, term_counts: TermCounts, size: int, stats: CorpusStatistics):
        idf = np.log1p((stats.documents - stats.holders + 0.5) / (stats.holders + 0.5))
        relative_lengths = np.bincount(
            term_counts.texts, term_counts.counts, size
        ) / max(stats.mean_length, 1e-9)
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_lengths)
        saturated_tf = (
            term_counts.counts
            * (BM25_K1 + 1)
            / (term_counts.counts + length_norm[term_counts.texts])
        )
        weights = idf[term_counts.slots()] * saturated_tf

        term_order = np.sort(term_counts.terms << 31 | np.arange(len(weights))) & (
            2**31 - 1
        )
        self._posted_texts = term_counts.texts[term_order]
        self._posted_weights = weights[term_order]
        starts = run_starts(term_counts.terms[term_order])
        sizes = np.diff(starts, append=len(term_order))
        self._list_starts = np.empty_like(term_order)
        self._list_sizes = np.empty_like(term_order)
        self._list_starts[term_order] = np.repeat(starts, sizes)
        self._list_sizes[term_order] = np.repeat(sizes, sizes)

        self._size = size
        self._text_bounds = np.searchsorted(
            term_counts.texts, np.arange(size + 1)
        ).tolist()
        self._query_weights = np.where(self._list_sizes > 1, weights, 0)

    def scores(self, seed_index: int, query_terms: int) -> np.ndarray:
        """Score every text against the seed text's top-weighted terms shared with other texts."""
        start, end = self._text_bounds[seed_index : seed_index + 2]
        query = slice(start, end)
        if end - start > query_terms:
            query = (
                start
                + self._query_weights[query].argpartition(-query_terms)[-query_terms:]
            )
        postings = concat_ranges(self._list_starts[query], self._list_sizes[query])
        return np.bincount(
            self._posted_texts[postings], self._posted_weights[postings], self._size
        )
