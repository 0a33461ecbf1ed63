"""Find maximal repeats with an enhanced suffix array.

The array stores the sort order, longest common prefix (LCP) and preceding byte of the suffixes that
start at or before each text's anchor. Suffixes with the same first window are the same distance
from their anchors, so the array splits into one section per distance. Only the section at distance
zero is sorted by comparing bytes; each later section is induced from the previous one by a stable
sort on the preceding byte.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from kerbside.llm.anchors import anchor_length
from kerbside.llm.buffers import split_by_size, concat_ranges, to_bounds

DIVERSE = (
    -1
)  # preceding-byte sentinel: start of a text, or suffixes with different preceding bytes

_OCCURRENCES_PER_BATCH = 2**20


class Section(NamedTuple):
    """Sorted suffixes, with LCP to the previous one (``common``) and preceding byte (``before``)."""

    texts: np.ndarray
    offsets: np.ndarray
    common: np.ndarray
    before: np.ndarray


class Repeats(NamedTuple):
    """A batch of repeats: ``i`` has ``lengths[i]`` bytes and the next ``sizes[i]`` occurrences."""

    lengths: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray


def maximal_repeats(
    texts: Sequence[bytes], anchors: np.ndarray, min_length: int
) -> Iterator[Repeats]:
    """Yield batches of maximal repeats that are at least ``min_length`` bytes long.

    A repeat is maximal if extending it would lose an occurrence. Each includes all occurrences that
    start at or before ``anchors``, which holds the anchor offset of each text's first window.
    """
    for section in iter_sections(texts, anchors, anchor_length(min_length)):
        lcp = np.where(section.common >= min_length, section.common, 0)
        # Skip subtrees whose suffixes all share a preceding byte: they contain no maximal repeat.
        subtree_ids = np.cumsum(lcp == 0)
        is_diverse = (section.before != np.roll(section.before, 1)) | (
            section.before == DIVERSE
        )
        rows = np.flatnonzero(np.isin(subtree_ids, subtree_ids[is_diverse & (lcp > 0)]))
        intervals = list(
            left_diverse_intervals(lcp[rows].tolist(), section.before[rows].tolist())
        )
        lengths, starts, ends = np.array(intervals, np.int64).reshape(-1, 3).T
        sizes = ends - starts
        for low, high in split_by_size(sizes, _OCCURRENCES_PER_BATCH):
            batch_rows = rows[concat_ranges(starts[low:high], sizes[low:high])]
            occurrences = section.texts[batch_rows], section.offsets[batch_rows]
            yield Repeats(lengths[low:high], sizes[low:high], *occurrences)


def left_diverse_intervals(
    lcp: Sequence[int], preceding_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (length, start row, end row).

    Every interval is a right-maximal repeat. It is yielded only if it is also left-maximal, meaning
    its suffixes do not all share a preceding byte. The stack holds the open intervals, each with
    the preceding byte its suffixes have shared so far.
    """
    stack: list[tuple[int, int, int]] = []
    for row, (byte, next_lcp) in enumerate(zip(preceding_bytes, [*lcp[1:], 0])):
        start = row
        while stack and stack[-1][0] >= next_lcp:
            length, start, interval_byte = stack.pop()
            if byte != interval_byte:
                byte = DIVERSE
            if length > next_lcp and byte == DIVERSE:
                yield length, start, row + 1
        if next_lcp:
            stack.append((next_lcp, start, byte))


def iter_sections(
    texts: Sequence[bytes], anchors: np.ndarray, min_lcp: int
) -> Iterator[Section]:
    """Yield the suffix array sections at distance 0, 1, 2 and so on before the anchors.

    A suffix is dropped once no other suffix matches it up to ``min_lcp`` bytes past the anchor.
    Shorter common prefixes are reported as zero.
    """
    suffixes = [text[anchor:] for text, anchor in zip(texts, anchors.tolist())]
    prefixes = b"".join(text[:anchor] for text, anchor in zip(texts, anchors.tolist()))
    prefix_bytes = np.frombuffer(prefixes + b"\0", np.uint8).astype(np.int16)
    prefix_starts = to_bounds(anchors)

    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = np.array(
        [
            0,
            *(
                _common_prefix_length(suffixes[a], suffixes[b])
                for a, b in pairwise(order)
            ),
        ]
    )
    lcp[lcp < min_lcp] = 0
    order, distance = np.array(order), 0
    while lcp.any():
        has_match = (lcp > 0) | (np.roll(lcp, -1) > 0)
        order, lcp = order[has_match], lcp[has_match]
        offsets = anchors[order] - distance
        preceding_bytes = np.where(
            offsets > 0, prefix_bytes[prefix_starts[order] + offsets - 1], DIVERSE
        )
        yield Section(order, offsets, lcp, preceding_bytes)
        rows, lcp = _extend_left(lcp, preceding_bytes)
        order, distance = order[rows], distance + 1


def _extend_left(
    lcp: np.ndarray, preceding_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the suffixes that start one byte earlier."""
    sort_keys = np.cumsum(lcp == 0) * 256 + preceding_bytes
    rows = np.flatnonzero(preceding_bytes != DIVERSE)
    rows = rows[np.argsort(sort_keys[rows], kind="stable")]
    tie_idx = np.flatnonzero(np.diff(sort_keys[rows]) == 0)
    # The LCP of two suffixes is the range minimum of the LCP array between them.
    range_bounds = np.column_stack([rows[tie_idx], rows[tie_idx + 1]]).ravel() + 1
    extended_lcp = np.zeros(len(rows), np.int64)
    extended_lcp[tie_idx + 1] = (
        np.minimum.reduceat(np.append(lcp, 0), range_bounds)[0::2] + 1
    )
    return rows, extended_lcp


def _common_prefix_length(left: bytes, right: bytes) -> int:
    if right.startswith(left):
        return len(left)
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return size - (diff_bits.bit_length() + 7) // 8
