"""Content-defined anchors (minimizers): short substrings shared by all copies of a longer string.

A *window* is ``min_length`` consecutive bytes of a text. Its *anchor* is the substring of
`anchor_length` bytes with the minimum rolling hash, taking the leftmost on ties. Identical windows
therefore have the same anchor at the same offset, and a window whose anchor is selected nowhere
else in the corpus has no duplicate. Consecutive windows with one anchor position form a *segment*.
"""

from typing import NamedTuple

import numpy as np

from kerbside.llm.buffers import rolling_hashes, run_starts, span_hashes

MIXED_CONTEXT = (
    0  # Sentinel for an anchor whose left context differs between occurrences
)

_WINDOWS_PER_BATCH = 2**16


class Segments(NamedTuple):
    """Ordered segments of a batch of texts. Positions are byte offsets into the flattened texts.

    A segment covers the windows starting in ``[firsts, ends)``, and its anchor starts at
    ``anchors``. ``keys`` holds the anchor hashes.
    """

    texts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


def anchor_length(min_length: int) -> int:
    """Return the anchor length in bytes.

    It is long enough to make chance matches rare, and short enough for many windows to share one.
    """
    return max(1, min_length * 2 // 5)


def find_segments(data: np.ndarray, offsets: np.ndarray, min_length: int) -> Segments:
    """Group windows into segments, excluding windows that cross a text boundary."""
    length = anchor_length(min_length)
    num_windows = len(data) - min_length + 1
    candidates = [np.zeros((2, 0), np.int64)]
    for start in range(0, num_windows, _WINDOWS_PER_BATCH):
        window_anchors = _pick_anchors(
            data[start : start + _WINDOWS_PER_BATCH + min_length - 1], min_length
        )
        change_indices = run_starts(window_anchors)
        candidates.append(
            np.stack([change_indices, window_anchors[change_indices]]) + start
        )
    candidates = np.hstack(candidates)
    starts, anchors = candidates[:, run_starts(candidates[1])]

    text_indices = np.searchsorted(offsets, anchors, "right") - 1
    ends = np.minimum(
        np.append(starts, num_windows)[1:], offsets[text_indices + 1] - min_length + 1
    )
    starts = np.maximum(starts, offsets[text_indices])
    non_empty = np.flatnonzero(starts < ends)
    anchors = anchors[non_empty]
    anchor_hashes = span_hashes(data, anchors, anchors + length).view(np.int64)
    return Segments(
        text_indices[non_empty],
        starts[non_empty],
        ends[non_empty],
        anchors,
        anchor_hashes,
    )


def left_context_hashes(
    segments: Segments, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash each segment's left context, from the byte before the segment up to its anchor.

    Segments at the start of a text get `MIXED_CONTEXT`. If an anchor has the same context across
    the corpus, every match between its windows extends to the left, so no maximal repeat starts in
    its segments.
    """
    context_hashes = span_hashes(
        data, np.maximum(segments.firsts - 1, 0), segments.anchors
    )
    return np.where(
        segments.firsts == offsets[segments.texts],
        MIXED_CONTEXT,
        context_hashes.view(np.int64),
    )


def _pick_anchors(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return each window's anchor offset via a sliding minimum over packed (hash, offset) keys."""
    length = anchor_length(min_length)
    hashes = rolling_hashes(data, 1 << length.bit_length() - 1)[
        : len(data) - length + 1
    ]
    min_keys = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_covered = 1
    num_candidates = min_length - length + 1
    while step := min(num_covered, num_candidates - num_covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_covered += step
    return min_keys.astype(np.uint32)
