"""Exact substring deduplication: remove long byte strings that are repeated in a corpus.

A suffix array of the full corpus does not fit on one machine, so the work is partitioned in a way
that preserves every match:

1. Documents are hash-partitioned into blocks. The distinct anchors (`anchors`) of each block are
   aggregated to find which are repeated in the corpus and which of those *branch*, meaning their
   occurrences have different left contexts. A maximal repeat can only start at a branching anchor.
2. Each block extracts its *passages*, which start at a branching anchor's segment and extend while
   the anchors are repeated and non-branching. Identical windows always fall in passages that start
   with the same anchor, so passages are sharded by that anchor. Unique text is not shuffled again.
3. Each shard finds the maximal repeats in its passages with a suffix array (`suffix_array`).

An anchor with too much text for one shard is *hot* (the ``crowded`` column), and its passages are
salted across several shards. Each of those shards emits the first occurrence of every window as a
*boundary match* (the ``seam`` column), and these are compared to find cross-shard duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.llm.anchors import MIXED_CONTEXT, find_segments, left_context_hashes
from kerbside.llm.buffers import (
    binary_column,
    flatten,
    list_column,
    list_lengths,
    list_values,
    merge_spans,
    concat_ranges,
    run_starts,
    to_bounds,
)
from kerbside.llm.corpus import sanitise_text
from kerbside.llm.suffix_array import Repeats, maximal_repeats

BLOCK_BYTES = 2**23
HOT_ANCHOR_BYTES = 2**26

_BLOCKS_PER_BUCKET = 4
_DOCUMENT_OVERHEAD_BYTES = 64  # per-document overhead in a block, excluding the text
_OCCURRENCE_BYTES = 128  # size of each passage occurrence in a shard
_UNIQUE, _UNBRANCHED = -1, 0  # any other anchor decision is the anchor's shard count

_ANCHOR_STATS_SCHEMA = (
    "bucket bigint, block bigint, keys array<bigint>, contexts array<bigint>, "
    "recurs array<boolean>, kilobytes array<smallint>"
)
_ANCHOR_DECISIONS_SCHEMA = "block bigint, keys array<bigint>, verdicts array<bigint>"
_PASSAGES_SCHEMA = (
    "shard bigint, text binary, anchor bigint, crowded boolean, "
    "doc_ids array<bigint>, starts array<bigint>"
)
_MATCHES_SCHEMA = (
    "digest binary, seam boolean, doc_id bigint, start bigint, length bigint"
)
_RESULTS_SCHEMA = (
    "n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary"
)


def remove_repeats(
    documents: DataFrame,
    min_length: int = 100,
    *,
    carry: Sequence[str] = (),
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    crowd_bytes: int = HOT_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every window of ``min_length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset, and may overlap. In other words,
    only the first occurrence of each maximal repeat is kept.

    Returns ``doc_id``, the passthrough columns in ``carry``, the original text size ``n_bytes``,
    the merged ``removed`` spans, and the ``kept`` bytes. With ``whole_characters``, a character is
    removed only if all of its bytes are, so the output is valid UTF-8.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by id, keeping the lexicographically greatest text. ``block_bytes`` and
    ``crowd_bytes`` (the hot-anchor threshold) control task size and do not affect the result; texts
    longer than a block are searched in full. Other columns are dropped unless listed in ``carry``,
    and empty input returns no rows.
    """
    blocks, num_blocks = _partition_into_blocks(documents, carry, block_bytes)
    matches = _search_shards(
        blocks, num_blocks, min_length, crowd_bytes, _Shard.later_occurrences
    )
    row_num = F.row_number().over(_boundary_match_window().orderBy("doc_id", "start"))
    duplicates = matches.withColumn("place", row_num).filter(
        ~F.col("seam") | (F.col("place") > 1)
    )
    spans = duplicates.select(
        _block_id(num_blocks), "doc_id", "start", "length"
    ).groupBy("block")

    passthrough_schema = documents.select(
        F.col("doc_id").cast("bigint"), *_alias_passthrough_columns(carry)
    ).schema
    results_schema = StructType.fromDDL(_RESULTS_SCHEMA)
    deduplicated = blocks.cogroup(spans).applyInArrow(
        lambda block, block_spans: _remove_spans(block, block_spans, whole_characters),
        StructType([*passthrough_schema, *results_schema]),
    )
    return deduplicated.toDF("doc_id", *carry, *results_schema.names)


def repeat_groups(
    documents: DataFrame,
    min_length: int = 100,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowd_bytes: int = HOT_ANCHOR_BYTES,
) -> DataFrame:
    """Return all occurrences (``doc_id``, ``start``, ``length``) of each maximal repeat.

    ``repeat_id`` is a hash of the repeated bytes. A repeat is reported whole unless it contains a
    branching anchor, for example when part of it also occurs elsewhere. It is then split into
    overlapping parts to avoid a blow-up of nested repeats. Cross-shard matches for a hot anchor are
    reported as repeats of ``min_length`` bytes. Nulls and duplicate ids are handled as in
    `remove_repeats`.
    """
    blocks, num_blocks = _partition_into_blocks(documents, (), block_bytes)
    matches = _search_shards(
        blocks, num_blocks, min_length, crowd_bytes, _Shard.all_occurrences
    )
    return (
        matches.withColumn("shards", F.count("*").over(_boundary_match_window()))
        .filter(~F.col("seam") | (F.col("shards") > 1))
        .select(
            F.lower(F.hex("digest")).alias("repeat_id"), "doc_id", "start", "length"
        )
        .distinct()
    )


def _partition_into_blocks(
    documents: DataFrame, carry: Sequence[str], block_bytes: int
) -> tuple[GroupedData, int]:
    """Return the documents grouped by block, and the block count. All passes reuse this shuffle."""
    df = documents.filter(F.col("doc_id").isNotNull())
    df = df.select(
        F.col("doc_id").cast("bigint"),
        *_alias_passthrough_columns(carry),
        sanitise_text(),
    )
    total_bytes = df.select(
        F.sum(F.octet_length("text").cast("bigint") + _DOCUMENT_OVERHEAD_BYTES)
    ).first()[0]
    num_blocks = (total_bytes or 0) // block_bytes + 1
    return df.select("*", _block_id(num_blocks)).groupBy("block"), num_blocks


def _alias_passthrough_columns(columns: Sequence[str]) -> list[Column]:
    return [F.col(name).alias(f"carried_{i}") for i, name in enumerate(columns)]


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).alias("block")


def _boundary_match_window() -> WindowSpec:
    """Partition boundary matches (at most one per shard) by digest, and others also by document."""
    return Window.partitionBy("digest", F.when(~F.col("seam"), F.col("doc_id")))


def _search_shards(
    blocks: GroupedData,
    num_blocks: int,
    min_length: int,
    crowd_bytes: int,
    find_matches: Callable[["_Shard"], Iterator[pa.Table]],
) -> DataFrame:
    """Run ``find_matches`` on each shard and return its output plus the boundary matches."""
    num_buckets = -(-num_blocks // _BLOCKS_PER_BUCKET)
    stats = blocks.applyInArrow(
        lambda block: _summarise_anchors(block, min_length, num_buckets),
        _ANCHOR_STATS_SCHEMA,
    )
    decisions = stats.groupBy("bucket").applyInArrow(
        lambda bucket: _classify_anchors(bucket, crowd_bytes), _ANCHOR_DECISIONS_SCHEMA
    )
    passages = blocks.cogroup(decisions.groupBy("block")).applyInArrow(
        lambda block, block_decisions: _extract_passages(
            block, block_decisions, min_length, num_blocks
        ),
        _PASSAGES_SCHEMA,
    )

    def search_shard(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, min_length)
        return pa.concat_tables([*find_matches(shard), shard.seams()])

    return passages.groupBy("shard").applyInArrow(search_shard, _MATCHES_SCHEMA)


def _deduplicate_by_id(block: pa.Table) -> pa.Table:
    block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    group_starts = run_starts(block["doc_id"].to_numpy())
    return block if len(group_starts) == len(block) else block.take(group_starts)


def _summarise_anchors(block: pa.Table, min_length: int, num_buckets: int) -> pa.Table:
    """Aggregate a block's stats per anchor, including an upper bound on its passages' size."""
    data, bounds = flatten(_deduplicate_by_id(block)["text"])
    segments = find_segments(data, bounds, min_length)
    order = np.argsort(segments.keys)
    group_starts = run_starts(segments.keys[order])
    keys = segments.keys[order[group_starts]]
    suffix_bytes = np.add.reduceat(
        (bounds[segments.texts + 1] - segments.firsts)[order], group_starts
    )
    counts = np.diff(group_starts, append=len(order))
    load_bytes = np.minimum(suffix_bytes, len(data)) + _OCCURRENCE_BYTES * counts
    stats = _collect_lists_by(
        "bucket",
        keys % num_buckets,
        keys=keys,
        contexts=_merge_contexts(
            left_context_hashes(segments, data, bounds)[order], group_starts
        ),
        recurs=counts > 1,
        kilobytes=np.minimum(load_bytes // 1024 + 1, 2**15 - 1).astype(np.int16),
    )
    return stats.add_column(1, "block", pa.repeat(block["block"][0], len(stats)))


def _classify_anchors(bucket: pa.Table, crowd_bytes: int) -> pa.Table:
    """Classify the repeated anchors in a bucket and return the decisions grouped by block."""
    keys = list_values(bucket["keys"])
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    group_sizes = np.diff(group_starts, append=len(order))
    is_repeated = (group_sizes > 1) | list_values(bucket["recurs"])[order[group_starts]]
    is_branching = (
        _merge_contexts(list_values(bucket["contexts"])[order], group_starts)
        == MIXED_CONTEXT
    )
    load_bytes = (
        np.add.reduceat(
            list_values(bucket["kilobytes"])[order], group_starts, dtype=np.int64
        )
        * 1024
    )
    decisions = np.where(is_branching, -(-load_bytes // crowd_bytes), _UNBRANCHED)

    repeated_idx = order[np.repeat(is_repeated, group_sizes)]
    block_ids = np.repeat(bucket["block"].to_numpy(), list_lengths(bucket["keys"]))
    decisions = np.repeat(decisions[is_repeated], group_sizes[is_repeated])
    return _collect_lists_by(
        "block", block_ids[repeated_idx], keys=keys[repeated_idx], verdicts=decisions
    )


def _merge_contexts(contexts: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    minima = np.minimum.reduceat(contexts, group_starts)
    return np.where(
        minima == np.maximum.reduceat(contexts, group_starts), minima, MIXED_CONTEXT
    )


def _collect_lists_by(
    key_col: str, group_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect each group into one row of arrays, far cheaper to shuffle than one row per value."""
    order = np.argsort(group_keys)
    group_starts = run_starts(group_keys[order])
    bounds = np.append(group_starts, len(order))
    lists = {
        column: list_column(values[order], bounds) for column, values in columns.items()
    }
    return pa.table({key_col: group_keys[order[group_starts]], **lists})


def _extract_passages(
    block: pa.Table, block_decisions: pa.Table, min_length: int, num_shards: int
) -> pa.Table:
    """Return one row per distinct passage in a block, with its shard and occurrences."""
    block = _deduplicate_by_id(block)
    data, bounds = flatten(block["text"])
    segments = find_segments(data, bounds, min_length)
    decision_idx = pc.index_in(
        segments.keys, pa.array(list_values(block_decisions["keys"]), pa.int64())
    )
    decisions = np.append(list_values(block_decisions["verdicts"]), _UNIQUE)[
        decision_idx.fill_null(-1).to_numpy()
    ]

    start_idx = np.flatnonzero(decisions > _UNBRANCHED)
    stop_idx = np.append(np.flatnonzero(decisions != _UNBRANCHED), len(decisions))
    starts = segments.firsts[start_idx]
    ends = (
        segments.ends[stop_idx[np.searchsorted(stop_idx, start_idx, "right")] - 1]
        + min_length
        - 1
    )
    buffer = data.tobytes()
    texts, codes = _factorise_texts(
        buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist())
    )

    order = np.argsort(codes)
    group_bounds = np.append(run_starts(codes[order]), len(order))
    doc_idx = segments.texts[start_idx[order]]
    distinct_idx = start_idx[order[group_bounds[:-1]]]
    salts = block["block"][0].as_py() % decisions[distinct_idx]
    return pa.table(
        {
            "shard": (segments.keys[distinct_idx] % num_shards + salts) % num_shards,
            "text": pa.array(texts, pa.binary()),
            "anchor": segments.anchors[distinct_idx] - segments.firsts[distinct_idx],
            "crowded": decisions[distinct_idx] > 1,
            "doc_ids": list_column(block["doc_id"].to_numpy()[doc_idx], group_bounds),
            "starts": list_column(starts[order] - bounds[doc_idx], group_bounds),
        }
    )


def _factorise_texts(texts: Iterator[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode the texts, returning the distinct values and each input's index in them."""
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(text, len(seen)) for text in texts), np.int64)
    return list(seen), codes


class _Shard:
    """A shard's passages, stored as input *entries* for a suffix array.

    Each distinct passage has one entry for its first occurrence and one shared by all the others.
    """

    def __init__(self, rows: pa.Table, min_length: int):
        texts, codes = _factorise_texts(rows["text"].to_pylist())
        row_idx = np.repeat(np.arange(len(rows)), list_lengths(rows["doc_ids"]))
        doc_ids = list_values(rows["doc_ids"])
        starts = list_values(rows["starts"])
        order = np.lexsort((starts, doc_ids, codes[row_idx]))
        self.doc_ids, self.starts, row_idx = (
            doc_ids[order],
            starts[order],
            row_idx[order],
        )

        group_starts = run_starts(codes[row_idx])
        self.bounds = np.union1d(group_starts, np.append(group_starts + 1, len(order)))
        first_idx = self.bounds[:-1]
        self.texts = [texts[code] for code in codes[row_idx[first_idx]].tolist()]
        self.anchors = rows["anchor"].to_numpy()[row_idx[first_idx]]
        self.crowded = rows["crowded"].to_numpy()[row_idx[first_idx]]
        self.ranks = np.argsort(
            np.lexsort((self.starts[first_idx], self.doc_ids[first_idx]))
        )
        self.min_length = min_length
        self.repeated = self._repeated_windows()

    def later_occurrences(self) -> Iterator[pa.Table]:
        """Yield merged byte spans covering all but the first occurrence of each repeat."""
        entries, offsets, ends = self.repeated
        entry_idx, doc_ids, starts = self._places(entries)
        ends = starts + ends[entry_idx] + self.min_length - 1
        doc_ids, starts, ends = merge_spans(doc_ids, starts + offsets[entry_idx], ends)
        yield _build_matches_table(
            [None] * len(starts), False, doc_ids, starts, ends - starts
        )

    def all_occurrences(self) -> Iterator[pa.Table]:
        """Yield all occurrences of each repeat."""
        for repeats in self._repeats():
            first_idx = to_bounds(repeats.sizes)[:-1]
            digests = self._digests(
                repeats.texts[first_idx], repeats.offsets[first_idx], repeats.lengths
            )
            entry_idx, doc_ids, starts = self._places(repeats.texts)
            groups = np.repeat(np.arange(len(first_idx)), repeats.sizes)[entry_idx]
            digests = [digests[group] for group in groups.tolist()]
            starts = starts + repeats.offsets[entry_idx]
            yield _build_matches_table(
                digests, False, doc_ids, starts, repeats.lengths[groups]
            )

    def seams(self) -> pa.Table:
        """Return boundary matches: hot-passage windows with no earlier occurrence in this shard."""
        hot_entries = np.flatnonzero(self.crowded)
        sizes = np.array([len(self.texts[entry]) for entry in hot_entries], np.int64)
        # Add empty sentinel spans at both ends of each entry, so first occurrences are the gaps.
        sentinels = [
            (hot_entries, pos, pos) for pos in (0 * sizes, sizes - self.min_length + 1)
        ]
        entries, span_starts, span_ends = merge_spans(
            *np.hstack([self.repeated, *sentinels])
        )
        gaps = np.flatnonzero((np.diff(entries) == 0) & self.crowded[entries[1:]])
        widths = span_starts[gaps + 1] - span_ends[gaps]
        entries = np.repeat(entries[gaps], widths)
        offsets = concat_ranges(span_ends[gaps], widths)

        lengths = np.full(len(entries), self.min_length)
        first_idx = self.bounds[entries]
        digests = self._digests(entries, offsets, lengths)
        starts = self.starts[first_idx] + offsets
        return _build_matches_table(
            digests, True, self.doc_ids[first_idx], starts, lengths
        )

    def _repeats(self) -> Iterator[Repeats]:
        return maximal_repeats(self.texts, self.anchors, self.min_length)

    def _repeated_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window offset spans (entry, start, end) for repeat occurrences after the first."""
        spans = [np.zeros((3, 0), np.int64)]
        for repeats in self._repeats():
            ranks = self.ranks[repeats.texts]
            min_ranks = np.minimum.reduceat(ranks, to_bounds(repeats.sizes)[:-1])
            is_dup = ranks > np.repeat(min_ranks, repeats.sizes)
            ends = (
                repeats.offsets
                + np.repeat(repeats.lengths, repeats.sizes)
                - self.min_length
                + 1
            )
            spans.append(
                merge_spans(
                    repeats.texts[is_dup], repeats.offsets[is_dup], ends[is_dup]
                )
            )
        return merge_spans(*np.hstack(spans))

    def _places(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand entries to their occurrences: (index into ``entries``, doc id, start offset)."""
        counts = np.diff(self.bounds)[entries]
        idx = concat_ranges(self.bounds[entries], counts)
        return (
            np.repeat(np.arange(len(entries)), counts),
            self.doc_ids[idx],
            self.starts[idx],
        )

    def _digests(
        self, entries: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> list:
        spans = zip(entries.tolist(), offsets.tolist(), (offsets + lengths).tolist())
        return [
            xxhash.xxh3_128_digest(self.texts[entry][start:end])
            for entry, start, end in spans
        ]


def _build_matches_table(
    digests: list,
    is_boundary: bool,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Table:
    columns = [
        pa.array(digests, pa.binary()),
        np.full(len(starts), is_boundary),
        doc_ids,
        starts,
        lengths,
    ]
    return pa.table(columns, names=["digest", "seam", "doc_id", "start", "length"])


def _remove_spans(block: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    block = _deduplicate_by_id(block)
    data, bounds = flatten(block["text"])
    rows = np.searchsorted(block["doc_id"].to_numpy(), spans["doc_id"].to_numpy())
    starts = bounds[rows] + spans["start"].to_numpy()
    rows, starts, ends = merge_spans(rows, starts, starts + spans["length"].to_numpy())
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        rows, starts, ends = np.stack([rows, starts, ends])[:, starts < ends]

    split_points = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(data)]
    kept = np.concatenate(
        [data[start:end] for start, end in list(pairwise(split_points))[0::2]]
    )
    span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    kept_bounds = bounds - to_bounds(ends - starts)[span_bounds]
    removed = pa.record_batch({"start": starts - bounds[rows], "length": ends - starts})
    return (
        block.drop_columns(["text", "block"])
        .append_column("n_bytes", pa.array(np.diff(bounds)))
        .append_column("removed", list_column(removed.to_struct_array(), span_bounds))
        .append_column("kept", binary_column(kept, kept_bounds).cast(pa.binary()))
    )
