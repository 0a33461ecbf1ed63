"""Byte-level BPE encoding and decoding. Text shared between documents is encoded only once.

Content-defined chunking with a rolling hash splits duplicate and near-duplicate text into identical
chunks regardless of position. Each shared chunk is encoded once and joined back to the documents
that contain it. Chunk boundaries can split tokens, so the text around each one is then re-encoded.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.llm.buffers import (
    flatten,
    list_column,
    list_lengths,
    list_values,
    split_by_size,
    concat_ranges,
    rolling_hashes,
    slice_batches,
    to_bounds,
)
from kerbside.llm.corpus import select_texts_with_id
from kerbside.llm.vocabulary import (
    Vocabulary,
    broadcast_vocabulary,
    find_word_boundaries,
)

Batches = Iterator[pa.RecordBatch]

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>, shared_bytes bigint"
_HASHED_BYTES = 16
_BYTES_PER_BATCH = 2**21
_IDS_PER_BATCH = 2**19
_INSIDE_TOKEN = -1


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``token_ids`` and ``shared_bytes``.

    Token ids exactly match the ``tokenizers`` library without added special tokens, truncation or
    padding. ``shared_bytes`` counts the document's bytes in shared chunks. ``chunk_bytes`` is the
    mean chunk size and only affects how much work is deduplicated. ``round_trip`` adds the ``text``
    that `decode_documents` would return, avoiding the second Python worker per task that chaining
    the two functions requires.

    Null and empty texts produce no tokens. Rows with a null ``doc_id`` are dropped; all others are
    encoded in full, including duplicates. Other columns are ignored, and an empty input returns no
    rows.
    """
    get_vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    texts_df = select_texts_with_id(documents)

    chunks_df = texts_df.mapInArrow(
        lambda batches: _list_chunks(batches, chunk_bytes),
        "digest binary, doc_id bigint",
    )
    assignments_df = (
        chunks_df.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .groupBy("doc_id")
        .agg(F.collect_list("digest").alias("digests"))
    )
    # Both joins reuse a single shuffle of the texts, which make up most of the shuffled data.
    compressed_df = texts_df.mapInArrow(
        _compress, "doc_id bigint, n_bytes int, packed binary"
    )
    compressed_df = compressed_df.filter(F.col("doc_id").isNotNull()).hint("merge")
    encoded = compressed_df.join(assignments_df, "doc_id").mapInArrow(
        lambda batches: _encode_assigned_chunks(batches, get_vocabulary(), chunk_bytes),
        "digest binary, ids binary",
    )
    # Spark's skew join handling splits the partition of a chunk shared by very many documents.
    shared_chunks_df = (
        chunks_df.join(encoded.hint("merge"), "digest")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("digest", "ids")).alias("shared"))
    )
    return compressed_df.join(shared_chunks_df, "doc_id", "left").mapInArrow(
        lambda batches: _assemble_documents(
            batches, get_vocabulary(), chunk_bytes, round_trip
        ),
        f"{_ENCODED_SCHEMA}, text string" if round_trip else _ENCODED_SCHEMA,
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Replace the ``token_ids`` column with the decoded ``text``, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. An existing ``text`` column is replaced; other columns pass through.
    """
    get_vocabulary = broadcast_vocabulary(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in split_by_size(
                list_lengths(batch["token_ids"]), _IDS_PER_BATCH
            ):
                decoded_batch = _with_decoded_text(
                    batch.slice(start, end - start), get_vocabulary()
                )
                yield decoded_batch.drop_columns("token_ids")

    tokens_df = encoded.drop("text").withColumn(
        "token_ids", F.coalesce("token_ids", F.array())
    )
    passthrough_schema = StructType([*tokens_df.drop("token_ids").schema])
    return tokens_df.mapInArrow(
        decode_batches, passthrough_schema.add("text", "string")
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the text boundaries plus content-defined split points.

    Splits fall on UTF-8 character boundaries where the rolling hash of the preceding bytes is at
    or below a threshold.
    """
    hashes = rolling_hashes(data[:-1], _HASHED_BYTES)
    splits = np.flatnonzero(hashes <= (2**32 - 1) // chunk_bytes) + _HASHED_BYTES
    offsets_in_text = splits - offsets[np.searchsorted(offsets, splits, "right") - 1]
    splits = splits[(offsets_in_text >= _HASHED_BYTES) & (data[splits] & 0xC0 != 0x80)]
    # Enforce a minimum gap so that repetitive text is not split at every repetition.
    return np.union1d(splits[np.diff(splits, prepend=0) >= _HASHED_BYTES], offsets)


def reencode_chunk_boundaries(
    ids_by_offset: np.ndarray,
    chunk_boundaries: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Re-encode a growing window of words around each chunk boundary until the ids converge.

    ``ids_by_offset`` holds the id of the token starting at each byte offset and is updated in
    place. Windows end at word boundaries, which encoding never crosses, so the result is exact.
    """
    word_boundaries = find_word_boundaries(data, offsets)
    pending = np.unique(np.searchsorted(word_boundaries, chunk_boundaries, "right") - 1)
    radius = 0
    while len(pending):
        windows = np.clip(
            pending[:, None] + np.arange(-radius, radius + 1),
            0,
            len(word_boundaries) - 2,
        )
        words, inverse_indices = np.unique(windows.ravel(), return_inverse=True)
        lengths = word_boundaries[words + 1] - word_boundaries[words]
        byte_indices = concat_ranges(word_boundaries[words], lengths)
        word_offsets = to_bounds(lengths)
        new_ids = _token_ids_by_offset(
            vocabulary.encode(data[byte_indices], word_offsets)[0], vocabulary
        )
        changed = np.logical_or.reduceat(
            ids_by_offset[byte_indices] != new_ids, word_offsets[:-1]
        )
        ids_by_offset[byte_indices] = new_ids
        pending = pending[changed[inverse_indices].reshape(windows.shape).any(axis=1)]
        radius = 2 * radius + 1


class _Chunks:
    """A batch of texts split into content-defined chunks."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, chunk_bytes: int):
        self.data, self.bounds = data, offsets
        self.edges = find_chunk_boundaries(data, offsets, chunk_bytes)
        self.text_numbers = np.searchsorted(offsets, self.edges[:-1], "right") - 1
        raw_bytes = data.tobytes()
        self.contents = [
            raw_bytes[start:end] for start, end in pairwise(self.edges.tolist())
        ]
        self.digests = list(map(xxhash.xxh3_128_digest, self.contents))


def _list_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    for batch in slice_batches(batches, "text", _BYTES_PER_BATCH):
        chunks = _Chunks(*flatten(batch["text"]), chunk_bytes)
        digests = pa.array(chunks.digests, pa.binary())
        text_indices = chunks.text_numbers
        pairs = pa.table(
            {"digest": digests, "doc_id": batch["doc_id"].take(text_indices)}
        )
        yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _compress(batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches, "text", _BYTES_PER_BATCH):
        compressed = [
            compress(text) for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        sizes = pc.binary_length(batch["text"]).cast(pa.int32())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": sizes, "packed": compressed}
        )


def _decompress_and_chunk(
    batches: Batches, chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, _Chunks]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        sizes = batch["n_bytes"].to_numpy().astype(np.int64)
        for start, end in split_by_size(sizes, _BYTES_PER_BATCH):
            sub_batch = batch.slice(start, end - start)
            data = np.frombuffer(
                b"".join(map(decompress, sub_batch["packed"].to_pylist())), np.uint8
            )
            yield sub_batch, _Chunks(data, to_bounds(sizes[start:end]), chunk_bytes)


def _encode_assigned_chunks(
    batches: Batches, vocabulary: Vocabulary, chunk_bytes: int
) -> Batches:
    for batch, chunks in _decompress_and_chunk(batches, chunk_bytes):
        assigned_digests = set(list_values(batch["digests"]))
        chunk_items = zip(chunks.digests, chunks.contents)
        encoded = _encode_chunks(
            {
                digest: text
                for digest, text in chunk_items
                if digest in assigned_digests
            },
            vocabulary,
        )
        if encoded:
            yield pa.record_batch(
                {"digest": list(encoded), "ids": list(encoded.values())}
            )


def _assemble_documents(
    batches: Batches, vocabulary: Vocabulary, chunk_bytes: int, include_text: bool
) -> Batches:
    for batch, chunks in _decompress_and_chunk(batches, chunk_bytes):
        digests, ids = pc.list_flatten(batch["shared"]).flatten()
        shared_ids = dict(zip(digests.to_pylist(), ids.to_pylist()))
        chunk_items = zip(chunks.digests, chunks.contents)
        unshared_chunks = {
            digest: text for digest, text in chunk_items if digest not in shared_ids
        }
        encoded = shared_ids | _encode_chunks(unshared_chunks, vocabulary)
        id_buffer = b"".join(encoded[digest] for digest in chunks.digests)
        ids_by_offset = _token_ids_by_offset(
            np.frombuffer(id_buffer, vocabulary.id_type), vocabulary
        )
        chunk_boundaries = np.setdiff1d(chunks.edges, chunks.bounds)
        reencode_chunk_boundaries(
            ids_by_offset, chunk_boundaries, chunks.data, chunks.bounds, vocabulary
        )

        starts = np.flatnonzero(ids_by_offset != _INSIDE_TOKEN)
        shared_bytes = np.diff(chunks.edges) * [
            digest in shared_ids for digest in chunks.digests
        ]
        output_batch = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": list_column(
                    ids_by_offset[starts], np.searchsorted(starts, chunks.bounds)
                ),
                "shared_bytes": np.bincount(
                    chunks.text_numbers, shared_bytes, len(batch)
                ).astype(int),
            }
        )
        yield (
            _with_decoded_text(output_batch, vocabulary)
            if include_text
            else output_batch
        )


def _with_decoded_text(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    ids = pc.list_flatten(batch["token_ids"]).fill_null(-1).to_numpy()
    texts = vocabulary.decode(ids, to_bounds(list_lengths(batch["token_ids"])))
    return batch.append_column("text", pa.array(texts))


def _encode_chunks(
    chunks: Mapping[bytes, bytes], vocabulary: Vocabulary
) -> dict[bytes, bytes]:
    """Encode each chunk independently and return its serialised token ids, keyed by digest."""
    ids, offsets = vocabulary.encode(
        *flatten(pa.array(chunks.values(), pa.large_binary()))
    )
    spans = pairwise(offsets.tolist())
    return {
        digest: ids[start:end].tobytes() for digest, (start, end) in zip(chunks, spans)
    }


def _token_ids_by_offset(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    offsets = to_bounds(vocabulary.token_lengths[ids])
    ids_by_offset = np.full(offsets[-1], _INSIDE_TOKEN, np.int32)
    ids_by_offset[offsets[:-1]] = ids
    return ids_by_offset
