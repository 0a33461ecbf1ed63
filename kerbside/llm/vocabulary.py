"""A byte-level BPE vocabulary that encodes whole columns, tokenizing each distinct word once."""

import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbside.llm.buffers import binary_column, flatten, to_bounds

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_BYTES = 64
# The pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space or newline, then Latin letters and visible ASCII except < and [ (special token prefixes).
_LATIN_WORD = re.compile(rb"[ \n][!-;=-Z\\-~\x80-\xbf\xc3-\xc9]{1,63}")
_PUNCTUATION = ".,;:!?#$%&*"


class Vocabulary:
    """Encoder and decoder that matches the ``tokenizers`` library for the same definition."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        token_to_id = config["model"]["vocab"]
        alphabet = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in token_to_id.items()
            if token_id not in added_tokens
        } | added_tokens
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        self.id_type = np.dtype("<u2" if len(tokens) <= 2**16 else "<u4")
        self.token_lengths = np.array([len(token) for token in tokens])
        self._tokens = pa.array([*tokens, b""], pa.large_binary())
        self._remembered: dict[bytes, bytes] = {}

        # tiktoken applies the same merges four times as fast. Use it only for Latin-script words,
        # where the Unicode tables of the two libraries are guaranteed to agree.
        merged_tokens = [
            "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
        ]
        ids_by_rank = [
            token_to_id[token] for token in dict.fromkeys([*alphabet, *merged_tokens])
        ]
        self._id_by_rank = np.array(ids_by_rank, self.id_type)
        self._latin = tiktoken.Encoding(
            "latin",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks={
                tokens[token_id]: rank for rank, token_id in enumerate(ids_by_rank)
            },
            special_tokens={},
        )

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        word_bounds = find_word_boundaries(data, bounds)
        words = binary_column(data, word_bounds).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._look_up(distinct_words), pa.large_binary())
        packed, offsets = flatten(encoded.take(words.indices))
        id_bounds = (
            offsets[np.searchsorted(word_bounds, bounds)] // self.id_type.itemsize
        )
        return np.frombuffer(packed, self.id_type), id_bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each span of ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self.token_lengths)
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = flatten(self._tokens.take(lookup_ids))
        spans = pairwise(offsets[bounds])
        return [str(data[start:end], "utf-8", "replace") for start, end in spans]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._remembered) > _WORD_CACHE_SIZE:
            self._remembered.clear()
        encoded = list(map(self._remembered.get, words))
        latin_indices = []
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            word = words[i]
            if _LATIN_WORD.fullmatch(word):
                latin_indices.append(i)
                continue
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            encoded[i] = np.array(ids, self.id_type).tobytes()
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                self._remembered[word] = encoded[i]
        for i, ids in zip(
            latin_indices, self._encode_latin([words[i] for i in latin_indices])
        ):
            encoded[i] = self._remembered[words[i]] = ids
        return encoded

    def _encode_latin(self, words: list[bytes]) -> list[bytes]:
        ranks = self._latin.encode_to_numpy(
            b"".join(words).decode(), disallowed_special=()
        )
        ids = self._id_by_rank[ranks]
        word_bounds = to_bounds(np.fromiter(map(len, words), np.int64))
        offsets = (
            np.searchsorted(to_bounds(self.token_lengths[ids]), word_bounds)
            * ids.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]


def find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets where the data can be split without changing its tokenization.

    Splits fall at text boundaries; before a space, newline or punctuation that follows a Latin,
    Greek or Cyrillic letter; and before a space or newline that follows visible ASCII.
    """
    case_folded = data | np.uint8(0x20)
    ends_letter = (case_folded >= ord("a")) & (case_folded <= ord("z"))
    lead, trail = data[:-1], data[1:]
    is_math_sign = (lead == 0xC3) & (
        case_folded[1:] == 0xB7
    )  # multiplication and division signs
    ends_letter[1:] |= (lead >= 0xC3) & (lead <= 0xC9) & ~is_math_sign
    ends_letter[1:] |= (
        (lead == 0xD0) | (lead == 0xD1) | (lead == 0xCE) & (trail >= 0xB1)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    for punctuation_byte in _PUNCTUATION.encode():
        is_boundary[:-1] |= data == punctuation_byte
    is_boundary[1:] &= ends_letter
    ends_visible = ends_letter[:-1] | (lead > ord(" ")) & (lead <= ord("~"))
    is_boundary[1:-1] |= ends_visible & ((trail == ord(" ")) | (trail == ord("\n")))
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Vocabulary]:
    """Broadcast a tokenizer file. Tasks call the result to get their worker's `Vocabulary`.

    ``path`` defaults to `DEFAULT_TOKENIZER` in the directory set by ``TOKENIZER_DIR``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    if not _splits_at_word_boundaries(json.loads(definition)):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_vocabulary() -> Vocabulary:
        # Workers reuse broadcast values across tasks, which also preserves the word cache.
        if "vocabulary" not in broadcast.value:
            broadcast.value["vocabulary"] = Vocabulary(broadcast.value["definition"])
        return broadcast.value["vocabulary"]

    return get_vocabulary


def _splits_at_word_boundaries(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(rf"[<\[][^\s{_PUNCTUATION}]*", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its BPE character: itself if visible in Latin-1, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]
