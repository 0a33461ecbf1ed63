"""Test that BPE encoding with chunk deduplication exactly matches the tokenizers library."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.bpe import decode_documents, encode_documents
from kerbside.llm.buffers import flatten
from kerbside.llm.vocabulary import Vocabulary
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    generate_text,
    texts_by_id,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'×÷éЖω9\x85\xa0 ",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "🙂",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def encode(tokenizer):
    vocabulary = Vocabulary(tokenizer.to_str())

    def encode_batch(texts):
        ids, offsets = vocabulary.encode(*flatten(pa.array(texts, pa.string())))
        return [ids[start:end].tolist() for start, end in pairwise(offsets)]

    return encode_batch


def test_edge_case_texts_round_trip(spark, make_corpus, tokenizer):
    rows = make_documents(make_edge_case_texts())
    expected = []
    for doc_id, text in texts_by_id(rows).items():
        ids = tokenizer.encode(text).ids
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert_same_rows(
        queries.token_round_trip(spark, make_corpus(documents=rows)), expected
    )


@pytest.mark.parametrize("chunk_bytes", [8, 40])
def test_encoding_is_independent_of_chunk_boundaries(
    table, tokenizer, as_if_large, chunk_bytes
):
    shared_text = generate_text("shared", 300, EDGE_CASE_FRAGMENTS)
    rows = make_documents(
        [
            generate_text(n, 200, EDGE_CASE_FRAGMENTS) + shared_text[n:]
            for n in range(40)
        ]
        + make_edge_case_texts()[:14]
    )
    actual = encode_documents(table(rows), chunk_bytes=chunk_bytes).collect()
    expected = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in texts_by_id(rows).items()
    }
    assert {row.doc_id: row.token_ids for row in actual} == expected


def test_shifted_duplicates_share_chunks_and_shuffle_is_reused(table):
    text = generate_text("copied", 6_000)
    rows = [
        {"doc_id": n, "text": doc_text}
        for n, doc_text in enumerate([text, f"New. {text}", generate_text(1)])
    ]
    encoded_df = encode_documents(table(rows))
    shared_bytes = {row.doc_id: row.shared_bytes for row in encoded_df.collect()}
    assert (
        shared_bytes[0] == shared_bytes[1] > 0.9 * len(text.encode())
        and shared_bytes[2] == 0
    )
    assert "ReusedExchange" in get_physical_plan(encoded_df)


def test_encodes_each_row_with_duplicate_doc_id(table, tokenizer):
    texts = [generate_text(1, 400), generate_text(1, 400), generate_text(2, 400)]
    rows = [{"doc_id": 1, "text": text} for text in texts] + [
        {"doc_id": None, "text": texts[0]}
    ]
    expected = [(1, tokenizer.encode(text).ids) for text in texts]
    assert_same_rows(encode_documents(table(rows)).drop("shared_bytes"), expected)


def test_decoding_handles_null_and_invalid_token_ids(spark, tokenizer):
    truncated_ids = tokenizer.encode("🙂").ids[:1]
    ids = pa.array(
        [None, [], [*truncated_ids, 50256], [64, None, -5, 99_999, 65]],
        pa.list_(pa.int32()),
    )
    encoded_df = spark.createDataFrame(
        pa.table({"n": range(4), "token_ids": ids, "text": [0] * 4})
    )
    expected = ["", "", "\ufffd<|endoftext|>", "ab"]
    assert_same_rows(decode_documents(encoded_df), list(enumerate(expected)))


def test_rejects_non_byte_level_tokenizer(table):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            table([]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_word_boundaries_match_for_all_one_and_two_byte_characters(encode, tokenizer):
    texts = [f"a{c}. {c}{c}, {c}  x{c}\n\n{c}b {c}" for c in map(chr, range(0x800))]
    assert encode(texts) == [tokenizer.encode(text).ids for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encode, tokenizer, texts):
    assert encode(texts) == [tokenizer.encode(text).ids for text in texts]
