"""Tests for suffix-array deduplication against a brute-force sliding-window search."""

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.repeats import remove_repeats, repeat_groups
from kerbside.llm.suffix_array import DIVERSE, left_diverse_intervals
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    generate_text,
    texts_by_id,
)


def remove_repeats_brute_force(rows, min_length):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    seen = set()
    for doc_id, text in sorted(texts_by_id(rows).items()):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                removed_mask[start : start + min_length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [(start, end - start) for start, end in boundaries.tolist()]
        yield doc_id, len(data), spans, bytes(itertools.compress(data, ~removed_mask))


def make_overlapping_texts(seed, count, scale):
    """Generate texts that mix substrings of earlier texts, periodic runs and random noise."""
    rng, texts = random.Random(seed), ["ab"]
    for _ in range(count):
        segments = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(texts)
            length = rng.randint(1, 4 * scale)
            copied = source[rng.randint(0, len(source)) :][:length]
            noise = "".join(rng.choices("abé", k=length))
            periodic = (noise[: rng.randint(1, 7)] * length)[:length]
            segments.append(
                rng.choice([copied, copied, source[: 6 * scale], noise, periodic])
            )
        texts.append("".join(segments))
    return texts


def test_edge_case_texts_match_brute_force(spark, make_corpus):
    rows = make_documents(make_edge_case_texts())
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in remove_repeats_brute_force(rows, 100)
    ]
    assert_same_rows(
        queries.removed_repeats(spark, make_corpus(documents=rows)), expected
    )


@pytest.mark.parametrize("crowd_bytes", [2**26, 2**11])
@pytest.mark.parametrize("min_length", [1, 9, 24, 100])
def test_removes_overlapping_repeats_across_blocks(table, min_length, crowd_bytes):
    rows = make_documents(make_overlapping_texts(min_length, 400, min_length))
    size_options = {"block_bytes": 3_000 + 150 * min_length, "crowd_bytes": crowd_bytes}
    result_df = remove_repeats(table(rows), min_length, **size_options)
    assert sorted(result_df.collect()) == list(
        remove_repeats_brute_force(rows, min_length)
    )


def test_removes_repeats_with_long_anchors(table):
    rows = make_documents(make_overlapping_texts(0, 40, 800))
    result_df = remove_repeats(table(rows), 800, block_bytes=30_000)
    assert sorted(result_df.collect()) == list(remove_repeats_brute_force(rows, 800))


def test_keeps_only_first_occurrence_of_passage_shared_by_all_documents(
    table, as_if_large
):
    rows = make_documents(
        [
            generate_text(n, 20) + generate_text("hot") + generate_text(f"end {n}", 20)
            for n in range(300)
        ]
    )
    result_df = remove_repeats(table(rows), block_bytes=20_000, crowd_bytes=40_000)
    assert sorted(result_df.collect()) == list(remove_repeats_brute_force(rows, 100))


def test_ignores_matches_below_min_length_or_across_document_boundaries(table):
    text = "".join(f"{number:03}|" for number in range(50))
    parts = [text, text[:99], text[99:198], text[50:150]]
    result_df = remove_repeats(
        table([{"doc_id": n, "text": part} for n, part in enumerate(parts)])
    )
    assert [row.removed for row in sorted(result_df.collect())] == [
        [],
        [],
        [],
        [(0, 100)],
    ]


def test_handles_character_boundaries_duplicate_ids_and_passthrough_columns(table):
    rows = [
        {"doc_id": 1, "text": "ä-shared-é", "lang": "de"},
        {"doc_id": 1, "text": "ä-shared-é", "lang": "de"},
        {"doc_id": 2, "text": "Ĥ-shared-è"},
        {"doc_id": 2, "text": None},
        {"doc_id": None, "text": "ä-shared-é"},
    ]
    result_df = remove_repeats(
        table(rows), 8, carry=["lang", "block"], whole_characters=True
    )
    assert sorted(result_df.select("doc_id", "lang", "block", "kept").collect()) == [
        (1, "de", "clash", "ä-shared-é".encode()),
        (2, None, "clash", "Ĥè".encode()),
    ]


@pytest.mark.parametrize("crowd_bytes", [2**26, 2**14])
def test_groups_all_occurrences_of_shared_passage(table, crowd_bytes):
    passage = generate_text("passage", 200)
    rows = [
        {"doc_id": n, "text": f"{n:02}{chr(48 + n)}{passage}{chr(48 + n)}"}
        for n in range(40)
    ]
    groups = defaultdict(list)
    for row in repeat_groups(
        table(rows), block_bytes=9_000, crowd_bytes=crowd_bytes
    ).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    long_repeats = [
        sorted(occurrences)
        for (_, length), occurrences in groups.items()
        if length > 100
    ]
    assert long_repeats == [[(n, 3) for n in range(40)]]
    assert max(length for _, length in groups) == len(passage.encode())
    assert (len(groups) == 1) == (crowd_bytes == 2**26)


def test_texts_are_shuffled_once(table):
    result_df = remove_repeats(
        table(make_documents([generate_text(1), generate_text(1)]))
    )
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("ReusedExchange")
        == 2
    )


@settings(deadline=None)
@given(st.text("ab", max_size=14))
def test_left_diverse_intervals_match_maximal_repeats(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [0] + [
        len(
            list(
                itertools.takewhile(
                    lambda pair: pair[0] == pair[1], zip(text[a:], text[b:])
                )
            )
        )
        for a, b in itertools.pairwise(suffix_array)
    ]
    preceding_chars = [
        ord(text[start - 1]) if start else DIVERSE for start in suffix_array
    ]
    actual = [
        (text[suffix_array[first] :][:length], sorted(suffix_array[first:end]))
        for length, first, end in left_diverse_intervals(lcp, preceding_chars)
    ]

    expected, padded_text = {}, f"^{text}$"
    for start, end in itertools.combinations(range(len(text) + 1), 2):
        positions = [
            pos for pos in range(len(text)) if text.startswith(text[start:end], pos)
        ]
        adjacent_chars = [
            {padded_text[pos + offset] for pos in positions}
            for offset in (0, end - start + 1)
        ]
        if min(map(len, adjacent_chars)) > 1:
            expected[text[start:end]] = positions
    assert sorted(actual) == sorted(expected.items())
