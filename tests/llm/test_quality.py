"""Tests for the quality classifier's held-out accuracy and the network's numerical correctness."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import byte_network, quality, queries
from kerbside.llm.buffers import flatten
from kerbside.llm.corpus import read_corpus
from tests.llm.corpus import make_documents, make_edge_case_texts, generate_text

JUNK = "$$$ WIN!!! ### " * 12


def scores(network, texts):
    return byte_network.Scorer(network).probabilities(*flatten(pa.array(texts)))


@pytest.fixture(scope="module")
def network():
    """Train a network to reject texts that contain junk at any position."""
    good = [generate_text(i, 40 + 5 * i) for i in range(40)]
    bad = [text[: 7 * i] + JUNK + text[7 * i :] for i, text in enumerate(good)]
    return byte_network.train(
        [text.encode() for text in good + bad], [1] * 40 + [0] * 40, 150, 0
    )


def test_classifies_held_out_documents_accurately(spark, sample_tables):
    labels_df = read_corpus(spark, sample_tables, "labels")
    scored = (
        queries.quality_scores(spark, sample_tables)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert len(scored) == read_corpus(spark, sample_tables).count()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.5)).all()
    acceptance_rates = scored[scored.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, make_corpus):
    def score_corpus(flip_held_out, source):
        rows = [
            {"doc_id": n, "text": generate_text(n, 9) + JUNK * (n % 2)}
            for n in range(30)
        ]
        flips = [flip_held_out and zlib.crc32(b"%d" % n) % 3 == 1 for n in range(30)]
        labels = [{"doc_id": n, "quality": (n + 1 + flips[n]) % 2} for n in range(30)]
        tables = make_corpus(
            documents=[row | {"source": source} for row in rows], labels=labels
        )
        return sorted(queries.quality_scores(spark, tables).collect())

    assert score_corpus(False, "one") == score_corpus(True, "other")


def test_junk_lowers_score_at_any_position_in_long_text(network):
    text = generate_text("unseen", 5_000)
    clean_score, *junk_scores = scores(
        network, [text, JUNK + text, text + JUNK + text, text + JUNK]
    )
    assert clean_score > 0.5 and max(junk_scores) < clean_score - 0.2


def test_repetition_detection_generalises_to_unseen_words():
    def make_repetitive_text(seed):
        return "".join(f"{word} " * 25 for word in generate_text(seed, 6).split())

    examples = [generate_text(seed, 150) for seed in range(40)] + [
        make_repetitive_text(n) for n in range(40, 44)
    ]
    network = byte_network.train(
        [text.encode() for text in examples], [1] * 40 + [0] * 4, 150, 0
    )
    assert (
        scores(network, [make_repetitive_text(seed) for seed in range(100, 150)]).max()
        < 0.5
    )
    assert (
        scores(network, [generate_text(seed, 150) for seed in range(100, 150)]).min()
        > 0.5
    )


def test_repeat_length_buckets_match_brute_force():
    chunk_size = byte_network.CHUNK_BYTES
    filter_width = byte_network.FILTER_BYTES
    for text in [text.encode()[:chunk_size] for text in make_edge_case_texts() if text]:
        expected, run_length = [], 0
        for start in range(chunk_size - filter_width + 1):
            window = text[start : start + filter_width]
            run_length = (
                run_length + 1
                if len(window) == filter_width and text.index(window) < start
                else 0
            )
            expected.append(run_length.bit_length())
        chunk = np.frombuffer(text.ljust(chunk_size, b"\xff"), np.uint8)[:, None]
        assert byte_network.bucket_repeat_lengths(chunk).ravel().tolist() == expected


def test_scores_edge_case_and_duplicate_rows_consistently(table, network):
    rows = make_documents(make_edge_case_texts()) * 2 + [{"doc_id": None, "text": JUNK}]
    actual = table(rows).select("text", quality.quality_score(network)).collect()
    expected = scores(network, [text or "" for text, _ in actual])
    assert len(actual) == len(rows) and [score for _, score in actual] == pytest.approx(
        expected
    )
    assert (
        quality.filter_by_quality(table(rows), network).count()
        == (expected >= 0.5).sum()
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([None, 7], 0.5), ([1, 1, None], 0.75)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(table, marks, score):
    rows = [
        {"doc_id": n, "text": text}
        for n, text in enumerate([None, generate_text(1, 9_000), ""])
    ]
    labels = [{"doc_id": n, "quality": label} for n, label in enumerate(marks)]
    unmatched_labels = [{"doc_id": None, "quality": 0}, {"doc_id": 99, "quality": 0}]
    model = quality.fit_quality_model(
        table(rows * 2), table(labels * 2 + unmatched_labels, "labels")
    )
    assert scores(model, ["", JUNK]) == pytest.approx([score, score])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in byte_network.train([], [], 0, 0)]
    base_network = byte_network.ByteNetwork(
        *(rng.normal(0, 0.2, shape) for shape in shapes)
    )
    texts = [b"", b"short", generate_text(1, 90).encode()]
    labels = np.array([1, 0, 1])

    def loss(network):
        return -np.log(np.abs(1 - labels - scores(network, texts))).mean()

    for name, gradient in (
        byte_network.compute_gradients(base_network, texts, labels)._asdict().items()
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        plus, minus = (
            base_network._replace(**{name: getattr(base_network, name) + delta})
            for delta in (step, -step)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )
