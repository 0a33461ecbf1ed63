"""Tests for secret scanning on held-out documents. All credentials are synthetic."""

import random
import re
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import secret_scan
from kerbside.llm.corpus import read_corpus
from kerbside.llm.forest import fit_forest
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    generate_text,
    write_corpus,
)

WORDS = "order window garden little number simple bright yellow market silver".split()


def make_candidate_document(doc_id):
    """Return (document, candidate value, is_secret) for a document with one candidate.

    Each kind of false positive differs from a secret in one respect: value, context or path.
    """
    rng = random.Random(doc_id)
    key = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
    prefix, value, path, is_secret = [
        ('api_key = "', key, "app/main.py", True),
        ("password=", key.lower(), "app/main.py", True),
        ("password=", "".join(rng.sample(WORDS, 5)), "app/main.py", False),
        ('checksum = "', key, "app/main.py", False),
        ('api_key = "', key, "tests/data.py", False),
    ][doc_id % 5]
    text = f"{' '.join(rng.sample(WORDS, 6))} {prefix}{value} {rng.choice(WORDS)}"
    return {"doc_id": doc_id, "text": text, "source": path}, value, is_secret


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rows = [make_candidate_document(doc_id)[0] for doc_id in range(400)]
    documents_df = read_corpus(
        spark, write_corpus(tmp_path_factory.mktemp("train"), documents=rows)
    )
    is_secret = F.when(F.col("doc_id") > 3, F.col("doc_id") % 5 < 2)
    findings_df = secret_scan.find_candidates(documents_df).withColumn(
        "is_secret", is_secret
    )
    return secret_scan.fit_secret_model(
        findings_df, secret_scan.common_words(documents_df, 12)
    )


def test_detects_held_out_secrets_and_filters_false_positives_without_python_udfs(
    table, model
):
    cases = [make_candidate_document(doc_id) for doc_id in range(1_000, 1_200)]
    result_df = secret_scan.scan_secrets(table([row for row, _, _ in cases]), model)
    expected = {
        (
            row["doc_id"],
            row["source"],
            row["text"].index(value),
            len(value),
            f"{value[:4]}...",
        )
        for row, value, is_secret in cases
        if is_secret
    }
    reported = set(result_df.drop("score").collect())
    precision, recall = (
        len(reported & expected) / len(findings) for findings in (reported, expected)
    )
    assert precision >= 0.95 and recall >= 0.95
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_scan_handles_edge_case_rows(table, model):
    row, value, _ = make_candidate_document(2_000)
    long_text = generate_text(1, 50_000) + "🙂 " + row["text"]
    rows = (
        make_documents(make_edge_case_texts())
        + [{"doc_id": None, "text": long_text}] * 2
    )
    result_df = secret_scan.scan_secrets(table(rows), model).select(
        "doc_id", "path", "start"
    )
    assert_same_rows(result_df, [(None, None, long_text.index(value))])


def test_candidates_include_offset_and_context(table):
    text = "é see https://a.example/x then a_very_long_variable_name='hunter22', bye."
    candidates_df = secret_scan.find_candidates(table([{"doc_id": 1, "text": text}]))
    assert_same_rows(
        candidates_df.drop("doc_id", "path"),
        [
            (31, "a_very_long_variable_name", text[:31], "='hunter22"),
            (58, "hunter22", text[10:58], "', bye."),
        ],
    )


@pytest.mark.parametrize("lines", [2, 5_000])
def test_multiline_key_is_one_candidate_with_header_as_context(table, lines):
    block = ("Ab1+" * 16 + "\n") * lines + "Ab"
    candidates_df = secret_scan.find_candidates(
        table([{"doc_id": 1, "text": f"KEY\n{block}==\nEND"}])
    )
    assert_same_rows(
        candidates_df.select("before", "value", "after"), [("KEY\n", block, "==\nEND")]
    )


def test_dictionary_coverage_counts_overlapping_characters_once(table):
    expected_counts = {
        "": 0,
        "zzz": 0,
        "Order": 5,
        "gardenumber": 11,
        "xwindow_7orderx": 11,
        "ord-er": 0,
    }
    values_df = table([{"value": value} for value in expected_counts])
    assert_same_rows(
        values_df.select("value", secret_scan.count_dictionary_chars(WORDS)),
        expected_counts.items(),
    )


def test_keeps_all_candidates_without_training_labels(table):
    documents_df = table([make_candidate_document(doc_id)[0] for doc_id in range(5)])
    findings_df = secret_scan.find_candidates(table([])).withColumn(
        "is_secret", F.lit(True)
    )
    untrained_model = secret_scan.fit_secret_model(
        findings_df, secret_scan.common_words(table([]))
    )
    assert_same_rows(
        secret_scan.scan_secrets(documents_df, untrained_model).select("score"),
        [(0.5,)] * 5,
    )
    assert secret_scan.scan_secrets(table([]), untrained_model).isEmpty()


def test_forest_learns_nonlinear_decision_boundary(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (3_000, 2))
    labels = (np.hypot(*points.T) < 0.7).astype(float)
    dataset = pa.table({"features": points.tolist(), "label": labels})
    forest = fit_forest(
        spark.createDataFrame(dataset[:2_500]), trees=9, depth=8, seed=0
    )
    is_correct = F.round(forest.share_of_votes(F.col("features"))) == F.col("label")
    assert spark.createDataFrame(dataset[2_500:]).where(is_correct).count() > 470
