"""Test the pipeline on handcrafted cases and all queries on empty tables. All PII is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbside.llm import queries
from tests.llm.corpus import make_documents, make_edge_case_texts, generate_text


def test_applies_every_stage_and_preserves_clean_documents(
    spark, make_corpus, tokenizer
):
    clean = {n: generate_text(n, 80) for n in range(40)}
    low_quality = {n: generate_text(n, 80).replace(" ", "$$$ ") for n in range(40, 60)}
    original = generate_text("original", 3_000)
    passage = generate_text("passage")
    email = "pat.7@example.com"
    stage_cases = {
        100: original,
        101: original,
        102: original + "more",
        103: f"{generate_text(103)}({passage})",
        104: f"{generate_text(104)}[{passage}]",
        105: generate_text(105) + email,
        106: generate_text(106) + email,
    }
    tables_dir = make_corpus(
        documents=[
            {"doc_id": n, "text": text}
            for n, text in (clean | low_quality | stage_cases).items()
        ],
        labels=[{"doc_id": n, "quality": int(n in clean)} for n in clean | low_quality],
    )
    pieces = corpus_pipeline.run(spark, tables_dir).toPandas().sort_values("start")
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(b"".join(ids), "<u4").tolist()[:-1])
        for doc_id, ids in pieces.groupby("doc_id").token_ids
    }
    pseudonym = texts[105][-len(email) :]
    assert pseudonym != email
    assert texts == clean | {
        100: original,
        103: stage_cases[103],
        104: f"{generate_text(104)}[]",
        105: generate_text(105) + pseudonym,
        106: generate_text(106) + pseudonym,
    }


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.filter_quality, [None, 1, 1, 2, 3, 4]),
        (corpus_pipeline.drop_near_duplicates, [1, 2, 4]),
        (corpus_pipeline.remove_repeated_passages, [1, 2, 3, 4]),
        (corpus_pipeline.pseudonymise, [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stages_handle_edge_cases_and_return_document_schema(
    spark, table, make_corpus, stage, kept_ids
):
    texts = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, ""),
        (4, generate_text(4, 50_000)),
    ]
    docs_df = table([{"doc_id": doc_id, "text": text} for doc_id, text in texts])
    result_df = stage(spark, docs_df, make_corpus())
    assert result_df.dtypes == docs_df.select(*corpus_pipeline.DOCUMENT_COLUMNS).dtypes
    actual = sorted(
        ((row.doc_id, row.text or "") for row in result_df.collect()), key=repr
    )
    assert actual == sorted(((n, dict(texts)[n] or "") for n in kept_ids), key=repr)


def test_failed_run_resumes_after_last_completed_stage(
    spark, make_corpus, tmp_path, monkeypatch
):
    calls = []

    def pass_through(spark, docs_df, tables_dir):
        calls.append("copy")
        return docs_df

    def fail_once(spark, docs_df, tables_dir):
        calls.append("stop_once")
        should_fail = F.lit(calls.count("stop_once") == 1) & (F.col("text") == "c")
        return docs_df.select(
            F.when(should_fail, F.raise_error("stopped")).otherwise(docs_df.text)
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", pass_through), ("stop_once", fail_once)]
    )
    tables_dir = make_corpus(documents=make_documents(["a", "b", "c"]))
    stages_dir = str(tmp_path / "stages")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tables_dir, folder=stages_dir)
    texts = [
        text
        for text, in corpus_pipeline.run(spark, tables_dir, folder=stages_dir).collect()
    ]
    assert sorted(texts) == ["a", "b", "c"] and calls == [
        "copy",
        "stop_once",
        "stop_once",
    ]


def test_pack_stage_keeps_all_edge_case_rows(spark, table, make_corpus):
    rows = make_documents(make_edge_case_texts())
    pieces_df = corpus_pipeline.pack(spark, table(rows), make_corpus())
    assert pieces_df.where("start = 0").count() == len(rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.packed_pieces,
        queries.removed_repeats,
        queries.nearest_embeddings,
        queries.near_duplicate_groups,
        queries.page_texts,
        queries.pseudonymised_texts,
        queries.token_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, make_corpus, query):
    assert query(spark, make_corpus()).collect() == []


@pytest.mark.parametrize(
    "query", [queries.packed_pieces, queries.removed_repeats, queries.token_round_trip]
)
def test_handles_corpus_with_only_empty_texts(spark, make_corpus, query):
    assert query(spark, make_corpus(documents=make_documents([None, ""]))).count() == 2
