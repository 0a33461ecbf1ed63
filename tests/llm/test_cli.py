"""Test CLI commands chained through Parquet tables. The key and email address are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from kerbside.llm import cli
from kerbside.llm.queries import PSEUDONYM_KEY_SETTING
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text

TEXTS = [generate_text(1), generate_text(1), "write to pat@example.com"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command and reads its output from ``tmp_path / command``."""

    def run_command(command, *input_paths):
        assert cli.main([command, *map(str, input_paths), str(tmp_path / command)]) == 0
        return spark.read.parquet(str(tmp_path / command))

    return run_command


@pytest.fixture
def documents(make_corpus):
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(TEXTS)]
    return f"{make_corpus(documents=rows)}/documents.parquet"


def test_encode_output_round_trips_and_is_not_overwritten(run, documents, tmp_path):
    run("encode", documents)
    assert_same_rows(
        run("decode", tmp_path / "encode").select("doc_id", "text"), enumerate(TEXTS)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("encode", documents)


def test_searches_saved_index(run, make_corpus, tmp_path):
    rows = [{"vec_id": n, "embedding": [float(n), 1.0]} for n in (1, 2)]
    embeddings_path = f"{make_corpus(embeddings=rows)}/embeddings.parquet"
    run("index", embeddings_path)
    neighbours_df = run("search", tmp_path / "index", embeddings_path)
    assert_same_rows(neighbours_df, [(1, 1, 2, 3.0), (2, 1, 1, 3.0)])


def test_cut_repeats_and_fingerprint_detect_duplicates(run, documents):
    deduplicated_df = run("cut-repeats", documents).select("doc_id", "text")
    assert_same_rows(deduplicated_df, enumerate([TEXTS[0], "", TEXTS[2]]))
    match_counts_df = run("fingerprint", documents).select("doc_id", "close_documents")
    assert_same_rows(match_counts_df, enumerate([1, 1, 0]))


def test_pseudonymise_requires_key(run, documents, settings):
    with pytest.raises(SystemExit, match=PSEUDONYM_KEY_SETTING):
        run("pseudonymise", documents)
    settings({PSEUDONYM_KEY_SETTING: "a made-up key"})
    result_df = run("pseudonymise", documents).select("doc_id", "replaced.kind")
    assert_same_rows(result_df, enumerate([[], [], ["email"]]))


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert "a Parquet table" in capsys.readouterr().out
