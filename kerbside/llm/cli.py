"""Run a training-data operator on Parquet tables and write the result to a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    bpe,
    fingerprints,
    main_text,
    near_duplicates,
    neighbours,
    packing,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
)
from kerbside.llm.queries import PSEUDONYM_KEY_SETTING
from kerbside.sources.workspace import checkpoint


def _filter_by_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on all labels and keep the high-quality documents."""
    return quality.filter_by_quality(
        documents, quality.fit_quality_model(documents, labels)
    )


def _remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove passages that occurred earlier, returning the remaining text and removed spans."""
    deduped = repeats.remove_repeats(documents, whole_characters=True)
    return deduped.select(
        "doc_id", F.col("kept").cast("string").alias("text"), "removed"
    )


def _fingerprint(documents: DataFrame) -> DataFrame:
    """Compute each document's fingerprint and near-duplicate count."""
    hashed = fingerprints.fingerprint_documents(
        documents, fingerprints.term_weights(documents)
    )
    return fingerprints.with_near_duplicate_counts(checkpoint(hashed))


def _pseudonymise(documents: DataFrame) -> DataFrame:
    """Pseudonymise personal data using the secret key from the Spark session config."""
    key = documents.sparkSession.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        raise SystemExit(f"set {PSEUDONYM_KEY_SETTING} to your secret key")
    return pseudonyms.pseudonymise(documents, key.encode())


def _scan_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Fit a model on candidates labelled with is_secret and scan the documents for secrets."""
    model = secret_scan.fit_secret_model(findings, secret_scan.common_words(documents))
    return secret_scan.scan_secrets(documents, model)


# A command takes one input table for each required parameter of its operator.
COMMANDS = {
    "extract": main_text.extract_main_text,
    "filter": _filter_by_quality,
    "dedup": near_duplicates.drop_near_duplicates,
    "cut-repeats": _remove_repeats,
    "list-repeats": repeats.repeat_groups,
    "fingerprint": _fingerprint,
    "pseudonymise": _pseudonymise,
    "secret-candidates": secret_scan.find_candidates,
    "secrets": _scan_secrets,
    "encode": bpe.encode_documents,
    "decode": bpe.decode_documents,
    "pack": packing.pack_documents,
    "index": neighbours.build_index,
    "search": neighbours.search_index,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active Spark session, creating a session if needed."""
    paths = vars(_parser().parse_args(argv))
    operator = COMMANDS[paths.pop("command")]
    output = paths.pop("output")
    builder = SparkSession.builder.appName("kerbside").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    operator(**tables).write.parquet(output)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, operator in COMMANDS.items():
        description = inspect.getdoc(operator)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0].replace("`", ""),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(operator).parameters.values():
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, help="a Parquet table")
        command.add_argument("output", help="a Parquet folder that does not exist yet")
    return parser
