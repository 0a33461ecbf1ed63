"""Ingest raw JSON into the cleaned table that every analysis reads."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import cleaning, json_records
from kerbside.operators.quality import quality_counters
from kerbside.schema import FIELDS
from kerbside.sources import json_files
from kerbside.sources.results import run_concurrently, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of records read, written, dropped, and written with both coordinates."""

    initial_count: int = 0
    final_count: int = 0
    rows_dropped: int = 0
    valid_coord_count: int = 0

    def __add__(self, other: "IngestReport") -> "IngestReport":
        return IngestReport(*map(sum, zip(astuple(self), astuple(other))))


def ingest_json_files(
    spark: SparkSession,
    input_path: str,
    cleaned_path: str,
    *,
    group_files: int = 1_000_000,
) -> IngestReport:
    """Overwrite the cleaned table with records from a JSON file or a folder of JSON files.

    A missing input raises before anything is written. Malformed files or values never fail the job.

    Files are listed and grouped on the executors; see `json_files.scan_json_files` for details and
    for ``group_files``. The table is complete only once the job returns; rerun it if interrupted.
    """
    if group_files < 1:
        raise ValueError("a group must have room for a file")
    report = IngestReport()
    with json_files.tuned_for_small_files(spark):
        batches = json_files.scan_json_files(spark, input_path, group_files)
        for index, records in enumerate(batches):
            report += write_cleaned(
                records, cleaned_path, "append" if index else "overwrite"
            )
    return report


def ingest_json_lines(
    spark: SparkSession, input_path: str, cleaned_path: str, quarantine_path: str
) -> IngestReport:
    """Overwrite the cleaned table with records from JSON Lines files.

    Non-blank lines that are not JSON objects are written unchanged as text to ``quarantine_path``,
    overwriting it, so they can be repaired and reingested. Each output scans the input separately,
    so nothing is cached on the executors.
    """
    lines = json_records.parse_lines(json_files.read_lines(spark, input_path))
    malformed = lines.filter(
        ~F.col("is_record") & ~json_records.is_blank(F.col("payload"))
    )
    with json_files.tuned_for_small_files(spark):
        report, _ = run_concurrently(
            spark,
            lambda: write_cleaned(lines.filter("is_record"), cleaned_path),
            lambda: malformed.select("payload")
            .write.mode("overwrite")
            .text(quarantine_path),
        )
    return report


def write_cleaned(
    raw: DataFrame, cleaned_path: str, mode: str = "overwrite"
) -> IngestReport:
    """Clean and write string-typed raw records, collecting quality metrics in the same pass."""
    observation = Observation()
    typed = cleaning.normalise(raw.select(*FIELDS)).observe(
        observation, *quality_counters()
    )
    typed.filter(cleaning.has_required_fields()).write.mode(mode).parquet(cleaned_path)
    report = IngestReport(**observation.get)
    log.info("wrote %s: %s", cleaned_path, report)
    return report


def quarantine_rejected(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected rows in full, with their rejection reasons, and read them back."""
    return write_table(cleaning.get_rejected_rows(raw), quarantine_path)
