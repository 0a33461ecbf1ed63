"""End-to-end batch pipeline from JSON files to the cleaned table and all nine results."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.analysis import run_advanced_analysis, run_standard_analysis
from kerbside.plans.ingest import IngestReport, ingest_json_files
from kerbside.sources.results import run_concurrently
from kerbside.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolders:
    """Output paths for the cleaned table and the standard and advanced results."""

    cleaned: str
    standard: str
    advanced: str

    @classmethod
    def under(cls, folder: str) -> "OutputFolders":
        """Return the default output layout under ``folder``."""
        cleaned_path = table_path(folder, "cleaned_violations")
        return cls(cleaned_path, f"{folder}/standard", f"{folder}/advanced")


@dataclass(frozen=True)
class BatchReport:
    """A batch run's ingest metrics, result tables and standard analysis error, if any."""

    ingest: IngestReport
    results: dict[str, DataFrame]
    standard_failure: Exception | None


def run_batch(
    spark: SparkSession,
    input_path: str,
    output: OutputFolders,
    *,
    top_n: int = 10,
    clusters: int = 5,
    deviations: float = 3.0,
) -> BatchReport:
    """Ingest the JSON files at ``input_path`` and run both analyses on the cleaned table.

    Every stage fully overwrites its tables, so an interrupted run can safely be retried. Errors in
    ingestion or the advanced analysis are raised. Errors in the standard analysis are logged and
    returned in the report, because the hotspots do not depend on it.
    """
    ingest_report = ingest_json_files(spark, input_path, output.cleaned)

    def try_run_standard() -> tuple[dict[str, DataFrame], Exception | None]:
        try:
            return (
                run_standard_analysis(
                    spark, output.cleaned, output.standard, top_n=top_n
                ),
                None,
            )
        except Exception as error:
            log.exception(
                "the standard analysis failed; going on with the advanced one"
            )
            return {}, error

    def run_advanced() -> dict[str, DataFrame]:
        return run_advanced_analysis(
            spark,
            output.cleaned,
            output.advanced,
            clusters=clusters,
            deviations=deviations,
        )

    (standard, failure), advanced = run_concurrently(
        spark, try_run_standard, run_advanced
    )
    return BatchReport(ingest_report, standard | advanced, failure)
