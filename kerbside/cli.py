"""Run Kerbside's jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from kerbside.operators.cleaning import clean
from kerbside.operators.json_records import audit_files
from kerbside.plans import analysis, day_table, ingest
from kerbside.plans.batch_run import OutputFolders, run_batch
from kerbside.plans.dashboard import Dashboard
from kerbside.plans.upsert import ViolationStore
from kerbside.queries.catalogue import QUERIES
from kerbside.sources.json_files import (
    read_file_contents,
    read_json_files,
    tuned_for_small_files,
)
from kerbside.sources.results import write_table
from kerbside.sources.tables import read_table, stream_table, table_path
from kerbside.streaming import counters
from kerbside.streaming.centres import StreamingKMeans
from kerbside.streaming.ingest import LatestViolations, ingest_arriving_files
from kerbside.streaming.surges import LocationSurges

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps each streaming job name to its class and source table.
_STREAMING_JOBS = {
    "standard": (counters.StandardResults, "violation_lines"),
    "quality": (counters.QualityCounters, "violation_lines"),
    "hotspots": (counters.Hotspots, "raw_violations"),
    "windows": (counters.WindowCounts, "raw_violations"),
    "latest": (LatestViolations, "raw_violations"),
    "surges": (LocationSurges, "raw_violations"),
    "centres": (StreamingKMeans, "raw_violations"),
    "vehicles": (counters.DetectedVehicles, "detections"),
}

_OPTIONS = {
    "input": {"help": "a JSON file or a folder of them"},
    "output": {"help": "the folder for the cleaned table and the results"},
    "tables": {"help": "the folder of input tables, such as violations.parquet"},
    "delivery": {"help": "a name for these files; loading it again doubles no row"},
    "job": {"choices": _STREAMING_JOBS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of the queries below"},
    "--save": {
        "metavar": "PATH",
        "help": "write the result to this new Parquet folder",
    },
    "--top": {"type": int, "default": 10, "help": "how many top locations to keep"},
    "--clusters": {
        "type": int,
        "default": 5,
        "help": "how many geographic clusters to fit",
    },
    "--deviations": {
        "type": float,
        "default": 3.0,
        "help": "deviations that make a hotspot",
    },
    "--interval": {"help": "go on for ever at this pace, such as '1 minute'"},
    "--rows": {
        "type": int,
        "default": 24,
        "help": "how many rows of each table to print",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active Spark session, creating one if needed."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("kerbside").config(
        "spark.ui.enabled", "false"
    )
    arguments.command(
        SparkSession.getActiveSession() or builder.getOrCreate(), arguments
    )
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Clean JSON files and write all nine results."""
    run_batch(
        spark,
        arguments.input,
        OutputFolders.under(arguments.output),
        top_n=arguments.top,
        clusters=arguments.clusters,
        deviations=arguments.deviations,
    )


def _ingest_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Replace the cleaned table from files that each hold one JSON array or object."""
    ingest.ingest_json_files(
        spark, arguments.input, OutputFolders.under(arguments.output).cleaned
    )


def _ingest_lines(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Replace the cleaned table from line-delimited JSON, setting broken lines aside."""
    cleaned_path = OutputFolders.under(arguments.output).cleaned
    ingest.ingest_json_lines(
        spark, arguments.input, cleaned_path, f"{arguments.output}/quarantine"
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append the JSON files that have not been seen yet to the cleaned table."""
    cleaned_path = OutputFolders.under(arguments.output).cleaned
    checkpoint_path = f"{arguments.output}/checkpoint"
    ingest_arriving_files(
        spark,
        arguments.input,
        cleaned_path,
        checkpoint_path,
        interval=arguments.interval,
    )


def _append(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add a delivery of JSON files to a cleaned table with one folder per day."""
    with tuned_for_small_files(spark):
        violations_df = clean(read_json_files(spark, arguments.input))
        day_table.load_delivery(
            violations_df, f"{arguments.output}/by_day", arguments.delivery
        )


def _upsert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the raw deliveries by id into a store that begins as a copy of the violations."""
    store = ViolationStore(spark, f"{arguments.output}/by_id")
    store.initialise(read_table(spark, arguments.tables, "violations"))
    store.merge(clean(read_table(spark, arguments.tables, "raw_violations")))


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the state and the yield of each JSON file, and print how many are in which state."""
    with tuned_for_small_files(spark):
        audit_df = audit_files(read_file_contents(spark, arguments.input))
        stored_df = write_table(audit_df, table_path(arguments.output, "file_audit"))
    stored_df.groupBy("status").count().show()


def _standard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the counts by hour, weekday and type and the top locations."""
    folders = OutputFolders.under(arguments.output)
    analysis.run_standard_analysis(
        spark, folders.cleaned, folders.standard, top_n=arguments.top
    )


def _advanced(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the crosstab, day-type counts, grid counts, hotspots and cluster density."""
    folders = OutputFolders.under(arguments.output)
    analysis.run_advanced_analysis(
        spark,
        folders.cleaned,
        folders.advanced,
        clusters=arguments.clusters,
        deviations=arguments.deviations,
    )


def _dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the headline and the panels of the stored results."""
    folders = OutputFolders.under(arguments.output)
    dashboard = Dashboard(spark, folders.standard, folders.advanced, arguments.top)
    dashboard.headline().show(truncate=60)
    panels_df = dashboard.panels().filter(f"sort_position <= {arguments.rows}")
    panels_df.orderBy("panel", "sort_position").show(5 * arguments.rows, truncate=60)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files that its input table gains."""
    job_factory, source_table = _STREAMING_JOBS[arguments.job]
    if job_factory is counters.DetectedVehicles:
        job_factory = partial(
            job_factory,
            read_images=partial(read_table, spark, arguments.tables, "images"),
        )
    folders = OutputFolders.under(arguments.output)
    dashboard_paths = {"standard": folders.standard, "hotspots": folders.advanced}
    job = job_factory(
        spark, dashboard_paths.get(arguments.job, f"{arguments.output}/{arguments.job}")
    )
    stream_df = stream_table(spark, arguments.tables, source_table)
    job.start(stream_df, interval=arguments.interval).awaitTermination()
    job.read().show(arguments.rows, truncate=60)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables and print its first rows."""
    result_df = QUERIES[arguments.name](spark, arguments.tables)
    if arguments.save:
        result_df.write.parquet(arguments.save)
        result_df = spark.read.parquet(arguments.save)
    result_df.show(arguments.rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *options: str, epilog: str | None = None
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("run", _run, "input", "output", "--top", "--clusters", "--deviations")
    add_command("ingest-files", _ingest_files, "input", "output")
    add_command("ingest-lines", _ingest_lines, "input", "output")
    add_command("watch", _watch, "input", "output", "--interval")
    add_command("append", _append, "input", "output", "delivery")
    add_command("upsert", _upsert, "tables", "output")
    add_command("audit", _audit, "input", "output")
    add_command("standard", _standard, "output", "--top")
    add_command("advanced", _advanced, "output", "--clusters", "--deviations")
    add_command("dashboard", _dashboard, "output", "--top", "--rows")
    add_command("stream", _stream, "job", "tables", "output", "--interval", "--rows")
    query_help = "\n".join(
        f"{name:32} {query.__doc__}" for name, query in QUERIES.items()
    )
    add_command(
        "query", _query, "name", "tables", "--save", "--rows", epilog=query_help
    )
    return parser
