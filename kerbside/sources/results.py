"""Read and write result tables, each stored as a Parquet folder named ``<name>.parquet``."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.schema import TOTAL
from kerbside.sources.tables import table_path
from kerbside.sources.workspace import checkpoint

log = logging.getLogger(__name__)

T = TypeVar("T")


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_results(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite the named result tables concurrently and return DataFrames that read them back."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    write_jobs = [
        partial(write_table, tables[name], table_path(folder, name)) for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, *write_jobs)))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def load_result(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame | None:
    """Load a snapshot of a count table, or warn and return None if it is missing or unreadable.

    The table is checkpointed eagerly, so corrupt or incompatible files fail here rather than in a
    later query, and subsequent overwrites do not affect the returned DataFrame.
    """
    path = table_path(folder, name)
    validated_total = F.coalesce(TOTAL, F.raise_error(f"a row has no {TOTAL}"))
    try:
        return checkpoint(
            spark.read.schema(schema).parquet(path).withColumn(TOTAL, validated_total)
        )
    except (PySparkException, Py4JJavaError) as error:
        log.warning("result %s is not available: %s", path, str(error).splitlines()[0])
        return None
