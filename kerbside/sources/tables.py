"""Batch and streaming readers for the Parquet input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.schema import INPUT_TABLE_SCHEMAS

FILE_AGE_SETTING = "kerbside.stream.maxFileAge"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table, which can be a single Parquet file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(folder, name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, *, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read an input table as a stream, up to ``batch_bytes`` per trigger."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
    reader = reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=max_file_age(spark)
    )
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def max_file_age(spark: SparkSession) -> str:
    """Return the ``maxFileAge`` for file streams, measured relative to the newest file.

    Older files are no longer tracked and are ignored on arrival. Spark's default of one week would
    drop a late upload moved into the folder with its original modification time, so there is
    effectively no limit unless `FILE_AGE_SETTING` is set, e.g. to ``90d``.
    """
    return spark.conf.get(FILE_AGE_SETTING, "36500d")


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned table with its stored schema and lowercase column names. Raises if missing."""
    df = spark.read.parquet(path)
    return df.toDF(*[name.lower() for name in df.columns])


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, which avoids a Python worker."""
    values = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.tvf.inline(values.cast(f"array<struct<{schema}>>"))
