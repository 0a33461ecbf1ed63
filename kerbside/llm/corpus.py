"""Corpus table access and transformations shared by several operators.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.tables import table_path

_SAMPLE_BUCKETS = 2**48


def read_corpus(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def sanitise_text(column: str = "text") -> Column:
    """Coerce a column to valid UTF-8 and replace nulls with empty strings, keeping its name."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaned with `sanitise_text`, from every row."""
    return documents.select(F.col("doc_id").cast("bigint"), sanitise_text())


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply `select_texts`, dropping rows with a null id since no result could reference them."""
    return select_texts(documents.filter(F.col("doc_id").isNotNull()))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hash, independently of partitioning and row order."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_BUCKETS))
    # Pre-filter to keep the final sort small regardless of the number of partitions.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(bucket <= int(fraction * _SAMPLE_BUCKETS))
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )
