"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's full output and the input table directory.
All stages except the last return the ``documents`` schema and drop any extra columns. Texts are
never truncated, and an empty input produces an empty output.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import near_duplicates, packing, pseudonyms, quality, repeats
from kerbside.llm.corpus import read_corpus
from kerbside.llm.queries import pseudonym_key, quality_model
from kerbside.sources.folders import exists
from kerbside.sources.workspace import new_workspace_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Only text is scored; null counts as empty."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return quality.filter_by_quality(docs, quality_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group.

    Texts with no words form a single group. Rows with a null id are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate earlier text, keeping one row per id even if left empty."""
    deduped_df = repeats.remove_repeats(
        docs, carry=("lang", "source"), whole_characters=True
    )
    return _with_updated_char_count(
        deduped_df.withColumn("text", F.col("kept").cast("string"))
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return _with_updated_char_count(
        pseudonyms.pseudonymise(docs.select(*DOCUMENT_COLUMNS), pseudonym_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token ids and a CRC32 checksum.

    Rows with a null ``doc_id`` are dropped.
    """
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output under ``folder``.

    ``folder`` defaults to a new path in the shared workspace. Pass the folder of an interrupted run
    to resume after its last completed stage; the input and pseudonym key must be unchanged.
    """
    folder = folder or new_workspace_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = _resolve_stage_path(spark, f"{folder}/{name}")
        if not exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _resolve_stage_path(spark: SparkSession, folder: str) -> str:
    """Return the first completed or unused attempt path, leaving incomplete attempts in place."""
    paths = (f"{folder}/attempt-{attempt}" for attempt in count(1))
    return next(
        path
        for path in paths
        if exists(spark, f"{path}/_SUCCESS") or not exists(spark, path)
    )


def _with_updated_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
