"""Predefined ``(spark, tables)`` queries that run an operator over a full corpus table.

When an operator's output is as large as the corpus, the query returns digests instead, which can be
used to compare results across runs or tools.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    bpe,
    near_duplicates,
    neighbours,
    packing,
    pseudonyms,
    quality,
    repeats,
)
from kerbside.llm.byte_network import ByteNetwork
from kerbside.llm.corpus import read_corpus
from kerbside.llm.hamming import to_hex
from kerbside.llm.main_text import extract_main_text

# Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.kerbside.pseudonyms.secret"
QUERY_SPACING = 20

_DEMO_KEY = "a public key, for trial runs only"

logger = logging.getLogger(__name__)


def quality_model(
    spark: SparkSession, documents: DataFrame, tables: str
) -> ByteNetwork:
    """Train a quality model on ``documents``, excluding the held-out labels."""
    train_labels = read_corpus(spark, tables, "labels").filter(~quality.is_held_out())
    return quality.fit_quality_model(documents, train_labels)


def pseudonym_key(spark: SparkSession) -> bytes:
    """Read the key from `PSEUDONYM_KEY_SETTING`, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set: anyone can reverse these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or _DEMO_KEY).encode()


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    documents = read_corpus(spark, tables)
    score = quality.quality_score(quality_model(spark, documents, tables))
    held_out = quality.is_held_out().alias("held_out")
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = packing.pack_documents(read_corpus(spark, tables))
    crc = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def removed_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text."""
    return repeats.remove_repeats(read_corpus(spark, tables)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is a multiple of `QUERY_SPACING`."""
    embeddings = read_corpus(spark, tables, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return neighbours.search_index(
        neighbours.build_index(embeddings), query_vectors, k=20
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's shingle fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(read_corpus(spark, tables))
    return groups.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, tables, "pages"))


def pseudonymised_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's pseudonymised text with the count and kinds of PII replaced."""
    documents = read_corpus(spark, tables).select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, pseudonym_key(spark)).select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("replaced.kind")), ",").alias(
            "kinds"
        ),
    )


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode_documents(read_corpus(spark, tables), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
