"""Near-duplicate document detection using SimHash over word shingles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.corpus import select_texts_with_id
from kerbside.llm.fingerprints import aggregate_simhash
from kerbside.llm.hamming import find_close_pairs
from kerbside.operators.skew import join_lookup
from kerbside.sources.workspace import checkpoint

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def shingle_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with the SimHash ``fingerprint`` of its word shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all the words of a shorter text. Shingles are hashed with
    XXH64 (seed 42) and weighted by frequency. A fingerprint bit is set if it is set in more than
    half of the hashes.

    A null text or a text with no words has fingerprint zero. Rows with a null ``doc_id`` are
    dropped, and rows with the same ``doc_id`` are aggregated into one fingerprint.
    """
    text = F.col("text")
    # For ASCII text, `lower` is equivalent to `translate` and much faster.
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text))
    lowered = lowered.otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    words = select_texts_with_id(documents).select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words")
    )

    def hash_shingle(start: Column) -> Column:
        # Avoid `slice`: inside a lambda it would copy the whole word array for every shingle.
        shingle = [F.get("words", start + offset) for offset in range(shingle_words)]
        return F.xxhash64(F.concat_ws(" ", *shingle))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.transform(F.when(F.size("words") > 0, starts), hash_shingle)
    features = words.select(
        "doc_id", F.explode_outer(hashes).alias("hash"), F.lit(1).alias("weight")
    )
    return aggregate_simhash(features, ["doc_id"])


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `shingle_fingerprints` with a ``component_id`` for each near-duplicate group.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the minimum ``doc_id`` in the connected component. Each
    distinct fingerprint is searched once, so the cost of exact duplicates is linear in their count.
    Long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = checkpoint(shingle_fingerprints(documents, shingle_words))
    edges = find_close_pairs(fingerprints, max_distance).drop("distance")
    components = connected_components(edges).toDF("fingerprint", "component")
    members = join_lookup(fingerprints, components, ["fingerprint"], "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")
    )
    canonical_ids = checkpoint(groups.filter(F.col("size") > 1).drop("size"))
    return join_lookup(members, canonical_ids, ["component"], "left").select(
        "doc_id", "fingerprint", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each of the `near_duplicate_groups`.

    Rows are returned unchanged. If several share that id, the one whose text sorts last is kept.
    """
    groups = near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    return (
        documents.select("doc_id", F.struct("*").alias("row"))
        .join(canonical_ids.hint("merge"), "doc_id", "semi")
        .select("row", row_number.alias("place"))
        .filter(F.col("place") == 1)
        .select("row.*")
    )
