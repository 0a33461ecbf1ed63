"""SimHash document fingerprints and near-duplicate detection in pure Spark SQL.

For each of the 64 bits, a term adds its weight if that bit of its hash is set and subtracts it
otherwise. The fraction of matching bits in two fingerprints estimates the angle between the texts'
term vectors: all bits match for identical texts, and about half for unrelated ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.corpus import sanitise_text
from kerbside.llm.hamming import BITS, hamming_distance, find_close_pairs
from kerbside.operators.skew import join_lookup
from kerbside.sources.workspace import checkpoint

WEIGHT_SLOTS = 2**17
MAX_WEIGHT = 10

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_HALF_BITS = BITS // 2


def term_weights(documents: DataFrame) -> DataFrame:
    """Compute an inverse document frequency (IDF) ``weight``, in bits, for each hash ``slot``.

    Terms are hashed into `WEIGHT_SLOTS` slots, so the table stays small regardless of corpus size.
    Fingerprints are only comparable if they were computed with the same weights.
    """
    slots = F.array_distinct(
        F.transform(_extract_terms(), lambda term: _slot(F.xxhash64(term)))
    )
    doc_freqs = documents.select(F.explode(slots).alias("slot")).groupBy("slot").count()
    idf = F.ceil(F.log2((documents.count() + 1) / F.col("count")))
    return checkpoint(
        doc_freqs.select("slot", F.least(idf, F.lit(MAX_WEIGHT)).alias("weight"))
    )


def fingerprint_documents(
    documents: DataFrame, weights: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and the SimHash ``fingerprint`` of its full ``text``.

    Terms are lowercased runs of letters and digits. Each distinct term counts once, with its weight
    from `term_weights`; unseen terms get `MAX_WEIGHT`. A null text or one without terms has
    fingerprint zero. Rows with equal keys, including null keys, are aggregated as one document.
    Tied bits are zero. Other columns are ignored, and empty input returns no rows.
    """
    hashes = F.array_distinct(
        F.transform(_extract_terms(), lambda term: F.xxhash64(term))
    )
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    terms = documents.select(*keys, F.explode_outer(hashes)).toDF(*key_aliases, "hash")
    terms = terms.withColumn("slot", _slot(F.col("hash")))
    weighted = terms.join(F.broadcast(weights), "slot", "left").fillna(
        {"weight": MAX_WEIGHT}
    )
    return aggregate_simhash(weighted, key_aliases).toDF(*keys, "fingerprint")


def aggregate_simhash(weighted_hashes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a ``fingerprint`` per key as the bitwise majority of ``hash`` by ``weight``.

    Null hashes are ignored and tied bits are zero. Each 64-bit sum packs the counters for two bits,
    so a key's weights must be non-negative integers totalling less than 2**31.
    """
    pair_mask = (1 << _HALF_BITS) + 1
    low_mask = (1 << _HALF_BITS) - 1
    sums = [
        f"sum((shiftright(hash, {n}) & {pair_mask}) * weight) AS for_{n}"
        for n in range(_HALF_BITS)
    ]
    total = "sum(if(hash IS NULL, 0, weight)) AS total"
    bit_weights = [
        f"shiftright(for_{n}, {shift}) & {low_mask}"
        for shift in (0, _HALF_BITS)
        for n in range(_HALF_BITS)
    ]
    bits = [
        f"if(2 * ({weight}) > total, shiftleft(1L, {n}), 0)"
        for n, weight in enumerate(bit_weights)
    ]
    fingerprint = (
        f"aggregate(array({', '.join(bits)}), 0L, (found, bit) -> found | bit)"
    )
    aggregated = weighted_hashes.groupBy(*keys).agg(*map(F.expr, [*sums, total]))
    return aggregated.select(*keys, F.expr(fingerprint).alias("fingerprint"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of bits that match between two fingerprints."""
    return 1 - hamming_distance(left, right) / BITS


def with_near_duplicate_counts(fingerprinted: DataFrame, radius: int = 3) -> DataFrame:
    """Set ``close_documents`` to the number of other rows within Hamming distance ``radius``.

    Identical fingerprints are grouped and counted, never paired; `hamming.find_close_pairs` pairs
    the distinct ones. A null fingerprint gets a null count. The input is read several times, so
    it should be a stored table or a checkpoint.
    """
    counts = checkpoint(fingerprinted.groupBy("fingerprint").count())
    edges = F.array(
        F.struct(F.col("smaller").alias("near"), F.col("greater").alias("fingerprint")),
        F.struct(F.col("greater").alias("near"), F.col("smaller").alias("fingerprint")),
    )
    neighbours = (
        find_close_pairs(counts, radius)
        .select(F.inline(edges))
        .join(counts, "fingerprint")
    )
    totals = (
        counts.union(neighbours.select("near", "count"))
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("close_documents"))
    )
    df = fingerprinted.drop("close_documents")
    return join_lookup(df, checkpoint(totals), ["fingerprint"], "left")


def _extract_terms() -> Column:
    return F.regexp_extract_all(F.lower(sanitise_text()), F.lit(_TERM_PATTERN), 0)


def _slot(term_hash: Column) -> Column:
    return term_hash.bitwiseAND(WEIGHT_SLOTS - 1)
