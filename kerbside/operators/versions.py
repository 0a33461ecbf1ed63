"""Duplicate detection, deduplication and upsert operators for violations and uploaded files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.counts import count_by, union_all
from kerbside.operators.json_records import audit_files
from kerbside.operators.ranking import top_per_group
from kerbside.operators.skew import join_lookup
from kerbside.schema import FIELDS, TOTAL
from kerbside.sources.workspace import checkpoint

_ID_COLUMNS = ["violation_id"]


def repeated_ids(violations: DataFrame) -> DataFrame:
    """Return ids that occur more than once; a ``version_count`` of 1 means exact duplicates.

    Duplicates are rare, so only a hash of each id is shuffled, and only rows that share a hash are
    compared in full.
    """
    hashed = violations.withColumn("_hash", F.xxhash64(*_ID_COLUMNS))
    duplicate_hashes = checkpoint(
        count_by(hashed, "_hash").filter(F.col(TOTAL) > 1).select("_hash")
    )
    return (
        count_by(join_lookup(hashed, duplicate_hashes, ["_hash"], "left_semi"), *FIELDS)
        .groupBy(*_ID_COLUMNS)
        .agg(
            F.sum(TOTAL).alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("row_count") > 1)
    )


def resent_files(uploads: DataFrame) -> DataFrame:
    """Return uploads that duplicate an earlier file's content and so cause double counting.

    ``records_kept`` is the number of double-counted records; files with none are excluded. Each
    file is read once, and its digest is shuffled instead of its content.
    """
    hashed = uploads.withColumn("digest", F.sha2("content", 256))
    audit = audit_files(hashed, "received_at", "digest")
    files = checkpoint(audit.drop("status", "records_read")).filter(
        F.col("records_kept") > 0
    )
    originals = checkpoint(
        files.groupBy("digest")
        .agg(
            F.min(F.struct("received_at", "file_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("digest", F.col("first.file_id").alias("original_file_id"))
    )
    duplicates = join_lookup(files, originals, ["digest"]).drop("digest")
    return duplicates.filter(F.col("file_id") != F.col("original_file_id"))


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest row per id by ``received_at``, breaking ties by highest ``record_id``."""
    return _get_latest_per_id(deliveries, "received_at", "record_id")


def with_merge_action(
    changes: DataFrame, target: DataFrame, *, delivered: DataFrame | None = None
) -> DataFrame:
    """Mark each change, one per id, as ``updated`` if its id is in ``target``, else ``inserted``.

    Only the target's id column is scanned, once, and for a small change set only matching ids are
    shuffled. Each task deduplicates before the shuffle, so skewed ids need no salting. If
    ``changes`` is costly to compute twice, pass a cheaper DataFrame with all its ids as ``delivered``.
    """
    changed_ids = (changes if delivered is None else delivered).select(*_ID_COLUMNS)
    ids = join_lookup(
        target.select(*_ID_COLUMNS),
        changed_ids,
        _ID_COLUMNS,
        "left_semi",
        optional=True,
    )
    existing_ids = ids.withColumn("merge_action", F.lit("updated")).dropDuplicates(
        _ID_COLUMNS
    )
    return changes.join(existing_ids, _ID_COLUMNS, "left").fillna(
        {"merge_action": "inserted"}
    )


def overlay(parts: Sequence[DataFrame]) -> DataFrame:
    """Upsert change sets into a base table: an id's latest change replaces all its earlier rows.

    ``parts`` is the base table, which may contain duplicate ids, followed by the change sets from
    `with_merge_action`, oldest first. Only the few updated ids are anti-joined, because inserts have
    no earlier rows. They are checkpointed so the size check and the join don't both compute them.
    """
    base, *changes = parts
    latest = changes[0]
    if len(changes) > 1:
        indexed = [
            part.withColumn("_part", F.lit(index)) for index, part in enumerate(changes)
        ]
        latest = _get_latest_per_id(union_all(indexed), "_part").drop("_part")
    updated_ids = (
        union_all(changes)
        .filter(F.col("merge_action") == "updated")
        .select(*_ID_COLUMNS)
    )
    return join_lookup(
        base, checkpoint(updated_ids), _ID_COLUMNS, "left_anti"
    ).unionByName(latest)


def _get_latest_per_id(df: DataFrame, *order_by: str) -> DataFrame:
    return top_per_group(
        df, _ID_COLUMNS, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")
