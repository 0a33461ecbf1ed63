"""Find all pairs of 64-bit fingerprints within a small Hamming distance, in pure Spark SQL.

The bits are split into blocks. Two fingerprints within ``radius`` bits differ in at most that many
blocks, so by the pigeonhole principle all other blocks match. Each possible set of matching blocks
has its own hash table, keyed by those blocks as if they were permuted to the front. Spark joins on
equality rather than sort order, so a bit mask replaces the permutation.

Near-duplicates of one text skew a few keys. The remaining bits of a skewed key are recursively
split into blocks and tables until every bucket is small. Splitting never loses a pair.
"""

import json
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.sources.workspace import checkpoint

BITS = 64


class _HashTable(NamedTuple):
    """A hash table whose join key is selected by the ``leading`` bit mask.

    A pair may collide in several tables. To avoid duplicates, a table emits the pair only if it
    differs in every block masked by ``telling``, which holds for exactly one of those tables.
    """

    leading: int
    telling: tuple[int, ...]


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_close_pairs(
    fingerprints: DataFrame, radius: int, *, blocks: int | None = None, crowd: int = 256
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``radius`` bits exactly once.

    The output columns are ``smaller``, ``greater`` and ``distance``; nulls are ignored. ``crowd``
    is the maximum bucket size to self-join; larger buckets are split further. More ``blocks`` give
    longer keys and more tables; the default is ``max(6, radius + 2)``.
    """
    blocks = max(6, radius + 2) if blocks is None else blocks
    if not 0 <= radius < blocks <= BITS or crowd < 2**radius:
        raise ValueError(
            "need 0 <= radius < blocks <= 64, and a crowd of at least 2 ** radius"
        )
    pending = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .withColumn("table", F.lit(0))
    )
    tables, skewed_table_ids, pair_dfs = [_HashTable(0, ())], {0}, []
    while skewed_table_ids:
        next_tables, child_ids = [], []
        for table_id, table in enumerate(tables):
            children = (
                _split_table(table, radius, blocks)
                if table_id in skewed_table_ids
                else []
            )
            child_ids.append(
                list(range(len(next_tables), len(next_tables) + len(children)))
            )
            next_tables += children
        tables = next_tables

        pending = pending.withColumn(
            "table", F.explode(_lookup_by_table(child_ids, "array<int>"))
        )
        key_mask = _lookup_by_table(
            [_to_signed(table.leading) for table in tables], "bigint"
        )
        keyed = pending.withColumn("key", F.col("fingerprint").bitwiseAND(key_mask))
        shared_keys = keyed.groupBy("table", "key").count().filter(F.col("count") > 1)
        candidates = checkpoint(keyed.join(shared_keys, ["table", "key"]))

        pair_dfs.append(
            _verify_candidate_pairs(
                candidates.filter(F.col("count") <= crowd), tables, radius
            )
        )
        pending = candidates.filter(F.col("count") > crowd).select(
            "fingerprint", "table"
        )
        skewed_table_ids = set(pending.select(F.collect_set("table")).first()[0])
    return reduce(DataFrame.union, pair_dfs)


def _split_table(table: _HashTable, radius: int, blocks: int) -> list[_HashTable]:
    """Return child tables that extend the key with all but ``radius`` blocks of its unused bits."""
    bits = [1 << bit for bit in range(BITS) if not table.leading >> bit & 1]
    count = min(blocks, len(bits))
    masks = [
        sum(bits[len(bits) * n // count : len(bits) * (n + 1) // count])
        for n in range(count)
    ]
    return [
        _HashTable(
            table.leading + sum(masks) - sum(masks[block] for block in excluded),
            table.telling
            + tuple(masks[block] for n, block in enumerate(excluded) if block > n),
        )
        for excluded in combinations(range(count), radius)
    ]


def _verify_candidate_pairs(
    candidates: DataFrame, tables: list[_HashTable], radius: int
) -> DataFrame:
    smaller = F.col("smaller")
    greater = F.col("greater")
    dedup_masks = _lookup_by_table(
        [list(map(_to_signed, table.telling)) for table in tables], "array<bigint>"
    )
    should_emit = F.forall(
        dedup_masks, lambda mask: smaller.bitwiseXOR(greater).bitwiseAND(mask) != 0
    )
    candidates = candidates.select("table", "key", "fingerprint")
    return (
        candidates.withColumnRenamed("fingerprint", "smaller")
        .join(candidates.withColumnRenamed("fingerprint", "greater"), ["table", "key"])
        .withColumn("distance", hamming_distance(smaller, greater))
        .filter((smaller < greater) & (F.col("distance") <= radius) & should_emit)
        .select("smaller", "greater", "distance")
    )


def _lookup_by_table(values: list, element_type: str) -> Column:
    """Index a literal array by each row's ``table`` column."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")[
        F.col("table")
    ]


def _to_signed(mask: int) -> int:
    return mask - (mask >> BITS - 1 << BITS)
