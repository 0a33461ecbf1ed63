"""Skew handling for joins and windows in which a hot key holds a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES_SETTING = "kerbside.join.broadcastBytes"
HOT_KEY_ROWS_SETTING = "kerbside.join.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 32 * 2**20, HOT_KEY_ROWS_SETTING: 500_000}

_NUM_SALT_BUCKETS = 512
_MAX_HOT_KEYS = 2_000
_SAMPLES_PER_HOT_KEY = 50
_ROW_BYTES = 32  # per-row hash table overhead, excluding the values


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    census: DataFrame | None = None,
    optional: bool = False,
) -> DataFrame:
    """Run a skew-aware ``df.join(lookup, keys, how)`` for a ``lookup`` with few rows per key.

    The lookup is measured, and broadcast if it is small. Otherwise both sides are shuffled, with
    hot keys salted and their lookup rows replicated to every salt bucket. Either way the result
    matches a plain join.

    Choosing a strategy scans ``lookup`` once and possibly the join keys of ``df``, so both should
    be cheap to read: stored tables or checkpoints. If ``df`` is not, pass a cheaper DataFrame with
    the same hot keys as ``census``.

    A ``left_semi`` join that only pre-filters ``df`` for a later step may be marked ``optional``.
    If the lookup is too large to broadcast, ``df`` is then returned as is, with no sampling or
    shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if optional and how != "left_semi":
        raise ValueError(f"only a left_semi join can be optional, got {how!r}")
    keys = list(keys)
    if measure_bytes(lookup) <= _get_int_setting(df, BROADCAST_BYTES_SETTING):
        return df.join(F.broadcast(lookup), keys, how)
    if optional:
        return df

    hot_hashes = _find_hot_key_hashes(df if census is None else census, keys)
    if not hot_hashes:
        return df.join(lookup, keys, how)
    is_hot_key = F.xxhash64(*keys).isin(hot_hashes)
    # Salt by input partition id: it distributes even identical rows and, unlike a random salt, is
    # stable across task retries.
    salt = F.when(is_hot_key, F.spark_partition_id() % _NUM_SALT_BUCKETS).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, _NUM_SALT_BUCKETS - 1).otherwise(0))
    )
    salted_lookup = lookup.withColumn("_salt", all_salts)
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def hot_key_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt column that splits hot keys by input partition and is null for other keys.

    Detecting the hot keys scans the key columns of ``df`` once.
    """
    is_hot_key = F.xxhash64(*keys).isin(_find_hot_key_hashes(df, list(keys)))
    return F.when(is_hot_key, F.spark_partition_id() % _NUM_SALT_BUCKETS)


def measure_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes by scanning its rows."""
    row_size = " + ".join(
        _size(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return df.selectExpr(f"sum({_ROW_BYTES} + {row_size})").collect()[0][0] or 0


def _size(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's size in bytes: an eight-byte word plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        data_size = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        data_size = " + ".join(
            _size(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        item_size = _size("item", data_type.elementType)
        data_size = f"aggregate({expr}, 0L, (bytes, item) -> bytes + {item_size})"
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size(f"map_entries({expr})", ArrayType(entry_type))
    else:
        return "8L"
    return f"8L + coalesce({data_size}, 0)"


def _find_hot_key_hashes(df: DataFrame, keys: list[str]) -> list[int]:
    """Return the hashes of the most frequent keys, estimated from a sample.

    A key that is missed is joined without salt, and holds at most 1 / `_MAX_HOT_KEYS` of the rows.
    """
    threshold = _get_int_setting(df, HOT_KEY_ROWS_SETTING)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_counts = (
        df.sample(fraction, seed=0).groupBy(F.xxhash64(*keys).alias("hash")).count()
    )
    hot_keys = key_counts.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    return [row["hash"] for row in hot_keys.take(_MAX_HOT_KEYS)]


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
