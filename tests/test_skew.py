"""Test that joins and rankings stay exact and keep partitions balanced under key skew."""

import statistics

import pytest
from pyspark.sql import functions as F

from kerbside.operators import skew
from kerbside.operators.ranking import weighted_median, with_running_total
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 2 > 0 THEN id % 100 END AS key"
    return spark.range(3_000, numPartitions=12).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(60).selectExpr("id % 50 AS key", "array(string(id)) AS names")


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, as_if_large, how):
    assert_same_rows(
        skew.join_lookup(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(rows, lookup, as_if_large):
    assert get_max_partition_fraction(rows.join(lookup, "key")) > 0.9
    assert get_max_partition_fraction(skew.join_lookup(rows, lookup, ["key"])) < 0.4


def test_lookup_is_broadcast_only_within_size_threshold(
    rows, lookup, as_if_large, settings
):
    size_bytes = skew.measure_bytes(lookup)
    settings({skew.BROADCAST_BYTES_SETTING: size_bytes})
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.join_lookup(rows, lookup, ["key"])
    )
    settings({skew.BROADCAST_BYTES_SETTING: size_bytes - 1})
    assert "Broadcast" not in get_physical_plan(skew.join_lookup(rows, lookup, ["key"]))


def test_optional_join_is_skipped_unless_broadcastable(rows, lookup, settings):
    filtered_df = skew.join_lookup(rows, lookup, ["key"], "left_semi", optional=True)
    assert_same_rows(filtered_df, rows.join(lookup, "key", "left_semi"))
    settings({skew.BROADCAST_BYTES_SETTING: -1})
    assert_same_rows(
        skew.join_lookup(rows, lookup, ["key"], "left_semi", optional=True), rows
    )
    with pytest.raises(ValueError, match="left_anti"):
        skew.join_lookup(rows, lookup, ["key"], "left_anti", optional=True)


def test_measure_bytes_includes_nested_strings(spark):
    nested_df = spark.range(10).selectExpr(
        "map(id, array(struct(repeat('x', 1000) AS text))) AS note"
    )
    assert 10_000 < skew.measure_bytes(nested_df) < 12_000


def test_join_type_that_would_duplicate_lookup_rows_is_rejected(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        skew.join_lookup(rows, lookup, ["key"], "full")


def test_running_totals_continue_across_partitions(rows, as_if_large):
    totals_df = with_running_total(rows.dropna(), ["key"], ["id"], F.col("id"))
    hot_key_pdf = totals_df.where("key = 0").orderBy("id").toPandas()
    assert hot_key_pdf["running_total"].tolist() == hot_key_pdf["id"].cumsum().tolist()
    assert set(hot_key_pdf["group_total"]) == {hot_key_pdf["id"].sum()}
    assert get_max_partition_fraction(totals_df) < 0.5


def test_weighted_median_matches_median_of_repeated_values(rows, as_if_large):
    totals_df = with_running_total(rows.dropna(), ["key"], ["id"], F.col("id") % 7)
    values_by_key = {}
    for value, key in rows.dropna().collect():
        values_by_key.setdefault(key, []).extend([value] * (value % 7))
    assert dict(totals_df.groupBy("key").agg(weighted_median("id")).collect()) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_only_hot_keys_are_salted(spark, as_if_large):
    df = spark.range(0, 200, numPartitions=4).selectExpr("if(id % 2 = 0, 0, id) AS key")
    salted_df = (
        df.withColumn("salt", skew.hot_key_salt(df, ["key"])).dropna().distinct()
    )
    assert_same_rows(salted_df, [(0, salt) for salt in range(4)])
