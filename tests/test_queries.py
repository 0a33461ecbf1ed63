"""Test each query against its reference SQL."""

import pytest

from kerbside.queries.catalogue import QUERIES
from tests.catalogue import SQL_STATEMENTS
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, sample_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_tables), sample_tables, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_tables, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), odd_tables, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    result = QUERIES[name](spark, empty_tables)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result, empty_tables, SQL_STATEMENTS[name])
    else:
        assert result.collect() == []


@pytest.mark.parametrize(
    "name", ["violation_zones", "site_coordinate_audit", "upsert_violations"]
)
def test_query_recovers_from_executor_loss(spark, odd_tables, as_if_large, name):
    result = QUERIES[name](spark, odd_tables)
    result.collect()

    # Simulate losing the only executor by removing its shuffle outputs and cached blocks.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)

    assert_matches_sql(result, odd_tables, SQL_STATEMENTS[name])
