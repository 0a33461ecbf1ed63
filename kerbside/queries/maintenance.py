"""Incremental loads into stored tables. Each job runs on a fresh copy of the historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.cleaning import clean
from kerbside.plans import day_table, incremental
from kerbside.plans.upsert import ViolationStore
from kerbside.queries import shared_sql as sql
from kerbside.queries.stacking import union_results
from kerbside.schema import TOTAL
from kerbside.sources.tables import read_tables
from kerbside.sources.workspace import new_workspace_path


def upsert_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert new and corrected records by violation ID and return the merged table."""
    history, raw = read_tables(spark, tables, "violations", "raw_violations")
    store = ViolationStore(spark, new_workspace_path(spark, "upsert"))
    store.initialise(history)
    store.merge(clean(raw))
    return store.read()


LATEST_DELIVERIES_SQL = f"""
    SELECT {sql.FIELD_LIST}, record_id FROM {sql.DELIVERIES}
    QUALIFY row_number() OVER (
        PARTITION BY violation_id ORDER BY received_at DESC, record_id DESC) = 1"""

UPSERT_VIOLATIONS_SQL = f"""
    WITH winners AS ({LATEST_DELIVERIES_SQL})
    SELECT {sql.FIELD_LIST}, 'kept' AS merge_action
    FROM {sql.VIOLATIONS} ANTI JOIN winners USING (violation_id)
    UNION ALL
    SELECT {sql.FIELD_LIST},
        if(violation_id IN (SELECT violation_id FROM violations), 'updated', 'inserted')
    FROM winners"""


def incremental_result_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge new records into the historical counts in three batches and union the five results."""
    history, raw = read_tables(spark, tables, "violations", "raw_violations")
    batches = incremental.split_by_arrival(
        clean(raw), incremental.compute_batch_boundaries(raw, batches=3)
    )
    results = incremental.IncrementalResults(
        spark, new_workspace_path(spark, "incremental")
    )
    results.catch_up([history, *batches])
    return union_results(results.publish()).drop("sub_label")


INCREMENTAL_RESULT_MERGE_SQL = f"""
    WITH together AS (FROM {sql.VIOLATIONS} UNION ALL BY NAME FROM {sql.DELIVERIES})
    SELECT * FROM {sql.standard_results("together")}
    UNION ALL SELECT 'significant_hotspots', geo_grid_cell, total_violations
    FROM {sql.cell_hotspot_stats("together")} WHERE is_hot"""


def append_late_days(spark: SparkSession, tables: str) -> DataFrame:
    """Append new and late-arriving records to the date-partitioned table and count rows per day."""
    history, raw = read_tables(spark, tables, "violations", "raw_violations")
    path = new_workspace_path(spark, "day-table")
    day_table.load_delivery(history, path, "history")
    day_table.load_delivery(clean(raw), path, "new")
    return (
        day_table.read_day_table(spark, path)
        .groupBy("violation_date")
        .agg(
            F.count_if(F.col("delivery") == "history").alias("stored_rows"),
            F.count_if(F.col("delivery") == "new").alias("added_rows"),
            F.count("*").alias(TOTAL),
        )
    )


APPEND_LATE_DAYS_SQL = f"""
    SELECT violation_date, count(*) - count(record_id) AS stored_rows,
        count(record_id) AS added_rows, count(*) AS total_violations
    FROM (FROM {sql.VIOLATIONS} UNION ALL BY NAME FROM {sql.DELIVERIES}) GROUP BY ALL"""
