"""Check that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pytest

from kerbside.operators import sketches
from kerbside.queries import estimates, shared_sql
from kerbside.queries.hotspots import GEO_GRID_COUNTS_SQL
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import read_rows


def assert_approx_quantile(estimate, values, quantile, rank_error):
    values = np.asarray(values)
    assert estimate in values
    assert np.mean(values <= estimate) >= quantile - rank_error
    assert np.mean(values < estimate) <= quantile + rank_error


def assert_heavy_hitter_locations(result_df, locations):
    frequencies = locations.value_counts(normalize=True)
    heavy_hitters = result_df.collect()
    assert {row.location for row in heavy_hitters} >= set(
        frequencies[frequencies >= 0.005].index
    )
    for location, estimate, input_rows in heavy_hitters:
        assert input_rows == len(locations)
        assert frequencies[location] >= 0.004
        assert estimate / input_rows == pytest.approx(frequencies[location], abs=0.001)


def test_distinct_coverage(spark, tables):
    exact = run_sql(
        tables,
        f"""
        SELECT if(violation_date IS NULL, 'week', 'day'), coalesce(violation_date, week_start),
            count(*), count(DISTINCT violation_id), count(DISTINCT location),
            count(DISTINCT geo_grid_cell)
        FROM {shared_sql.VIOLATIONS} GROUP BY GROUPING SETS (violation_date, week_start)""",
    )
    approx_df = estimates.approx_distinct_coverage(spark, tables)
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_df), collect_sorted_rows(exact), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS violation_id",
        "timestamp_seconds(0) AS timestamp",
        "string(id % 1000) AS location",
        "id / 10000 AS latitude",
        "0D AS longitude",
    )
    sketches_df = sketches.daily_sketches(df)
    assert len(sketches_df.first().violation_ids) // 1_024 == 16
    estimate = sketches.distinct_coverage(sketches_df).first()
    assert estimate[3:] == pytest.approx((300_000, 1_000, 30_001), rel=0.05)


def test_heavy_hitter_locations(spark, tables):
    result_df = estimates.approx_heavy_locations(spark, tables)
    assert_heavy_hitter_locations(result_df, read_rows(tables)["location"])


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=5).selectExpr("""
        CASE WHEN id % 200 = 0 THEN 'just heavy' WHEN id < 800 THEN 'just light'
            WHEN id % 3 = 0 THEN 'giant' ELSE string(id) END AS location""")
    assert_heavy_hitter_locations(
        sketches.heavy_locations(df), df.toPandas()["location"]
    )


def test_percentile_hotspots(spark, tables):
    cell_counts = dict(collect_sorted_rows(run_sql(tables, GEO_GRID_COUNTS_SQL)))
    actual = estimates.approx_percentile_hotspots(spark, tables).collect()
    threshold = actual[0].count_threshold
    assert_approx_quantile(threshold, list(cell_counts.values()), 0.99, 0.001)
    assert_same_rows(
        actual,
        [(cell, n, threshold) for cell, n in cell_counts.items() if n >= threshold],
    )


def test_arrival_delays(spark, tables):
    exact_sql = f"""
        SELECT location, list(floor(epoch(received_at - timestamp)))
        FROM {shared_sql.DELIVERIES} GROUP BY location"""
    delays = dict(collect_sorted_rows(run_sql(tables, exact_sql)))
    actual = estimates.approx_arrival_delays(spark, tables).collect()
    assert sorted(row.location for row in actual) == sorted(delays)
    for location, total, *quantiles in actual:
        assert total == len(delays[location])
        for estimate, quantile in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_approx_quantile(estimate, delays[location], quantile, 0.005)
