"""Approximate aggregations using bounded-size sketches, where exact results are expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock, grid
from kerbside.functions.parsing import pushdown_barrier
from kerbside.operators import hotspots
from kerbside.operators.features import time_feature
from kerbside.schema import TOTAL

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_METRICS = ("violation_ids", "locations", "cells")

# A frequent-items sketch that tracks m items has an error of at most 3.5 * 0.75 / m of all rows.
_FREQUENT_ITEMS_ERROR_FACTOR = 2.625
_MERGE_GROUPS = 256


def daily_sketches(violations: DataFrame) -> DataFrame:
    """Compute daily row counts and HyperLogLog sketches of ids, locations and grid cells."""

    def build_sketch(*columns: Column | str) -> Column:
        # Hash first so that empty strings, which the sketch would ignore, are counted too.
        is_present = F.least(F.lit(True), *map(F.isnotnull, columns))
        return F.hll_sketch_agg(
            F.when(is_present, F.xxhash64(*columns)), _HLL_LG_CONFIG_K
        )

    return (
        violations.withColumns(grid.cell_columns())
        .groupBy(time_feature("violation_date"))
        .agg(
            F.count("*").alias(TOTAL),
            build_sketch("violation_id").alias("violation_ids"),
            build_sketch("location").alias("locations"),
            build_sketch(*grid.CELL).alias("cells"),
        )
    )


def distinct_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids, locations and cells per day and per week from `daily_sketches`."""
    day = F.col("violation_date")
    periods = F.create_map(F.lit("day"), day, F.lit("week"), F.trunc(day, "week"))
    return (
        sketches.select("*", F.explode(periods).alias("period_kind", "period_start"))
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum(TOTAL).alias(TOTAL),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in _DISTINCT_METRICS
            ],
        )
    )


def heavy_locations(
    violations: DataFrame, *, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find all heavy hitters: locations with at least ``min_share`` of all rows.

    No location below ``min_share - max_error`` is returned. A single pass builds a frequent-items
    sketch per partition. These are merged in two stages, so that no task receives all of them.
    """
    if not 0 < max_error < min_share:
        raise ValueError(f"max_error must lie between 0 and min_share, got {max_error}")
    # Split the error budget evenly between the sketch and a lower reporting threshold.
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / (max_error / 2))
    share_threshold = min_share - max_error / 2
    max_results = math.ceil(1 / (min_share - max_error))

    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("location"), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_results)
    )
    return (
        violations.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.isnotnull("sketch"))  # one group, or none at all for an empty table
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("input_rows"))
        .select(
            F.inline(top_items).alias("location", "approx_violations"), "input_rows"
        )
        .filter(F.col("approx_violations") >= share_threshold * F.col("input_rows"))
    )


def percentile_hotspots(
    violations: DataFrame, *, percentile: float = 0.99, rank_error: float = 0.0001
) -> DataFrame:
    """Return cells whose count is at least the approximate ``percentile`` of non-empty cells."""
    cells = hotspots.cell_counts(violations)
    threshold = cells.agg(
        F.approx_percentile(TOTAL, percentile, _accuracy(rank_error))
    ).scalar()
    return (
        cells.withColumn("count_threshold", pushdown_barrier(threshold))
        .filter(F.col(TOTAL) >= F.col("count_threshold"))
        .select(grid.cell_label(), TOTAL, "count_threshold")
    )


def arrival_delays(
    deliveries: DataFrame,
    *,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate delay percentiles per location, in seconds from ``timestamp`` to ``received_at``."""
    delay = clock.seconds_between("timestamp", "received_at")
    quantiles = [percent / 100 for percent in percents]
    estimates = F.approx_percentile(delay, quantiles, _accuracy(rank_error))
    return (
        deliveries.groupBy("location")
        .agg(F.count("*").alias(TOTAL), estimates.alias("delays"))
        .withColumns(
            {f"delay_p{p}": F.col("delays")[index] for index, p in enumerate(percents)}
        )
        .drop("delays")
    )


def _accuracy(rank_error: float) -> int:
    return math.ceil(1 / rank_error)
