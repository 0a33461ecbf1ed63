"""Approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import sketches
from kerbside.operators.cleaning import clean
from kerbside.sources.results import write_table
from kerbside.sources.tables import read_table
from kerbside.sources.workspace import new_workspace_path


def approx_distinct_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct violations, locations and cells per day and week from stored daily sketches."""
    daily = sketches.daily_sketches(read_table(spark, tables, "violations"))
    return sketches.distinct_coverage(
        write_table(daily, new_workspace_path(spark, "daily-sketches"))
    )


def approx_heavy_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: locations with at least 0.5% of all violations, counted to within 0.1%."""
    return sketches.heavy_locations(read_table(spark, tables, "violations"))


def approx_percentile_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate top 1% of grid cells by count, a threshold robust to outliers."""
    return sketches.percentile_hotspots(read_table(spark, tables, "violations"))


def approx_arrival_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate arrival delays per location, to show when its counts can be considered complete."""
    return sketches.arrival_delays(clean(read_table(spark, tables, "raw_violations")))
