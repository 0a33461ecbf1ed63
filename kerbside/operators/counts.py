"""Violation counts by time, type and location.

Every function accepts either individual violations or pre-aggregated counts: rows with a
``total_violations`` column are weighted by that value. Spark partially aggregates each partition
before the shuffle, so a skewed key contributes only one row per partition.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.operators.features import time_feature
from kerbside.operators.ranking import count_desc_order
from kerbside.schema import TOTAL


def weight(df: DataFrame) -> Column:
    """Return the number of violations that each row represents."""
    return F.col(TOTAL) if TOTAL in df.columns else F.lit(1)


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by the given keys and compute ``total_violations``."""
    return df.groupBy(*keys).agg(F.sum(weight(df)).alias(TOTAL))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def merge_counts(partial_counts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge count tables with the same schema by summing every non-key column."""
    sums = [
        F.sum(name).alias(name)
        for name in partial_counts[0].columns
        if name not in keys
    ]
    return union_all(partial_counts).groupBy(*keys).agg(*sums)


def hourly_counts(violations: DataFrame) -> DataFrame:
    """Count violations per hour of the day."""
    return count_by(violations, time_feature("violation_hour"))


def dayofweek_counts(violations: DataFrame) -> DataFrame:
    """Count violations per day of the week."""
    return count_by(violations, time_feature("violation_dayofweek"))


def type_counts(violations: DataFrame) -> DataFrame:
    """Count violations per type."""
    return count_by(violations, "violation_type")


def location_counts(violations: DataFrame) -> DataFrame:
    """Count violations per location."""
    return count_by(violations, "location")


def top_locations(violations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` locations by count. A per-partition top-N avoids a global sort."""
    return location_counts(violations).orderBy(*count_desc_order("location")).limit(n)


def type_daytype_counts(violations: DataFrame) -> DataFrame:
    """Count violations per type and day type (weekday or weekend)."""
    return count_by(violations, "violation_type", time_feature("day_type"))


def window_counts_by(
    violations: DataFrame, key: Column | str, width_hours: int = 3
) -> DataFrame:
    """Pivot counts to one row per key and one column per time window, including zero counts."""
    window_index = F.floor(clock.hour_of_day("timestamp") / width_hours)
    count_columns = [
        F.sum(F.when(F.col("_window") == index, weight(violations)).otherwise(0)).alias(
            label
        )
        for index, label in enumerate(clock.window_labels(width_hours))
    ]
    return (
        violations.withColumn("_window", window_index).groupBy(key).agg(*count_columns)
    )


def type_window_crosstab(violations: DataFrame, width_hours: int = 3) -> DataFrame:
    """Cross-tabulate violation types and time windows in the ``DataFrame.crosstab`` format.

    The columns are fixed in advance, which avoids a scan for distinct values and keeps the schema
    stable across runs.
    """
    label_column = f"violation_type_time_window_{width_hours}hr"
    crosstab = window_counts_by(
        violations, F.col("violation_type").alias(label_column), width_hours
    )
    return crosstab.select(label_column, *sorted(clock.window_labels(width_hours)))


def weekday_hour_heatmap(violations: DataFrame) -> DataFrame:
    """Return the count and share of each type's violations for all 168 hours of the week."""
    hour_of_week = clock.weekday_index("timestamp") * 24 + clock.hour_of_day(
        "timestamp"
    )
    counts_by_type = (
        count_by(violations, "violation_type", hour_of_week.alias("slot"))
        .groupBy("violation_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", TOTAL))).alias("counts"),
            F.sum(TOTAL).alias("type_total"),
        )
    )
    all_hours = counts_by_type.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
    )
    count = F.coalesce(F.try_element_at("counts", "slot"), F.lit(0))
    return all_hours.select(
        "violation_type",
        F.lit(list(clock.WEEKDAYS))[F.floor(F.col("slot") / 24)].alias(
            "violation_dayofweek"
        ),
        (F.col("slot") % 24).alias("violation_hour"),
        count.alias(TOTAL),
        (count / F.col("type_total")).alias("share"),
    )


def violation_cube(violations: DataFrame) -> DataFrame:
    """Cube violation and distinct location counts by type, vehicle, severity and day type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1 in the order above.
    Rows are counted once at the finest grain. Each location's counts are then rolled up within its
    partition, so the expanded rows are never shuffled. Weekday and weekend counts stay in separate
    columns until the final step.
    """
    bits = {"violation_type": 8, "vehicle_type": 4, "severity": 2}
    is_weekend = clock.is_weekend("timestamp")
    base_counts = violations.groupBy("location", *bits).agg(
        F.count_if(~is_weekend).alias("weekday"),
        F.count_if(is_weekend).alias("weekend"),
    )
    rolled_up = F.col("rolled_up")
    weekday = F.col("weekday")
    weekend = F.col("weekend")
    masked_dims = {
        name: F.when(rolled_up.bitwiseAND(bits[name]) == 0, F.col(name))
        for name in bits
    }
    per_location = (
        base_counts.repartition("location")
        .withColumn("rolled_up", F.explode(F.lit(list(range(0, 16, 2)))))
        .withColumns(masked_dims)
        .groupBy("location", "rolled_up", *bits)
        .agg(F.sum(weekday).alias("weekday"), F.sum(weekend).alias("weekend"))
    )

    def agg_totals(day_type: str | None, count: Column) -> Column:
        return F.struct(
            F.lit(day_type).alias("day_type"),
            F.sum(count).alias(TOTAL),
            F.count_if(count > 0).alias("location_count"),
        )

    totals = (
        agg_totals("Weekday", weekday),
        agg_totals("Weekend", weekend),
        agg_totals(None, weekday + weekend),
    )
    return (
        per_location.groupBy("rolled_up", *bits)
        .agg(F.array(*totals).alias("days"))
        .select("rolled_up", *bits, F.inline("days"))
        .filter(F.col(TOTAL) > 0)
        .withColumn("rolled_up", rolled_up + F.isnull("day_type").cast("int"))
    )
