"""Detection of grid cells with unusually high violation counts, overall and per group.

Functions operate on *cell counts*: the two `grid.CELL` columns and ``total_violations``. Cell
labels are formatted as strings only in the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import grid, outliers
from kerbside.functions.grid import CELL, GRID_DECIMALS
from kerbside.functions.outliers import THREE_SIGMA, OutlierRule
from kerbside.operators.counts import count_by
from kerbside.operators.features import time_feature
from kerbside.operators.skew import join_lookup
from kerbside.schema import POINT_COLUMNS, TOTAL
from kerbside.sources.workspace import checkpoint


def cell_counts(
    violations: DataFrame, *keys: Column | str, decimals: int = GRID_DECIMALS
) -> DataFrame:
    """Count violations that have both coordinates, per cell and any additional keys."""
    geolocated = violations.filter(grid.has_point()).withColumns(
        grid.cell_columns(decimals)
    )
    return count_by(geolocated, *keys, *CELL)


def format_cell_counts(cells: DataFrame) -> DataFrame:
    """Select the output columns ``geo_grid_cell`` and ``total_violations``."""
    return cells.select(grid.cell_label(), TOTAL)


def passes_hotspot_rule(
    cells: DataFrame, rule: OutlierRule = THREE_SIGMA, count_col: str = TOTAL
) -> Column:
    """Return whether a row's ``count_col`` is an outlier among the non-null counts in ``cells``.

    The cutoff is a scalar subquery, which reuses the shuffle output of ``cells``.
    """
    return (
        F.col(count_col)
        >= cells.agg(*outliers.moments(count_col)).select(rule.cutoff()).scalar()
    )


def filter_hotspot_cells(
    cells: DataFrame, rule: OutlierRule = THREE_SIGMA, count_col: str = TOTAL
) -> DataFrame:
    """Filter ``cells`` to the rows that satisfy the outlier rule."""
    return cells.filter(passes_hotspot_rule(cells, rule, count_col))


def geo_grid_counts(
    violations: DataFrame, *, decimals: int = GRID_DECIMALS
) -> DataFrame:
    """Count violations per non-empty grid cell."""
    return format_cell_counts(cell_counts(violations, decimals=decimals))


def significant_hotspots(
    violations: DataFrame,
    rule: OutlierRule = THREE_SIGMA,
    *,
    decimals: int = GRID_DECIMALS
) -> DataFrame:
    """Return the cells whose count is an outlier among all non-empty cells."""
    return format_cell_counts(
        filter_hotspot_cells(cell_counts(violations, decimals=decimals), rule)
    )


def cell_statistics(
    cells: DataFrame, *keys: str, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Compute the number of cells, mean, standard deviation, threshold and cutoff per group."""
    return (
        cells.groupBy(*keys)
        .agg(*outliers.moments(TOTAL))
        .select(
            *keys,
            F.col("n").alias("cell_count"),
            outliers.mean().alias("mean_violations"),
            outliers.stddev().alias("stddev_violations"),
            rule.threshold().alias("hotspot_threshold"),
            rule.cutoff().alias("cutoff"),
        )
    )


def with_cutoff(
    cells: DataFrame, time_keys: Sequence[str], rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Add the ``cutoff`` for each cell's time period, as defined by ``time_keys``.

    The cutoffs are broadcast because their number is bounded regardless of input size: there are
    16 day type and time window pairs, and about half a million weeks in all four-digit years.
    """
    cutoffs = cell_statistics(cells, *time_keys, rule=rule).select(*time_keys, "cutoff")
    return cells.join(F.broadcast(cutoffs), list(time_keys))


def is_hotspot() -> Column:
    """Return whether a cell's count is at or above its group's ``cutoff``."""
    return F.col(TOTAL) >= F.col("cutoff")


def hotspot_thresholds(
    violations: DataFrame,
    rule: OutlierRule = THREE_SIGMA,
    *,
    grids: Sequence[int] = range(5)
) -> DataFrame:
    """Compute cell statistics and hotspot totals for each decimal precision in ``grids``."""
    points = count_by(violations.filter(grid.has_point()), *POINT_COLUMNS)
    cell_structs = [
        F.struct(
            F.lit(decimals).alias("grid_decimals"),
            *[
                column.alias(name)
                for name, column in grid.cell_columns(decimals).items()
            ],
        )
        for decimals in grids
    ]
    cells = count_by(
        points.select(F.inline(F.array(*cell_structs)), TOTAL), "grid_decimals", *CELL
    )
    statistics = cell_statistics(cells, "grid_decimals", rule=rule)
    return (
        cells.join(
            F.broadcast(statistics), "grid_decimals"
        )  # Only one row per grid precision
        .groupBy(*statistics.drop("cutoff").columns)
        .agg(
            F.count_if(is_hotspot()).alias("hotspot_count"),
            F.sum(F.when(is_hotspot(), F.col(TOTAL)).otherwise(0)).alias(
                "hotspot_violations"
            ),
        )
    )


def hotspots_by_type(
    violations: DataFrame, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Return the hotspots for each violation type, along with that type's threshold."""
    cells = checkpoint(cell_counts(violations, "violation_type"))
    thresholds = cell_statistics(cells, "violation_type", rule=rule).select(
        "violation_type", "hotspot_threshold", "cutoff"
    )
    hotspot_cells = join_lookup(cells, thresholds, ["violation_type"]).filter(
        is_hotspot()
    )
    return hotspot_cells.select(
        "violation_type", grid.cell_label(), TOTAL, "hotspot_threshold"
    )


def hotspots_by_time_window(
    violations: DataFrame, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Rank hotspots within each day type and 3-hour window. Ties share a rank."""
    time_keys = ["day_type", "time_window_3hr"]
    cells = cell_counts(violations, *map(time_feature, time_keys))
    hotspot_cells = checkpoint(with_cutoff(cells, time_keys, rule).filter(is_hotspot()))

    # Rank distinct counts rather than cells. Counts that sum to n have at most sqrt(2n)
    # distinct values, which bounds the size of each window partition.
    rank_window = Window.partitionBy(*time_keys).orderBy(F.desc(TOTAL))
    rank = (
        (F.sum("count").over(rank_window) - F.col("count") + 1)
        .cast("int")
        .alias("hotspot_rank")
    )
    ranks = (
        hotspot_cells.groupBy(*time_keys, TOTAL).count().select(*time_keys, TOTAL, rank)
    )
    ranked = join_lookup(hotspot_cells, ranks, [*time_keys, TOTAL])
    return ranked.select(*time_keys, grid.cell_label(), TOTAL, "hotspot_rank")


def hotspot_persistence(
    violations: DataFrame, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Return the week count, first and last week, and longest streak of each weekly hotspot."""
    cells = cell_counts(violations, time_feature("week_start"))
    weekly_hotspots = with_cutoff(cells, ["week_start"], rule).filter(is_hotspot())

    # Gaps and islands: subtracting the row number in weeks maps consecutive weeks to the same date.
    row_number = F.row_number().over(Window.partitionBy(*CELL).orderBy("week_start"))
    streaks = (
        weekly_hotspots.withColumn("streak", F.date_sub("week_start", row_number * 7))
        .groupBy(*CELL, "streak")
        .agg(
            F.count("*").alias("weeks"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
        )
    )
    history = streaks.groupBy(*CELL).agg(
        F.sum("weeks").alias("hot_weeks"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
        F.max("weeks").alias("longest_streak"),
    )
    return history.select(grid.cell_label(), *history.drop(*CELL).columns)


def hotspot_changes(
    stored: DataFrame, new: DataFrame, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Classify hotspots as ``lasting`` (both inputs), ``faded`` (stored only) or ``new``."""
    stored_counts = cell_counts(stored).withColumnRenamed(TOTAL, "stored_violations")
    new_counts = cell_counts(new).withColumnRenamed(TOTAL, "new_violations")
    cells = stored_counts.withColumn(
        "was_hot", passes_hotspot_rule(stored_counts, rule, "stored_violations")
    ).join(
        new_counts.withColumn(
            "is_hot", passes_hotspot_rule(new_counts, rule, "new_violations")
        ),
        list(CELL),
        "full",
    )
    was_hotspot = F.col("was_hot")
    is_hotspot_now = F.col("is_hot")
    status = (
        F.when(was_hotspot & is_hotspot_now, "lasting")
        .when(was_hotspot, "faded")
        .otherwise("new")
    )
    return cells.filter(was_hotspot | is_hotspot_now).select(
        grid.cell_label(),
        F.coalesce("stored_violations", F.lit(0)).alias("stored_violations"),
        F.coalesce("new_violations", F.lit(0)).alias("new_violations"),
        status.alias("status"),
    )
