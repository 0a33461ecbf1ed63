"""Temporal and spatial features used to group violations."""

from pyspark.sql import Column, DataFrame

from kerbside.functions import clock, grid

_TIME_FEATURES = {
    "violation_hour": clock.hour_of_day,
    "violation_dayofweek": clock.weekday_label,
    "time_window_3hr": clock.window_label,
    "day_type": clock.day_type,
    "violation_date": clock.date_of,
    "week_start": clock.week_start,
}


def time_feature(name: str) -> Column:
    """Derive the given feature from ``timestamp`` and alias it as ``name``."""
    return _TIME_FEATURES[name]("timestamp").alias(name)


def with_features(
    violations: DataFrame, *, decimals: int = grid.GRID_DECIMALS
) -> DataFrame:
    """Add hour, weekday, 3-hour window, day type, rounded coordinates and grid cell columns."""
    feature_names = (
        "violation_hour",
        "violation_dayofweek",
        "time_window_3hr",
        "day_type",
    )
    with_time_features = violations.select("*", *map(time_feature, feature_names))
    return with_time_features.withColumns(grid.cell_columns(decimals)).select(
        "*", grid.cell_label()
    )
