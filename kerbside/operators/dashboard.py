"""Dashboard data derived from result tables, any of which may be missing."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import weekday_position
from kerbside.operators.counts import union_all
from kerbside.operators.ranking import most_frequent_label, with_running_total
from kerbside.schema import TOTAL

NOT_AVAILABLE = "N/A"

_DISPLAY_ORDER = ("sort_key", "label")


def _count_desc_sort_key(_label: str) -> Column:
    return -F.col(TOTAL)


@dataclass(frozen=True)
class Panel:
    """Display settings for a result: label column, numeric sort key, and bar chart or table."""

    label: str
    sort_key: Callable[[str], Column] = _count_desc_sort_key
    is_chart: bool = True
    label_type: str = "string"

    @property
    def schema(self) -> str:
        """The DDL schema of the panel's result table."""
        return f"{self.label} {self.label_type}, {TOTAL} bigint"


PANELS = {
    "hourly": Panel("violation_hour", sort_key=F.col, label_type="int"),
    "dayofweek": Panel("violation_dayofweek", sort_key=weekday_position),
    "types": Panel("violation_type"),
    "locations": Panel("location"),
    "hotspots": Panel("geo_grid_cell", is_chart=False),
}


def axis_upper_limit(max_value: Column) -> Column:
    """Return a chart's upper axis limit, with padding above the tallest bar."""
    return max_value * 1.1 + 1


def headline(type_counts: DataFrame, top_locations: DataFrame) -> DataFrame:
    """Return one row with the total, most common type and top location (``N/A`` if unknown)."""
    top_location = top_locations.agg(most_frequent_label("location")).scalar()
    return (
        type_counts.agg(
            F.sum(TOTAL).alias(TOTAL),
            most_frequent_label("violation_type").alias("most_common_violation"),
        )
        .withColumn("top_location", top_location)
        .fillna(NOT_AVAILABLE)
    )


def build_panel_rows(results: Mapping[str, DataFrame]) -> DataFrame:
    """Build rows for the given `PANELS`, numbered in display order, with each chart's axis limit.

    Charts have few rows and are numbered with a single window. The hotspot table grows with the
    area covered, so once it spans several partitions it is numbered with a distributed running
    total. The results should be stored tables or checkpoints, whose partition counts are known
    without a scan.
    """
    small_panels, numbered_panels = [], []
    for name, result in results.items():
        if PANELS[name].is_chart or result.rdd.getNumPartitions() <= 1:
            small_panels.append(_to_panel_rows(name, result))
        else:
            table = with_running_total(
                _to_panel_rows(name, result), ["panel"], _DISPLAY_ORDER, F.lit(1)
            )
            numbered_panels.append(
                _select_display_columns(table, F.col("running_total"), F.lit(None))
            )
    if small_panels:
        panel_window = Window.partitionBy("panel")
        position = F.row_number().over(panel_window.orderBy(*_DISPLAY_ORDER))
        is_chart = F.col("panel").isin(
            [name for name in PANELS if PANELS[name].is_chart]
        )
        axis_limit = F.when(is_chart, axis_upper_limit(F.max(TOTAL).over(panel_window)))
        numbered_panels.append(
            _select_display_columns(
                union_all(small_panels).coalesce(1), position, axis_limit
            )
        )
    return union_all(numbered_panels)


def _select_display_columns(
    df: DataFrame, position: Column, axis_limit: Column
) -> DataFrame:
    position = position.cast("int").alias("sort_position")
    axis_limit = axis_limit.cast("double")
    return df.select("panel", "label", position, TOTAL, axis_limit.alias("axis_upper"))


def _to_panel_rows(name: str, result: DataFrame) -> DataFrame:
    panel = PANELS[name]
    return result.select(
        F.lit(name).alias("panel"),
        F.col(panel.label).cast("string").alias("label"),
        panel.sort_key(panel.label).cast("long").alias("sort_key"),
        F.col(TOTAL).cast("long"),
    )
