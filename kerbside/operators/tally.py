"""An additive summary table from which the standard results and the hotspots are derived.

A summary (tally) is computed in a single pass and holds three grouping sets, or *facets*: counts by
type and hour of the week, by location, and by grid cell. Summaries of different batches are merged
by summing their counts, so results can be updated incrementally without rereading earlier records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock, grid
from kerbside.functions.outliers import THREE_SIGMA, OutlierRule
from kerbside.operators import counts, hotspots
from kerbside.operators.ranking import count_desc_order
from kerbside.schema import TOTAL

_FACET_KEYS = {
    "rhythm": ("violation_type", "timestamp"),
    "location": ("location",),
    "cell": grid.CELL,
}

STANDARD_SCHEMA = f"facet string, violation_type string, timestamp timestamp, location string, {TOTAL} bigint"
SCHEMA_WITH_CELLS = f"{STANDARD_SCHEMA}, lat_rounded double, long_rounded double"


def summarise_violations(
    violations: DataFrame, *, with_cells: bool = False
) -> DataFrame:
    """Count violations for each facet. The cell facet, by far the largest, is opt-in."""
    df = violations.withColumn("timestamp", clock.hour_of_week("timestamp"))
    facets = dict(_FACET_KEYS)
    if with_cells:
        df = df.withColumns(grid.cell_columns())
    else:
        del facets["cell"]
    keys = [key for facet_keys in facets.values() for key in facet_keys]
    facet = F.coalesce(
        *[F.when(F.grouping(facets[name][0]) == 0, name) for name in facets]
    )
    return df.groupingSets(
        [list(facet_keys) for facet_keys in facets.values()], *keys
    ).agg(facet.alias("facet"), F.count("*").alias(TOTAL))


def merge(tallies: Sequence[DataFrame]) -> DataFrame:
    """Merge several summaries into one by summing their counts."""
    return counts.merge_counts(
        tallies, [name for name in tallies[0].columns if name != TOTAL]
    )


def standard_results(summary: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """Return the four standard result tables by name, each sorted in its output order."""
    type_hour_counts = _select_facet(summary, "rhythm")
    hourly = counts.hourly_counts(type_hour_counts).coalesce(1)  # at most 24 rows
    return {
        "hourly_counts": hourly.sortWithinPartitions("violation_hour"),
        "dayofweek_counts": counts.dayofweek_counts(type_hour_counts),
        "type_counts": counts.type_counts(type_hour_counts).orderBy(
            *count_desc_order("violation_type")
        ),
        top_locations_name(top_n): counts.top_locations(
            _select_facet(summary, "location"), top_n
        ),
    }


def top_locations_name(top_n: int) -> str:
    """Return the name of the result table for the ``top_n`` locations by violation count."""
    return f"top_{top_n}_locations"


def hotspot_result(summary: DataFrame, rule: OutlierRule = THREE_SIGMA) -> DataFrame:
    """Return hotspots by descending count. The summary must include the cell facet."""
    cells = _select_facet(summary, "cell").filter(
        F.isnotnull("lat_rounded") & F.isnotnull("long_rounded")
    )
    hotspot_cells = hotspots.format_cell_counts(
        hotspots.filter_hotspot_cells(cells, rule)
    )
    return hotspot_cells.orderBy(*count_desc_order("geo_grid_cell"))


def _select_facet(summary: DataFrame, name: str) -> DataFrame:
    return summary.filter(F.col("facet") == name).select(*_FACET_KEYS[name], TOTAL)
