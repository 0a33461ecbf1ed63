"""Load dashboard data from the stored results. Unreadable results are treated as empty."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import dashboard
from kerbside.operators.tally import top_locations_name
from kerbside.sources.results import load_result, run_concurrently
from kerbside.sources.tables import literal_table


@dataclass(frozen=True)
class Dashboard:
    """Dashboard backed by the result folders of the standard and advanced analyses."""

    spark: SparkSession
    standard_folder: str
    advanced_folder: str
    top_n: int = 10

    def headline(self) -> DataFrame:
        """Return one row with the total violation count, most common type and top location."""
        return dashboard.headline(*self._load("types", "locations"))

    def panels(self) -> DataFrame:
        """Return the rows for the four charts and the hotspot table, numbered in display order."""
        return dashboard.build_panel_rows(
            dict(zip(dashboard.PANELS, self._load(*dashboard.PANELS)))
        )

    def table(self, panel: str) -> DataFrame:
        """Load the result table for ``panel``, or an empty DataFrame if it cannot be read."""
        folder, name = {
            "hourly": (self.standard_folder, "hourly_counts"),
            "dayofweek": (self.standard_folder, "dayofweek_counts"),
            "types": (self.standard_folder, "type_counts"),
            "locations": (self.standard_folder, top_locations_name(self.top_n)),
            "hotspots": (self.advanced_folder, "significant_hotspots"),
        }[panel]
        schema = dashboard.PANELS[panel].schema
        result = load_result(self.spark, folder, name, schema)
        return literal_table(self.spark, [], schema) if result is None else result

    def _load(self, *panels: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark, *[partial(self.table, panel) for panel in panels]
        )
