"""Update stored results incrementally, batch by batch, without reprocessing historical data."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.outliers import THREE_SIGMA, OutlierRule
from kerbside.operators import tally
from kerbside.sources.batch_table import BatchTable
from kerbside.sources.results import write_results

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class IncrementalResults:
    """Maintains running counts in ``<folder>/counts`` and five derived results in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._counts = BatchTable(
            spark, f"{folder}/counts", tally.SCHEMA_WITH_CELLS, tally.merge
        )

    def apply(self, batch_id: int, violations: DataFrame) -> bool:
        """Add a batch to the running counts unless already applied; return whether it was new.

        Batch 0 is usually the historical backfill. Applied batches are skipped without being read.
        """
        if batch_id < self._counts.batch_count():
            return False
        self._counts.add(
            batch_id, tally.summarise_violations(violations, with_cells=True)
        )
        return True

    def catch_up(self, batches: Sequence[DataFrame]) -> list[int]:
        """Call `apply` on each batch, starting at id 0, and return the newly applied batch ids."""
        return [
            batch_id
            for batch_id, batch in enumerate(batches)
            if self.apply(batch_id, batch)
        ]

    def publish(
        self, *, top_n: int = 10, rule: OutlierRule = THREE_SIGMA
    ) -> dict[str, DataFrame]:
        """Overwrite the four standard results and the hotspots, then read them back."""
        summary = self._counts.read()
        results = tally.standard_results(summary, top_n)
        results["significant_hotspots"] = tally.hotspot_result(summary, rule)
        return write_results(results, self._folder)


def split_by_arrival(
    deliveries: DataFrame, boundaries: Sequence[dt.datetime]
) -> list[DataFrame]:
    """Split deliveries by ``received_at`` into ``[start, end)`` batches between the boundaries."""
    received_at = F.col("received_at")
    return [
        deliveries.filter((received_at >= start) & (received_at < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def compute_batch_boundaries(deliveries: DataFrame, batches: int) -> list[dt.datetime]:
    """Return boundaries that split a bounded input's ``received_at`` range into equal intervals."""
    span = deliveries.agg(
        F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))
    )
    first, last = span.first()
    if first is None:
        return []
    micros = [
        first + (last + 1 - first) * index // batches for index in range(batches + 1)
    ]
    return [_EPOCH + dt.timedelta(microseconds=boundary) for boundary in micros]
