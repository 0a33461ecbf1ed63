"""A cleaned table that supports upserts by violation id.

Ids are random, so updating in place would rewrite every file of a large table. The table therefore
uses merge-on-read: a merge writes only the latest incoming record per id. These changes are applied
to the base data at read time and periodically compacted into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import versions
from kerbside.schema import CLEANED_SCHEMA, FIELDS
from kerbside.sources.batch_table import BatchTable
from kerbside.sources.workspace import checkpoint


class ViolationStore:
    """Merge-on-read table at ``path`` with the eight fields and each row's ``merge_action``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark, path, f"{CLEANED_SCHEMA}, merge_action string", versions.overlay
        )

    def initialise(self, history: DataFrame) -> None:
        """Load ``history`` as ``kept`` rows, without deduplicating. No-op if the table exists."""
        if self._table.batch_count() == 0:
            self._table.add(
                0, history.select(*FIELDS, F.lit("kept").alias("merge_action"))
            )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert the latest record for each id in the cleaned ``deliveries``.

        Existing files are immutable, so an interrupted merge loses no data and can be retried.
        """
        # With no checkpoint between them, deduplication and the merge-action join share one shuffle.
        delivered = checkpoint(deliveries.select(*FIELDS, "received_at", "record_id"))
        latest = versions.get_latest_deliveries(delivered).select(*FIELDS)
        changes = versions.with_merge_action(latest, self.read(), delivered=delivered)
        self._table.add(self._table.batch_count(), changes)

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self._table.read()
