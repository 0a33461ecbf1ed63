"""Incremental file discovery, using an anti-join against a table of already ingested files."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources import folders
from kerbside.sources.batch_table import BatchTable
from kerbside.sources.bundles import BundleStore
from kerbside.sources.listing import FILE_LISTING_SCHEMA, listed_files
from kerbside.sources.tables import max_file_age


class IncrementalBundler:
    """Bundles each new file in ``bundles.source`` exactly once.

    Each batch of files is logged before it is copied and gets a completion marker afterwards. If
    the job is interrupted in between, the retry writes the same files to the same bundles.
    """

    def __init__(self, bundles: BundleStore) -> None:
        if not folders.exists(bundles.spark, bundles.source):
            raise FileNotFoundError(f"there is no folder to watch at {bundles.source}")
        self._spark = bundles.spark
        self._bundles = bundles
        schema = f"{FILE_LISTING_SCHEMA}, bundle int, batch int"
        merge = partial(reduce, DataFrame.union)
        self._taken = BatchTable(self._spark, f"{bundles.folder}/taken", schema, merge)

    def take_new(self) -> None:
        """Bundle the files that have arrived since the last call, including across restarts."""
        batch_id = self._taken.batch_count()
        if batch_id:
            self._copy(batch_id - 1)
        with listed_files(self._spark, self._bundles.source) as files_df:
            assigned_df = self._bundles.assign(
                self._untaken(files_df) if batch_id else files_df
            )
            if assigned_df is None:
                return
            self._taken.add(batch_id, assigned_df.withColumn("batch", F.lit(batch_id)))
        self._copy(batch_id)

    def _untaken(self, files_df: DataFrame) -> DataFrame:
        ingested_df = self._taken.read()
        to_milliseconds = (
            self._spark._jvm.org.apache.spark.network.util.JavaUtils.timeStringAsMs
        )
        max_mtime = ingested_df.agg(F.max("modified")).first()[0] or 0
        is_recent = F.col("modified") >= max_mtime - to_milliseconds(
            max_file_age(self._spark)
        )
        # Force a sort-merge join: paths compress so well that Spark would broadcast a huge table.
        recent_ingested_df = ingested_df.filter(is_recent).hint("merge")
        return files_df.filter(is_recent).join(recent_ingested_df, "path", "left_anti")

    def _copy(self, batch_id: int) -> None:
        marker = f"{self._bundles.folder}/taken/_COPIED-{batch_id:08d}"
        file_system, path = folders.resolve_arrow_path(self._spark, marker)
        if not file_system.get_file_info(path).is_file:
            self._bundles.write(
                self._taken.read().filter(F.col("batch") == batch_id), batch_id
            )
            file_system.open_output_stream(path).close()
