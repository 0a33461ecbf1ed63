"""Geographic clustering of the live feed using streaming k-means with exponential decay."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.functions.centres import nearest_centre
from kerbside.functions.grid import has_valid_point
from kerbside.models.kmeans import fit_kmeans
from kerbside.operators.cleaning import clean
from kerbside.operators.counts import count_by
from kerbside.schema import POINT_COLUMNS, TOTAL
from kerbside.sources.tables import literal_table
from kerbside.streaming.runner import StreamJob

# A centre can be reinitialised once its share of the total weight decays below this threshold.
_MIN_WEIGHT_SHARE = 1e-4


class _Centre(NamedTuple):
    latitude: float
    longitude: float
    weight: float = 0.0


class StreamingKMeans(StreamJob):
    """Streaming k-means over raw records with valid coordinates.

    A record's weight starts at 1 on arrival and halves every ``half_life_days``. Each micro-batch
    updates a centre to the weighted mean of its previous position and its newly assigned records.
    The stored table has one row per centre, with its decayed weight in ``recent_violations``.
    """

    schema = (
        "prediction int, centre_latitude double, centre_longitude double, "
        "recent_violations double, updated_at timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        k: int = 5,
        half_life_days: float = 7.0
    ) -> None:
        super().__init__(spark, folder)
        self._k = k
        self._half_life = half_life_days * clock.DAY

    def prepare(self, source_df: DataFrame) -> DataFrame:
        valid_df = clean(source_df).filter(has_valid_point())
        return valid_df.select(
            *POINT_COLUMNS, F.unix_seconds("received_at").alias("arrival")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Skip replayed batches: updates build on the stored centres and must not be applied twice.
        if batch_id == self.table.batch_count() - 1:
            return
        try:
            super().store(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        as_of = batch_df.agg(F.max("arrival")).first()[0]
        if as_of is None:
            return self.read()
        state_rows = (
            self.read().withColumn("updated_at", F.unix_seconds("updated_at")).collect()
        )
        as_of = max([as_of, *(row["updated_at"] for row in state_rows)])

        decay = F.pow(0.5, (as_of - F.col("arrival")) / self._half_life)
        points_df = count_by(
            batch_df.withColumn(TOTAL, decay).filter(F.col(TOTAL) > 0), *POINT_COLUMNS
        )
        centres = {
            cluster_id: _Centre(
                latitude,
                longitude,
                weight * 0.5 ** ((as_of - updated_at) / self._half_life),
            )
            for cluster_id, latitude, longitude, weight, updated_at in state_rows
        }
        centres = (
            self._revived(centres, points_df) if centres else self._seeded(points_df)
        )

        rows = [
            (cluster_id, *centre, as_of)
            for cluster_id, centre in _update_centres(centres, points_df).items()
        ]
        return literal_table(self.spark, rows, self.schema)

    def merge(self, dfs: list[DataFrame]) -> DataFrame:
        return dfs[-1]

    def _seeded(self, points_df: DataFrame) -> dict[int, _Centre]:
        clusters = fit_kmeans(points_df, POINT_COLUMNS, self._k)
        return {
            cluster_id: _Centre(*cluster.centre)
            for cluster_id, cluster in enumerate(clusters)
        }

    def _revived(
        self, centres: dict[int, _Centre], points_df: DataFrame
    ) -> dict[int, _Centre]:
        """Reinitialise one missing or decayed centre at the point with the highest k-means cost."""
        min_weight = _MIN_WEIGHT_SHARE * sum(
            centre.weight for centre in centres.values()
        )
        free_ids = [
            i
            for i in range(self._k)
            if i not in centres or centres[i].weight < min_weight
        ]
        if not free_ids:
            return centres
        cost = F.col(TOTAL) * F.col("centre_distance") ** 2
        seed_point = (
            _assign_clusters(centres, points_df)
            .filter(cost > 0)
            .orderBy(cost.desc(), *POINT_COLUMNS)
            .first()
        )
        return (
            centres | {free_ids[0]: _Centre(seed_point.latitude, seed_point.longitude)}
            if seed_point
            else centres
        )


def _assign_clusters(centres: dict[int, _Centre], points_df: DataFrame) -> DataFrame:
    nearest = nearest_centre(POINT_COLUMNS, [centre[:2] for centre in centres.values()])
    return points_df.withColumns(
        nearest | {"prediction": F.lit(list(centres))[nearest["prediction"]]}
    )


def _update_centres(
    centres: dict[int, _Centre], points_df: DataFrame
) -> dict[int, _Centre]:
    weighted_sums = [F.sum(F.col(TOTAL) * F.col(name)) for name in POINT_COLUMNS]
    sums_df = (
        _assign_clusters(centres, points_df)
        .groupBy("prediction")
        .agg(*weighted_sums, F.sum(TOTAL))
    )
    updated_centres = dict(centres)
    for (
        cluster_id,
        latitude_sum,
        longitude_sum,
        batch_weight,
    ) in sums_df.collect():  # at most k rows
        latitude, longitude, weight = centres[cluster_id]
        updated_centres[cluster_id] = _Centre(
            (latitude * weight + latitude_sum) / (weight + batch_weight),
            (longitude * weight + longitude_sum) / (weight + batch_weight),
            weight + batch_weight,
        )
    return updated_centres
