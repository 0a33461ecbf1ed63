"""k-means++ initialisation for many models at once, sampling from all points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.centres import nearest_centre
from kerbside.operators.skew import join_lookup
from kerbside.schema import POINT_COLUMNS, TOTAL
from kerbside.sources.workspace import checkpoint


def init_centres(points: DataFrame, ks: Sequence[int], seed: int) -> DataFrame:
    """Return one row per ``group`` (a string) and ``k``, with up to k initial ``centres``.

    Each pass over ``points``, which should be checkpointed, samples one more centre per group. A
    point's probability is proportional to its count times its squared distance to the nearest
    existing centre. Each model uses the first k centres of its group.
    """
    sampled = checkpoint(
        points.groupBy("group").agg(
            F.array(_sample_weighted_point(F.lit(1), seed)).alias("centres")
        )
    )
    for num_centres in range(1, max(ks)):
        centre_exprs = [
            [f"get(centres, {index}).{name}" for name in POINT_COLUMNS]
            for index in range(num_centres)
        ]
        distance = nearest_centre(POINT_COLUMNS, centre_exprs)["centre_distance"]
        centres = F.array_append(
            F.first("centres"), _sample_weighted_point(distance, seed + num_centres)
        )
        sampled = checkpoint(
            join_lookup(points, sampled, ["group"])
            .groupBy("group")
            .agg(F.array_compact(centres).alias("centres"))
        )
    models = sampled.withColumn("k", F.explode(F.lit(list(ks))))
    return models.withColumn("centres", F.slice("centres", 1, F.col("k")))


def _sample_weighted_point(distance: Column, seed: int) -> Column:
    """Aggregate to one point by weighted sampling with exponential keys.

    Returns null if all distances are 0. The keys are derived from hashes, so the result does not
    depend on row order or partitioning.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*POINT_COLUMNS, F.lit(seed)), 12) + 0.5
    ) / 2**52
    log_key = F.log(-F.log(uniform)) - F.log(TOTAL) - 2 * F.log(distance)
    return F.min_by(F.struct(*POINT_COLUMNS), log_key)
