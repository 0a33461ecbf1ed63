"""Fit many geographic k-means models in shared passes over the data.

MLlib fits one model per call, so fitting one per type or per k would rescan the points for each.
Here each iteration of Lloyd's algorithm updates all models that have not yet converged. The
centres stay in a DataFrame, so there is no limit on the number or size of groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.centres import nearest_centre
from kerbside.functions.grid import has_finite_point
from kerbside.models.kmeans import MAX_ITERATIONS, CONVERGENCE_TOLERANCE
from kerbside.models.seeding import init_centres
from kerbside.operators.counts import count_by, union_all
from kerbside.operators.skew import join_lookup
from kerbside.schema import POINT_COLUMNS, TOTAL
from kerbside.sources.workspace import checkpoint


def fit_kmeans_per_group(
    violations: DataFrame, group: Column, ks: Sequence[int], *, seed: int = 1
) -> DataFrame:
    """Fit one model per value of the string column ``group`` and per k in ``ks``.

    See `refine_centres` for the output columns.
    """
    valid_df = violations.filter(has_finite_point())
    points = checkpoint(count_by(valid_df, group.alias("group"), *POINT_COLUMNS))
    clusters = refine_centres(points, init_centres(points, ks, seed), max(ks))
    return clusters.filter(F.col("group_violations") >= F.col("k"))


def refine_centres(
    points: DataFrame,
    models: DataFrame,
    max_k: int,
    *,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run Lloyd's algorithm on the ``centres`` of each model (``group``, ``k``) until convergence.

    ``points`` is scanned once per iteration and should be checkpointed. Returns one row per
    cluster, with its centre and ``violation_count``, and its model's ``group_violations`` and
    ``total_cost``. Raises if any model has not converged after ``max_passes`` iterations.
    """
    converged_dfs = []
    active_models = checkpoint(models)
    for _ in range(max_passes):
        state = checkpoint(_run_lloyd_iteration(points, active_models, max_k))
        unconverged_df = state.filter(~F.col("has_settled"))
        converged_dfs.append(state.filter("has_settled"))
        if unconverged_df.isEmpty():
            break
        active_models = unconverged_df.select(
            "group", "k", _next_centres().alias("centres")
        )
    else:
        raise RuntimeError(f"some k-means models did not settle in {max_passes} passes")

    return (
        union_all(converged_dfs)
        .select("group", "k", "group_violations", "total_cost", F.inline("clusters"))
        .select(
            "group",
            F.col("k").cast("int"),
            "prediction",
            *[F.col("centre")[name].alias(f"centre_{name}") for name in POINT_COLUMNS],
            F.col("size").alias("violation_count"),
            "group_violations",
            "total_cost",
        )
    )


def _run_lloyd_iteration(points: DataFrame, models: DataFrame, max_k: int) -> DataFrame:
    """Assign points to centres; return each model's non-empty ``clusters`` and convergence flag."""
    weight = F.col(TOTAL)
    distance = F.col("centre_distance")
    size = F.sum(weight)
    axes = {f"{name}s": F.col("centres")[name] for name in POINT_COLUMNS}
    candidates = [[f"get({axis}, {index})" for axis in axes] for index in range(max_k)]
    centre = {
        name: F.get(axis, "prediction") for name, axis in zip(POINT_COLUMNS, axes)
    }
    shift_to_mean = _point_struct(
        lambda name: F.sum(weight * (F.col(name) - centre[name])) / size
    )
    clusters = (
        join_lookup(points, models.withColumns(axes).drop("centres"), ["group"])
        .withColumns(nearest_centre(POINT_COLUMNS, candidates))
        .groupBy("group", "k", "prediction")
        .agg(
            size.alias("size"),
            F.sum(weight * distance * distance).alias("cost"),
            _point_struct(lambda name: F.first(centre[name])).alias("centre"),
            shift_to_mean.alias("shift"),
            _point_struct(lambda name: F.max_by(name, distance)).alias("farthest"),
        )
    )
    gain = F.sum(F.col("size") * F.hypot("shift.latitude", "shift.longitude") ** 2)
    has_all_clusters = (F.count("*") == F.col("k")) | (F.sum("cost") == 0)
    cluster = F.struct("cost", "prediction", "size", "centre", "shift", "farthest")
    return clusters.groupBy("group", "k").agg(
        F.sort_array(F.collect_list(cluster), asc=False).alias("clusters"),
        F.sum("size").alias("group_violations"),
        F.sum("cost").alias("total_cost"),
        (has_all_clusters & (gain <= CONVERGENCE_TOLERANCE * F.sum("cost"))).alias(
            "has_settled"
        ),
    )


def _next_centres() -> Column:
    """Return the cluster means as the next centres.

    Empty clusters are reinitialised at the farthest points of the highest-cost clusters.
    """
    means = F.transform(
        "clusters",
        lambda c: _point_struct(lambda name: c["centre"][name] + c["shift"][name]),
    )
    return F.slice(F.concat(means, F.col("clusters.farthest")), 1, F.col("k"))


def _point_struct(coordinate_fn: Callable[[str], Column]) -> Column:
    return F.struct(*[coordinate_fn(name).alias(name) for name in POINT_COLUMNS])
