"""Exact spatial joins and searches that scale near-linearly, even on densely clustered points.

Rows have a ``position`` column (see `kerbside.functions.sphere`). Space is partitioned into cubes,
and rows are equi-joined on the cube id. This is linear as long as one side has few rows per cube.
Dense cubes are never compared pairwise: their rows are aggregated into *bounding boxes*, most boxes
are pruned by their bounds, and only the remaining candidates are subdivided.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.sphere import AXES, min_box_distance_m, euclidean_distance_m
from kerbside.operators.counts import union_all
from kerbside.operators.skew import join_lookup
from kerbside.sources.workspace import checkpoint

# Cubes with more points than this are searched using bounding boxes.
DENSE_THRESHOLD = 64

# Larger cubes mean fewer replicated rows to shuffle but more pairs to test, which is much cheaper.
_CUBE_SIDE_FACTOR = 4

# A power of two, so that smaller cubes nest in larger ones exactly.
_SPLIT_FACTOR = 4


def join_within_distance(
    df: DataFrame, sparse_df: DataFrame, radius_m: float
) -> DataFrame:
    """Join each row to every row of ``sparse_df`` within a Euclidean distance of ``radius_m``.

    The matched row is returned in the struct ``other``. ``sparse_df`` must have a bounded number of
    rows in any cube of side ``radius_m``. ``df`` may be arbitrarily dense.
    """
    side = _CUBE_SIDE_FACTOR * radius_m
    others = sparse_df.select(F.struct("*").alias("other"))
    replicated = _explode_nearby_cubes(
        others, "other.position", "other.position", radius_m, side
    )
    pairs = join_lookup(df.withColumn("cube", _cube_id(side)), replicated, ["cube"])
    return pairs.filter(
        euclidean_distance_m("position", "other.position") <= radius_m
    ).drop("cube")


def find_nearest_candidates(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    tolerance_m: float,
    *,
    crowd: int = DENSE_THRESHOLD,
) -> DataFrame:
    """Pair each point with its nearest-neighbour candidates, returned in the struct ``other``.

    The pairs include every target within ``radius_m`` that is at most ``tolerance_m`` further from
    the point than the nearest one; the caller selects among them. Points must be distinct rows, and
    targets must have distinct positions.
    """
    side = 2 * radius_m
    bucketed = targets.withColumn("box", _cube_id(side))
    dense_boxes = checkpoint(
        _aggregate_bounding_boxes(bucketed, []).filter(F.col("size") > crowd)
    )
    if dense_boxes.isEmpty():
        return join_within_distance(points, targets, radius_m)

    with_size = checkpoint(
        join_lookup(bucketed, dense_boxes.select("box", "size"), ["box"], "left")
    )
    sparse_targets = with_size.filter(F.isnull("size")).select(*targets.columns)
    dense_targets = with_size.filter(F.isnotnull("size")).select(*targets.columns)

    nearby_boxes = _explode_nearby_cubes(dense_boxes, "low", "high", radius_m, side)
    unresolved = join_lookup(
        points.withColumn("cube", _cube_id(side)), nearby_boxes, ["cube"]
    ).select(
        *points.columns, F.lit(radius_m).alias("bound"), F.col("box").alias("parent")
    )
    dense_candidates = _refine_candidate_boxes(
        unresolved, dense_targets, side, tolerance_m
    )
    return union_all(
        [join_within_distance(points, sparse_targets, radius_m), *dense_candidates]
    )


def _refine_candidate_boxes(
    unresolved: DataFrame, targets: DataFrame, side: float, tolerance_m: float
) -> Iterator[DataFrame]:
    """Subdivide boxes that may contain a point's nearest target, yielding those with one target.

    Each row of ``unresolved`` holds a point, an upper ``bound`` on the distance to that target, and
    a ``parent`` box with the given side length.
    """
    point_cols = unresolved.drop("bound", "parent").columns
    is_in_bounds = F.col("gap") <= F.col("bound")
    # The distance to any sampled target is an upper bound on the distance to the nearest one.
    min_distance = F.min(euclidean_distance_m("position", "other.position")).over(
        Window.partitionBy(*point_cols)
    )
    while not unresolved.isEmpty():
        members = targets.select(
            "*", F.struct("*").alias("member"), _cube_id(side).alias("parent")
        )
        side /= _SPLIT_FACTOR
        boxes = _aggregate_bounding_boxes(
            members.withColumn("box", _cube_id(side)), ["parent"], sample="member"
        )
        boxes = checkpoint(boxes.withColumnRenamed("sample", "other"))
        candidates = checkpoint(
            join_lookup(unresolved, boxes, ["parent"])
            .withColumn(
                "gap", min_box_distance_m("position", "position", "low", "high")
            )
            .filter(is_in_bounds)
            .withColumn("bound", F.least("bound", min_distance + tolerance_m))
            .filter(is_in_bounds)
            .select(*point_cols, "bound", F.col("box").alias("parent"), "size", "other")
        )
        yield candidates.filter(F.col("size") == 1).select(*point_cols, "other")
        unresolved = candidates.filter(F.col("size") > 1).drop("size", "other")


def find_adjacent_groups(points: DataFrame, radius_m: float) -> DataFrame:
    """Return group pairs (``source``, ``target``) with points within ``radius_m`` (Euclidean).

    Points have a bigint ``group`` column. Each group must be narrower than the radius, and only a
    bounded number of groups may lie near any position. A pair of boxes is pruned if their bounds
    are further apart than the radius, and confirms that its groups are adjacent if their sample
    points are within it. The remaining pairs are subdivided.
    """
    group_boxes = _aggregate_bounding_boxes(
        points.withColumn("box", F.col("group")), []
    )
    group_boxes = checkpoint(group_boxes.withColumn("position", F.col("sample")))
    pairs = (
        join_within_distance(
            group_boxes.withColumn("one", F.struct("*")), group_boxes, 3 * radius_m
        )
        .withColumns({"source": F.col("one.box"), "target": F.col("other.box")})
        .filter(F.col("source") < F.col("target"))
    )

    edge_keys = ["source", "target"]
    is_candidate = (
        min_box_distance_m("one.low", "one.high", "other.low", "other.high") <= radius_m
    )
    is_adjacent = euclidean_distance_m("one.sample", "other.sample") <= radius_m
    parents = [F.col(f"{end}.box").alias(f"{end}_parent") for end in ("one", "other")]
    edge_dfs = []
    parent = F.col("group")
    side = radius_m
    while True:
        candidates = checkpoint(
            pairs.filter(is_candidate).select(
                *edge_keys, *parents, is_adjacent.alias("sure")
            )
        )
        edge_dfs.append(candidates.filter("sure").select(*edge_keys).distinct())
        unresolved = checkpoint(
            join_lookup(candidates, edge_dfs[-1], edge_keys, "left_anti")
        )
        if unresolved.isEmpty():
            return union_all(edge_dfs)

        # Keep only the points in unresolved boxes for the next iteration.
        parent_ids = F.explode(F.array("one_parent", "other_parent")).alias("parent")
        members = points.withColumn("parent", parent)
        boxes = unresolved.select(parent_ids).distinct()
        points = checkpoint(join_lookup(members, boxes, ["parent"], "left_semi"))

        side /= _SPLIT_FACTOR
        parent = F.xxhash64("group", _cube_id(side))
        children = checkpoint(
            _aggregate_bounding_boxes(points.withColumn("box", parent), ["parent"])
        )
        pairs = _expand_child_pairs(unresolved, children)


def _expand_child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each pair of parent boxes into all pairs (``one``, ``other``) of their children."""
    for end in ("one", "other"):
        join_key = f"{end}_parent"
        child_lookup = children.select(
            F.col("parent").alias(join_key), F.struct("*").alias(end)
        )
        pairs = join_lookup(pairs, child_lookup, [join_key])
    return pairs


def _cube_id(side: float) -> Column:
    """Return the id of the cube containing a row. Hash collisions only add extra comparisons."""
    return F.xxhash64(*[F.expr(f"floor(position.{axis} / {side}D)") for axis in AXES])


def _explode_nearby_cubes(
    df: DataFrame, low: str, high: str, radius_m: float, side: float
) -> DataFrame:
    """Replicate each row for every ``cube`` within ``radius_m`` of its box along all axes."""
    index_cols = [f"_{axis}" for axis in AXES]
    for axis, index_col in zip(AXES, index_cols):
        first = f"floor(({low}.{axis} - {radius_m}D) / {side}D)"
        last = f"floor(({high}.{axis} + {radius_m}D) / {side}D)"
        df = df.withColumn(index_col, F.expr(f"explode(sequence({first}, {last}))"))
    return df.withColumn("cube", F.xxhash64(*index_cols)).drop(*index_cols)


def _aggregate_bounding_boxes(
    df: DataFrame, keys: Sequence[str], sample: str = "position"
) -> DataFrame:
    """Compute the ``size``, ``low`` and ``high`` corners, and a ``sample`` value per ``box``."""
    return df.groupBy(*keys, "box").agg(
        F.count("*").alias("size"),
        F.struct(*[F.min(f"position.{axis}").alias(axis) for axis in AXES]).alias(
            "low"
        ),
        F.struct(*[F.max(f"position.{axis}").alias(axis) for axis in AXES]).alias(
            "high"
        ),
        F.min(sample).alias("sample"),
    )
