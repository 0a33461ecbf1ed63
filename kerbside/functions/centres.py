"""Nearest-centre assignment for a small set of centres, using native Spark expressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Centre = Sequence[float | str]


def distance(feature_cols: Sequence[str], centre: Centre) -> Column:
    """Return the Euclidean distance from a row's feature columns to a centre.

    Centre coordinates can be numbers or SQL expressions. Using ``hypot`` instead of squaring avoids
    overflow, so very large coordinates still compare correctly.
    """
    centre_exprs = [
        value if isinstance(value, str) else f"double('{value}')" for value in centre
    ]
    deltas = [
        f"abs(`{name}` - {value})"
        for name, value in zip(feature_cols, centre_exprs, strict=True)
    ]
    return F.expr(reduce("hypot({}, {})".format, deltas))


def nearest_centre(
    feature_cols: Sequence[str], centres: Sequence[Centre]
) -> dict[str, Column]:
    """Return the ``prediction`` and ``centre_distance`` columns for ``withColumns``.

    Ties go to the lowest centre index, and a centre with null coordinates is never selected.
    """
    distances = F.array(*[distance(feature_cols, centre) for centre in centres])
    min_distance = F.array_min(distances)
    centre_index = (F.array_position(distances, min_distance) - 1).cast("int")
    return {"prediction": centre_index, "centre_distance": min_distance}
