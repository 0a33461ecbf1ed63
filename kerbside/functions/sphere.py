"""Distance calculations on a spherical Earth model.

Distance searches use Cartesian *positions*: ``struct<x, y, z>`` in metres. Euclidean distance
between positions increases with great-circle distance, and neither the poles nor the antimeridian
need special handling.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    # For antipodal points, rounding error can push the square root slightly above 1.
    return F.expr(f"{2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def cartesian_position() -> Column:
    """Return a row's Cartesian position, relative to a corner of the Earth's bounding cube."""
    return F.expr(f"""struct(
        {EARTH_RADIUS_M} * (1 + cos(radians(latitude)) * cos(radians(longitude))) AS x,
        {EARTH_RADIUS_M} * (1 + cos(radians(latitude)) * sin(radians(longitude))) AS y,
        {EARTH_RADIUS_M} * (1 + sin(radians(latitude))) AS z)""")


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def euclidean_distance_m(a: str, b: str) -> Column:
    """Return the Euclidean distance between two positions."""
    return _euclidean_norm(f"({a}.{axis} - {b}.{axis})" for axis in AXES)


def min_box_distance_m(min_a: str, max_a: str, min_b: str, max_b: str) -> Column:
    """Return the minimum distance between two bounding boxes, given their min and max corners."""
    return _euclidean_norm(
        f"greatest({min_a}.{axis} - {max_b}.{axis}, {min_b}.{axis} - {max_a}.{axis}, 0)"
        for axis in AXES
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return F.sqrt(
        F.expr(" + ".join(f"{component} * {component}" for component in components))
    )
