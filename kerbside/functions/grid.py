"""Geographic grid cells, defined by rounding coordinates to a fixed number of decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_DECIMALS = 3
CELL = ("lat_rounded", "long_rounded")

# Within these limits a cell boundary has at most 15 significant digits, so a double can distinguish
# it from every other decimal of that precision.
_MAX_EXACT_DEGREES = 1_000_000
_MAX_EXACT_DECIMALS = 8


def has_point() -> Column:
    """Return whether both coordinates are non-null. NaN and infinities count as non-null."""
    return F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")


def has_finite_point() -> Column:
    """Return whether both coordinates are finite. NaN fails as Spark sorts it above infinity."""
    return F.expr(
        "abs(latitude) < double('Infinity') AND abs(longitude) < double('Infinity')"
    )


def has_valid_point() -> Column:
    """Return whether latitude and longitude are within their valid ranges."""
    return F.expr(
        "latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180"
    )


def grid_index(coord_col: str, decimals: int = GRID_DECIMALS) -> Column:
    """Return the signed cell index of a valid coordinate, rounding ties away from zero.

    Ties are defined by the coordinate's shortest decimal representation, e.g. -8.1235. Comparing
    with the double nearest to the cell boundary detects them exactly, without string conversion.
    """
    floor_index = f"floor(abs({coord_col}) * 1e{decimals})"
    boundary = f"({floor_index} + 0.5D) / 1e{decimals}"
    return F.expr(
        f"({floor_index} + int(abs({coord_col}) >= {boundary})) * if({coord_col} < 0, -1, 1)"
    )


def snap_to_grid(coord_col: str, decimals: int = GRID_DECIMALS) -> Column:
    """Round like ``F.round``, avoiding its expensive decimal conversion for typical coordinates."""
    fallback = F.round(coord_col, decimals)
    if not 0 <= decimals <= _MAX_EXACT_DECIMALS:
        return fallback
    in_exact_range = F.expr(f"abs({coord_col}) < {_MAX_EXACT_DEGREES}")
    return F.when(
        in_exact_range, grid_index(coord_col, decimals) / 10**decimals
    ).otherwise(fallback)


def cell_columns(decimals: int = GRID_DECIMALS) -> dict[str, Column]:
    """Return the two `CELL` columns for ``withColumns``."""
    return {
        "lat_rounded": snap_to_grid("latitude", decimals),
        "long_rounded": snap_to_grid("longitude", decimals),
    }


def cell_label(
    latitude: Column | str = CELL[0], longitude: Column | str = CELL[1]
) -> Column:
    """Format a cell label such as ``12.3_-4.567``. Expensive, so apply it after aggregation."""
    return F.concat(latitude, F.lit("_"), longitude).alias("geo_grid_cell")
