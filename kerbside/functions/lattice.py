"""Bit-packing of 2D or 3D integer coordinates into a sortable 64-bit id."""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lattice:
    """Id encoding for nodes with coordinates in ``[0, 2 ** bits)``.

    Ids sort lexicographically by coordinate, and a neighbour's id is the node's id plus a constant
    offset.
    """

    dimensions: int

    @property
    def bits(self) -> int:
        """Number of bits per coordinate."""
        return 63 // self.dimensions

    def node(self, *coordinates: Column) -> Column:
        """Pack bigint coordinates into a node id."""
        return reduce(add, map(F.shiftleft, coordinates, self._shifts))

    def coordinates(self, node_id: Column) -> list[Column]:
        """Unpack a node id into its coordinates. Inverse of `node`."""
        return [
            F.shiftright(node_id, shift).bitwiseAND(2**self.bits - 1)
            for shift in self._shifts
        ]

    def offset(self, *steps: int) -> int:
        """Return the id offset for moving the given number of steps along each axis."""
        return sum(
            step << shift for step, shift in zip(steps, self._shifts, strict=True)
        )

    def tile(self, node_id: Column, tile_bits: int) -> Column:
        """Return the id of the tile of width ``2 ** tile_bits`` that contains the node."""
        tile_mask = self.offset(*[2**tile_bits - 1] * self.dimensions)
        return node_id.bitwiseOR(tile_mask)

    @property
    def _shifts(self) -> list[int]:
        return [self.bits * axis for axis in reversed(range(self.dimensions))]
