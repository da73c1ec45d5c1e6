"""Grid definitions: validation, tile edges and tile indexes.

A grid is a box (x0, y0)-(x1, y1) in degrees cut into square tiles of edge
``size``. x is longitude and y latitude. Origins and sizes are whole
hundredths, so with X = round(100 x0), Y = round(100 y0) and S = round(100 size)
the tile edges are

    ex(k) = (X + k S) / 100      ey(k) = (Y + k S) / 100

computed in doubles. Column ``k`` holds ex(k) <= x < ex(k + 1); the last
column and row are clipped to the box and closed on its outer edge.

Index arithmetic never trusts a plain ``floor((x - x0) / size)`` (0.3 / 0.1 is
2.9999999999999996): the quotient is a guess that is then checked against the
real edges and moved by one where needed.

Every helper accepts plain numbers or Columns, so the same expressions serve
a single grid (folded to literals) and a table of grids (joined per row).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Num = Union[Column, int, float]


def _c(v: Num) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def edge(origin_h: Num, size_h: Num, k: Num) -> Column:
    """ex(k) = (origin_h + k * size_h) / 100 as a double."""
    return (_c(origin_h) + _c(k) * _c(size_h)).cast("double") / F.lit(100.0)


def _guess(v: Column, origin_h: Num, size_h: Num) -> Column:
    return F.floor((v * F.lit(100.0) - _c(origin_h)) / _c(size_h)).cast("long")


def index_floor(v: Column, origin_h: Num, size_h: Num) -> Column:
    """The greatest integer k with ex(k) <= v (v must be finite and bounded)."""
    g = _guess(v, origin_h, size_h)
    return (F.when(v < edge(origin_h, size_h, g), g - 1)
            .when(v >= edge(origin_h, size_h, g + 1), g + 1)
            .otherwise(g))


def index_below(v: Column, origin_h: Num, size_h: Num) -> Column:
    """The greatest integer k with ex(k) < v."""
    g = F.ceil((v * F.lit(100.0) - _c(origin_h)) / _c(size_h)).cast("long") - 1
    return (F.when(v <= edge(origin_h, size_h, g), g - 1)
            .when(v > edge(origin_h, size_h, g + 1), g + 1)
            .otherwise(g))


def tile_count(lo: Num, hi: Num, origin_h: Num, size_h: Num) -> Column:
    """Number of k >= 0 with ex(k) < hi: the tiles along one axis."""
    return (index_below(_c(hi), origin_h, size_h) + 1).cast("int")


def tile_index(v: Column, origin_h: Num, size_h: Num, n: Num) -> Column:
    """Tile index of an in-grid coordinate: the k with ex(k) <= v < ex(k+1), capped to n - 1."""
    return F.least(F.greatest(index_floor(v, origin_h, size_h), F.lit(0)), _c(n) - 1).cast("int")


def hundredths(v: Column) -> Column:
    return F.round(v * F.lit(100.0)).cast("long")


def validate_specs(specs: DataFrame) -> DataFrame:
    """Check every grid definition; usable ones get their tile counts.

    Adds: valid, reason (first failing check: missing, bad_size, empty_box,
    not_hundredths), X, Y, S (hundredths), nx, ny and tiles.
    """
    def off_grid(v: Column) -> Column:
        return F.abs(v * F.lit(100.0) - F.round(v * F.lit(100.0))) > F.lit(1e-9)

    cols = ["x0", "y0", "x1", "y1", "size"]
    missing = F.lit(False)
    for name in cols:
        missing = missing | F.col(name).isNull() | F.isnan(F.col(name))
    reason = (F.when(missing, "missing")
              .when(F.col("size") <= 0, "bad_size")
              .when((F.col("x0") >= F.col("x1")) | (F.col("y0") >= F.col("y1")), "empty_box")
              .when(off_grid(F.col("x0")) | off_grid(F.col("y0")) | off_grid(F.col("size")), "not_hundredths"))
    checked = specs.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    checked = (checked
               .withColumn("X", F.when(ok, hundredths(F.col("x0"))))
               .withColumn("Y", F.when(ok, hundredths(F.col("y0"))))
               .withColumn("S", F.when(ok, hundredths(F.col("size")))))
    checked = (checked
               .withColumn("nx", F.when(ok, tile_count(F.col("x0"), F.col("x1"), F.col("X"), F.col("S"))))
               .withColumn("ny", F.when(ok, tile_count(F.col("y0"), F.col("y1"), F.col("Y"), F.col("S")))))
    return checked.withColumn("tiles", (F.col("nx").cast("long") * F.col("ny").cast("long")))


@dataclass(frozen=True)
class GridSpec:
    """One usable grid definition with its derived integer parameters."""

    grid_id: int
    x0: float
    y0: float
    x1: float
    y1: float
    size: float
    X: int
    Y: int
    S: int
    nx: int
    ny: int

    @staticmethod
    def of(x0: float, y0: float, x1: float, y1: float, size: float, grid_id: int = 0) -> "GridSpec":
        """Validate a definition given as numbers (same rules as ``validate_specs``)."""
        vals = [x0, y0, x1, y1, size]
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            raise ValueError("grid definition has a missing value")
        if size <= 0:
            raise ValueError("grid size must be positive")
        if x0 >= x1 or y0 >= y1:
            raise ValueError("grid box is empty")
        for v in (x0, y0, size):
            if abs(v * 100.0 - _round_half_away(v * 100.0)) > 1e-9:
                raise ValueError("grid origin and size must be whole hundredths")
        X, Y, S = (int(_round_half_away(v * 100.0)) for v in (x0, y0, size))
        return GridSpec(grid_id, x0, y0, x1, y1, size, X, Y, S,
                        _count_below(x1, X, S), _count_below(y1, Y, S))

    @staticmethod
    def from_row(row) -> "GridSpec":
        return GridSpec(int(row["grid_id"]), row["x0"], row["y0"], row["x1"], row["y1"], row["size"],
                        int(row["X"]), int(row["Y"]), int(row["S"]), int(row["nx"]), int(row["ny"]))

    @property
    def tiles(self) -> int:
        return self.nx * self.ny

    def ex(self, k: int) -> float:
        return (self.X + k * self.S) / 100.0

    def ey(self, k: int) -> float:
        return (self.Y + k * self.S) / 100.0

    def same_definition(self, other: "GridSpec") -> bool:
        return (self.X, self.Y, self.S, self.x1, self.y1) == (other.X, other.Y, other.S, other.x1, other.y1)

    def as_dict(self) -> dict:
        return {"grid_id": self.grid_id, "x0": self.x0, "y0": self.y0, "x1": self.x1, "y1": self.y1,
                "size": self.size, "X": self.X, "Y": self.Y, "S": self.S, "nx": self.nx, "ny": self.ny}


def _round_half_away(v: float) -> float:
    return math.floor(abs(v) + 0.5) * (1 if v >= 0 else -1)


def _count_below(hi: float, origin_h: int, size_h: int) -> int:
    g = math.ceil((hi * 100.0 - origin_h) / size_h) - 1
    if (origin_h + g * size_h) / 100.0 >= hi:
        g -= 1
    elif (origin_h + (g + 1) * size_h) / 100.0 < hi:
        g += 1
    return g + 1


def usable_specs(specs: DataFrame) -> DataFrame:
    """Valid grid definitions with their derived columns."""
    return validate_specs(specs).filter(F.col("valid")).select(
        "grid_id", "x0", "y0", "x1", "y1", "size", "X", "Y", "S", "nx", "ny")


def collect_specs(specs: DataFrame) -> list[GridSpec]:
    """All usable grid definitions, for compiling into expressions.

    Definitions are configuration written by people and do not grow with the data.
    """
    return [GridSpec.from_row(r) for r in usable_specs(specs).collect()]


def lookup_spec(specs: DataFrame, grid_id: int) -> GridSpec:
    """The usable definition of one grid, or ValueError when it is missing or unusable."""
    rows = validate_specs(specs.filter(F.col("grid_id") == grid_id)).collect()
    if not rows:
        raise ValueError(f"grid {grid_id} is not defined")
    if len(rows) > 1:
        raise ValueError(f"grid {grid_id} is defined more than once")
    if not rows[0]["valid"]:
        raise ValueError(f"grid {grid_id} is unusable: {rows[0]['reason']}")
    return GridSpec.from_row(rows[0])
