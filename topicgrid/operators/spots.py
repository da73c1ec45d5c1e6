"""Dense spots: places where points crowd together, whatever their shape.

Positions are whole steps of 0.00001 degrees, so distances are exact. They lie
in cells so small that all positions of one cell are near each other. A cell
with enough rows is therefore dense as a whole, and all dense positions of a
cell belong to one spot. Only the few positions of thin cells are counted one
by one, and spots are put together from cells, not from positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgrid.functions.numbers import round5_exact
from topicgrid.operators.spatial import smallest_connected

#: How far apart near positions may lie, in steps of 0.00001 degrees.
NEAR = 1_000
#: The side of a cell: its diagonal, 706 steps each way, is just below NEAR.
SIDE = 707
#: Steps along the side of a part of a cell; one position of each part is compared first.
PART = 89
CELL = ["cy", "cx"]
#: Cells whose positions can be near each other, but for the cell itself.
AROUND = [(dy, dx) for dy in range(-2, 3) for dx in range(-2, 3) if 0 < dy * dy + dx * dx < 8]


def _steps(degrees: str) -> Column:
    """A coordinate in steps. Beyond a billion degrees doubles are too coarse, so such a one is near itself only."""
    return F.expr(f"CASE WHEN abs({degrees}) < 1e9D THEN bigint(round({degrees} * 1e5D)) "
                  f"ELSE 1000000000000000 + pmod(xxhash64({degrees}), 100000000000) * 10000 END")


def positions(points: DataFrame) -> DataFrame:
    """lat, lng rounded to 5 decimals, their rows, and their steps and cell."""
    finite = " AND ".join(f"abs({c}) < double('infinity')" for c in ("lat", "lng"))
    rounded = [F.when(round5_exact(F.col(c)) == 0, 0.0).otherwise(round5_exact(F.col(c))).alias(c) for c in ("lat", "lng")]
    return (points.where(finite).select(*rounded).groupBy("lat", "lng").agg(F.count("*").alias("points"))
            .withColumns({"y": _steps("lat"), "x": _steps("lng")})
            .withColumns({"cy": F.floor(F.col("y") / SIDE), "cx": F.floor(F.col("x") / SIDE)}))


def _towards(rows: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Every row once for each offset, with the cell there as ny, nx."""
    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in offsets])
    return rows.withColumn("o", F.explode(steps)).selectExpr("*", "cy + o.dy AS ny", "cx + o.dx AS nx")


def _near(a: DataFrame, b: DataFrame, on: str = "true") -> DataFrame:
    """Rows of a and of b, whose columns get the prefix b_, that are near each other; a names b's cell as ny, nx."""
    b = b.select([F.col(c).alias(f"b_{c}") for c in b.columns])
    return a.join(b, F.expr(f"ny = b_cy AND nx = b_cx AND {on} AND (y - b_y) * (y - b_y) + (x - b_x) * (x - b_x) <= {NEAR * NEAR}"))


def _dense(placed: DataFrame, threshold: int) -> DataFrame:
    """The positions with more than `threshold` rows near them."""
    totals = placed.groupBy(*CELL).agg(F.sum("points").alias("total"))
    placed = placed.join(totals, CELL)
    thin = placed.where(F.col("total") <= threshold)
    # a thin cell has few positions, so each position is compared with few of them, however full its own cell is
    enough = (_near(_towards(thin.select("y", "x", *CELL), [(0, 0), *AROUND]), placed.select("y", "x", "points", *CELL))
              .groupBy("y", "x").agg(F.sum("b_points").alias("around")).where(F.col("around") > threshold).select("y", "x"))
    return placed.where(F.col("total") > threshold).unionByName(thin.join(enough, ["y", "x"], "left_semi")).drop("total")


def _links(dense: DataFrame) -> DataFrame:
    """cy, cx, ny, nx: pairs of cells that hold dense positions near each other, each pair once."""
    ahead = [o for o in AROUND if o > (0, 0)]
    pair = [*CELL, "ny", "nx"]
    samples = (dense.groupBy(*CELL, F.floor(F.col("y") / PART), F.floor(F.col("x") / PART))
               .agg(F.min(F.struct("y", "x")).alias("p")).select(*CELL, "p.*"))
    settled = _near(_towards(samples, ahead), samples).select(*pair).distinct().checkpoint()
    # for the other pairs, only the positions on the sides that face each other can be the nearest
    sides = [dense.groupBy(*CELL, line).agg(pick(across).alias(across)).select(*CELL, "y", "x", F.lit(side).alias("side"))
             for line, across, pick, side in (("y", "x", F.min, "left"), ("y", "x", F.max, "right"),
                                              ("x", "y", F.min, "below"), ("x", "y", F.max, "above"))]
    rim = sides[0].unionByName(sides[1]).unionByName(sides[2]).unionByName(sides[3])
    cells = dense.select(*CELL).distinct()
    facing = F.expr("CASE WHEN o.dx > 0 THEN struct('right' AS side, 'left' AS other) WHEN o.dx < 0 THEN struct('left' AS side, 'right' AS other) "
                    "ELSE struct('above' AS side, 'below' AS other) END")
    unsettled = (_towards(cells, ahead).join(cells.toDF("ny", "nx"), ["ny", "nx"]).join(settled, pair, "left_anti")
                 .withColumn("f", facing).select(*pair, "f.*"))
    found = _near(unsettled.join(rim, [*CELL, "side"]), rim, "other = b_side").select(*pair).distinct()
    return settled.unionByName(found)


def dense_spots(points: DataFrame, threshold: int = 4) -> DataFrame:
    """lat, lng, points, spot_lat, spot_lng, spot_points of every dense position.

    A position is dense if more than `threshold` rows lie within 0.01 degrees of
    it, its own included. Dense positions that near each other form one spot, as
    do all that a chain of them connects. A spot is named by its position with the
    smallest latitude, then longitude. Points without a finite position take no part.
    """
    dense = _dense(positions(points).checkpoint(), threshold).checkpoint()
    cells = dense.groupBy(*CELL).agg(F.min(F.struct("lat", "lng")).alias("first"), F.sum("points").alias("points"))
    links = _links(dense).select(F.struct(*CELL).alias("src"), F.struct(F.col("ny").alias("cy"), F.col("nx").alias("cx")).alias("dst"))
    itself = cells.select(F.struct(*CELL).alias("src"), F.struct(*CELL).alias("dst"))
    labels = smallest_connected(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).unionByName(itself))
    placed = cells.join(labels.select("src.*", "label"), CELL)
    spots = placed.groupBy("label").agg(F.min("first").alias("spot"), F.sum("points").alias("spot_points"))
    named = placed.select(*CELL, "label").join(spots, "label").drop("label")
    return dense.join(named, CELL).select("lat", "lng", "points", F.col("spot.lat").alias("spot_lat"),
                                          F.col("spot.lng").alias("spot_lng"), "spot_points")
