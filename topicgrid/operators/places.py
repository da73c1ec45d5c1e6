"""Points inside the outlines of places.

Outlines and points meet in square cells. A cell that no edge of an outline
enters lies inside it or outside as a whole, so its points count by their sums.
Only points in cells on a border are tested one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgrid.functions.numbers import WEIGHT_DECIMAL, round2, weight_decimal
from topicgrid.functions.topics import heaviest

#: Degrees along the side of a cell.
CELL = 0.25


def outlines(tweets: DataFrame) -> DataFrame:
    """place_id and ring, an array of (x, y), for every distinct usable outline of a place."""
    ring = F.get(F.col("place.bounding_box.coordinates"), F.lit(0))
    corners = F.transform(ring, lambda v: F.struct(F.get(v, F.lit(0)).alias("x"), F.get(v, F.lit(1)).alias("y")))
    usable = (F.size("ring") >= 3) & F.forall("ring", lambda v: v["x"].isNotNull() & v["y"].isNotNull() & ~F.isnan(v["x"]) & ~F.isnan(v["y"]))
    return (tweets.select(F.col("place.id").alias("place_id"), corners.alias("ring"))
            .where(F.col("place_id").isNotNull() & usable).distinct())


#: Edges of a ring from each corner to the next, and from the last to the first.
_EDGES = "transform(sequence(0, size(ring) - 1), i -> struct(ring[i] AS a, ring[(i + 1) % size(ring)] AS b))"


def _inside(x: str, y: str) -> str:
    """Whether (x, y) lies inside the edges (even-odd) or on one of them, to within 1e-10 degrees of a slanted one."""
    between = "{v} BETWEEN least(e.a.{c}, e.b.{c}) AND greatest(e.a.{c}, e.b.{c})"
    turn = f"((e.b.x - e.a.x) * ({y} - e.a.y) - (e.b.y - e.a.y) * ({x} - e.a.x))"
    on = (f"exists(edges, e -> {between.format(v=x, c='x')} AND {between.format(v=y, c='y')} AND "
          f"abs({turn}) <= 1e-10 * greatest(abs(e.b.x - e.a.x), abs(e.b.y - e.a.y)))")
    crossed = (f"size(filter(edges, e -> (e.a.y > {y}) != (e.b.y > {y}) AND "
               f"{x} < e.a.x + ({y} - e.a.y) * (e.b.x - e.a.x) / (e.b.y - e.a.y)))")
    return f"({on} OR {crossed} % 2 = 1)"


def points_in_places(points: DataFrame, tweets: DataFrame) -> DataFrame:
    """place_id, points, keyword, weight: the points inside each place with an outline, and their heaviest keyword."""
    span = lambda c: (f"explode(sequence(floor(array_min(ring.{c}) / {CELL}), floor(array_max(ring.{c}) / {CELL}))) AS c{c}")
    # an edge that a cell's box meets may enter the cell
    entered = (f"exists(edges, e -> greatest(e.a.x, e.b.x) >= cx * {CELL} AND least(e.a.x, e.b.x) <= (cx + 1) * {CELL} AND "
               f"greatest(e.a.y, e.b.y) >= cy * {CELL} AND least(e.a.y, e.b.y) <= (cy + 1) * {CELL})")
    rings = outlines(tweets).checkpoint()
    cells = (rings.selectExpr("place_id", "ring", f"{_EDGES} AS edges", span("x")).selectExpr("*", span("y"))
             .withColumn("border", F.expr(entered))
             .where(F.expr(f"border OR {_inside(f'((cx + 0.5D) * {CELL})', f'((cy + 0.5D) * {CELL})')}"))
             .groupBy("place_id", "cx", "cy").agg(F.bool_and("border").alias("border"), F.collect_list("edges").alias("all_edges")).checkpoint())
    placed = (points.where("NOT (isnan(lat) OR isnan(lng))").selectExpr(
        "monotonically_increasing_id() AS point", "lng", "lat", "topics", f"floor(lng / {CELL}) AS cx", f"floor(lat / {CELL}) AS cy").checkpoint())

    def sums(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
        entries = rows.select(*keys, F.explode("topics").alias("t")).where("t.keyword IS NOT NULL AND t.weight IS NOT NULL")
        return (rows.groupBy(*keys).agg(F.count("*").alias("points")),
                entries.groupBy(*keys, F.col("t.keyword").alias("keyword")).agg(F.sum(weight_decimal(F.col("t.weight"))).alias("w")))

    whole = cells.where("NOT border").select("place_id", "cx", "cy")
    tested = (placed.join(cells.where("border").drop("border"), ["cx", "cy"])
              .where(F.expr(f"exists(all_edges, edges -> {_inside('lng', 'lat')})")))
    parts = [[whole.join(s, ["cx", "cy"]).drop("cx", "cy") for s in sums(placed, "cx", "cy")], sums(tested, "place_id")]
    counts, weights = (a.unionByName(b) for a, b in zip(*parts, strict=True))
    main = (weights.groupBy("place_id", "keyword").agg(round2(F.sum("w").cast(WEIGHT_DECIMAL)).alias("weight"))
            .groupBy("place_id").agg(heaviest(F.col("keyword"), F.col("weight")).alias("m")))
    return (rings.select("place_id").distinct().join(counts.groupBy("place_id").agg(F.sum("points").alias("points")), "place_id", "left")
            .join(main, "place_id", "left").select("place_id", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                                                   F.col("m.keyword").alias("keyword"), F.col("m.weight").alias("weight")))
