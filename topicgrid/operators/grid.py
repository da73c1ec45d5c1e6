"""Grid build: place points in tiles and sum keyword weights per tile.

The build is one scan of the points: tile indexes are computed from the
position (no range join, no per-tile job), topics are flattened, and a
single aggregation with map-side combining sums each (tile, keyword).
Hot tiles and hot keywords are pre-aggregated in every task before the
shuffle, so a busy city or a bot's hashtags do not land in one reducer
as raw rows.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgrid.functions.numbers import double_text, round2, weight_decimal
from topicgrid.functions.topics import heaviest, ranked, topic
from topicgrid.spec import GridSpec, edge, tile_index, usable_specs, validate_specs

DEFINITION_TYPES = {"grid_id": "bigint", "x0": "double", "y0": "double", "x1": "double", "y1": "double",
                    "X": "bigint", "Y": "bigint", "S": "bigint", "nx": "int", "ny": "int"}


def in_grid(spec: GridSpec, lat: str = "lat", lng: str = "lng") -> Column:
    """True when the position lies in the grid's box, all bounds closed."""
    x, y = F.col(lng), F.col(lat)
    return (x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
            & (x >= F.lit(spec.x0)) & (x <= F.lit(spec.x1))
            & (y >= F.lit(spec.y0)) & (y <= F.lit(spec.y1)))


def tile_ix(spec: GridSpec, lng: str = "lng") -> Column:
    return tile_index(F.col(lng), spec.X, spec.S, spec.nx)


def tile_iy(spec: GridSpec, lat: str = "lat") -> Column:
    return tile_index(F.col(lat), spec.Y, spec.S, spec.ny)


def assign_tiles(points: DataFrame, spec: GridSpec, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Keep the points inside the grid and add their tile (ix, iy).

    A point on an inner edge goes to the tile above or right of it; points
    on the grid's east or north edge go to the last column or row.
    """
    return (points.filter(in_grid(spec, lat, lng))
            .withColumn("ix", tile_ix(spec, lng))
            .withColumn("iy", tile_iy(spec, lat)))


def filter_tile(points: DataFrame, spec: GridSpec, ix: int, iy: int) -> DataFrame:
    """The points of one tile, with its half-open bounds closed on the grid's outer edges."""
    if not (0 <= ix < spec.nx and 0 <= iy < spec.ny):
        raise ValueError(f"tile ({ix}, {iy}) is outside grid {spec.grid_id}")
    x, y = F.col("lng"), F.col("lat")
    x_hi = (x <= F.lit(spec.x1)) if ix == spec.nx - 1 else (x < F.lit(spec.ex(ix + 1)))
    y_hi = (y <= F.lit(spec.y1)) if iy == spec.ny - 1 else (y < F.lit(spec.ey(iy + 1)))
    return points.filter(in_grid(spec) & (x >= F.lit(spec.ex(ix))) & x_hi
                         & (y >= F.lit(spec.ey(iy))) & y_hi)


def topic_entries(df: DataFrame, keep: Sequence[str] = (), topics: str = "topics") -> DataFrame:
    """One row per topic entry with a non-null keyword and weight, plus ``keep`` columns."""
    return (df.select(*keep, F.explode(topics).alias("_t"))
            .select(*keep, F.col("_t.keyword").alias("keyword"), F.col("_t.weight").alias("weight"))
            .filter(F.col("keyword").isNotNull() & F.col("weight").isNotNull()))


def explode_topics(points: DataFrame) -> DataFrame:
    """lat, lng, keyword, weight for every usable topic entry of every point."""
    return topic_entries(points, keep=("lat", "lng"))


def sum_weights(entries: DataFrame, keys: Sequence[str], weight: str = "weight") -> DataFrame:
    """Exact decimal sum of ``weight`` per key, rounded once to 2 decimals."""
    return entries.groupBy(*keys).agg(round2(F.sum(weight_decimal(F.col(weight)))).alias("weight"))


def tile_topic_weights(points: DataFrame, spec: GridSpec) -> DataFrame:
    """ix, iy, keyword, weight: the summed keyword weight of every non-empty tile."""
    placed = assign_tiles(points.select("lat", "lng", "topics"), spec)
    return sum_weights(topic_entries(placed, keep=("ix", "iy")), ["ix", "iy", "keyword"])


def main_topic(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The heaviest keyword per key group, ties to the smaller keyword (code points)."""
    best = weights.groupBy(*keys).agg(heaviest(F.col("keyword"), F.col("weight")).alias("_m"))
    return best.select(*keys, F.col("_m.keyword").alias("keyword"), F.col("_m.weight").alias("weight"))


def tile_main_topic(weights: DataFrame) -> DataFrame:
    """ix, iy, keyword, weight of each tile's heaviest keyword."""
    return main_topic(weights, ["ix", "iy"])


def tile_key(x0: Column, y0: Column) -> Column:
    """Label of a tile: its bottom-left corner as shortest decimal texts, as in '10.0X45.0'."""
    return F.concat(double_text(x0), F.lit("X"), double_text(y0))


def make_grid(specs: DataFrame) -> DataFrame:
    """grid_id, ix, iy, x0, y0, x1, y1 for every tile of every usable grid, empty or not."""
    valid = usable_specs(specs)
    cols = valid.select(
        "grid_id", "X", "Y", "S", "nx", "ny", F.col("x1").alias("gx1"), F.col("y1").alias("gy1"),
        F.explode(F.sequence(F.lit(0), F.col("nx") - 1)).alias("ix"))
    tiles = cols.select("*", F.explode(F.sequence(F.lit(0), F.col("ny") - 1)).alias("iy"))
    return tiles.select(
        "grid_id", F.col("ix").cast("int").alias("ix"), F.col("iy").cast("int").alias("iy"),
        edge(F.col("X"), F.col("S"), F.col("ix")).alias("x0"),
        edge(F.col("Y"), F.col("S"), F.col("iy")).alias("y0"),
        F.least(edge(F.col("X"), F.col("S"), F.col("ix") + 1), F.col("gx1")).alias("x1"),
        F.least(edge(F.col("Y"), F.col("S"), F.col("iy") + 1), F.col("gy1")).alias("y1"))


def spec_tiles(spark, spec: GridSpec) -> DataFrame:
    """The tiles of one grid as a DataFrame (ix, iy, x0, y0, x1, y1)."""
    row = spark.createDataFrame(
        [(spec.grid_id, "", spec.x0, spec.y0, spec.x1, spec.y1, spec.size)],
        "grid_id long, name string, x0 double, y0 double, x1 double, y1 double, size double")
    return make_grid(row).drop("grid_id")


def tile_keys(specs: DataFrame) -> DataFrame:
    """grid_id, ix, iy, key for every tile of every usable grid."""
    return make_grid(specs).select("grid_id", "ix", "iy", tile_key(F.col("x0"), F.col("y0")).alias("key"))


def tile_rows(weights: DataFrame, spec: GridSpec) -> DataFrame:
    """One nested row per non-empty tile: bounds, key, ranked topics and main topic.

    This is a presentation of the long form; the whole vocabulary of a tile
    sits in one array, so keep computing on the long form.
    """
    nested = weights.groupBy("ix", "iy").agg(
        ranked(F.collect_list(topic(F.col("keyword"), F.col("weight")))).alias("topics"))
    x0 = F.lit(spec.X).cast("long") + F.col("ix") * F.lit(spec.S)
    y0 = F.lit(spec.Y).cast("long") + F.col("iy") * F.lit(spec.S)
    return nested.select(
        "ix", "iy",
        tile_key(x0.cast("double") / 100.0, y0.cast("double") / 100.0).alias("key"),
        (x0.cast("double") / 100.0).alias("x0"),
        (y0.cast("double") / 100.0).alias("y0"),
        F.least((x0 + spec.S).cast("double") / 100.0, F.lit(spec.x1)).alias("x1"),
        F.least((y0 + spec.S).cast("double") / 100.0, F.lit(spec.y1)).alias("y1"),
        "topics", F.col("topics")[0].alias("main"))


def place_in_grids(points: DataFrame, specs: Iterable[GridSpec], keep: Sequence[str] = ()) -> DataFrame:
    """grid_id, ix, iy, topics and the columns in ``keep``: every point once for each grid that contains it.

    The definitions are one constant array that each point is exploded over,
    so the generated code is the same for one grid or thousands.
    """
    fields = ("grid_id", "x0", "y0", "x1", "y1", "X", "Y", "S", "nx", "ny")
    grids = [F.struct(*[F.lit(s.as_dict()[name]).cast(DEFINITION_TYPES[name]).alias(name) for name in fields]) for s in specs]
    types = ",".join(f"{name}:{DEFINITION_TYPES[name]}" for name in fields)
    x, y, g = F.col("lng"), F.col("lat"), F.col("g")
    return (points.select("lat", "lng", "topics", *keep).filter(~F.isnan(x) & ~F.isnan(y))
            .select("*", F.explode(F.array(*grids).cast(f"array<struct<{types}>>")).alias("g"))
            .filter(x.between(g["x0"], g["x1"]) & y.between(g["y0"], g["y1"]))
            .select(g["grid_id"].alias("grid_id"), tile_index(x, g["X"], g["S"], g["nx"]).alias("ix"),
                    tile_index(y, g["Y"], g["S"], g["ny"]).alias("iy"), "topics", *keep))


def build_all_grids(points: DataFrame, specs: Sequence[GridSpec]) -> DataFrame:
    """grid_id, ix, iy, keyword, weight for every usable grid, from one read of the points."""
    return sum_weights(topic_entries(place_in_grids(points, specs), keep=("grid_id", "ix", "iy")),
                       ["grid_id", "ix", "iy", "keyword"])


def validate_grid_specs(specs: DataFrame) -> DataFrame:
    """grid_id, valid, reason, nx, ny, tiles for every grid definition."""
    return validate_specs(specs).select("grid_id", "valid", "reason", "nx", "ny", "tiles")
