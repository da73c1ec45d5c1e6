"""Grid-shaped analyses over tile weights and points.

coarsen      roll a fine grid up into an aligned coarser one
neighborhood leading keyword of each tile's 3 x 3 block
quadtree     adaptive cells: split crowded tiles into quarters
regions      connected areas of tiles sharing a leading keyword
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgrid.functions.numbers import sum_hundredths
from topicgrid.operators.common import stored
from topicgrid.operators.grid import assign_tiles, main_topic, sum_weights
from topicgrid.spec import GridSpec


def coarsen_grid(weights: DataFrame, factor: int) -> DataFrame:
    """cx, cy, keyword, weight: fine tiles (ix, iy) summed into (ix div factor, iy div factor)."""
    if factor < 1:
        raise ValueError("factor must be at least 1")
    coarse = weights.select(
        F.floor(F.col("ix") / factor).cast("int").alias("cx"),
        F.floor(F.col("iy") / factor).cast("int").alias("cy"), "keyword", "weight")
    return coarse.groupBy("cx", "cy", "keyword").agg(sum_hundredths(F.col("weight")).alias("weight"))


def neighborhood_main(weights: DataFrame, spec: GridSpec, radius: int = 1) -> DataFrame:
    """ix, iy, keyword, weight: the heaviest keyword over each tile's (2r+1) x (2r+1) block.

    Every weight row is sent to the tiles whose block contains it (a fixed
    number of offsets), so the block sums are one aggregation.
    """
    offsets = [(dx, dy) for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)]
    shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    spread = weights.select("ix", "iy", "keyword", "weight", F.explode(shifts).alias("o")).select(
        (F.col("ix") + F.col("o.dx")).alias("tx"), (F.col("iy") + F.col("o.dy")).alias("ty"),
        "keyword", "weight")
    spread = spread.filter((F.col("tx") >= 0) & (F.col("tx") < spec.nx)
                           & (F.col("ty") >= 0) & (F.col("ty") < spec.ny))
    block = spread.groupBy("tx", "ty", "keyword").agg(sum_hundredths(F.col("weight")).alias("weight"))
    best = main_topic(block, ["tx", "ty"])
    return best.select(F.col("tx").cast("int").alias("ix"), F.col("ty").cast("int").alias("iy"),
                       "keyword", "weight")


def _descend(v: Column, lo: Column, hi: Column, depth: int) -> Column:
    """Path bits of v after ``depth`` halvings of [lo, hi): bit 1 means the upper half."""
    start = F.struct(lo.alias("lo"), hi.alias("hi"), F.lit(0).cast("long").alias("path"))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        up = v >= mid
        return F.struct(F.when(up, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(up, acc["hi"]).otherwise(mid).alias("hi"),
                        (acc["path"] * 2 + F.when(up, 1).otherwise(0)).alias("path"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), start, step)["path"]


def _cell_bounds(lo: Column, hi: Column, path: Column, level: Column) -> Column:
    """[lo, hi) of the cell reached by following ``path`` (``level`` bits) from [lo, hi)."""
    start = F.struct(lo.alias("lo"), hi.alias("hi"))

    def step(acc, i):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        up = F.call_function("shiftright", path, level - i).bitwiseAND(1) == 1
        return F.struct(F.when(up, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(up, acc["hi"]).otherwise(mid).alias("hi"))

    steps = F.when(level > 0, F.sequence(F.lit(1), level)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, step)


def quadtree_tiles(points: DataFrame, spec: GridSpec, capacity: int = 1000, depth: int = 6) -> DataFrame:
    """level, x0, y0, x1, y1, points of every final non-empty cell of the adaptive grid.

    Each point is pushed down ``depth`` levels once, by the same midpoint
    arithmetic the cells use. Counts are then taken per deepest cell and
    rolled up to every level, so the whole tree is one scan and two small
    aggregations; no level needs another pass over the points. A cell is
    final when its parent was split (parent count above capacity) and it is
    not split itself (count within capacity, or at the depth limit).
    """
    placed = assign_tiles(points.select("lat", "lng"), spec)
    x_lo = (F.lit(spec.X) + F.col("ix") * spec.S).cast("double") / 100.0
    y_lo = (F.lit(spec.Y) + F.col("iy") * spec.S).cast("double") / 100.0
    x_hi = F.least((F.lit(spec.X) + (F.col("ix") + 1) * spec.S).cast("double") / 100.0, F.lit(spec.x1))
    y_hi = F.least((F.lit(spec.Y) + (F.col("iy") + 1) * spec.S).cast("double") / 100.0, F.lit(spec.y1))
    deep = placed.select("ix", "iy", _descend(F.col("lng"), x_lo, x_hi, depth).alias("px"),
                         _descend(F.col("lat"), y_lo, y_hi, depth).alias("py"))
    leaf = deep.groupBy("ix", "iy", "px", "py").agg(F.count("*").alias("n"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")
    cells = leaf.select("*", levels).select(
        "ix", "iy", "level", F.call_function("shiftright", F.col("px"), depth - F.col("level")).alias("cx"),
        F.call_function("shiftright", F.col("py"), depth - F.col("level")).alias("cy"), "n")
    counts = cells.groupBy("ix", "iy", "level", "cx", "cy").agg(F.sum("n").alias("points"))
    parents = counts.select("ix", "iy", (F.col("level") + 1).alias("level"),
                            F.col("cx").alias("pcx"), F.col("cy").alias("pcy"),
                            F.col("points").alias("parent_points"))
    with_parent = counts.withColumn("pcx", F.shiftright("cx", 1)).withColumn("pcy", F.shiftright("cy", 1)).join(
        parents, ["ix", "iy", "level", "pcx", "pcy"], "left")
    final = with_parent.filter(
        ((F.col("level") == 0) | (F.col("parent_points") > capacity))
        & ((F.col("points") <= capacity) | (F.col("level") == depth)))
    bx = _cell_bounds(x_lo, x_hi, F.col("cx"), F.col("level"))
    by = _cell_bounds(y_lo, y_hi, F.col("cy"), F.col("level"))
    return final.select(F.col("level").cast("int").alias("level"), bx["lo"].alias("x0"), by["lo"].alias("y0"),
                        bx["hi"].alias("x1"), by["hi"].alias("y1"), F.col("points").cast("long").alias("points"))


def smallest_connected(links: DataFrame) -> DataFrame:
    """src, label: every node of `links` with the smallest node that links connect it to.

    `links` (src, dst) holds each link in both directions and each node linked
    with itself. Every node merges into the first of its neighbours, until no link
    is left. The nodes come in random order, so each round leaves a fraction of
    them, however long and winding a group is. Then the groups are handed back
    from round to round.
    """
    node = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node"))
    merges, edges = [], stored(links.select(node("src").alias("a"), node("dst").alias("b")))
    while not merges or not edges.isEmpty():
        merges.append(stored(edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))))
        x, y = (merges[-1].select(F.col("a").alias(end), F.col("to").alias(new)).hint("merge") for end, new in ("ax", "by"))
        edges = stored(edges.join(x, "a").join(y, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    groups = merges.pop()
    for merge in reversed(merges):
        later = groups.select(F.col("a").alias("to"), F.col("to").alias("last")).hint("merge")
        groups = stored(merge.join(later, "to", "left").select("a", F.coalesce("last", "to").alias("to")))
    smallest = groups.groupBy("to").agg(F.min("a.node").alias("label"))
    return groups.join(smallest, "to").select(F.col("a.node").alias("src"), "label")


def connected_regions(nodes: DataFrame) -> DataFrame:
    """Label 4-connected tiles that share a keyword: ix, iy, keyword, region_id, region_tiles.

    nodes: ix, iy, keyword (one row per tile). A tile is the node (ix, iy) packed
    into a long, and a region is named by its smallest one.
    """
    pack = (F.col("ix").cast("long") * F.lit(1 << 32) + F.col("iy").cast("long"))
    base = nodes.select("ix", "iy", "keyword", pack.alias("node")).checkpoint(eager=True)
    # Each tile names its own position and its four edge neighbours'; an
    # equi-join on (position, keyword) gives symmetric links plus a self-link,
    # so one aggregation per round takes the minimum over the closed
    # neighbourhood.
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1))])
    wanted = base.select("ix", "iy", "keyword", F.col("node").alias("src"), F.explode(offsets).alias("o")).select(
        (F.col("ix") + F.col("o.dx")).alias("ix"), (F.col("iy") + F.col("o.dy")).alias("iy"), "keyword", "src")
    edges = wanted.join(base, ["ix", "iy", "keyword"]).select("src", F.col("node").alias("dst"))
    labels = smallest_connected(edges).withColumnRenamed("src", "node")
    sizes = labels.groupBy("label").agg(F.count("*").alias("region_tiles"))
    region_id = (F.shiftright("label", 32) * 1000 + F.col("label").bitwiseAND(F.lit((1 << 32) - 1)))
    return (base.join(labels, "node").join(sizes, "label")
            .select("ix", "iy", "keyword", region_id.cast("long").alias("region_id"),
                    F.col("region_tiles").cast("long")))
