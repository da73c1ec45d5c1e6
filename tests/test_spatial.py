"""Coarsening, neighbourhoods, the quadtree and connected regions against brute force."""

from collections import defaultdict

from pyspark.sql import functions as F

from topicgrid.operators import grid, spatial
from topicgrid.sources.tables import read_table
from topicgrid.spec import lookup_spec


def test_coarsen_quarter_grid_equals_italy(spark, sf001):
    points = read_table(spark, sf001, "points").filter(
        F.forall("topics", lambda t: t["weight"].isNull() | (F.round(t["weight"], 2) == t["weight"])))
    specs = read_table(spark, sf001, "grid_specs")
    fine = grid.tile_topic_weights(points, lookup_spec(specs, 4))
    coarse = spatial.coarsen_grid(fine, 4).select(F.col("cx").alias("ix"), F.col("cy").alias("iy"), "keyword", "weight")
    italy = grid.tile_topic_weights(points, lookup_spec(specs, 2))
    assert coarse.exceptAll(italy).count() == 0 and italy.exceptAll(coarse).count() == 0


def test_neighbourhood_against_brute_force(spark, sf001):
    spec = lookup_spec(read_table(spark, sf001, "grid_specs"), 2)
    weights = grid.tile_topic_weights(read_table(spark, sf001, "points"), spec)
    tiles = defaultdict(dict)
    for r in weights.collect():
        tiles[(r.ix, r.iy)][r.keyword] = r.weight
    got = {(r.ix, r.iy): (r.keyword, r.weight) for r in spatial.neighborhood_main(weights, spec).collect()}
    for ix in range(spec.nx):
        for iy in range(spec.ny):
            sums = defaultdict(float)
            for i in range(ix - 1, ix + 2):
                for j in range(iy - 1, iy + 2):
                    for k, w in tiles.get((i, j), {}).items():
                        sums[k] += w
            if not sums:
                assert (ix, iy) not in got
                continue
            best = min(sums.items(), key=lambda kv: (-round(kv[1], 2), kv[0]))
            assert got[(ix, iy)][0] == best[0]
            assert abs(got[(ix, iy)][1] - best[1]) < 1e-6


def test_quadtree_laws(spark, sf001):
    points = read_table(spark, sf001, "points")
    spec = lookup_spec(read_table(spark, sf001, "grid_specs"), 2)
    cells = spatial.quadtree_tiles(points, spec, capacity=200, depth=3).collect()
    assert sum(c.points for c in cells) == grid.assign_tiles(points, spec).count()
    assert all(c.points <= 200 or c.level == 3 for c in cells)
    assert any(c.level > 0 for c in cells)
    for a in cells:
        for b in cells:
            if a is not b:
                overlap_x = min(a.x1, b.x1) - max(a.x0, b.x0)
                overlap_y = min(a.y1, b.y1) - max(a.y0, b.y0)
                assert overlap_x <= 0 or overlap_y <= 0


def test_regions_against_flood_fill(spark):
    layout = ["aab", "abb", "cab"]
    rows = [(ix, iy, layout[iy][ix]) for iy in range(3) for ix in range(3)]
    nodes = spark.createDataFrame(rows, "ix int, iy int, keyword string")
    got = {(r.ix, r.iy): (r.region_id, r.region_tiles) for r in spatial.connected_regions(nodes).collect()}
    assert got[(0, 0)] == (0, 3) and got[(1, 0)] == (0, 3) and got[(0, 1)] == (0, 3)
    assert got[(2, 0)] == (1001, 4) and got[(1, 1)] == (1001, 4)
    assert got[(0, 2)] == (2, 1) and got[(1, 2)] == (1002, 1)


def test_long_chains_do_not_swell_the_estimated_size(spark):
    chain = [(k, k + 1) for k in range(60)]
    links = [*chain, *[(b, a) for a, b in chain], *[(k, k) for k in range(61)], (99, 99)]
    labels = spatial.smallest_connected(spark.createDataFrame(links, "src long, dst long"))
    assert {tuple(r) for r in labels.collect()} == {*[(k, 0) for k in range(61)], (99, 99)}
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 63
