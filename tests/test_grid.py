"""Grid build: tile edges, placement, sums, main topics, keys and nested rows."""

import math
import random

from pyspark.sql import functions as F

from point_rows import POINT_SCHEMA, topics
from topicgrid.operators import grid
from topicgrid.spec import GridSpec, validate_specs

GOLDEN = GridSpec.of(0.0, 0.0, 2.0, 2.0, 1.0, grid_id=17)

# Hand-worked points: edges, sums, ties, repeats, fractions, outside and null rows.
GOLDEN_POINTS = [
    (0.0, 0.0, topics(("a", 3), ("b", 1))),
    (0.5, 0.5, topics(("a", 2), ("b", 3))),
    (0.5, 1.0, topics(("b", 2), ("c", 2))),
    (2.0, 2.0, topics(("c", 1), ("c", 1))),
    (1.0, 1.5, topics(("d", 0.1), ("d", 0.2))),
    (1.0, 2.00001, topics(("z", 9))),
    (1.5, 0.5, []),
    (0.5, None, topics(("z", 9))),
]


def golden(spark):
    return spark.createDataFrame(GOLDEN_POINTS, POINT_SCHEMA)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_golden_tile_weights(spark):
    got = as_set(grid.tile_topic_weights(golden(spark), GOLDEN))
    assert got == {(0, 0, "a", 5.0), (0, 0, "b", 4.0), (1, 0, "b", 2.0), (1, 0, "c", 2.0),
                   (1, 1, "c", 2.0), (1, 1, "d", 0.3)}


def test_golden_main_topics(spark):
    mains = as_set(grid.tile_main_topic(grid.tile_topic_weights(golden(spark), GOLDEN)))
    assert mains == {(0, 0, "a", 5.0), (1, 0, "b", 2.0), (1, 1, "c", 2.0)}


def test_tile_rows_nest_in_rank_order(spark):
    rows = {(r.ix, r.iy): r for r in grid.tile_rows(grid.tile_topic_weights(golden(spark), GOLDEN), GOLDEN).collect()}
    assert set(rows) == {(0, 0), (1, 0), (1, 1)}
    assert [(t.keyword, t.weight) for t in rows[(1, 0)].topics] == [("b", 2.0), ("c", 2.0)]
    assert rows[(1, 1)].key == "1.0X1.0" and rows[(1, 1)].x1 == 2.0
    assert rows[(0, 0)].main.keyword == "a"


def test_validation_reasons(spark):
    specs = spark.createDataFrame([
        (1, "ok", 9.0, 36.0, 17.0, 48.0, 1.0), (2, "zero", 9.0, 36.0, 17.0, 48.0, 0.0),
        (3, "neg", 9.0, 36.0, 17.0, 48.0, -1.0), (4, "eighth", 9.0, 36.0, 17.0, 48.0, 0.125),
        (5, "inv", 17.0, 48.0, 9.0, 36.0, 1.0), (6, "nan", 9.0, 36.0, 17.0, 48.0, float("nan")),
        (7, "null", 9.0, 36.0, 17.0, 48.0, None), (8, "clip", -12.25, 35.5, -0.5, 44.75, 0.75)],
        "grid_id long, name string, x0 double, y0 double, x1 double, y1 double, size double")
    got = {r.grid_id: (r.valid, r.reason, r.nx, r.ny) for r in validate_specs(specs).collect()}
    assert got[1] == (True, None, 8, 12)
    assert got[2][1] == "bad_size" and got[3][1] == "bad_size"
    assert got[4][1] == "not_hundredths" and got[5][1] == "empty_box"
    assert got[6][1] == "missing" and got[7][1] == "missing"
    assert got[8] == (True, None, 16, 13)


def test_index_matches_explicit_edges(spark):
    """The corrected index agrees with a brute-force search over the real edges."""
    rnd = random.Random(3)
    for size in (0.1, 0.07, 0.25):
        spec = GridSpec.of(-1.5, 0.3, 3.7, 2.9, size)
        xs = [round(rnd.uniform(spec.x0, spec.x1), rnd.choice([2, 5, 8])) for _ in range(400)]
        xs += [spec.ex(k) for k in range(spec.nx)] + [spec.x1]
        rows = [(0.5 + 0 * x, x, []) for x in xs]
        spec_y = GridSpec.of(-1.5, 0.0, 3.7, 2.9, size)
        df = spark.createDataFrame([(spec_y.y0, x, t) for _, x, t in rows], POINT_SCHEMA)
        got = [(r.lng, r.ix) for r in grid.assign_tiles(df, spec_y).collect()]
        for x, ix in got:
            want = max(k for k in range(spec_y.nx) if spec_y.ex(k) <= x)
            assert ix == want, (size, x, ix, want)
        assert len(got) == len(xs)


def test_make_grid_laws(spark):
    specs = spark.createDataFrame([(9, "w", -12.25, 35.5, -0.5, 44.75, 0.75)],
                                  "grid_id long, name string, x0 double, y0 double, x1 double, y1 double, size double")
    tiles = grid.make_grid(specs).collect()
    assert len(tiles) == 16 * 13
    area = sum((t.x1 - t.x0) * (t.y1 - t.y0) for t in tiles)
    assert math.isclose(area, (12.25 - 0.5) * (44.75 - 35.5), rel_tol=1e-9)
    assert max(t.x1 for t in tiles) == -0.5 and max(t.y1 for t in tiles) == 44.75


def test_tile_key_text(spark):
    df = spark.createDataFrame([(10.0, 45.0), (-12.25, 35.5), (9.57, 44.0), (12345678.5, 0.0)], "x double, y double")
    keys = [r.k for r in df.select(grid.tile_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert keys == ["10.0X45.0", "-12.25X35.5", "9.57X44.0", "12345678.5X0.0"]


def test_filter_tile_union_equals_assigned(spark, sf001):
    from topicgrid.sources.tables import read_table
    from topicgrid.spec import lookup_spec
    points = read_table(spark, sf001, "points")
    spec = lookup_spec(read_table(spark, sf001, "grid_specs"), 2)
    assigned = grid.assign_tiles(points, spec).groupBy("ix", "iy").count()
    counts = {(r.ix, r.iy): r["count"] for r in assigned.collect()}
    for (ix, iy) in [(2, 10), (0, 0), (spec.nx - 1, spec.ny - 1)]:
        assert grid.filter_tile(points, spec, ix, iy).count() == counts.get((ix, iy), 0)


def test_build_all_grids_equals_single_builds(spark, sf001):
    from topicgrid.sources.tables import read_table
    from topicgrid.spec import collect_specs
    points = read_table(spark, sf001, "points")
    specs = collect_specs(read_table(spark, sf001, "grid_specs"))
    together = grid.build_all_grids(points, specs)
    for s in specs[:4]:
        one = grid.tile_topic_weights(points, s).withColumn("grid_id", F.lit(s.grid_id).cast("long"))
        part = together.filter(F.col("grid_id") == s.grid_id)
        assert part.exceptAll(one.select(part.columns)).count() == 0
        assert one.select(part.columns).exceptAll(part).count() == 0
