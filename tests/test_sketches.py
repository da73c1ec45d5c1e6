"""Approximate answers checked against exact ones over the same tables."""

from pyspark.sql import functions as F

from topicgrid.operators import grid, sketches
from topicgrid.operators.points import keyword_totals, tile_point_counts
from topicgrid.sources.tables import read_table
from topicgrid.spec import lookup_spec


def _inputs(spark, d):
    return read_table(spark, d, "points"), lookup_spec(read_table(spark, d, "grid_specs"), 2)


def test_distinct_keywords_within_ten_percent(spark, sf001):
    points, spec = _inputs(spark, sf001)
    entries = sketches.tile_entries(grid.assign_tiles(points, spec))
    exact = entries.groupBy("ix", "iy").agg(F.countDistinct("keyword").alias("n"))
    est = sketches.approx_tile_distinct_keywords(entries)
    rows = exact.join(est, ["ix", "iy"], "full").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r.distinct_estimate - r.n) <= 0.1 * r.n
        if r.n == 1:
            assert r.distinct_estimate == 1.0


def test_heavy_keywords_guarantees(spark, sf001):
    points, _ = _inputs(spark, sf001)
    entries = grid.topic_entries(points.repartition(6))
    exact = {r.keyword: r.weight for r in keyword_totals(points).collect()}
    total = sum(exact.values())
    got = {r.keyword: r.weight_estimate for r in sketches.heavy_keywords(entries).collect()}
    for k, w in exact.items():
        if w >= 0.01 * total:
            assert k in got
        if w < 0.005 * total:
            assert k not in got
    for k, e in got.items():
        assert abs(e - exact[k]) <= 0.005 * total


def test_count_min_never_underestimates(spark, sf001):
    points, _ = _inputs(spark, sf001)
    exact = {r.keyword: r.weight for r in keyword_totals(points).collect()}
    total = sum(exact.values())
    est = {r.keyword: r.weight_estimate for r in sketches.count_min_totals(grid.topic_entries(points)).collect()}
    assert set(est) == set(exact)
    assert all(est[k] >= exact[k] for k in exact)
    close = sum(1 for k in exact if est[k] <= exact[k] + 0.001 * total)
    assert close >= 0.99 * len(exact)


def test_load_quantiles_rank_error(spark, sf001):
    points, _ = _inputs(spark, sf001)
    spec = lookup_spec(read_table(spark, sf001, "grid_specs"), 5)
    counts = tile_point_counts(points, spec)
    values = sorted(r.points for r in counts.collect())
    n = len(values)
    q = sketches.load_quantiles(counts).first()
    for target, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target * n) for r in ranks) <= 0.01 * n + 1
    assert q.p50 <= q.p90 <= q.p99


def test_sample_is_the_same_for_any_partitions_and_folder(spark, sf001, scratch):
    points = read_table(spark, sf001, "points")
    points.repartition(9).write.parquet(f"{scratch}/copy")
    a = sketches.bernoulli_sample(points, 0.1, 5)
    b = sketches.bernoulli_sample(spark.read.parquet(f"{scratch}/copy"), 0.1, 5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert 0.08 < a.count() / points.count() < 0.12


def test_equal_rows_are_drawn_separately(spark):
    rows = spark.range(20_000).selectExpr("1.0D AS lat", "CAST(NULL AS DOUBLE) AS lng")
    assert 1_700 < sketches.bernoulli_sample(rows, 0.1, 5).count() < 2_300
