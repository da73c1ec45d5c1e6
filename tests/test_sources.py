"""Point-set JSON, the grid store, upserts and synthetic points."""

import os

import pytest

from point_rows import topics
from topicgrid.operators import grid
from topicgrid.sources import  synthetic


def test_synthetic_points_are_seeded_and_partition_free(spark, sf001):
    from topicgrid.sources.tables import read_table
    kw = read_table(spark, sf001, "fake_keywords")
    a = synthetic.generate_fake_points(spark, kw, 5000, "default", 3)
    b = synthetic.generate_fake_points(spark, kw.repartition(5), 5000, "default", 3).repartition(7)
    c = synthetic.generate_fake_points(spark, kw, 5000, "default", 4)
    assert a.count() == 5000 and a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0
    pool = {r.keyword for r in kw.filter("list_name = 'default' AND keyword IS NOT NULL").collect()}
    used = {t.keyword for r in a.collect() for t in r.topics}
    assert used <= pool
    ends = a.filter("lat = 0 OR lat = 100").count() / 5000
    assert 0.0 < ends < 0.03


def test_documents_keep_line_separators(spark):
    """A made-up keyword with U+2028, U+2029 and U+0085 stays whole."""
    import json

    from topicgrid.sources.tile_documents import tile_documents
    keyword = "a\u2028b\u2029c\u0085"
    pair = "struct<keyword:string,weight:double>"
    rows = spark.createDataFrame([("0X0", 0.0, 0.0, 1.0, 1.0, [(keyword, 5.0)], (keyword, 5.0))],
                                 f"key string, x0 double, y0 double, x1 double, y1 double, topics array<{pair}>, main {pair}")
    assert json.loads(tile_documents(rows).first().document)["main"] == [keyword, 5.0]


def test_collected_point_set_holds_points_only(spark, sf0001):
    import glob
    import json

    from topicgrid.plans import jobs
    from topicgrid.plans.workspace import job_folder
    assert jobs.collect_tweet_points(spark, sf0001).columns == ["tweet_id", "lat", "lng", "topics"]
    files = glob.glob(job_folder(spark, "points_json", sf0001).removeprefix("file:") + "/*.json")
    assert {tuple(json.loads(line)) for f in files for line in open(f, encoding="utf-8")} == {("lat", "lng", "topics")}
