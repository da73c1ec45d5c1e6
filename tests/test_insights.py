"""Topics by people, daily changes and local topics on small hand-worked tables."""

from datetime import date, datetime

from topicgrid.operators import insights
from topicgrid.spec import GridSpec

SPEC = GridSpec.of(0.0, 0.0, 2.0, 1.0, 1.0)
TOPICS = "topics array<struct<keyword:string,weight:double>>"


def test_people_outrank_busy_accounts(spark):
    rows = [(0.5, 0.5, 1, i, [("loud", 1.0), ("loud", 1.0)]) for i in range(5)]
    rows += [(0.5, 0.5, u, 10 + u, [("shared", 1.0)]) for u in (2, 3)] * 2 + [(0.5, 9.0, 4, 20, [("away", 1.0)])]
    points = spark.createDataFrame(rows, f"lat double, lng double, user_id long, tweet_id long, {TOPICS}")
    got = {r.keyword: (r.people, r.posts, r["rank"]) for r in insights.tile_topic_people(points, SPEC).collect()}
    assert got == {"shared": (2, 2, 1), "loud": (1, 5, 2)}


def test_trend_covers_the_day_after_and_skips_the_first(spark):
    rows = [(0.5, 0.5, datetime(2024, 1, d, 12), [(k, w)]) for d, k, w in ((1, "a", 1.0), (2, "a", 3.0), (2, "b", 0.1), (4, "b", 0.3))]
    points = spark.createDataFrame(rows, f"lat double, lng double, created_at timestamp, {TOPICS}")
    got = {(r.day, r.keyword): (r.weight, r.previous_weight, r.change) for r in insights.tile_keyword_trend(points, SPEC).collect()}
    assert got == {(date(2024, 1, 2), "a"): (3.0, 1.0, 2.0), (date(2024, 1, 2), "b"): (0.1, 0.0, 0.1),
                   (date(2024, 1, 3), "a"): (0.0, 3.0, -3.0), (date(2024, 1, 3), "b"): (0.0, 0.1, -0.1),
                   (date(2024, 1, 4), "b"): (0.3, 0.0, 0.3)}


def test_local_topics_compare_shares(spark):
    weights = spark.createDataFrame([(0, 0, "common", 5.0), (0, 0, "local", 5.0), (1, 0, "common", 10.0), (1, 0, "small", 4.0)],
                                    "ix int, iy int, keyword string, weight double")
    got = {(r.ix, r.keyword): round(r.ratio, 6) for r in insights.tile_local_topics(weights).collect()}
    assert got == {(0, "common"): 0.8, (0, "local"): 2.4, (1, "common"): round(10 / 14 / (15 / 24), 6)}
