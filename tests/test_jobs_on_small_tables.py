"""Whole jobs over a folder of small made-up tables, with results worked out by hand.

On the italy grid (id 2) the points give tile (1, 9) a 5, b 1, c 1; tile (2, 10) b 5, c 1;
tile (3, 4) a, d, e, f 1 each. The small grid (id 1) holds z 1 in its first tile.
"""

import tempfile
from collections import Counter
from datetime import datetime

import pytest
from point_rows import POINT_SCHEMA, topics

from topicgrid.plans import analyses, jobs
from topicgrid.plans.workspace import job_folder
from topicgrid.schemas import AREA_REQUESTS, FAKE_KEYWORDS, GRID_SPECS, TWEETS

POINTS = [(45.5, 10.5, topics(("a", 3), ("b", 1))), (45.6, 10.6, topics(("a", 2), ("c", 1))), (46.5, 11.5, topics(("b", 5), ("c", 1))),
          (40.5, 12.5, topics(("a", 1), ("f", 1), ("e", 1), ("d", 1))), (0.2, 0.2, topics(("z", 1))), (None, 10.5, topics(("a", 50))),
          (45.5, 10.5, None), (45.5, 10.5, []), (40.5, 12.5, [(None, 1.0)])]
REQUESTS = [(1, None, 2, "10", "45", "12", "47"), (2, None, 2, "12", "40", "13", "41"), (3, None, 2, "9", "36", "10", "37"),
            (4, None, 2, "abc", "36", "10", "37"), (5, None, 2, "10", "36", "9", "37"), (6, None, 1, "0", "0", "1", "1"), (7, None, 99, "0", "0", "1", "1")]


def post(tweet_id, minute, lng, lat, *tags):
    at = datetime(2024, 5, 1, 10 + minute // 60, minute % 60, 59)
    return (tweet_id, at, datetime(2024, 5, 3), 1, "u", None, "", ([(t,) for t in tags], None, None), ("Point", [lng, lat]), None)


POSTS = [post(1, 5, 10.5, 45.5, "a", "b"), post(2, 59, 11.5, 46.5, "b"), post(2, 59, 11.5, 46.5, "b"), post(3, 60, 10.5, 45.5, "d", "c"),
         post(4, 10, 14.5, 40.5, "zz"), post(5, 10, 100.0, 10.0, "far")]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    grids = [(1, "small", 0.0, 0.0, 1.0, 1.0, 0.5), (2, "italy", 9.0, 36.0, 17.0, 48.0, 1.0), (3, "no size", 0.0, 0.0, 1.0, 1.0, None)]
    words = [(1, "default", "one"), (2, "default", "two"), (3, "other", "three"), (4, "default", None)]
    for name, rows, schema in (("points", POINTS, POINT_SCHEMA), ("area_requests", REQUESTS, AREA_REQUESTS), ("tweets", POSTS, TWEETS),
                               ("grid_specs", grids, GRID_SPECS), ("fake_keywords", words, FAKE_KEYWORDS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tiles_and_main_topics_of_requested_boxes(spark, tables):
    assert rows(jobs.area_tiles(spark, tables)) == [
        (1, 1, 9, "a", 5.0), (1, 1, 9, "b", 1.0), (1, 1, 9, "c", 1.0), (1, 2, 10, "b", 5.0), (1, 2, 10, "c", 1.0),
        *[(2, 3, 4, k, 1.0) for k in "adef"], (6, 0, 0, "z", 1.0)]
    assert rows(jobs.area_main_topic(spark, tables)) == [(1, "b", 6.0), (2, "a", 1.0), (6, "z", 1.0)]


def test_every_request_has_one_outcome(spark, tables):
    assert rows(jobs.request_outcome_counts(spark, tables)) == [
        (1, "below_threshold", 1), *[(2, o, 1) for o in ("bad_bounds", "below_threshold", "empty", "inverted", "ranked")], (99, "bad_grid", 1)]


def test_answers_from_the_store_cover_its_own_grid(spark, tables):
    answers = {r.request_id: (r.status, r.main_keyword, r.topics and [tuple(t) for t in r.topics]) for r in jobs.query_stored_grid(spark, tables).collect()}
    assert answers[1] == ("ok", "b", [("b", 6.0), ("a", 5.0)]) and answers[2] == ("ok", "a", []) and answers[3][:2] == ("ok", None)
    assert answers[4][0] == "bad_bounds" and answers[5][0] == "inverted" and len(answers) == 5


def test_unusable_points_go_to_quarantine(spark, tables):
    assert Counter(r.status for r in jobs.clean_points(spark, tables).collect()) == {"ok": 5, "no_position": 1, "no_topics": 2, "bad_topic": 1}
    path = job_folder(spark, "clean_points", tables)
    assert spark.read.parquet(f"{path}/clean").count() == 5 and "status" in spark.read.parquet(f"{path}/quarantine").columns
    assert spark.read.parquet(f"{path}/quarantine").count() == 4


def test_coverage_counts_points_and_tiles(spark, tables):
    assert rows(jobs.grid_coverage_report(spark, tables)) == [(1, 9, 1, 8, 4, 1, 1, 1), (2, 9, 7, 2, 96, 3, 3, 9)]


def test_lists_end_at_k_and_settle_ties(spark, tables):
    assert rows(jobs.top_keywords_per_tile(spark, tables, k=3)) == [
        (1, 9, 1, "a", 5.0), (1, 9, 2, "b", 1.0), (1, 9, 3, "c", 1.0), (2, 10, 1, "b", 5.0), (2, 10, 2, "c", 1.0),
        (3, 4, 1, "a", 1.0), (3, 4, 2, "d", 1.0), (3, 4, 3, "e", 1.0)]
    assert rows(jobs.keyword_top_tiles(spark, tables, k=1)) == [
        ("a", 1, 1, 9, 5.0), ("b", 1, 2, 10, 5.0), ("c", 1, 1, 9, 1.0), *[(k, 1, 3, 4, 1.0) for k in "def"]]


def test_posts_become_a_grid_with_repeats(spark, tables):
    assert rows(jobs.tweets_to_grid(spark, tables)) == [*[(2, 1, 9, k, 1.0) for k in "abcd"], (2, 2, 10, "b", 2.0), (2, 5, 4, "zz", 1.0)]


def test_hours_of_a_box_start_on_the_hour(spark, tables):
    assert rows(analyses.box_hourly_main_topic(spark, tables)) == [(datetime(2024, 5, 1, 10), "b", 3.0, 3), (datetime(2024, 5, 1, 11), "c", 1.0, 1)]


def test_fake_points_all_fall_on_the_grid(spark, tables):
    found = jobs.fake_points_grid(spark, tables, n=500).collect()
    assert sum(r.weight for r in found) == 1500 and {r.keyword for r in found} == {"one", "two"}
    assert {r.ix for r in found} == {r.iy for r in found} == set(range(10))
