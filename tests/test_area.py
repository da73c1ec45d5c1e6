"""Area answers: covered tiles, merging, thresholds and the three kinds of answer."""

import pytest
from pyspark.sql import functions as F

from test_grid import GOLDEN, golden
from topicgrid.operators import area, grid

SPECS = "grid_id long, name string, x0 double, y0 double, x1 double, y1 double, size double"

# (box, main, topics) worked out by hand on the golden grid.
BOX_CASES = [
    ((0, 0, 2, 2), ("b", 6.0), [("b", 6.0), ("a", 5.0)]),
    ((0, 0, 1, 1), ("a", 5.0), [("a", 5.0)]),
    ((0.9, 0.9, 0.95, 0.95), ("a", 5.0), [("a", 5.0)]),
    ((1, 0, 2, 1), ("b", 2.0), []),
    ((0, 1, 1, 2), None, None),
    ((0.5, 0.5, 0.5, 0.5), ("a", 5.0), [("a", 5.0)]),
    ((1, 1, 1, 1), None, None),
    ((-5, -5, 9, 9), ("b", 6.0), [("b", 6.0), ("a", 5.0)]),
    ((2, 2, 3, 3), None, None),
]


def weights(spark):
    return grid.tile_topic_weights(golden(spark), GOLDEN)


@pytest.mark.parametrize("box,main,ranked", BOX_CASES)
def test_compute_area_golden(spark, box, main, ranked):
    row = area.compute_area(weights(spark), GOLDEN, *map(float, box)).collect()
    assert len(row) == 1
    got_main = None if row[0].main is None else (row[0].main.keyword, row[0].main.weight)
    got_topics = None if row[0].topics is None else [(t.keyword, t.weight) for t in row[0].topics]
    assert got_main == main and got_topics == ranked


def test_compute_area_rejects_bad_boxes(spark):
    with pytest.raises(ValueError):
        area.compute_area(weights(spark), GOLDEN, 1.0, 1.0, 0.0, 2.0)
    with pytest.raises(ValueError):
        area.compute_area(weights(spark), GOLDEN, float("nan"), 0.0, 1.0, 1.0)


def test_logged_requests_agree_with_single_answers(spark):
    """Every logged box answered together equals its single-box answer."""
    specs = spark.createDataFrame([(17, "golden", 0.0, 0.0, 2.0, 2.0, 1.0), (11, "broken", 0.0, 0.0, 2.0, 2.0, 0.0)],
                                  SPECS)
    rows = [(i, None, 17, *map(str, box)) for i, (box, _, _) in enumerate(BOX_CASES)]
    rows += [(100, None, 17, " 1e0 ", "0", "2", "2"), (101, None, 17, "1,5", "0", "2", "2"),
             (102, None, 17, "2", "0", "1", "2"), (103, None, 11, "0", "0", "1", "1"),
             (104, None, 17, "NaN", "0", "1", "1"), (105, None, 17, "0", "0", "12.5.1", "1"),
             (106, None, 99, "0", "0", "1", "1"), (107, None, 17, "0", "0", "1", "1")]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, grid_id long, "
                                           "x0 string, y0 string, x1 string, y1 string")
    w = weights(spark).withColumn("grid_id", F.lit(17).cast("long"))
    answers = {r.request_id: r for r in area.answer_area_requests(requests, specs, w).collect()}
    assert len(answers) == len(rows)
    for i, (box, main, ranked) in enumerate(BOX_CASES):
        a = answers[i]
        assert a.status == "ok"
        assert (None if a.main_keyword is None else (a.main_keyword, a.main_weight)) == main
        assert (None if a.topics is None else [(t.keyword, t.weight) for t in a.topics]) == ranked
    assert answers[100].status == "ok" and (answers[100].main_keyword, answers[100].main_weight) == ("c", 4.0)
    assert answers[100].topics == []
    assert answers[101].status == "bad_bounds" and answers[104].status == "bad_bounds"
    assert answers[105].status == "bad_bounds" and answers[102].status == "inverted"
    assert answers[103].status == "bad_grid" and answers[106].status == "bad_grid"
    assert answers[107].main_keyword == "a" and answers[107].main_weight == 5.0


def test_covering_tiles_laws(spark):
    specs = spark.createDataFrame([(17, "golden", 0.0, 0.0, 2.0, 2.0, 1.0)], SPECS)
    rows = [(1, None, 17, "0.5", "0.5", "0.5", "0.5"), (2, None, 17, "1", "1", "1", "1"),
            (3, None, 17, "2", "2", "3", "3"), (4, None, 17, "-100", "-1e300", "1e300", "100")]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, grid_id long, "
                                           "x0 string, y0 string, x1 string, y1 string")
    got = {}
    for r in area.covering_tiles(requests, specs).collect():
        got.setdefault(r.request_id, set()).add((r.ix, r.iy))
    assert got[1] == {(0, 0)}
    assert 2 not in got and 3 not in got
    assert got[4] == {(0, 0), (0, 1), (1, 0), (1, 1)}


def test_ranked_topics_threshold_is_strict(spark):
    specs = spark.createDataFrame([(17, "golden", 0.0, 0.0, 2.0, 2.0, 1.0)], SPECS)
    requests = spark.createDataFrame([(1, None, 17, "0", "0", "2", "2")],
                                     "request_id long, requested_at timestamp, grid_id long, "
                                     "x0 string, y0 string, x1 string, y1 string")
    w = weights(spark).withColumn("grid_id", F.lit(17).cast("long"))
    ranked = [(r.rank, r.keyword, r.weight) for r in
              area.area_ranked_topics(requests, specs, w).orderBy("rank").collect()]
    assert ranked == [(1, "b", 6.0), (2, "a", 5.0)]
    merged = {r.keyword: r.weight for r in area.area_topic_weights(requests, specs, w).collect()}
    assert merged == {"a": 5.0, "b": 6.0, "c": 4.0, "d": 0.3}
