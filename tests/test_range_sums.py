"""Keyword weights of ranges of tiles, against adding up each range's tiles one by one."""

import random

import numpy as np
import pyarrow as pa
import pytest

from topicgrid.operators import area

RANGES = "grid_id long, lo_x int, hi_x int, lo_y int, hi_y int, covers boolean"


def test_topics_are_not_shuffled_once_more_by_request(spark, capsys):
    requests = spark.createDataFrame([(1, None, 1, "0", "0", "2", "2"), (2, None, 9, "0", "0", "2", "2")],
                                     "request_id long, requested_at timestamp, grid_id long, x0 string, y0 string, x1 string, y1 string")
    specs = spark.createDataFrame([(1, "a", 0.0, 0.0, 4.0, 4.0, 1.0)], "grid_id long, name string, x0 double, y0 double, x1 double, y1 double, size double")
    weights = spark.createDataFrame([(1, 0, 0, "a", 5.0), (1, 1, 1, "a", 0.5), (1, 3, 3, "b", 9.0)], "grid_id long, ix int, iy int, keyword string, weight double")
    answers = area.answer_area_requests(requests, specs, weights)
    answers.explain()
    assert "hashpartitioning(request_id" not in capsys.readouterr().out
    assert {(r.request_id, r.status, r.main_keyword, r.main_weight, r.topics and len(r.topics)) for r in answers.collect()} == {
        (1, "ok", "a", 5.5, 1), (2, "bad_grid", None, None, None)}
