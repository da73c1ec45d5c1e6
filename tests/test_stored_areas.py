"""Answers from pre-summed blocks and replayed answers, against plain versions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicgrid.operators import area, tweets as tw
from topicgrid.plans import jobs
from topicgrid.sources.tables import read_table
from topicgrid.spec import collect_specs


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_answers_from_blocks_equal_those_from_tiles(spark, sf0001):
    assert same_rows(jobs.stored_area_index(spark, sf0001), jobs.answer_area_requests(spark, sf0001))


def test_replay_equals_asking_each_request_in_turn(spark, sf0001):
    specs = {s.grid_id: s for s in collect_specs(read_table(spark, sf0001, "grid_specs"))}
    posts = [(r.received_at, r.lng, r.lat, [t.keyword for t in r.topics]) for r in tw.tweets_to_points(
        read_table(spark, sf0001, "tweets"), keep=("received_at",)).collect()]
    requests = area.parse_area_requests(read_table(spark, sf0001, "area_requests"), keep=("requested_at",)).collect()
    made = {r.request_id: r for r in jobs.replay_area_requests(spark, sf0001).collect()}
    assert len(made) == len(requests)
    answered = 0
    for r in requests:
        found, spec = made[r.request_id], specs.get(r.grid_id)
        assert found.status == ("bad_grid" if spec is None else r.status)
        counts = Counter()
        if found.status == "ok":
            lo_x, hi_x, lo_y, hi_y = area.cover_range(spec, r.x0, r.y0, r.x1, r.y1)
            if lo_x <= hi_x and lo_y <= hi_y:
                x1 = spec.x1 if hi_x == spec.nx - 1 else spec.ex(hi_x + 1)
                y1 = spec.y1 if hi_y == spec.ny - 1 else spec.ey(hi_y + 1)
                for at, x, y, keywords in posts:
                    if (at <= r.requested_at and spec.ex(lo_x) <= x and spec.ey(lo_y) <= y
                            and (x < x1 or x == x1 == spec.x1) and (y < y1 or y == y1 == spec.y1)):
                        counts.update(keywords)
        ranked = sorted(((-n, k) for k, n in counts.items()))
        answered += bool(ranked)
        assert (found.main_keyword, found.main_weight) == ((ranked[0][1], -ranked[0][0]) if ranked else (None, None))
        assert (found.topics and [(-t.weight, t.keyword) for t in found.topics]) == ([p for p in ranked if p[0] < -4] if ranked else None)
    assert answered > 20


def test_replay_makes_no_row_for_each_covered_tile(spark, sf0001, capsys):
    jobs.replay_area_requests(spark, sf0001).explain()
    assert "sequence(lo_x" not in capsys.readouterr().out
