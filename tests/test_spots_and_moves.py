"""Dense spots, nearest posts, moves between tiles and merged spellings, against plain versions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import sqrt

import pytest
from point_rows import POINT_SCHEMA

from topicgrid.operators import moves, spellings, spots
from topicgrid.schemas import AREA_REQUESTS, TWEETS
from topicgrid.spec import GridSpec


def plain_spots(rows, threshold=4):
    """Density clusters by comparing all pairs, in steps of 0.00001 degrees."""
    near = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 1_000_000
    dense = [p for p in rows if sum(n for q, n in rows.items() if near(p, q)) > threshold]
    spot_of, found = {}, []
    for start in dense:
        if start not in spot_of:
            todo, members = [start], []
            spot_of[start] = len(found)
            while todo:
                p = todo.pop()
                members.append(p)
                for q in dense:
                    if q not in spot_of and near(p, q):
                        spot_of[q] = len(found)
                        todo.append(q)
            found.append((min(members), sum(rows[p] for p in members)))
    return {p: (rows[p], *found[spot_of[p]]) for p in dense}


@pytest.mark.parametrize("spread, count", [(6_000, 120), (12_000, 700), (2_500, 500)])
def test_spots_equal_a_comparison_of_all_pairs(spark, spread, count):
    rng = random.Random(spread)
    rows = Counter((rng.randrange(-spread, spread), rng.randrange(-spread, spread)) for _ in range(count))
    # two single positions with five rows each, exactly 0.01 degrees apart, and one a step further off
    rows.update({(900_000, 900_000): 5, (900_600, 900_800): 5, (901_601, 900_800): 5, (950_000, 950_000): 4})
    points = [(y / 1e5, x / 1e5, None) for (y, x), n in rows.items() for _ in range(n)]
    points += [(None, 1.0, None), (float("nan"), 1.0, None), (1.0, float("inf"), None)] * 5
    points += [(1e300, 2.0, None)] * 3 + [(1e300, 2.005, None)] * 2
    found = {(r.lat, r.lng): tuple(r)[2:] for r in spots.dense_spots(spark.createDataFrame(points, POINT_SCHEMA)).collect()}
    expected = {(y / 1e5, x / 1e5): (n, s[0] / 1e5, s[1] / 1e5, total) for (y, x), (n, s, total) in plain_spots(rows).items()}
    expected |= {(1e300, 2.0): (3, 1e300, 2.0, 5), (1e300, 2.005): (2, 1e300, 2.0, 5)}
    assert found == expected
    assert found[9.006, 9.008][1:] == (9.0, 9.0, 10) and found[9.01601, 9.008][1:] == (9.01601, 9.008, 5)


def test_no_points_give_no_spots(spark):
    assert spots.dense_spots(spark.createDataFrame([], POINT_SCHEMA)).count() == 0


def post(tweet_id, lng, lat, user=1, at=None):
    return (tweet_id, at, at, user, "u", None, "", ([("tag",)], None, None), ("Point", [lng, lat]), None)


def test_moves_equal_a_walk_through_each_authors_posts(spark):
    rng, spec = random.Random(4), GridSpec.of(0.0, 0.0, 3.0, 2.0, 1.0)
    start = datetime(2024, 1, 1)
    rows = [(rng.randrange(4), start + timedelta(minutes=rng.randrange(1500)), i, rng.uniform(0, 2.4), rng.uniform(0, 3)) for i in range(400)]
    rows += rows[:100] + [(9, start, 1, 0.5, 0.5), (9, start, 2, 5.0, 0.5), (9, start, 3, 0.5, 0.6), (9, start, 3, 0.5, 1.5), (9, start, 3, 0.5, 0.6)]
    walks, count, people = defaultdict(list), Counter(), defaultdict(set)
    for user, at, i, lat, lng in rows:
        if lat <= 2:
            walks[user].append((at, i, int(lng), int(lat)))
    for user, walk in walks.items():
        walk.sort()
        for a, b in zip(walk, walk[1:]):
            if a[2:] != b[2:]:
                count[a[2:] + b[2:]] += 1
                people[a[2:] + b[2:]].add(user)
    points = spark.createDataFrame(rows, "user_id long, created_at timestamp, tweet_id long, lat double, lng double")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in moves.tile_moves(points, spec).collect()}
    assert found == {way: (n, len(people[way])) for way, n in count.items()}


def test_spellings_share_one_weight_and_name(spark):
    rows = [(0, 0, "Caffè Nero ", 1.0), (0, 0, "caffenero ✨", 2.5), (1, 0, "caffenero ✨", 0.1), (1, 0, "CAFFE NERO", 9.0), (0, 0, "straße", 1.0),
            (0, 0, "STRASSE", 1.0), (0, 0, "✨", 3.0), (0, 0, "!", 4.0), (0, 0, "", 5.0), (0, 0, "ｗｉｄｅ", 0.2), (0, 0, "wide", 0.1)]
    weights = spark.createDataFrame(rows, "ix int, iy int, keyword string, weight double")
    assert {tuple(r) for r in spellings.merge_spellings(weights).collect()} == {
        (0, 0, "CAFFE NERO", 3.5, 2), (1, 0, "CAFFE NERO", 9.1, 2), (0, 0, "STRASSE", 2.0, 2), (0, 0, "✨", 3.0, 1), (0, 0, "!", 4.0, 1),
        (0, 0, "", 5.0, 1), (0, 0, "ｗｉｄｅ", 0.3, 2)}
