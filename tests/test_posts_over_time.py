"""Sessions, subtotals, continued collections and posts near requests, in one run and across restarts."""

from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from topicgrid.operators import insights, sessions, tweets as tw
from topicgrid.operators.grid import assign_tiles, topic_entries
from topicgrid.sources.tables import read_table
from topicgrid.spec import lookup_spec

START = datetime(2026, 9, 1, 12)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def at(**shift):
    return START + timedelta(**shift)


def halves(rows, folder):
    """Write the rows in two parts; calling the result delivers the second."""
    rows.where("pmod(hash(*), 2) = 0").write.parquet(f"{folder}/1")
    return lambda: rows.where("pmod(hash(*), 2) = 1").write.parquet(f"{folder}/2")


def test_sessions_end_after_more_than_the_gap(spark):
    rows = [(1, 10, at(), ["a", "b"]), (1, 11, at(minutes=30), ["a"]), (1, 11, at(minutes=30), ["a"]),
            (1, 12, at(minutes=60, microseconds=1), []), (1, 13, at(minutes=95), None), (2, 14, at(minutes=31), ["c"])]
    schema = "user_id long, tweet_id long, created_at timestamp, keywords array<string>"
    found = lambda r: sorted((s.user_id, s.session_start, s.session_end, s.posts, s.keywords)
                             for s in sessions.sessions(spark.createDataFrame(r, schema), 30).collect())
    late = at(minutes=60, microseconds=1)
    assert found(rows) == [(1, at(), at(minutes=30), 2, 2), (1, late, late, 1, 0), (1, at(minutes=95), at(minutes=95), 1, 0),
                           (2, at(minutes=31), at(minutes=31), 1, 1)]
    # a late post joins the three sessions to either side of it
    joined = found([*rows, (1, 15, at(minutes=45), ["d"]), (1, 16, at(minutes=70), ["a"])])
    assert joined[0] == (1, at(), at(minutes=95), 6, 3) and len(joined) == 2


def test_every_subtotal_equals_its_own_grouping(spark, sf0001):
    spec = lookup_spec(read_table(spark, sf0001, "grid_specs"), 2)
    posts = tw.tweets_to_points(read_table(spark, sf0001, "tweets"), keep=("created_at", "lang", "user_id"))
    made = insights.topic_cube(posts, spec).collect()
    sums, people = defaultdict(float), defaultdict(set)
    for r in topic_entries(assign_tiles(posts, spec), keep=("ix", "iy", "created_at", "lang", "user_id")).collect():
        for tile in (False, True):
            for day in (False, True):
                for lang in (False, True):
                    key = (r.keyword, tile, day, lang, r.ix if tile else None, r.iy if tile else None,
                           r.created_at.date() if day else None, r.lang if lang else None)
                    sums[key] += r.weight
                    people[key].add(r.user_id)
    assert {tuple(r)[:8]: (r.weight, r.people) for r in made} == {k: (round(v, 2), len(people[k])) for k, v in sums.items()}
    assert len(made) == len(sums) and any(r.by_lang and r.lang is None for r in made)
