"""Removing an author leaves everybody else's posts, points and weights as they were."""

import pytest
from pyspark.sql import functions as F

from topicgrid.operators import grid
from topicgrid.operators import tweets as tw
from topicgrid.schemas import TWEETS
from topicgrid.sources import author_store as store
from topicgrid.sources.tables import read_table
from topicgrid.spec import lookup_spec


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def check(spark, path, posts, spec):
    """The stores hold what they would hold if only `posts` had ever been saved."""
    points = tw.tweets_to_points(tw.filter_region(posts))
    assert same(store.load_posts(spark, path), posts)
    assert same(store.load_points(spark, path), points)
    assert same(store.load_weights(spark, path), grid.tile_topic_weights(points, spec))


def test_only_the_author_is_forgotten_even_after_an_interruption(spark, sf0001, scratch, monkeypatch):
    spec = lookup_spec(read_table(spark, sf0001, "grid_specs"), 2)
    posts = read_table(spark, sf0001, "tweets")
    (busy, _), (second, _), (third, _) = posts.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(3).collect()
    # made up: another account delivers a post with the id of one of the busy account's
    posts = posts.unionByName(posts.where(F.col("user_id") == busy).limit(1).withColumn("user_id", F.lit(5).cast("long"))).checkpoint()
    store.save_posts(posts, spec, scratch, parts=2)
    check(spark, scratch, posts, spec)
    assert store.forget_author(spark, scratch, spec, busy)
    assert not store.forget_author(spark, scratch, spec, busy) and not store.forget_author(spark, scratch, spec, -1)
    check(spark, scratch, posts.where(F.col("user_id") != busy), spec)

    tables = store._tables
    with monkeypatch.context() as m:
        # the part's posts are lost and nothing else is written before the job dies
        m.setattr(store, "_tables", lambda *a, **k: {"posts": tables(*a, **k)["posts"].limit(0)})
        m.setattr(store, "_log_step", lambda *a, step=store._log_step: step(*a) if a[-1] == 1 else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.forget_author(spark, scratch, spec, second)
    assert store.forget_author(spark, scratch, spec, third)
    check(spark, scratch, posts.where(~F.col("user_id").isin(busy, second, third)), spec)
    for folder in ("posts", "remaining"):
        assert spark.read.schema(TWEETS).parquet(f"{scratch}/{folder}").where(F.col("user_id").isin(busy, second, third)).isEmpty()


def test_the_only_author_leaves_empty_stores(spark, sf0001, scratch):
    spec = lookup_spec(read_table(spark, sf0001, "grid_specs"), 2)
    posts = read_table(spark, sf0001, "tweets").limit(20).withColumn("user_id", F.lit(7).cast("long"))
    store.save_posts(posts, spec, scratch)
    assert store.forget_author(spark, scratch, spec, 7)
    assert store.load_posts(spark, scratch).isEmpty() and store.load_points(spark, scratch).isEmpty() and store.load_weights(spark, scratch).isEmpty()
