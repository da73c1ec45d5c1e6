"""Sessions: an author's posts that no longer silence parts.

Posts of one author in one slot as long as the gap always belong together. So
an author's posts first shrink to the first and last time of each slot, which
combines in every task, and only those are put in order. However many posts a
busy account writes, its order is as long as the time they span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicgrid.operators.tweets import extract_topics


def session_posts(tweets: DataFrame) -> DataFrame:
    """user_id, tweet_id, created_at and keywords of every post, with or without keywords or a position."""
    return tweets.select("user_id", "tweet_id", "created_at", F.array_distinct(F.transform(
        extract_topics(), lambda t: t["keyword"])).alias("keywords"))


def sessions(posts: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """user_id, session_start, session_end, posts and keywords of each session, from `session_posts`.

    A new session starts when more than the gap has passed since the author's
    previous post. posts and keywords count distinct ids and keywords, so a post
    delivered again changes nothing.
    """
    gap = int(gap_minutes * 60_000_000)
    if gap <= 0:
        raise ValueError("the gap must be positive")
    posts = posts.withColumn("slot", F.expr(f"floor(unix_micros(created_at) / {gap})"))
    slots = posts.groupBy("user_id", "slot").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(silence.isNull() | (silence > gap), F.col("first"))
    placed = slots.withColumn("session_start", F.last(starts, ignorenulls=True).over(in_order))
    ends = placed.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"))
    members = posts.join(placed.select("user_id", "slot", "session_start"), ["user_id", "slot"])
    key = ["user_id", "session_start"]
    n_posts = members.select(*key, "tweet_id").distinct().groupBy(*key).agg(F.count("tweet_id").alias("posts"))
    n_keywords = members.select(*key, F.explode("keywords").alias("k")).distinct().groupBy(*key).agg(F.count("k").alias("keywords"))
    return (ends.join(n_posts, key).join(n_keywords, key, "left")
            .select(*key, "session_end", "posts", F.coalesce("keywords", F.lit(0)).cast("long").alias("keywords")))
