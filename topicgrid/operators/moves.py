"""How people travel across the map.

An author's posts are put in order hour by hour. Between hours only the first
and the last post count, so the order of a busy account is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicgrid.operators.grid import assign_tiles
from topicgrid.spec import GridSpec


def tile_moves(points: DataFrame, spec: GridSpec) -> DataFrame:
    """from_ix, from_iy, to_ix, to_iy, moves, people: moves between tiles by authors' consecutive posts.

    `points` has user_id, created_at and tweet_id beside the position. Posts off the
    grid are left out first. Copies of a post follow each other, so they add no move.
    """
    post = F.struct("created_at", "tweet_id", "ix", "iy")
    placed = (assign_tiles(points.select("user_id", "created_at", "tweet_id", "lat", "lng"), spec)
              .select("user_id", F.date_trunc("hour", "created_at").alias("hour"), post.alias("post")))
    within = placed.select("user_id", F.lag("post").over(Window.partitionBy("user_id", "hour").orderBy("post")).alias("a"), F.col("post").alias("b"))
    hours = placed.groupBy("user_id", "hour").agg(F.min("post").alias("first"), F.max("post").alias("last"))
    between = hours.select("user_id", F.lag("last").over(Window.partitionBy("user_id").orderBy("hour")).alias("a"), F.col("first").alias("b"))
    moved = within.unionByName(between).where("a.ix != b.ix OR a.iy != b.iy").select(
        "user_id", F.col("a.ix").alias("from_ix"), F.col("a.iy").alias("from_iy"), F.col("b.ix").alias("to_ix"), F.col("b.iy").alias("to_iy"))
    way = ["from_ix", "from_iy", "to_ix", "to_iy"]
    return (moved.groupBy(*way, "user_id").agg(F.count("*").alias("n"))
            .groupBy(*way).agg(F.sum("n").alias("moves"), F.count("*").alias("people")))
