"""Stored posts, their points and their tile sums, from which an author can be removed.

All three tables are split into the same parts by author. To forget an author,
only the part that holds them is written anew; the grid is the sum over the
parts. What is left of the part is set aside and logged first, so a removal that
was cut short is finished by the next one and loses nobody else's posts.

  posts/part=N   points/part=N   sums/part=N
  remaining/     what stays of the part being rewritten; empty otherwise
  log/           part, step: 1 when a part's remaining posts are set aside, 2 when they are back
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from topicgrid.functions.numbers import WEIGHT_DECIMAL, round2, weight_decimal
from topicgrid.operators.grid import assign_tiles, topic_entries
from topicgrid.operators.tweets import filter_region, tweets_to_points
from topicgrid.schemas import POINTS, TWEETS
from topicgrid.spec import GridSpec

LOG = "removal long, part int, step int"


def _tables(posts: DataFrame, spec: GridSpec, keys: Sequence[str] = ()) -> dict[str, DataFrame]:
    """What is stored of some posts: themselves, the points of the collection region, and exact tile sums."""
    points = tweets_to_points(filter_region(posts), keep=(*keys, "tweet_id"))
    sums = (topic_entries(assign_tiles(points, spec), keep=(*keys, "ix", "iy")).groupBy(*keys, "ix", "iy", "keyword")
            .agg(F.sum(weight_decimal(F.col("weight"))).alias("w")))
    return {"posts": posts, "points": points, "sums": sums}


def _set_aside(posts: DataFrame, path: str) -> None:
    posts.write.mode("overwrite").parquet(f"{path}/remaining")


def save_posts(posts: DataFrame, spec: GridSpec, path: str, parts: int = 64) -> None:
    """Store posts, points and sums in place of those in `path`. More parts make removals cheaper and files smaller."""
    spark = posts.sparkSession
    spark.createDataFrame([], LOG).write.mode("overwrite").parquet(f"{path}/log")
    _set_aside(spark.createDataFrame([], TWEETS), path)
    posts = posts.select(*TWEETS.names).withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
    for name, table in _tables(posts, spec, keys=("part",)).items():
        # rebalanced, not repartitioned: a busy author's part is written by several tasks
        (table.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("part").parquet(f"{path}/{name}"))


def load_posts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TWEETS).parquet(f"{path}/posts").select(*TWEETS.names)


def load_points(spark: SparkSession, path: str) -> DataFrame:
    """tweet_id, lat, lng, topics of the stored points."""
    return spark.read.schema(StructType([StructField("tweet_id", LongType()), *POINTS])).parquet(f"{path}/points").select("tweet_id", *POINTS.names)


def load_weights(spark: SparkSession, path: str) -> DataFrame:
    """ix, iy, keyword, weight of the stored grid."""
    sums = spark.read.schema(f"ix int, iy int, keyword string, w {WEIGHT_DECIMAL.simpleString()}").parquet(f"{path}/sums")
    return sums.groupBy("ix", "iy", "keyword").agg(round2(F.sum("w").cast(WEIGHT_DECIMAL)).alias("weight"))


def _log_step(spark: SparkSession, path: str, removal: int, part: int, step: int) -> None:
    spark.createDataFrame([(removal, part, step)], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def _put_back(spark: SparkSession, path: str, spec: GridSpec, removal: int, part: int) -> None:
    """Write a part of every table anew from the posts set aside."""
    remaining = spark.read.schema(TWEETS).parquet(f"{path}/remaining")
    for name, table in _tables(remaining, spec).items():
        # into the part's own folder, so that a part without any row left is emptied too
        table.write.mode("overwrite").parquet(f"{path}/{name}/part={part}")
    _log_step(spark, path, removal, part, 2)
    _set_aside(spark.createDataFrame([], TWEETS), path)


def forget_author(spark: SparkSession, path: str, spec: GridSpec, user_id: int) -> bool:
    """Remove every row of one author from the stored posts, points and sums; False if there is none.

    Only user_id decides. Posts of others that mention the author stay.
    """
    last = spark.read.schema(LOG).parquet(f"{path}/log").orderBy(F.desc("removal"), F.desc("step")).first()
    if last is not None and last.step == 1:
        _put_back(spark, path, spec, last.removal, last.part)
    posts = spark.read.schema(StructType([*TWEETS, StructField("part", IntegerType())])).parquet(f"{path}/posts")
    held = posts.where(F.col("user_id") == user_id).select("part").first()
    if held is None:
        return False
    removal = 1 if last is None else last.removal + 1
    _set_aside(posts.where((F.col("part") == held.part) & ~F.col("user_id").eqNullSafe(user_id)).drop("part"), path)
    _log_step(spark, path, removal, held.part, 1)
    _put_back(spark, path, spec, removal, held.part)
    return True
