"""Sets of keywords that posts mention together.

Posts with the same frequent keywords count as one basket, so an account that
posts the same tags all day is a single row. Sets grow by one keyword at a time:
only sets that are frequent themselves, in baskets that hold them, are extended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgrid.operators.tweets import extract_topics


def used_together(tweets: DataFrame, threshold: int = 4) -> DataFrame:
    """keywords, posts: every set of two or more keywords that more than ``threshold`` posts hold.

    A post is a distinct tweet_id; its keywords are those of all its deliveries.
    Sets are in code point order.
    """
    words = tweets.select("tweet_id", F.explode(extract_topics()).alias("t")).select("tweet_id", F.col("t.keyword").alias("keyword")).distinct()
    frequent = words.groupBy("keyword").count().where(F.col("count") > threshold).select("keyword")
    baskets = (words.join(frequent, "keyword").groupBy("tweet_id").agg(F.array_sort(F.collect_list("keyword")).alias("all"))
               .where(F.size("all") > 1).groupBy("all").agg(F.count("*").alias("posts"))
               .withColumn("basket", F.monotonically_increasing_id()).checkpoint())
    # every frequent set of the present size in every basket that holds it: `start` and its last keyword
    held = baskets.select("basket", "posts", F.array().cast("array<string>").alias("start"), F.explode("all").alias("last"))
    found = tweets.sparkSession.createDataFrame([], "keywords array<string>, posts long")
    while True:
        longer = (held.join(held.select("basket", "start", F.col("last").alias("next")), ["basket", "start"])
                  .where("last < next").select("basket", "posts", F.array_append("start", F.col("last")).alias("start"), F.col("next").alias("last")))
        counts = longer.groupBy("start", "last").agg(F.sum("posts").alias("n")).where(F.col("n") > threshold).checkpoint()
        if counts.isEmpty():
            return found
        found = found.unionByName(counts.select(F.array_append("start", F.col("last")).alias("keywords"), F.col("n").alias("posts")))
        held = longer.join(counts.select("start", "last"), ["start", "last"], "left_semi").checkpoint()
