"""What stands out in a tile: topics by people, rising topics and local topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicgrid.functions.numbers import round2, weight_decimal
from topicgrid.operators.grid import assign_tiles, sum_weights, topic_entries
from topicgrid.spec import GridSpec


def tile_topic_people(points: DataFrame, spec: GridSpec) -> DataFrame:
    """ix, iy, keyword, people, posts, rank from points with user_id and tweet_id.

    Counts distinct people and posts, so a busy account or a redelivered post
    adds nothing. Ranks run within the tile, ties to the smaller keyword.
    """
    entries = topic_entries(assign_tiles(points, spec), keep=("ix", "iy", "user_id", "tweet_id"))
    counts = entries.groupBy("ix", "iy", "keyword").agg(
        F.count_distinct("user_id").alias("people"), F.count_distinct("tweet_id").alias("posts"))
    order = Window.partitionBy("ix", "iy").orderBy(F.desc("people"), "keyword")
    return counts.withColumn("rank", F.row_number().over(order))


def tile_keyword_trend(points: DataFrame, spec: GridSpec) -> DataFrame:
    """day, ix, iy, keyword, weight, previous_weight, change from points with created_at.

    Days are UTC dates of the post time. A keyword has a row on each day that
    it is used and on the day after; the first day of all has none.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    placed = assign_tiles(points, spec).withColumn("day", utc_day)
    daily = sum_weights(topic_entries(placed, keep=("day", "ix", "iy")), ["day", "ix", "iy", "keyword"])
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    zero = F.lit(0.0)
    both = daily.select("ix", "iy", "keyword", F.explode(F.array(
        F.struct("day", "weight", zero.alias("previous_weight")),
        F.struct(F.date_add("day", 1).alias("day"), zero.alias("weight"), F.col("weight").alias("previous_weight")))).alias("d")
    ).select("d.*", "ix", "iy", "keyword").filter((F.col("day") > F.lit(first)) & (F.col("day") <= F.lit(last)))
    # one of the two values of a day is zero in each row, so these sums add nothing up
    days = both.groupBy("day", "ix", "iy", "keyword").agg(
        F.sum("weight").alias("weight"), F.sum("previous_weight").alias("previous_weight"))
    return days.withColumn("change", round2(weight_decimal(F.col("weight")) - weight_decimal(F.col("previous_weight"))))


def tile_local_topics(weights: DataFrame, threshold: float = 4.0) -> DataFrame:
    """ix, iy, keyword, weight, ratio for keywords above `threshold` in a tile.

    ratio compares the keyword's share of the tile with its share of the whole
    grid: 1 is as common as elsewhere, 10 ten times as common. It is null
    where a share is undefined.
    """
    exact = F.sum(weight_decimal(F.col("weight")))
    tiles = weights.groupBy("ix", "iy").agg(exact.alias("tile"))
    keywords = weights.groupBy("keyword").agg(exact.alias("everywhere"))
    total = F.lit(tiles.agg(F.sum("tile")).first()[0]).cast("double")
    tile, everywhere = F.col("tile").cast("double"), F.col("everywhere").cast("double")
    ratio = F.when((tile != 0) & (everywhere != 0) & (total != 0), (F.col("weight") / tile) / (everywhere / total))
    return (weights.filter(F.col("weight") > threshold).join(tiles, ["ix", "iy"]).join(keywords, "keyword")
            .select("ix", "iy", "keyword", "weight", ratio.alias("ratio")))


def topic_cube(posts: DataFrame, spec: GridSpec) -> DataFrame:
    """Weight and people of every keyword by tile, day and language, with all subtotals.

    ``posts`` are points with created_at, lang and user_id. by_tile, by_day and
    by_lang tell what a row keeps apart, so a language that is null differs from
    all languages together. Days are those of UTC.
    """
    entries = topic_entries(assign_tiles(posts, spec), keep=("ix", "iy", "created_at", "lang", "user_id"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int"))
    # an author's posts add up before they are repeated for each of the eight groupings
    authors = (entries.groupBy("keyword", F.struct("ix", "iy").alias("tile"), day.alias("day"), "lang", "user_id")
               .agg(F.sum(weight_decimal(F.col("weight"))).alias("w")))
    apart = ("tile", "day", "lang")
    sets = [["keyword", *[c for i, c in enumerate(apart) if chosen >> i & 1]] for chosen in range(8)]
    cube = authors.groupingSets(sets, "keyword", *apart).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in apart],
        round2(F.sum("w")).alias("weight"), F.count_distinct("user_id").alias("people"))
    return cube.select("keyword", "by_tile", "by_day", "by_lang", "tile.ix", "tile.iy", "day", "lang", "weight", "people")
