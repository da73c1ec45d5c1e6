"""Point-set checks and measures: cleaning, keyword totals, tile load, coverage."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgrid.functions.numbers import round2, weight_decimal
from topicgrid.operators.grid import assign_tiles, place_in_grids, sum_weights, topic_entries
from topicgrid.spec import GridSpec


def point_status() -> Column:
    """'no_position', 'no_topics', 'bad_topic' or 'ok' (first that applies)."""
    lat, lng = F.col("lat"), F.col("lng")
    no_pos = lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng)
    no_topics = F.col("topics").isNull() | (F.size("topics") == 0)
    bad_topic = F.exists("topics", lambda t: t.isNull() | t["keyword"].isNull() | t["weight"].isNull())
    return (F.when(no_pos, "no_position").when(no_topics, "no_topics")
            .when(bad_topic, "bad_topic").otherwise("ok"))


def clean_points(points: DataFrame) -> DataFrame:
    """lat, lng, topics unchanged plus status; rows are never altered or dropped."""
    return points.select("lat", "lng", "topics", point_status().alias("status"))


def entry_weight_sum(weight: Column) -> Column:
    return round2(F.sum(weight_decimal(weight)))


def keyword_totals(points: DataFrame) -> DataFrame:
    """keyword, points, entries, weight over all points, whatever their position.

    ``points`` counts rows holding the keyword at least once: each entry is
    flagged when it is the keyword's first occurrence in its row, so one
    combining aggregation yields all three measures.
    """
    valid = F.filter(F.coalesce(F.col("topics"), F.array()),
                     lambda t: t.isNotNull() & t["keyword"].isNotNull() & t["weight"].isNotNull())
    rows = points.select(valid.alias("v"))
    rows = rows.select(F.transform("v", lambda t: t["keyword"]).alias("kws"), F.posexplode("v").alias("pos", "t"))
    first = F.array_position(F.col("kws"), F.col("t.keyword")) == F.col("pos") + 1
    return rows.groupBy(F.col("t.keyword").alias("keyword")).agg(
        F.count_if(first).alias("points"), F.count("*").alias("entries"),
        entry_weight_sum(F.col("t.weight")).alias("weight"))


def tile_point_counts(points: DataFrame, spec: GridSpec) -> DataFrame:
    """ix, iy, points, entries, weight for every occupied tile of a grid."""
    placed = assign_tiles(points.select("lat", "lng", "topics"), spec)
    usable = F.filter(F.coalesce(F.col("topics"), F.array()),
                      lambda t: t.isNotNull() & t["keyword"].isNotNull() & t["weight"].isNotNull())
    zero = F.lit(0).cast("decimal(38,18)")
    per_point = placed.select(
        "ix", "iy", F.size(usable).alias("n"),
        F.aggregate(usable, zero, lambda acc, t: (acc + weight_decimal(t["weight"])).cast("decimal(38,18)")).alias("w"))
    return per_point.groupBy("ix", "iy").agg(
        F.count("*").alias("points"), F.sum("n").cast("long").alias("entries"),
        round2(F.coalesce(F.sum("w"), zero)).alias("weight"))


def grid_coverage_report(points: DataFrame, specs: Sequence[GridSpec]) -> DataFrame:
    """Per usable grid: points in and out, tiles, tiles holding rows and keywords, keyword rows.

    One pass places every point in every grid. Its keywords are counted by tile
    next to a null that counts the point itself; the total reads no column.
    """
    spark = points.sparkSession
    total = points.agg(F.count("*").alias("points_total"))
    words = F.transform(F.filter(F.coalesce("topics", F.array()),
                                 lambda t: t["keyword"].isNotNull() & t["weight"].isNotNull()), lambda t: t["keyword"])
    counted = (place_in_grids(points, specs)
               .select("grid_id", "ix", "iy", F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("keyword"))
               .groupBy("grid_id", "ix", "iy", "keyword").agg(F.count("*").alias("n")))
    per_tile = counted.groupBy("grid_id", "ix", "iy").agg(
        F.sum(F.when(F.col("keyword").isNull(), F.col("n"))).alias("n"), F.count("keyword").alias("keywords"))
    per_grid = per_tile.groupBy("grid_id").agg(
        F.sum("n").alias("points_in"), F.count("*").alias("tiles_with_points"),
        F.count_if(F.col("keywords") > 0).alias("tiles_with_keywords"), F.sum("keywords").alias("keyword_rows"))
    grids = spark.createDataFrame([(s.grid_id, s.tiles) for s in specs], "grid_id long, tiles long")
    out = grids.join(per_grid, "grid_id", "left")
    # The total is a one-row aggregate; attach it with a broadcast key join.
    out = out.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").drop("_k")
    zero = F.lit(0).cast("long")
    return out.select(
        "grid_id", "points_total",
        F.coalesce(F.col("points_in"), zero).alias("points_in"),
        (F.col("points_total") - F.coalesce(F.col("points_in"), zero)).alias("points_out"),
        "tiles",
        F.coalesce(F.col("tiles_with_points"), zero).alias("tiles_with_points"),
        F.coalesce(F.col("tiles_with_keywords"), zero).alias("tiles_with_keywords"),
        F.coalesce(F.col("keyword_rows"), zero).alias("keyword_rows"))
