"""Seeded synthetic points for benchmarks.

Each point's draws come from a 64-bit hash of (seed, field, point number),
so the rows are the same under any partitioning and differ between seeds.
Positions are whole numbers 0 to 100, drawn as round(100 u) for a uniform
u: every inner value has chance 1/100 and the two ends 1/200 each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicgrid.functions.topics import topic

# The keyword pool is joined to every point; above this many entries the
# joins shuffle instead of broadcasting.
POOL_BROADCAST_LIMIT = 1_000_000
TOPICS_PER_POINT = 3


def uniform(seed: int, field: str, key: Column) -> Column:
    """A uniform double in [0, 1) from the hash of (seed, field, key)."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.lit(field), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def keyword_pool(keywords: DataFrame, list_name: str) -> DataFrame:
    """idx, keyword: the non-null keywords of one list, one entry per row, in keyword_id order."""
    chosen = keywords.filter((F.col("list_name") == list_name) & F.col("keyword").isNotNull())
    return chosen.select((F.row_number().over(Window.orderBy("keyword_id")) - 1).alias("idx"), "keyword")


def generate_fake_points(spark: SparkSession, keywords: DataFrame, n: int = 100_000,
                         list_name: str = "default", seed: int = 7) -> DataFrame:
    """point_no, lat, lng, topics: n points with three weight-1 keywords drawn with replacement."""
    pool = keyword_pool(keywords, list_name)
    m = pool.count()
    if m == 0:
        raise ValueError(f"keyword list {list_name!r} is empty")
    side = F.broadcast(pool) if m <= POOL_BROADCAST_LIMIT else pool
    pts = spark.range(n).select(
        F.col("id").alias("point_no"),
        F.round(uniform(seed, "lat", F.col("id")) * 100.0).alias("lat"),
        F.round(uniform(seed, "lng", F.col("id")) * 100.0).alias("lng"),
        *[F.floor(uniform(seed, f"topic{j}", F.col("id")) * m).alias(f"k{j}")
          for j in range(TOPICS_PER_POINT)])
    for j in range(TOPICS_PER_POINT):
        pts = pts.join(side.select(F.col("idx").alias(f"k{j}"), F.col("keyword").alias(f"w{j}")), f"k{j}")
    return pts.select(
        "point_no", "lat", "lng",
        F.array(*[topic(F.col(f"w{j}"), F.lit(1.0)) for j in range(TOPICS_PER_POINT)]).alias("topics"))
