"""From raw posts to keyword points.

Every rule is a column expression, so the same code serves a batch read
and a stream. A post's keywords are its hashtags, then the display names
of its mentions, then its ticker symbols, all lower-cased, weight 1. Its
position is the exact coordinates when present (rounded to 5 decimals), or
else the midpoint of its place's bounding ring when the place is narrow or
not a whole country. Longitude 0 stands for "no position".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgrid.functions.numbers import round5_exact
from topicgrid.functions.topics import lowered_topics


@dataclass(frozen=True)
class Region:
    """A closed lng/lat rectangle."""

    x0: float
    y0: float
    x1: float
    y1: float


# The default collection region: a box around Italy, lng 9.53 to 17.13, lat 36.14 to 48.19.
COLLECTION_REGION = Region(9.53, 36.14, 17.13, 48.19)


def hashtag_topics(tweets: DataFrame) -> Column:
    return lowered_topics(F.col("entities.hashtags"), "text")


def mention_topics(tweets: DataFrame = None) -> Column:
    return lowered_topics(F.col("entities.user_mentions"), "name")


def symbol_topics(tweets: DataFrame = None) -> Column:
    return lowered_topics(F.col("entities.symbols"), "text")


def extract_topics() -> Column:
    """Hashtag, mention and symbol topics concatenated in that order; never null."""
    return F.concat(lowered_topics(F.col("entities.hashtags"), "text"),
                    lowered_topics(F.col("entities.user_mentions"), "name"),
                    lowered_topics(F.col("entities.symbols"), "text"))


def _coords() -> Column:
    return F.col("coordinates.coordinates")


def has_exact() -> Column:
    """coordinates holds two non-null numbers [lng, lat]."""
    c = _coords()
    return (F.col("coordinates").isNotNull() & c.isNotNull() & (F.size(c) >= 2)
            & F.get(c, 0).isNotNull() & F.get(c, 1).isNotNull())


def exact_location() -> tuple[Column, Column]:
    """(lng, lat) from the exact coordinates rounded to 5 decimals, or nulls."""
    ok = has_exact()
    return (F.when(ok, round5_exact(F.get(_coords(), 0))),
            F.when(ok, round5_exact(F.get(_coords(), 1))))


def _ring() -> Column:
    return F.get(F.col("place.bounding_box.coordinates"), 0)


def _vertex(i: int) -> Column:
    return F.get(_ring(), i)


def _vertex_ok(v: Column) -> Column:
    return v.isNotNull() & (F.size(v) >= 2) & F.get(v, 0).isNotNull() & F.get(v, 1).isNotNull()


def has_ring_vertices() -> Column:
    """The place has a first ring with usable vertices 0 and 2."""
    return F.coalesce(F.col("place").isNotNull() & _vertex_ok(_vertex(0)) & _vertex_ok(_vertex(2)),
                      F.lit(False))


def place_centroid() -> tuple[Column, Column]:
    """(lng, lat): midpoint of ring vertices 0 and 2, rounded to 5 decimals, or nulls."""
    ok = has_ring_vertices()
    v0, v2 = _vertex(0), _vertex(2)
    lng = (F.get(v0, 0) + F.get(v2, 0)) / 2.0
    lat = (F.get(v0, 1) + F.get(v2, 1)) / 2.0
    return F.when(ok, round5_exact(lng)), F.when(ok, round5_exact(lat))


def usable_place() -> Column:
    """True unless the place is missing or is wider than 1 degree and named like its country."""
    width_ok = (F.get(_vertex(2), 0) - F.get(_vertex(0), 0)) <= 1
    named_apart = F.lower(F.col("place.name")) != F.lower(F.col("place.country"))
    return has_ring_vertices() & (F.coalesce(width_ok, F.lit(False)) | F.coalesce(named_apart, F.lit(False)))


def in_region(region: Region = COLLECTION_REGION) -> Column:
    """The region rule: the exact point when coordinates are given, else the place's box.

    With coordinates, the raw point must lie in the closed region. Without,
    the smallest rectangle around the first ring's vertices must overlap the
    region (touching counts). Never null.
    """
    c = _coords()
    x, y = F.get(c, 0), F.get(c, 1)
    exact_in = has_exact() & (x >= region.x0) & (x <= region.x1) & (y >= region.y0) & (y <= region.y1)
    ring = F.filter(_ring(), lambda v: v.isNotNull())
    xs = F.filter(F.transform(ring, lambda v: F.get(v, 0)), lambda v: v.isNotNull())
    ys = F.filter(F.transform(ring, lambda v: F.get(v, 1)), lambda v: v.isNotNull())
    box_in = ((F.array_min(xs) <= region.x1) & (F.array_max(xs) >= region.x0)
              & (F.array_min(ys) <= region.y1) & (F.array_max(ys) >= region.y0))
    return F.coalesce(F.when(F.col("coordinates").isNotNull(), exact_in).otherwise(box_in), F.lit(False))


def filter_region(tweets: DataFrame, region: Region = COLLECTION_REGION) -> DataFrame:
    """The posts of the collection region."""
    return tweets.filter(in_region(region))


def with_position(tweets: DataFrame) -> DataFrame:
    """Add lng, lat and source ('exact', 'place' or null) following the position rules."""
    e_lng, e_lat = exact_location()
    p_lng, p_lat = place_centroid()
    exact = F.col("coordinates").isNotNull()
    place_ok = ~exact & usable_place()
    return (tweets
            .withColumn("lng", F.when(exact, e_lng).when(place_ok, p_lng))
            .withColumn("lat", F.when(exact, e_lat).when(place_ok, p_lat))
            .withColumn("source", F.when(exact & has_exact(), "exact").when(place_ok, "place")))


def tweets_to_points(tweets: DataFrame, keep=("tweet_id",), keep_zero_lng: bool = False) -> DataFrame:
    """tweet_id, lat, lng, topics for every post with keywords and a usable position.

    With ``keep_zero_lng`` a longitude of exactly 0 is kept as a real position.
    """
    positioned = with_position(tweets.withColumn("topics", extract_topics()))
    ok = (F.size("topics") > 0) & F.col("lng").isNotNull() & F.col("lat").isNotNull()
    if not keep_zero_lng:
        ok = ok & (F.col("lng") != 0)
    return positioned.filter(ok).select(*keep, "lat", "lng", "topics")


def drop_reason() -> Column:
    """Why a post does or does not become a point (first reason that applies)."""
    e_lng, _ = exact_location()
    p_lng, _ = place_centroid()
    exact = F.col("coordinates").isNotNull()
    lng = F.when(exact, e_lng).otherwise(p_lng)
    return (F.when(exact & ~has_exact(), "bad_coordinates")
            .when(~exact & ~has_ring_vertices(), "no_location")
            .when(~exact & ~usable_place(), "wide_country_place")
            .when(lng == 0, "zero_lng")
            .when(F.size(extract_topics()) == 0, "no_topics")
            .otherwise("point"))


def tweet_drop_reasons(tweets: DataFrame) -> DataFrame:
    """reason, posts: how many posts became points and why the others did not."""
    return tweets.select(drop_reason().alias("reason")).groupBy("reason").agg(F.count("*").alias("posts"))


def dedupe_tweets(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary, table): per tweet_id the earliest received_at and the copy count,
    and one whole row per id, taken from a copy with that earliest arrival.

    Both are one combining aggregate keyed by tweet_id; an id has only a few
    copies, so no group grows with the data.
    """
    cols = tweets.columns
    agg = tweets.groupBy("tweet_id").agg(
        F.min("received_at").alias("received_at"),
        F.count("*").alias("copies"),
        F.min_by(F.struct(*cols), F.col("received_at")).alias("row"))
    summary = agg.select("tweet_id", "received_at", "copies")
    table = agg.select("row.*")
    return summary, table
