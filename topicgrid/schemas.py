"""Explicit schemas for every input and the shared topic type."""

from pyspark.sql import types as T

TOPIC = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

TOPICS = T.ArrayType(TOPIC)

# A collected point: a position and its weighted keywords.
POINTS = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("topics", TOPICS),
])

_TEXT_ITEM = T.StructType([T.StructField("text", T.StringType())])
_MENTION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(_TEXT_ITEM)),
    T.StructField("user_mentions", T.ArrayType(_MENTION)),
    T.StructField("symbols", T.ArrayType(_TEXT_ITEM)),
])

COORDINATES = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

BOUNDING_BOX = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
])

PLACE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("bounding_box", BOUNDING_BOX),
])

# A raw post as the collector receives it.
TWEETS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("entities", ENTITIES),
    T.StructField("coordinates", COORDINATES),
    T.StructField("place", PLACE),
])

GRID_SPECS = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
])

AREA_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("grid_id", T.LongType()),
    T.StructField("x0", T.StringType()),
    T.StructField("y0", T.StringType()),
    T.StructField("x1", T.StringType()),
    T.StructField("y1", T.StringType()),
])

FAKE_KEYWORDS = T.StructType([
    T.StructField("keyword_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

# Long form of a stored grid: one row per (tile, keyword).
GRID_WEIGHTS = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("ix", T.IntegerType()),
    T.StructField("iy", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])
