"""Analysis jobs: smoothed and adaptive grids, regions, sketches and models."""

from __future__ import annotations

from pyspark.sql import functions as F

from topicgrid.operators import (area, insights, learning, moves, nearest, places, sketches, spatial, spellings, spots,
                                 together)
from topicgrid.operators import grid
from topicgrid.operators import tweets as tw
from topicgrid.plans.jobs import ITALY, TRENTINO, _points, _requests, _specs, _tweets, grid_weights
from topicgrid.spec import lookup_spec

ITALY_QUARTER = 4
ITALY_TENTH = 5


def coarsen_grid(spark, tables_dir, fine_grid_id: int = ITALY_QUARTER, factor: int = 4):
    return spatial.coarsen_grid(grid_weights(spark, tables_dir, fine_grid_id), factor)


def tile_neighborhood_main(spark, tables_dir, grid_id: int = ITALY):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    return spatial.neighborhood_main(grid.tile_topic_weights(_points(spark, tables_dir), spec), spec)


def quadtree_tiles(spark, tables_dir, grid_id: int = ITALY, capacity: int = 1000, depth: int = 6):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    return spatial.quadtree_tiles(_points(spark, tables_dir), spec, capacity, depth)


def main_topic_regions(spark, tables_dir, grid_id: int = ITALY):
    mains = grid.tile_main_topic(grid_weights(spark, tables_dir, grid_id))
    return spatial.connected_regions(mains.select("ix", "iy", "keyword"))


def approx_tile_distinct_keywords(spark, tables_dir, grid_id: int = ITALY):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    placed = grid.assign_tiles(_points(spark, tables_dir).select("lat", "lng", "topics"), spec)
    return sketches.approx_tile_distinct_keywords(sketches.tile_entries(placed))


def _all_entries(spark, tables_dir):
    return grid.topic_entries(_points(spark, tables_dir).select("topics"))


def approx_heavy_keywords(spark, tables_dir):
    return sketches.heavy_keywords(_all_entries(spark, tables_dir))


def approx_keyword_totals(spark, tables_dir):
    return sketches.count_min_totals(_all_entries(spark, tables_dir))


def approx_tile_load_quantiles(spark, tables_dir, grid_id: int = ITALY_TENTH):
    from topicgrid.operators.points import tile_point_counts
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    return sketches.load_quantiles(tile_point_counts(_points(spark, tables_dir), spec))


def sampled_area_topics(spark, tables_dir, grid_id: int = ITALY, box=TRENTINO,
                        fraction: float = 0.1, seed: int = 5):
    """Estimated area keyword weights from a seeded 10 % sample of the points."""
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    near = area.near_box(_points(spark, tables_dir), spec, *box)
    sample = sketches.bernoulli_sample(near.select("lat", "lng", "topics"), fraction, seed)
    weights = grid.tile_topic_weights(sample, spec)
    merged = area.box_weights(weights, spec, *box)
    return merged.select("keyword", (F.col("weight") / F.lit(fraction)).alias("weight_estimate"))


def keyword_tile_classifier(spark, tables_dir, grid_id: int = ITALY, holdout_mod: int = 5):
    """Learn tiles from keywords of exactly placed posts; place held-out and place-only posts."""
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    posts = _tweets(spark, tables_dir)
    located = tw.with_position(posts.withColumn("topics", tw.extract_topics()))
    point_rows = located.filter((F.size("topics") > 0) & F.col("lng").isNotNull() & F.col("lat").isNotNull()
                                & (F.col("lng") != 0))
    labelled = grid.assign_tiles(point_rows.filter(F.col("source") == "exact"), spec).withColumn(
        "holdout", F.col("tweet_id") % holdout_mod == 0).select("tweet_id", "topics", "ix", "iy", "holdout")
    targets = point_rows.filter(F.col("source") == "place").select("tweet_id", "topics")
    predicted = learning.keyword_tile_classifier(labelled, targets)
    return predicted.select("tweet_id", "role", "ix", "iy")


def tile_topic_clusters(spark, tables_dir, grid_id: int = ITALY, k: int = 8):
    return learning.tile_topic_clusters(grid_weights(spark, tables_dir, grid_id), k)


def box_hourly_main_topic(spark, tables_dir, grid_id: int = ITALY, box=TRENTINO):
    """The leading keyword of each hour's posts inside one box, by post time."""
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    lo_x, hi_x, lo_y, hi_y = area.cover_range(spec, *box)
    points = tw.tweets_to_points(_tweets(spark, tables_dir), keep=("tweet_id", "created_at"))
    placed = grid.assign_tiles(points, spec).filter(
        F.col("ix").between(lo_x, hi_x) & F.col("iy").between(lo_y, hi_y))
    hour = F.window("created_at", "1 hour")["start"].alias("window_start")
    hourly = placed.select(hour, "topics")
    posts = hourly.groupBy("window_start").agg(F.count("*").alias("posts"))
    sums = grid.sum_weights(grid.topic_entries(hourly, keep=("window_start",)), ["window_start", "keyword"])
    best = grid.main_topic(sums, ["window_start"])
    return best.join(posts, "window_start").select("window_start", "keyword", "weight", "posts")


def tile_topic_people(spark, tables_dir, grid_id: int = ITALY):
    """Each tile's topics ranked by how many people post about them."""
    points = tw.tweets_to_points(_tweets(spark, tables_dir), keep=("tweet_id", "user_id"))
    return insights.tile_topic_people(points, lookup_spec(_specs(spark, tables_dir), grid_id))


def tile_keyword_trend(spark, tables_dir, grid_id: int = ITALY):
    """Rising and falling topics: each tile's change in keyword weight from day to day."""
    points = tw.tweets_to_points(_tweets(spark, tables_dir), keep=("created_at",))
    return insights.tile_keyword_trend(points, lookup_spec(_specs(spark, tables_dir), grid_id))


def tile_local_topics(spark, tables_dir, grid_id: int = ITALY):
    """Topics that a tile talks about more than the rest of the map does."""
    return insights.tile_local_topics(grid_weights(spark, tables_dir, grid_id))


def topic_cube(spark, tables_dir, grid_id: int = ITALY):
    """Every keyword's weight and people by tile, day and language, with all subtotals."""
    posts = tw.tweets_to_points(_tweets(spark, tables_dir), keep=("created_at", "lang", "user_id"))
    return insights.topic_cube(posts, lookup_spec(_specs(spark, tables_dir), grid_id))


def topics_used_together(spark, tables_dir, threshold: int = 4):
    """Sets of keywords that more than ``threshold`` posts mention together."""
    return together.used_together(_tweets(spark, tables_dir), threshold)


def places_holding_points(spark, tables_dir):
    """How many points lie inside each place's outline, and their heaviest keyword."""
    return places.points_in_places(_points(spark, tables_dir), _tweets(spark, tables_dir))


def dense_spots(spark, tables_dir, threshold: int = 4):
    """Where points crowd together, whichever tile borders cut through."""
    return spots.dense_spots(_points(spark, tables_dir), threshold)


def nearest_posts(spark, tables_dir, k: int = 5):
    """The posts nearest to the middle of each requested box, so that an empty area has something to show too."""
    return nearest.nearest_posts(_requests(spark, tables_dir), _tweets(spark, tables_dir), k)


def tile_moves(spark, tables_dir, grid_id: int = ITALY):
    """Moves between tiles that authors' consecutive posts reveal."""
    posts = tw.tweets_to_points(_tweets(spark, tables_dir), keep=("tweet_id", "user_id", "created_at"))
    return moves.tile_moves(posts, lookup_spec(_specs(spark, tables_dir), grid_id))


def merged_spellings_grid(spark, tables_dir, grid_id: int = ITALY):
    """Tile weights with one row per topic, however people spell it."""
    return spellings.merge_spellings(grid_weights(spark, tables_dir, grid_id))
