"""Batch jobs over a folder of tables (points, tweets, grid_specs, area_requests, ...).

Each job takes a SparkSession and the folder, reads only the tables it
needs with explicit schemas, and returns a lazy DataFrame. Jobs that
store something (grids, point sets, exports) write under the session's
checkpoint root and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicgrid.operators import area, blocks, grid, points as pts, replay, tweets as tw
from topicgrid.plans.workspace import job_folder
from topicgrid.schemas import POINTS
from topicgrid.sources import author_store, grid_store, points_json, synthetic, tile_documents
from topicgrid.sources.tables import read_table, table_path
from topicgrid.spec import GridSpec, collect_specs, lookup_spec

ITALY = 2
TRENTINO = (10.0, 45.0, 12.0, 47.0)


def _points(spark, d):
    return read_table(spark, d, "points")


def _specs(spark, d):
    return read_table(spark, d, "grid_specs")


def _requests(spark, d):
    return read_table(spark, d, "area_requests")


def _tweets(spark, d):
    return read_table(spark, d, "tweets")


def grid_weights(spark: SparkSession, tables_dir: str, grid_id: int = ITALY) -> DataFrame:
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    return grid.tile_topic_weights(_points(spark, tables_dir), spec)


def all_grid_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = collect_specs(_specs(spark, tables_dir))
    return grid.build_all_grids(_points(spark, tables_dir), specs)


# ----------------------------------------------------------------- grids

def validate_grid_specs(spark, tables_dir):
    return grid.validate_grid_specs(_specs(spark, tables_dir))


def make_grid(spark, tables_dir):
    return grid.make_grid(_specs(spark, tables_dir))


def tile_key(spark, tables_dir):
    return grid.tile_keys(_specs(spark, tables_dir))


def assign_tiles(spark, tables_dir, grid_id: int = ITALY):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    return grid.assign_tiles(_points(spark, tables_dir).select("lat", "lng"), spec).select("lat", "lng", "ix", "iy")


def filter_tile(spark, tables_dir, grid_id: int = ITALY, ix: int = 2, iy: int = 10):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    return grid.filter_tile(_points(spark, tables_dir), spec, ix, iy).select("lat", "lng", "topics")


def explode_topics(spark, tables_dir):
    return grid.explode_topics(_points(spark, tables_dir))


def tile_topic_weights(spark, tables_dir, grid_id: int = ITALY):
    return grid_weights(spark, tables_dir, grid_id)


def tile_main_topic(spark, tables_dir, grid_id: int = ITALY):
    return grid.tile_main_topic(grid_weights(spark, tables_dir, grid_id))


def tile_rows(spark, tables_dir, grid_id: int = ITALY):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    return grid.tile_rows(grid.tile_topic_weights(_points(spark, tables_dir), spec), spec)


def build_all_grids(spark, tables_dir):
    """Every usable grid from one read of the points, stored as one grid table."""
    specs = collect_specs(_specs(spark, tables_dir))
    weights = grid.build_all_grids(_points(spark, tables_dir), specs)
    path = job_folder(spark, "all_grids", tables_dir)
    grid_store.save_grid(weights, specs, path)
    return grid_store.load_grid(spark, path)


def top_keywords_per_tile(spark, tables_dir, grid_id: int = ITALY, k: int = 3):
    from topicgrid.operators.ranking import top_keywords_per_tile as top
    return top(grid_weights(spark, tables_dir, grid_id), k)


def keyword_top_tiles(spark, tables_dir, grid_id: int = ITALY, k: int = 5):
    from topicgrid.operators.ranking import keyword_top_tiles as top
    return top(grid_weights(spark, tables_dir, grid_id), k)


# ----------------------------------------------------------------- areas

def parse_area_requests(spark, tables_dir):
    return area.parse_area_requests(_requests(spark, tables_dir))


def covering_tiles(spark, tables_dir):
    return area.covering_tiles(_requests(spark, tables_dir), _specs(spark, tables_dir))


def area_tiles(spark, tables_dir):
    return area.area_tiles(_requests(spark, tables_dir), _specs(spark, tables_dir),
                           all_grid_weights(spark, tables_dir))


def area_topic_weights(spark, tables_dir):
    return area.area_topic_weights(_requests(spark, tables_dir), _specs(spark, tables_dir),
                                   all_grid_weights(spark, tables_dir))


def area_main_topic(spark, tables_dir):
    return area.area_main_topic(_requests(spark, tables_dir), _specs(spark, tables_dir),
                                all_grid_weights(spark, tables_dir))


def area_ranked_topics(spark, tables_dir, threshold: float = area.DEFAULT_THRESHOLD):
    return area.area_ranked_topics(_requests(spark, tables_dir), _specs(spark, tables_dir),
                                   all_grid_weights(spark, tables_dir), threshold)


def answer_area_requests(spark, tables_dir):
    return area.answer_area_requests(_requests(spark, tables_dir), _specs(spark, tables_dir),
                                     all_grid_weights(spark, tables_dir))


def request_outcome_counts(spark, tables_dir):
    answers = answer_area_requests(spark, tables_dir)
    requests = _requests(spark, tables_dir).select("request_id", "grid_id")
    outcome = (F.when(F.col("status") != "ok", F.col("status"))
               .when(F.col("main_keyword").isNull(), "empty")
               .when(F.size("topics") == 0, "below_threshold")
               .otherwise("ranked"))
    # the long lists of topics stay behind before the join
    return (answers.select("request_id", outcome.alias("outcome")).join(requests, "request_id").groupBy("grid_id", "outcome")
            .agg(F.count("*").alias("requests")))


def compute_area(spark, tables_dir, grid_id: int = ITALY, box=TRENTINO):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    weights = grid.tile_topic_weights(area.near_box(_points(spark, tables_dir), spec, *box), spec)
    return area.compute_area(weights, spec, *box)


def italy_trentino_topics(spark, tables_dir, threshold: float = area.DEFAULT_THRESHOLD):
    """The documented example: ranked topics of the box 10, 45, 12, 47 on the italy grid."""
    spec = lookup_spec(_specs(spark, tables_dir), ITALY)
    weights = grid.tile_topic_weights(area.near_box(_points(spark, tables_dir), spec, *TRENTINO), spec)
    merged = area.box_weights(weights, spec, *TRENTINO)
    above = merged.filter(F.col("weight") > F.lit(threshold))
    from topicgrid.operators.ranking import rank_rows
    return rank_rows(above, keys=(), order="weight_desc_keyword").select("keyword", "weight", "rank")


# ----------------------------------------------------------------- stores

def build_grid_store(spark, tables_dir, grid_id: int = ITALY):
    """Validate the grid, build it from the points and store it with its definition."""
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    weights = grid.tile_topic_weights(_points(spark, tables_dir), spec).withColumn(
        "grid_id", F.lit(spec.grid_id).cast("long"))
    path = job_folder(spark, "grid_store", tables_dir, str(grid_id))
    grid_store.save_grid(weights, [spec], path)
    return grid_store.load_grid(spark, path).select("grid_id", "ix", "iy", "keyword", "weight")


def store_grid(points: DataFrame, store: str, x0: float, y0: float, x1: float, y1: float, size: float) -> None:
    """Build one grid of any bounds and tile size from the points and store it in the folder `store`."""
    spec = GridSpec.of(x0, y0, x1, y1, size)
    weights = grid.tile_topic_weights(points, spec).withColumn("grid_id", F.lit(spec.grid_id).cast("long"))
    grid_store.save_grid(weights, [spec], store)


def ask_store(spark: SparkSession, store: str, x0: float, y0: float, x1: float, y1: float,
              threshold: float = area.DEFAULT_THRESHOLD) -> DataFrame:
    """One row, main and topics: the answer for a box from a store that holds one grid."""
    (spec,) = grid_store.load_definitions(spark, store)
    return area.compute_area(grid_store.load_grid(spark, store), spec, x0, y0, x1, y1, threshold)


def build_then_ask(spark, tables_dir, bounds=(9.0, 36.0, 17.0, 48.0), size: float = 1.0, box=TRENTINO):
    """Store a grid that no table defines, then answer a box from the store alone."""
    store = job_folder(spark, "own_grid", tables_dir, str(bounds), str(size))
    store_grid(_points(spark, tables_dir), store, *bounds, size)
    return ask_store(spark, store, *box)


def answer_from_store(spark: SparkSession, store: str, requests: DataFrame, specs: DataFrame,
                      grid_id: int) -> DataFrame:
    """Answer one grid's requests from a stored grid, never touching the points.

    The stored definition must match the request grid's current definition;
    otherwise the stored tiles would be read with the wrong edges, so the
    job refuses.
    """
    stored = {s.grid_id: s for s in grid_store.load_definitions(spark, store)}
    if grid_id not in stored:
        raise ValueError(f"the store holds no grid {grid_id}")
    current = lookup_spec(specs, grid_id)
    if not stored[grid_id].same_definition(current):
        raise ValueError(f"stored grid {grid_id} was built with another definition")
    stored_specs = grid_store.definition_table(spark, [stored[grid_id]])
    weights = grid_store.load_grid(spark, store).filter(F.col("grid_id") == grid_id)
    return area.answer_area_requests(requests.filter(F.col("grid_id") == grid_id), stored_specs, weights)


def query_stored_grid(spark, tables_dir, grid_id: int = ITALY):
    """Build and store the grid, then answer its requests from the store alone."""
    build_grid_store(spark, tables_dir, grid_id)
    store = job_folder(spark, "grid_store", tables_dir, str(grid_id))
    return answer_from_store(spark, store, _requests(spark, tables_dir), _specs(spark, tables_dir), grid_id)


def answer_from_blocks(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Answer requests on any stored grid from its pre-summed blocks, never touching the points."""
    specs = grid_store.load_definitions(spark, store)
    return area.answer_area_requests(requests, grid_store.definition_table(spark, specs), grid_store.load_blocks(spark, store),
                                     merge=blocks.range_topics_from(specs))


def stored_area_index(spark, tables_dir):
    """Store every usable grid with pre-summed blocks, then answer all logged requests from the store alone."""
    store = job_folder(spark, "area_index", tables_dir)
    specs = collect_specs(_specs(spark, tables_dir))
    grid_store.save_grid(grid.build_all_grids(_points(spark, tables_dir), specs), specs, store)
    grid_store.save_blocks(spark, store)
    return answer_from_blocks(spark, store, _requests(spark, tables_dir))


def replay_area_requests(spark, tables_dir):
    """Each logged request answered from the posts received by the time it was asked."""
    specs = _specs(spark, tables_dir)
    return replay.replay(_requests(spark, tables_dir), specs, collect_specs(specs),
                         tw.tweets_to_points(_tweets(spark, tables_dir), keep=("received_at",)))


def export_tile_documents(spark, tables_dir, grid_id: int = ITALY):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    rows = grid.tile_rows(grid.tile_topic_weights(_points(spark, tables_dir), spec), spec)
    path = job_folder(spark, "tile_documents", tables_dir, str(grid_id))
    tile_documents.write_tile_documents(tile_documents.tile_documents(rows), path)
    return spark.read.parquet(path)


def merge_points_into_grid(spark, tables_dir, grid_id: int = ITALY):
    """Store the grid from the points, then upsert the collected post points into it."""
    build_grid_store(spark, tables_dir, grid_id)
    store = job_folder(spark, "grid_store", tables_dir, str(grid_id))
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    batch_points = collect_tweet_points(spark, tables_dir)
    batch = grid.tile_topic_weights(batch_points, spec).withColumn("grid_id", F.lit(grid_id).cast("long"))
    grid_store.merge_into_grid(spark, store, batch, "collected posts")
    return grid_store.load_grid(spark, store).select("ix", "iy", "keyword", "weight")


def grid_diff(spark, tables_dir, grid_id: int = ITALY):
    """What differs between the stored grid built from the points and the one built from the posts."""
    build_grid_store(spark, tables_dir, grid_id)
    tweets_to_grid(spark, tables_dir, grid_id)
    return grid_store.diff_grids(spark, job_folder(spark, "grid_store", tables_dir, str(grid_id)),
                                 job_folder(spark, "tweets_grid", tables_dir, str(grid_id)))


# ----------------------------------------------------------------- points

def clean_points(spark, tables_dir):
    cleaned = pts.clean_points(_points(spark, tables_dir))
    path = job_folder(spark, "clean_points", tables_dir)
    cleaned.filter(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(f"{path}/clean")
    cleaned.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{path}/quarantine")
    return cleaned


def keyword_totals(spark, tables_dir):
    return pts.keyword_totals(_points(spark, tables_dir))


def tile_point_counts(spark, tables_dir, grid_id: int = ITALY):
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    return pts.tile_point_counts(_points(spark, tables_dir), spec)


def grid_coverage_report(spark, tables_dir):
    specs = collect_specs(_specs(spark, tables_dir))
    return pts.grid_coverage_report(_points(spark, tables_dir), specs)


def generate_fake_points(spark, tables_dir, n: int = 100_000, list_name: str = "default", seed: int = 7):
    keywords = read_table(spark, tables_dir, "fake_keywords")
    fake = synthetic.generate_fake_points(spark, keywords, n, list_name, seed)
    path = job_folder(spark, "fake_points", tables_dir, str(n), list_name, str(seed))
    points_json.write_points(fake, path)
    schema = "point_no bigint, lat double, lng double, topics array<struct<keyword:string,weight:double>>"
    return spark.read.schema(schema).json(path)


def fake_points_grid(spark, tables_dir, n: int = 100_000, seed: int = 7):
    """The synthetic benchmark: fake points on a 10-degree grid over 0..100."""
    keywords = read_table(spark, tables_dir, "fake_keywords")
    fake = synthetic.generate_fake_points(spark, keywords, n, "default", seed)
    spec = GridSpec.of(0.0, 0.0, 100.0, 100.0, 10.0)
    return grid.tile_topic_weights(fake, spec)


# ----------------------------------------------------------------- posts

def _posts(spark, tables_dir):
    return _tweets(spark, tables_dir)


def filter_region(spark, tables_dir):
    return _posts(spark, tables_dir).select("tweet_id", tw.in_region().alias("kept"))


def hashtag_topics(spark, tables_dir):
    return _posts(spark, tables_dir).select("tweet_id", tw.hashtag_topics(None).alias("topics"))


def mention_topics(spark, tables_dir):
    return _posts(spark, tables_dir).select("tweet_id", tw.mention_topics().alias("topics"))


def symbol_topics(spark, tables_dir):
    return _posts(spark, tables_dir).select("tweet_id", tw.symbol_topics().alias("topics"))


def extract_topics(spark, tables_dir):
    return _posts(spark, tables_dir).select("tweet_id", tw.extract_topics().alias("topics"))


def exact_location(spark, tables_dir):
    lng, lat = tw.exact_location()
    return _posts(spark, tables_dir).select("tweet_id", lng.alias("lng"), lat.alias("lat"))


def place_centroid(spark, tables_dir):
    lng, lat = tw.place_centroid()
    return _posts(spark, tables_dir).select("tweet_id", lng.alias("lng"), lat.alias("lat"))


def usable_place(spark, tables_dir):
    return _posts(spark, tables_dir).select("tweet_id", tw.usable_place().alias("usable"))


def tweets_to_points(spark, tables_dir):
    return tw.tweets_to_points(_posts(spark, tables_dir))


def tweet_drop_reasons(spark, tables_dir):
    return tw.tweet_drop_reasons(_posts(spark, tables_dir))


def collect_tweet_points(spark, tables_dir):
    """Region posts turned into points and written as a JSON Lines point set."""
    collected = tw.tweets_to_points(tw.filter_region(_posts(spark, tables_dir)))
    path = job_folder(spark, "points_json", tables_dir)
    points_json.write_points(collected.select("lat", "lng", "topics"), path)
    return collected.select("tweet_id", "lat", "lng", "topics")


def tweets_to_grid(spark, tables_dir, grid_id: int = ITALY):
    """Posts to a stored grid in one job: collect region points, build and store the grid."""
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    collected = tw.tweets_to_points(tw.filter_region(_posts(spark, tables_dir)))
    weights = grid.tile_topic_weights(collected, spec).withColumn("grid_id", F.lit(grid_id).cast("long"))
    path = job_folder(spark, "tweets_grid", tables_dir, str(grid_id))
    grid_store.save_grid(weights, [spec], path)
    return grid_store.load_grid(spark, path).select("grid_id", "ix", "iy", "keyword", "weight")


def forget_author(spark, tables_dir, user_id: int = 1530000000000000001, grid_id: int = ITALY):
    """Store posts, points and grid, remove one account from all three, and return the grid that is left."""
    spec = lookup_spec(_specs(spark, tables_dir), grid_id)
    path = job_folder(spark, "author_store", tables_dir, str(grid_id))
    author_store.save_posts(_posts(spark, tables_dir), spec, path)
    author_store.forget_author(spark, path, spec, user_id)
    return author_store.load_weights(spark, path).select(F.lit(grid_id).cast("long").alias("grid_id"), "ix", "iy", "keyword", "weight")


def dedupe_tweets(spark, tables_dir):
    """Per post id: earliest arrival and copy count; writes one whole row per id."""
    posts = _posts(spark, tables_dir)
    summary, table = tw.dedupe_tweets(posts)
    path = job_folder(spark, "dedupe_tweets", tables_dir)
    table.write.mode("overwrite").parquet(path)
    return summary
