"""The keyword-to-tile classifier beats a constant guess on held-out posts."""

from pyspark.sql import functions as F

from topicgrid.operators import grid
from topicgrid.operators import tweets as tw
from topicgrid.plans.analyses import keyword_tile_classifier, tile_topic_clusters
from topicgrid.sources.tables import read_table
from topicgrid.spec import lookup_spec


def _accuracy_and_baseline(spark, d):
    spec = lookup_spec(read_table(spark, d, "grid_specs"), 2)
    posts = read_table(spark, d, "tweets")
    located = tw.with_position(posts.withColumn("topics", tw.extract_topics()))
    exact = grid.assign_tiles(located.filter((F.col("source") == "exact") & (F.size("topics") > 0)
                                             & (F.col("lng") != 0)), spec)
    truth = exact.select("tweet_id", F.col("ix").alias("tx"), F.col("iy").alias("ty"))
    train = exact.filter(F.col("tweet_id") % 5 != 0)
    top = train.groupBy("ix", "iy").count().orderBy(F.desc("count")).first()
    predicted = keyword_tile_classifier(spark, d)
    held = predicted.filter(F.col("role") == "holdout").join(truth.dropDuplicates(["tweet_id"]), "tweet_id")
    n = held.count()
    right = held.filter((F.col("ix") == F.col("tx")) & (F.col("iy") == F.col("ty"))).count() / n
    base = held.filter((F.col("tx") == top.ix) & (F.col("ty") == top.iy)).count() / n
    assert predicted.filter(F.col("ix").isNull() | F.col("iy").isNull()).count() == 0
    return right, base


def test_classifier_beats_most_common_tile(spark, data_root):
    right, base = _accuracy_and_baseline(spark, f"{data_root}/sf0.1")
    assert right >= base + 0.05


def test_classifier_gains_on_small_tables(spark, sf001):
    right, base = _accuracy_and_baseline(spark, sf001)
    assert right >= base + 0.02


def test_clusters_cover_every_tile(spark, sf001):
    clusters = tile_topic_clusters(spark, sf001)
    assert clusters.count() == 96 and clusters.filter(F.col("cluster").isNull()).count() == 0
