"""From posts to points: keywords, positions, the region rule and drop reasons."""

from pyspark.sql import functions as F

from topicgrid.operators import tweets as tw
from topicgrid.schemas import TWEETS


def post(i, tags=("Roma",), mentions=(), symbols=(), coords=None, place=None):
    """A made-up post for the test; only the fields the rules read are filled."""
    entities = ([(t,) for t in tags], [(m, m.lower()) for m in mentions], [(s,) for s in symbols])
    coordinates = None if coords is None else ("Point", [float(c) for c in coords])
    pl = None
    if place is not None:
        name, country, ring = place
        pl = ("p", name, name, country, "XX", "city", ("Polygon", None if ring is None else [ring]))
    return (i, None, None, 1, "someone", "it", "text", entities, coordinates, pl)


def ring(x0, y0, x2, y2):
    x0, y0, x2, y2 = map(float, (x0, y0, x2, y2))
    return [[x0, y0], [x0, y2], [x2, y2], [x2, y0]]


def run(spark, rows):
    df = spark.createDataFrame(rows, TWEETS)
    return {r.tweet_id: r for r in tw.tweets_to_points(df).collect()}


def test_golden_posts(spark):
    rows = [
        post(1, coords=(12.123456, 41.9), place=("Roma", "Italia", ring(12, 41, 13, 42))),
        post(2, tags=("Roma", "ROMA"), mentions=("AS Roma",), symbols=("ASR",), coords=(12, 42)),
        post(3, tags=(), coords=(12, 42)),
        post(4, coords=(0, 51.5)),
        post(5, coords=(0.000004, 51.5)),
        post(6, coords=(12, 0)),
        post(7, place=("Sicilia", "Italia", ring(12, 36, 16, 38))),
        post(8, place=("ITALIA", "Italia", ring(6, 36, 18, 47))),
        post(9, place=("Utopia", "utopia", ring(10, 30, 11, 50))),
        post(10, place=("Nowhere", "Italia", None)),
        post(11),
    ]
    got = run(spark, rows)
    assert (got[1].lng, got[1].lat) == (12.12346, 41.9)
    assert [t.keyword for t in got[2].topics] == ["roma", "roma", "as roma", "asr"]
    assert all(t.weight == 1.0 for t in got[2].topics)
    assert 3 not in got and 4 not in got and 5 not in got
    assert (got[6].lng, got[6].lat) == (12.0, 0.0)
    assert (got[7].lng, got[7].lat) == (14.0, 37.0)
    assert 8 not in got
    assert (got[9].lng, got[9].lat) == (10.5, 40.0)
    assert 10 not in got and 11 not in got


def test_unicode_lower_casing(spark):
    df = spark.createDataFrame([post(1, tags=("İstanbul", "ΟΔΟΣ", "Ｆｕｌｌ"), coords=(12, 42))], TWEETS)
    kws = [t.keyword for t in df.select(tw.extract_topics().alias("t")).first().t]
    assert kws == ["i̇stanbul", "οδος", "ｆｕｌｌ"]


def test_rounding_uses_exact_binary_value(spark):
    # 1.234565 is stored just below the half, 0.5/64-multiples sit exactly on it.
    df = spark.createDataFrame([post(1, coords=(1.234565, 0.015625)), post(2, coords=(-2.000005, 1.0))], TWEETS)
    lng, lat = tw.exact_location()
    got = {r.tweet_id: (r.lng, r.lat) for r in df.select("tweet_id", lng.alias("lng"), lat.alias("lat")).collect()}
    assert got[1] == (1.23456, 0.01563)
    assert got[2][0] == -2.0 or got[2][0] == -2.00001


def test_region_rule(spark):
    rows = [post(1, coords=(9.53, 36.14)), post(2, coords=(9.52, 40.0)),
            post(3, place=("x", "y", ring(17.13, 48.19, 20, 50))), post(4, place=("x", "y", ring(0, 0, 1, 1))),
            post(5), post(6, coords=(10.0, 40.0), place=("x", "y", ring(0, 0, 1, 1)))]
    df = spark.createDataFrame(rows, TWEETS)
    kept = {r.tweet_id: r.k for r in df.select("tweet_id", tw.in_region().alias("k")).collect()}
    assert kept == {1: True, 2: False, 3: True, 4: False, 5: False, 6: True}


def test_drop_reasons_account_for_every_post(spark, sf001):
    from topicgrid.sources.tables import read_table
    posts = read_table(spark, sf001, "tweets")
    reasons = {r.reason: r.posts for r in tw.tweet_drop_reasons(posts).collect()}
    assert sum(reasons.values()) == posts.count()
    assert reasons["point"] == tw.tweets_to_points(posts).count()


def test_dedupe_keeps_earliest_copy(spark, sf001):
    from topicgrid.sources.tables import read_table
    posts = read_table(spark, sf001, "tweets")
    summary, table = tw.dedupe_tweets(posts)
    assert summary.agg(F.sum("copies")).first()[0] == posts.count()
    assert table.count() == posts.select("tweet_id").distinct().count()
    earliest = table.join(summary, ["tweet_id", "received_at"], "left_anti").count()
    assert earliest == 0
