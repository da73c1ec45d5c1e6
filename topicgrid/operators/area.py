"""Area queries: merge the stored tiles a box touches into one answer.

A touched tile counts whole. Per axis, ``lo`` is the greatest k with
ex(k) <= x0 and ``hi`` the greatest k with ex(k) < x1, clamped to the grid.
Requests are first reduced to their covered index ranges, and identical
ranges are answered once: a log where one box makes up a tenth of the
requests costs one answer for that box, not one per request. Answers are
joined back to the requests afterwards.
"""

from __future__ import annotations

from typing import Callable, Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgrid.functions.numbers import parse_bound, sum_hundredths
from topicgrid.functions.topics import heaviest, ranked, topic
from topicgrid.operators.common import bounded_broadcast
from topicgrid.operators.range_sums import RANGE, merge_ranges, tile_sums
from topicgrid.spec import GridSpec, index_below, index_floor, usable_specs

BOUNDS = ("x0", "y0", "x1", "y1")
DEFAULT_THRESHOLD = 4.0


def parse_area_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """request_id, grid_id, parsed bounds and status ('ok', 'bad_bounds' or 'inverted'), after the columns in `keep`."""
    parsed = requests.select(*keep, "request_id", "grid_id", *[parse_bound(F.col(b)).alias(b) for b in BOUNDS])
    bad = F.lit(False)
    for b in BOUNDS:
        bad = bad | F.col(b).isNull()
    status = (F.when(bad, "bad_bounds")
              .when((F.col("x0") > F.col("x1")) | (F.col("y0") > F.col("y1")), "inverted")
              .otherwise("ok"))
    return parsed.withColumn("status", status)


def _axis_range(lo: Column, hi: Column, g_lo: Column, g_hi: Column, size: Column,
                origin_h: Column, size_h: Column, n: Column):
    # Bounds are clamped to one tile beyond the grid before any index
    # arithmetic, which leaves lo/hi unchanged after clamping to the grid
    # and keeps huge or far-away bounds from overflowing.
    lo_c = F.least(F.greatest(lo, g_lo - size), g_hi + size)
    hi_c = F.least(F.greatest(hi, g_lo - size), g_hi + size)
    return (F.greatest(index_floor(lo_c, origin_h, size_h), F.lit(0)).cast("int"),
            F.least(index_below(hi_c, origin_h, size_h), n - 1).cast("int"))


def with_cover_range(boxes: DataFrame, specs: DataFrame) -> DataFrame:
    """Join boxes (grid_id, x0, y0, x1, y1) with their usable grid and add lo/hi per axis.

    Boxes on unusable or unknown grids are dropped. ``covers`` is false when
    the box touches no tile.
    """
    grids = bounded_broadcast(usable_specs(specs).select(
        "grid_id", F.col("x0").alias("gx0"), F.col("y0").alias("gy0"), F.col("x1").alias("gx1"),
        F.col("y1").alias("gy1"), "size", "X", "Y", "S", "nx", "ny"))
    joined = boxes.join(grids, "grid_id")
    lo_x, hi_x = _axis_range(F.col("x0"), F.col("x1"), F.col("gx0"), F.col("gx1"), F.col("size"),
                             F.col("X"), F.col("S"), F.col("nx"))
    lo_y, hi_y = _axis_range(F.col("y0"), F.col("y1"), F.col("gy0"), F.col("gy1"), F.col("size"),
                             F.col("Y"), F.col("S"), F.col("ny"))
    ranged = (joined.withColumn("lo_x", lo_x).withColumn("hi_x", hi_x)
              .withColumn("lo_y", lo_y).withColumn("hi_y", hi_y))
    ranged = ranged.withColumn("covers", (F.col("lo_x") <= F.col("hi_x")) & (F.col("lo_y") <= F.col("hi_y")))
    return ranged.drop("gx0", "gy0", "gx1", "gy1", "size", "X", "Y", "S", "nx", "ny")


def explode_range(ranges: DataFrame) -> DataFrame:
    """One row per covered tile of each range row (guarded: an empty range gives nothing)."""
    covered = ranges.filter(F.col("covers"))
    with_x = covered.withColumn("ix", F.explode(F.sequence(F.col("lo_x"), F.col("hi_x"))))
    return with_x.withColumn("iy", F.explode(F.sequence(F.col("lo_y"), F.col("hi_y"))))


def spread_by_tile(tiles: DataFrame) -> DataFrame:
    """Hash-partition covered tiles by tile key before they meet the grid.

    A few hundred boxes can expand into millions of (box, tile, keyword)
    rows; an explicit partition count keeps adaptive execution from
    coalescing the small pre-expansion input into one task, and the tile
    key lines the rows up with the grid for the join.
    """
    n = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(n, "grid_id", "ix", "iy")


def usable_requests(requests: DataFrame, specs: DataFrame) -> DataFrame:
    """The 'ok' requests on usable grids, with their covered index ranges."""
    ok = parse_area_requests(requests).filter(F.col("status") == "ok")
    return with_cover_range(ok, specs)


def covering_tiles(requests: DataFrame, specs: DataFrame) -> DataFrame:
    """request_id, ix, iy for every tile each usable request touches."""
    return explode_range(usable_requests(requests, specs)).select("request_id", "ix", "iy")


def area_tiles(requests: DataFrame, specs: DataFrame, weights: DataFrame) -> DataFrame:
    """request_id, ix, iy, keyword, weight: every stored keyword row of every covered tile.

    ``weights`` is the long form with grid_id (as from ``build_all_grids``).
    """
    tiles = explode_range(usable_requests(requests, specs)).select("request_id", "grid_id", "ix", "iy")
    return spread_by_tile(tiles).join(weights, ["grid_id", "ix", "iy"]).select("request_id", "ix", "iy", "keyword", "weight")


def range_topics(ranges: DataFrame, weights: DataFrame) -> DataFrame:
    """RANGE columns and topics of each distinct covered range, in several rows that share no keyword."""
    return merge_ranges(ranges.filter(F.col("covers")).select(*RANGE).distinct(), weights, ["ix", "iy"], tile_sums)


def area_topic_weights(requests: DataFrame, specs: DataFrame, weights: DataFrame) -> DataFrame:
    """request_id, keyword, weight: each request's merged keyword weights, no threshold."""
    reqs = usable_requests(requests, specs).filter(F.col("covers"))
    return reqs.select("request_id", *RANGE).join(range_topics(reqs, weights), list(RANGE)).select("request_id", F.inline("topics"))


def best_and_above(parts: DataFrame, threshold: float, key: Sequence[str] = RANGE) -> DataFrame:
    """Key columns, best (negative weight and keyword of the heaviest topic) and the topics above the threshold of each row."""
    keyed = F.transform("topics", lambda t: F.struct((-t["weight"]).alias("neg"), t["keyword"].alias("keyword")))
    return parts.select(*key, F.array_min(keyed).alias("best"), F.filter("topics", lambda t: t["weight"] > threshold).alias("above"))


def range_answers(parts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """RANGE columns, main and topics of each range, from the rows of ``range_topics``."""
    best = F.min("best")
    return (best_and_above(parts, threshold).groupBy(*RANGE)
            .agg(topic(best["keyword"], -best["neg"]).alias("main"), ranked(F.flatten(F.collect_list("above"))).alias("topics")))


def area_main_topic(requests: DataFrame, specs: DataFrame, weights: DataFrame) -> DataFrame:
    """request_id, keyword, weight of each request's heaviest keyword (before the threshold)."""
    reqs = usable_requests(requests, specs).filter(F.col("covers"))
    answers = range_answers(range_topics(reqs, weights)).select(*RANGE, "main.*")
    return reqs.select("request_id", *RANGE).join(answers, list(RANGE)).select("request_id", "keyword", "weight")


def area_ranked_topics(requests: DataFrame, specs: DataFrame, weights: DataFrame,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """request_id, rank, keyword, weight for the keywords above the threshold."""
    reqs = usable_requests(requests, specs).filter(F.col("covers"))
    answers = range_answers(range_topics(reqs, weights), threshold).select(*RANGE, "topics")
    listed = reqs.select("request_id", *RANGE).join(answers, list(RANGE))
    return listed.select("request_id", F.posexplode("topics").alias("pos", "t")).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.keyword").alias("keyword"), F.col("t.weight").alias("weight"))


def classify_requests(requests: DataFrame, specs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed requests, whose status is 'bad_grid', 'bad_bounds', 'inverted' or 'ok', the first that applies."""
    parsed = parse_area_requests(requests, keep)
    valid_ids = bounded_broadcast(usable_specs(specs).select("grid_id", F.lit(True).alias("_usable")))
    status = F.when(F.col("_usable").isNull(), "bad_grid").otherwise(F.col("status"))
    return parsed.join(valid_ids, "grid_id", "left").withColumn("status", status).drop("_usable")


def attach_answers(classified: DataFrame, answered: DataFrame) -> DataFrame:
    """One row per request: the main and topics of `answered`, which has all 'ok' requests, and nulls for the others.

    The others are added as they are: long lists of topics are not shuffled again.
    """
    answers = answered.select(
        "request_id", "status", F.col("main.keyword").alias("main_keyword"), F.col("main.weight").alias("main_weight"),
        F.when(F.col("main").isNotNull(), F.col("topics")).alias("topics"))
    return answers.unionByName(classified.filter(F.col("status") != "ok").select("request_id", "status"), allowMissingColumns=True)


def answer_area_requests(requests: DataFrame, specs: DataFrame, weights: DataFrame,
                         threshold: float = DEFAULT_THRESHOLD,
                         merge: Callable[[DataFrame, DataFrame], DataFrame] = range_topics) -> DataFrame:
    """One answer per logged request: status, main_keyword, main_weight, topics.

    Only 'ok' rows carry an answer. ``weights`` must hold the long form of every
    grid the requests use (or of the single grid they are restricted to), or
    whatever ``merge`` makes the topics of covered ranges from.
    """
    classified = classify_requests(requests, specs)
    ok = with_cover_range(classified.filter(F.col("status") == "ok"), specs)
    answers = range_answers(merge(ok, weights), threshold)
    return attach_answers(classified, ok.join(answers, list(RANGE), "left"))


def compute_area(weights: DataFrame, spec: GridSpec, x0: float, y0: float, x1: float, y1: float,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One answer for one box on one grid: a single row of main and topics.

    ``weights`` is the grid's long form (ix, iy, keyword, weight). Bounds
    that are null, NaN or inverted raise ValueError. Both fields are null
    when the box covers no keyword; topics is empty when none exceeds the
    threshold.
    """
    lo_x, hi_x, lo_y, hi_y = cover_range(spec, x0, y0, x1, y1)
    spark = weights.sparkSession
    if lo_x > hi_x or lo_y > hi_y:
        return spark.createDataFrame(
            [(None, None)], "main struct<keyword:string,weight:double>, "
            "topics array<struct<keyword:string,weight:double>>")
    inside = weights.filter(F.col("ix").between(lo_x, hi_x) & F.col("iy").between(lo_y, hi_y))
    merged = inside.groupBy("keyword").agg(sum_hundredths(F.col("weight")).alias("weight"))
    answer = merged.agg(
        heaviest(F.col("keyword"), F.col("weight")).alias("main"),
        ranked(F.collect_list(F.when(F.col("weight") > F.lit(threshold),
                                     topic(F.col("keyword"), F.col("weight"))))).alias("topics"))
    return answer.select("main", F.when(F.col("main").isNotNull(), F.col("topics")).alias("topics"))


def cover_range(spec: GridSpec, x0: float, y0: float, x1: float, y1: float):
    """(lo_x, hi_x, lo_y, hi_y) of a box on a grid, computed on the driver for one box."""
    import math
    vals = [x0, y0, x1, y1]
    if any(v is None or math.isnan(v) for v in vals):
        raise ValueError("box bound is missing or NaN")
    if x0 > x1 or y0 > y1:
        raise ValueError("box is inverted")

    def axis(lo, hi, g_lo, g_hi, origin_h, n):
        lo = min(max(lo, g_lo - spec.size), g_hi + spec.size)
        hi = min(max(hi, g_lo - spec.size), g_hi + spec.size)
        k = math.floor((lo * 100.0 - origin_h) / spec.S)
        if lo < (origin_h + k * spec.S) / 100.0:
            k -= 1
        elif lo >= (origin_h + (k + 1) * spec.S) / 100.0:
            k += 1
        g = math.ceil((hi * 100.0 - origin_h) / spec.S) - 1
        if hi <= (origin_h + g * spec.S) / 100.0:
            g -= 1
        elif hi > (origin_h + (g + 1) * spec.S) / 100.0:
            g += 1
        return max(k, 0), min(g, n - 1)

    lo_x, hi_x = axis(x0, x1, spec.x0, spec.x1, spec.X, spec.nx)
    lo_y, hi_y = axis(y0, y1, spec.y0, spec.y1, spec.Y, spec.ny)
    return lo_x, hi_x, lo_y, hi_y


def box_weights(weights: DataFrame, spec: GridSpec, x0: float, y0: float, x1: float, y1: float,
                keys=()) -> Optional[DataFrame]:
    """Merged keyword weights of one box (keyword, weight), or None when it covers nothing."""
    lo_x, hi_x, lo_y, hi_y = cover_range(spec, x0, y0, x1, y1)
    if lo_x > hi_x or lo_y > hi_y:
        return None
    inside = weights.filter(F.col("ix").between(lo_x, hi_x) & F.col("iy").between(lo_y, hi_y))
    return inside.groupBy(*keys, "keyword").agg(sum_hundredths(F.col("weight")).alias("weight"))


def near_box(points: DataFrame, spec: GridSpec, x0: float, y0: float, x1: float, y1: float) -> DataFrame:
    """The points that may lie in the tiles a box covers, by plain bounds that Parquet scans can skip by."""
    lo_x, hi_x, lo_y, hi_y = cover_range(spec, x0, y0, x1, y1)
    return points.filter(F.col("lng").between(spec.ex(lo_x), spec.ex(hi_x + 1))
                         & F.col("lat").between(spec.ey(lo_y), spec.ey(hi_y + 1)))
