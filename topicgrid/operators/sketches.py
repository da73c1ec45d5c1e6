"""Approximate answers in bounded memory.

distinct keywords per tile  HyperLogLog++ (approx_count_distinct)
heavy keywords              weighted Misra-Gries summaries, merged
keyword totals              count-min sketch as a fixed-size aggregate
tile load quantiles         percentile_approx (a mergeable quantile sketch)
sampled areas               seeded Bernoulli sample keyed by the row's content
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgrid.functions.numbers import weight_decimal
from topicgrid.operators.grid import topic_entries
from topicgrid.sources.synthetic import uniform


def approx_tile_distinct_keywords(entries: DataFrame, rsd: float = 0.02) -> DataFrame:
    """ix, iy, distinct_estimate from tile entries (ix, iy, keyword).

    HyperLogLog++ keeps a few kilobytes per tile whatever its vocabulary,
    and counts small sets exactly.
    """
    return entries.groupBy("ix", "iy").agg(
        F.approx_count_distinct("keyword", rsd).cast("double").alias("distinct_estimate"))


def _misra_gries(counters_kept: int):
    def summarize(batches):
        counters = pd.Series(dtype="float64")
        for batch in batches:
            sums = batch.groupby("keyword", sort=False)["weight"].sum()
            counters = counters.add(sums, fill_value=0.0)
            if len(counters) > counters_kept:
                cut = counters.nlargest(counters_kept + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"keyword": counters.index.astype(object), "counter": counters.values})
    return summarize


def heavy_keywords(entries: DataFrame, counters: int = 1000, report_share: float = 0.0075) -> DataFrame:
    """keyword, weight_estimate for keywords whose estimated share reaches ``report_share``.

    Each partition streams its entries through a weighted Misra-Gries
    summary of ``counters`` counters (memory does not grow with the data);
    a keyword's counter undercounts it by at most the partition weight over
    counters + 1. Summing the partition counters therefore undercounts by at
    most W / (counters + 1) in total. With 1000 counters and reporting at
    0.75 %, every keyword with a share of 1 % or more is reported, none
    below 0.5 % is, and every estimate is within 0.1 % of W.
    """
    usable = entries.select("keyword", "weight").filter(F.col("weight") > 0)
    summaries = usable.mapInPandas(_misra_gries(counters), "keyword string, counter double")
    estimates = summaries.groupBy("keyword").agg(F.sum("counter").alias("weight_estimate"))
    total = entries.agg(F.sum("weight").alias("W")).withColumn("_k", F.lit(1))
    return (estimates.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .filter(F.col("weight_estimate") >= F.col("W") * report_share)
            .select("keyword", "weight_estimate"))


def count_min_totals(entries: DataFrame, epsilon: float = 0.001, delta: float = 0.01,
                     seed: int = 17) -> DataFrame:
    """keyword, weight_estimate from a count-min sketch; never below the exact total.

    The sketch is depth x width decimal sums (width = e / epsilon, depth =
    ln(1 / delta)); its size is fixed by the error bound, not by the data,
    and it is broadcast for the lookups. Each keyword's estimate is the
    smallest of its cells, rounded up to hundredths, so it is at least the
    exact total (rounded or not) and exceeds it by at most epsilon W (plus
    0.01) with probability 1 - delta. Weights must be non-negative.
    """
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("r")

    def cell(keyword: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.col("r"), keyword), F.lit(width))

    spread = entries.select("keyword", "weight", rows).select("r", cell(F.col("keyword")).alias("c"), "weight")
    sketch = spread.groupBy("r", "c").agg(F.sum(weight_decimal(F.col("weight"))).alias("s"))
    keywords = entries.select("keyword").distinct().select("keyword", rows)
    looked_up = keywords.select("keyword", "r", cell(F.col("keyword")).alias("c")).join(
        F.broadcast(sketch), ["r", "c"])
    smallest = looked_up.groupBy("keyword").agg(F.min("s").alias("s"))
    return smallest.select("keyword", (F.ceil(F.col("s") * 100) / F.lit(100.0)).cast("double")
                           .alias("weight_estimate"))


def load_quantiles(counts: DataFrame, column: str = "points", accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of a count column, each an element within 1/accuracy of its target rank."""
    q = F.percentile_approx(column, [0.5, 0.9, 0.99], accuracy)
    return counts.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


#: Copies of one row that are numbered at once.
_COPIES = 1 << 20


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Equal rows are counted and numbered, and a row's draw is a hash of its
    content and number. So the sample depends neither on partitions nor on
    where the files lie.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    columns = df.columns
    copies = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    blocks = copies.withColumn("_block", F.explode(F.expr(f"sequence(0L, (_copies - 1) div {_COPIES})")))
    numbered = blocks.withColumn("_copy", F.explode(F.expr(
        f"sequence(_block * {_COPIES}, least(_copies, (_block + 1) * {_COPIES}) - 1)")))
    return numbered.filter(uniform(seed, "sample", F.struct(*columns, "_copy")) < F.lit(fraction)).select(*columns)


def tile_entries(placed: DataFrame) -> DataFrame:
    return topic_entries(placed, keep=("ix", "iy"))
