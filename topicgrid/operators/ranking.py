"""Ranked lists: top-k per group and a distributed global rank."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(name: str) -> list[Column]:
    """Heaviest first, ties by the columns that `name` ends with."""
    ties = {"weight_desc_keyword": ["keyword"], "weight_desc_tile": ["ix", "iy"]}[name]
    return [F.col("weight").desc(), *[F.col(c).asc() for c in ties]]


def top_k(df: DataFrame, keys: Sequence[str], order, k: int) -> DataFrame:
    """The first k rows of each key group by ``order``, with a 1-based ``rank`` (no shared ranks).

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so a group with millions of rows sends at most k rows per map task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_keywords_per_tile(weights: DataFrame, k: int = 3) -> DataFrame:
    """ix, iy, rank, keyword, weight: each tile's k heaviest keywords, ties by keyword."""
    return top_k(weights, ["ix", "iy"], _order("weight_desc_keyword"), k).select(
        "ix", "iy", "rank", "keyword", "weight")


def keyword_top_tiles(weights: DataFrame, k: int = 5) -> DataFrame:
    """keyword, rank, ix, iy, weight: the k tiles where each keyword weighs most."""
    return top_k(weights, ["keyword"], _order("weight_desc_tile"), k).select(
        "keyword", "rank", "ix", "iy", "weight")


def global_rank(df: DataFrame, order) -> DataFrame:
    """Add a 1-based ``rank`` over the whole DataFrame without gathering it in one task.

    The rows are range-sorted across partitions and checkpointed, so both
    passes below see the same partitions; each partition's row count gives
    its offset, and rows are numbered within their own partition.
    """
    part = df.orderBy(*order).withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    counts = part.groupBy("_p").agg(F.count("*").alias("_n"))
    offsets = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    local = Window.partitionBy("_p").orderBy(*order)
    return (part.withColumn("_i", F.row_number().over(local))
            .join(F.broadcast(offsets), "_p")
            .withColumn("rank", (F.col("_off") + F.col("_i")).cast("int"))
            .drop("_p", "_i", "_off"))


def rank_rows(df: DataFrame, keys: Sequence[str] = (), order: str = "weight_desc_keyword") -> DataFrame:
    """Rank rows by a named order, within key groups or over everything."""
    if keys:
        w = Window.partitionBy(*keys).orderBy(*_order(order))
        return df.withColumn("rank", F.row_number().over(w).cast("int"))
    return global_rank(df, _order(order))
