"""One weight per topic, however people spell it."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicgrid.functions.numbers import sum_hundredths
from topicgrid.functions.topics import heaviest


def plain(keyword: str) -> str:
    """Letters and digits of a keyword without case, accents and compatibility forms: 'Caffè Nero ✨' gives 'caffenero'."""
    folded = unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", keyword).casefold())
    return "".join(c for c in folded if unicodedata.category(c)[0] in "LN")


@F.pandas_udf(T.StringType())
def _plain(keywords: pd.Series) -> pd.Series:
    return keywords.map(plain)


def merge_spellings(weights: DataFrame) -> DataFrame:
    """ix, iy, keyword, weight, spellings: tile weights with all spellings of a topic as one.

    The topic bears the name of its heaviest spelling on the whole grid, ties to
    the smaller one. A keyword without any letter or digit is a topic of its own.
    Every keyword of the grid is folded once, not once for each tile.
    """
    totals = weights.groupBy("keyword").agg(sum_hundredths(F.col("weight")).alias("total"))
    # a keyword whose plain form is empty has no letter or digit, so it cannot equal another one's plain form
    spelled = totals.withColumn("plain", _plain("keyword")).withColumn(
        "topic", F.when(F.col("plain") == "", F.col("keyword")).otherwise(F.col("plain"))).select("keyword", "total", "topic").checkpoint()
    names = spelled.groupBy("topic").agg(heaviest(F.col("keyword"), F.col("total"))["keyword"].alias("name"))
    named = spelled.join(names, "topic").select("keyword", "name")
    return (weights.join(named, "keyword").groupBy("ix", "iy", F.col("name").alias("keyword"))
            .agg(sum_hundredths(F.col("weight")).alias("weight"), F.count("*").alias("spellings")))
