"""Expressions that build and reshape keyword topic lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic(keyword: Column, weight: Column) -> Column:
    """A (keyword, weight) struct with the shared field names."""
    return F.struct(keyword.alias("keyword"), weight.cast("double").alias("weight"))


def lowered_topics(items: Column, field: str) -> Column:
    """One weight-1 topic per array element, from the lower-cased ``field``.

    Lower-casing is the Unicode default full mapping (final sigma becomes
    'ς', 'İ' becomes 'i' plus a combining dot). A null or empty array gives an
    empty list; elements whose field is null give no entry.
    """
    present = F.filter(F.coalesce(items, F.array()), lambda item: item[field].isNotNull())
    return F.transform(present, lambda item: topic(F.lower(item[field]), F.lit(1.0)))


def ranked(pairs: Column) -> Column:
    """Sort (keyword, weight) structs by weight descending, then keyword ascending."""
    keyed = F.transform(pairs, lambda p: F.struct((-p["weight"]).alias("neg"), p["keyword"].alias("keyword")))
    return F.transform(F.array_sort(keyed), lambda k: topic(k["keyword"], -k["neg"]))


def heaviest(keyword: Column, weight: Column) -> Column:
    """Aggregate: the heaviest (keyword, weight), ties to the smaller keyword.

    ``min`` over (-weight, keyword) orders by weight descending, then by the
    keyword's UTF-8 bytes, which is code point order. It combines map-side,
    so a tile or area with a huge vocabulary never sits in one sort.
    """
    best = F.min(F.struct((-weight).alias("neg"), keyword.alias("keyword")))
    return F.when(best.isNotNull(), topic(best["keyword"], -best["neg"]))
