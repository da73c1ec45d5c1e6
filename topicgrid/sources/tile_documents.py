"""Tiles as keyed JSON documents for a key-value serving store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json_string(s: Column) -> Column:
    return F.regexp_extract(F.to_json(F.array(s)), r"(?s)^\[(.*)\]$", 1)


def _pair(t: Column) -> Column:
    return F.concat(F.lit("["), _json_string(t["keyword"]), F.lit(","), t["weight"].cast("string"), F.lit("]"))


def tile_documents(rows: DataFrame) -> DataFrame:
    """key, document from nested tile rows (key, x0, y0, x1, y1, topics, main).

    The document holds coords [[x0, y0], [x1, y1]], topics as [keyword, weight]
    pairs in rank order, and main as the first pair.
    """
    coords = F.to_json(F.array(F.array("x0", "y0"), F.array("x1", "y1")))
    pairs = F.array_join(F.transform("topics", _pair), ",")
    doc = F.concat(F.lit('{"coords":'), coords, F.lit(',"topics":['), pairs,
                   F.lit('],"main":'), _pair(F.col("main")), F.lit("}"))
    return rows.select("key", doc.alias("document"))


def write_tile_documents(docs: DataFrame, path: str) -> None:
    """Write the documents, replacing any earlier export."""
    docs.write.mode("overwrite").parquet(path)
