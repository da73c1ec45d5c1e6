"""Exact de-duplication by naming blocks of text.

A text without its white space is cut into blocks of fixed size. Equal blocks
get one integer name and different blocks different names. Then adjacent
names are paired and the pairs named in turn, until one name is left that
stands for the whole text. A name is the block's 64-bit hash and a number that
tells apart different blocks with one hash, in sorted order, so names never
collide and depend on the content alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicgrid.llm.repeated_passages import row_key

BLOCK_CHARS = 4096


def _name(rows: DataFrame, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """`rows` with `names`, one for each of `items`; `row_key` and `items` are the only columns read."""
    items = rows.select(F.explode("items").alias("item")).select(fingerprint(F.col("item")).alias("hash"), "item")
    shared = (items.groupBy("hash").agg(F.min("item").alias("low"), F.max("item").alias("high"))
              .where("low < high").select("hash").checkpoint())
    if shared.isEmpty():
        return rows.withColumn("names", F.transform("items", lambda x: F.struct(
            fingerprint(x).alias("hash"), F.lit(0).alias("tie")))).drop("items")
    # n different blocks have n * n / 2**65 expected pairs with one hash: a few rows for any corpus
    ties = items.join(F.broadcast(shared), "hash").distinct().withColumn(
        "tie", F.row_number().over(Window.partitionBy("hash").orderBy("item")))
    named = (rows.select("row_key", F.posexplode("items").alias("at", "item"))
             .withColumn("hash", fingerprint(F.col("item"))).join(F.broadcast(ties), ["hash", "item"], "left")
             .select("row_key", "at", F.struct("hash", F.coalesce("tie", F.lit(0)).alias("tie")).alias("name")).distinct()
             .groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("names"))
             .select("row_key", F.col("names.name").alias("names")))
    return rows.drop("items").join(named, "row_key")


def text_names(documents: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """row_key, doc_id, n_points, text_sha256, n_blocks and name; texts equal but for white space share the last two.

    White space is the ASCII characters 9 to 13 and 32. A null text counts as empty.
    """
    bare = F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\x0c\r", "")
    rows = documents.select(row_key().alias("row_key"), "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_points"),
                            bare.alias("bare"))
    blocks = F.transform(F.expr(f"sequence(0, greatest(length(bare) - 1, 0) div {block_chars})"),
                         lambda i: F.substring("bare", i * block_chars + 1, F.lit(block_chars)))
    names = _name(rows.select("row_key", "doc_id", "n_points", F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
                              blocks.alias("items")), fingerprint).withColumn("n_blocks", F.size("names")).checkpoint()
    done = names.where("n_blocks = 1")
    rest = names.where("n_blocks > 1")
    while not rest.isEmpty():
        pairs = F.expr("transform(sequence(0, (size(names) - 1) div 2), i -> "
                       "struct(names[2 * i] AS first, get(names, 2 * i + 1) AS second))")
        step = _name(rest.withColumn("items", pairs).drop("names"), fingerprint).select(names.columns).checkpoint()
        done = done.unionByName(step.where("size(names) = 1"))
        rest = step.where("size(names) > 1")
    return done.withColumn("name", F.col("names")[0]).drop("names")


def equal_texts(documents: DataFrame, **options: object) -> DataFrame:
    """Per row doc_id, keep_id, group_size, kept, text_sha256 and row_key.

    Of equal texts the row with the most code points stays, then the one with
    the smallest doc_id, a null id first. Rows that repeat the id and text of
    the one that stays are marked as kept too.
    """
    names = text_names(documents, **options)
    groups = names.groupBy("n_blocks", "name").agg(
        F.min(F.struct((-F.col("n_points")).alias("order"), "doc_id")).alias("best"), F.count("*").alias("group_size"))
    return names.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n_points") == -F.col("best.order"))).alias("kept"),
        "text_sha256", "row_key")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    return equal_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
