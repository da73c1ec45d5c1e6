"""Benchmark decontamination with a positional index of the corpus.

Test items are cut into windows of words. Each window is looked up by its
rarest word: the index stores, for those words only, every position in the
corpus together with the words around it. A window occurs where the words at
its offsets from such a position are the window's. All of it is DataFrame
code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicgrid.llm.repeated_passages import row_key

#: ASCII characters that are neither letters nor digits part words; every other character belongs to a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Test words sent to every task at once; larger benchmarks are looked up part by part.
PART_WORDS = 500_000


def _plain(word: Column) -> Column:
    return F.translate(word, _CAPITALS, _CAPITALS.lower())


def _words(text: str = "text") -> Column:
    """The words of a text as written; the first or last may be empty where the text starts or ends with a separator."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def _word_count(words: Column) -> Column:
    return F.size(words) - F.when(F.element_at(words, 1) == "", 1).otherwise(0) - F.when(
        (F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """item_id and words of every window of `size` words; an item of fewer words, but not none, is one window."""
    words = F.array_remove(F.transform(_words(), _plain), "")
    return (items.select("item_id", words.alias("all")).where("size(all) > 0")
            .select("item_id", F.explode(F.expr(f"transform(sequence(1, greatest(size(all) - {size} + 1, 1)), "
                                                f"i -> slice(all, i, {size}))")).alias("words")).distinct())


def _parts(words: DataFrame) -> list[DataFrame]:
    """The distinct `word`s in parts of about PART_WORDS, each small enough to send to every task."""
    words = words.select("word").distinct().withColumn("folded", F.lower("word"))
    count = words.count() // PART_WORDS + 1
    return [F.broadcast(words.where(F.expr(f"pmod(xxhash64(word), {count})") == k)) for k in range(count)]


def _postings(documents: DataFrame, words: DataFrame, columns: list[Column]) -> DataFrame:
    """`columns` for every place in the corpus that holds one of `words`; `at` and `tokens` may be read."""
    found = None
    for part in _parts(words):
        # lower() is quick but also folds accented capitals, so equality is checked on what it lets through
        made = (documents.select(row_key().alias("row_key"), _words().alias("tokens"))
                .select("row_key", "tokens", F.posexplode("tokens").alias("at", "token"))
                .join(part, F.lower("token") == F.col("folded")).where(_plain(F.col("token")) == F.col("word"))
                .select("word", *columns))
        found = made if found is None else found.unionAll(made)
    return found


def positional_index(documents: DataFrame, words: DataFrame, reach: int) -> DataFrame:
    """word, row_key, at, start and around: every position of the given words, with up to `reach` words on either side."""
    start = F.greatest(F.col("at") - reach, F.lit(0))
    return _postings(documents, words, ["row_key", "at", start.alias("start"), F.transform(
        F.slice("tokens", start + 1, F.col("at") - start + 1 + reach), _plain).alias("around")])


def occurrences(documents: DataFrame, items: DataFrame, size: int = 10, proximity: bool = False) -> DataFrame:
    """item_id, row_key, start and n_words of every place where a window of an item occurs.

    With `proximity`, a window is also found where all its words stand within
    its length on either side of its rarest word, in any order; start is then
    that word's position and n_words is 1.
    """
    windows = item_windows(items, size).checkpoint()
    placed = windows.select("*", F.posexplode("words").alias("offset", "word"))
    counts = _postings(documents, placed, []).groupBy("word").count()
    # a window with a word that the corpus lacks occurs nowhere
    rarest = (placed.join(counts, "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
              .withColumn("order", F.row_number().over(
                  Window.partitionBy("item_id", "words").orderBy("count", "word", "offset")))
              .where("order = 1 AND count > 0").select("item_id", "words", "offset", "word").checkpoint())
    index = positional_index(documents, rarest, size - 1)
    first = F.col("at") - F.col("offset")
    exact = F.slice("around", F.greatest(first - F.col("start"), F.lit(0)) + 1, F.size("words")) == F.col("words")
    found = index.join(rarest, "word")
    phrases = found.where((first >= F.col("start")) & exact).select(
        "item_id", "row_key", first.alias("start"), F.size("words").alias("n_words"))
    if not proximity:
        return phrases
    near = found.where(F.size(F.array_except("words", "around")) == 0)
    return phrases.unionAll(near.select("item_id", "row_key", F.col("at").alias("start"), F.lit(1).alias("n_words"))).distinct()


def contamination(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per row doc_id, n_words, n_hit, n_items, items_sha256, contaminated and row_key.

    A word is hit if it lies inside any occurrence of a window. Null and empty
    texts have no words. Rows that repeat both id and text get the same result.
    """
    spans = (occurrences(documents, items, size).groupBy("row_key", "start", "n_words")
             .agg(F.collect_set("item_id").alias("items")))
    hits = spans.groupBy("row_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(start, start + n_words - 1)"))))).alias("n_hit"),
        F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_list("items"))),
                                 lambda i: i.cast("string"))).alias("items"))
    return (documents.select(row_key().alias("row_key"), "doc_id", _word_count(_words()).alias("n_words"))
            .join(hits, "row_key", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), "row_key"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which items."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
