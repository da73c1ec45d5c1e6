"""Draws the documents that look most like a target corpus, by importance resampling.

An untrained regular expression splits the lower-cased text into words with
their offsets. A feature is a run of words: the pair of its first word's start
and its last word's end picks it from the text. Features are counted in
buckets by checksum, once for the corpus and once for the target. A bucket's
gain is how much likelier it is in the target, and a document weighs the mean
gain of its features. Seeded Gumbel noise turns the highest weights into a
random draw without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from topicgrid.llm.arrays import over_chunks
from topicgrid.llm.repeated_passages import row_key
from topicgrid.operators.ranking import global_rank

#: ASCII characters other than digits and small letters part words; every other character belongs to a word.
_PARTING = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_WORDS = Split(Regex(f"[^{_PARTING}]+"), "removed", invert=True)
_BETWEEN = re.compile(f"[{_PARTING}]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Characters of a text that are split at once.
PIECE = 1 << 20


def features(text: str | None, longest: int = 1) -> Iterator[str]:
    """All runs of 1 to `longest` consecutive words of a text, joined by one space, repeats included.

    Only A-Z are lower-cased. A null text has none. A long text is split piece
    by piece; each piece begins with the words that runs from the one before need.
    """
    text = (text or "").encode().translate(_LOWER).decode()
    start = stop = carried = 0
    while stop < len(text):
        between = _BETWEEN.search(text, stop + PIECE)
        stop = between.start() if between else len(text)
        piece = text[start:stop]
        words = _WORDS.pre_tokenize_str(piece)
        yield from [word for word, _ in words[carried:]]
        for size in range(2, longest + 1):
            first = max(carried - size + 1, 0)
            for (_, (begin, _)), (_, (_, end)) in zip(words[first:], words[first + size - 1:]):
                yield _BETWEEN.sub(" ", piece[begin:end])
        carried = min(longest - 1, len(words))
        start = start + words[-carried][1][0] if carried else stop


def hashed_features(texts: DataFrame, buckets: int, longest: int, names: str) -> DataFrame:
    """The columns `names`, a schema without text, and `features`: the bucket of each feature, packed."""
    kind = np.min_scalar_type(buckets - 1)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = [(np.fromiter((crc32(f.encode()) for f in features(text.as_py(), longest)), np.uint32) % buckets)
                  .astype(kind).tobytes() for text in batch.column("text")]
        kept = batch.drop_columns(["text"])
        return pa.RecordBatch.from_arrays([*kept.columns, pa.array(packed, pa.binary())], [*kept.schema.names, "features"])

    return texts.mapInArrow(over_chunks(step), f"{names}, features binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> list[int]:
    """How many features fall in each bucket. Tasks count their own rows first and send one row a bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("features"):
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in (hashed.select("features").mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # at most one row a bucket
        counts[bucket] = n
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Per bucket 1000 times the log of its smoothed share in the target over that in the corpus, rounded down."""
    size, s_total, t_total = float(len(corpus)), float(sum(corpus)), float(sum(target))
    return np.array([math.floor(1000 * math.log((t + 1) * (s_total + size) / ((s + 1) * (t_total + size))))
                     for s, t in zip(corpus, target, strict=True)], np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the id alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Per row doc_id, n_features, weight, score, rank and row_key, all long but for the type of doc_id.

    Of the n rows with at least `least_words` words, the percent * n // 100
    with the highest scores are drawn and ranked from 1, ties to the smaller
    doc_id. rank is null for all others. Null and empty texts have no features
    and weigh 0, as does every text if the target is empty and the corpus too.
    Equal rows are drawn one by one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    hashed = hashed_features(documents.select("doc_id", row_key().alias("row_key"), "text"), buckets, longest,
                             f"doc_id {kind}, row_key long").checkpoint()
    gain = gains(bucket_counts(hashed, buckets),
                 bucket_counts(hashed_features(target.select("text", F.lit(0).alias("none")), buckets, longest, "none int"), buckets))
    width = np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gain[np.frombuffer(packed.as_buffer(), width)] for packed in batch.column("features")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array([len(f) for f in found], pa.int64()),
                 pa.array([int(f.sum()) // max(len(f), 1) for f in found], pa.int64())],
                ["doc_id", "row_key", "n_features", "weight"])

    # n words make n + (n - 1) + ... runs, so the least number of runs tells the least number of words
    least = sum(max(least_words - size + 1, 0) for size in range(1, longest + 1))
    scored = (hashed.mapInArrow(weigh, f"doc_id {kind}, row_key long, n_features long, weight long")
              .withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)).checkpoint())
    enough = F.col("n_features") >= least
    drawn = scored.where(enough).count() * percent // 100
    ranked = global_rank(scored.where(enough), [F.col("score").desc(), F.col("doc_id").asc(), F.col("row_key").asc()])
    rank = F.when(F.col("rank") <= drawn, F.col("rank").cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank", "row_key"]
    return (ranked.withColumn("rank", rank).select(columns)
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")).select(columns)))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tenth of the documents to train on for texts like the benchmark's."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
