"""Substring de-duplication of word sequences through difference-cover anchors.

Two equal windows of `window` words may start at any two positions. A
difference cover of a period holds, for every two positions, a shift below
the period that moves both onto the cover. So it is enough to hash short
blocks of words at cover positions: any long match shares an aligned block.
Only around blocks that occur twice are all windows compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicgrid.llm.arrays import mix, over_chunks, range_hashes, text_bytes, word_hashes, word_ranges
from topicgrid.llm.shared_keys import PACKED, bucket_count, pack, repeated_places

#: Perfect difference covers: every remainder modulo the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18),
          57: (0, 1, 3, 13, 32, 36, 43, 52)}


def row_key() -> F.Column:
    """Names a row by its id and text, so null and repeated ids do no harm."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _cover(window: int) -> tuple[int, tuple[int, ...], int]:
    """Period, cover positions and block length: the longest period that leaves blocks of over a third of a window."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 > window / 3)
    return period, COVERS[period], window - period + 1


def _in_text(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every word number at which `size` words of one text begin, and the text's number."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[texts], texts


def _send(words: np.ndarray, starts: np.ndarray, size: int, owners: np.ndarray, places: np.ndarray,
          buckets: int, kind: type) -> pa.RecordBatch:
    keys = mix(range_hashes(words, starts, starts + size)).astype(kind)
    routes = mix(range_hashes(words, starts, starts + size, base=1))
    return pack(keys, routes, owners, places, buckets)


def repeated_windows(documents: DataFrame, window: int = 35) -> DataFrame:
    """row_key, doc_id and text of the rows that hold a repeated window, with `starts`: the word numbers at which one begins.

    Words are split at ASCII white space. A window is repeated if its words
    also start anywhere else, in the same text or another. Rows without a
    repeated window are left out; a null or short text has none. Rows that
    repeat both id and text are each other's copies.
    """
    period, cover, block = _cover(window)
    buckets = bucket_count(documents)
    rows = documents.select(row_key().alias("row_key"), "doc_id", "text")
    on_cover = np.isin(np.arange(period), cover)

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = word_ranges(data, offsets)
        at, texts = _in_text(first, block)
        places = at - first[texts]
        keep = on_cover[places % period] & (np.diff(first)[texts] >= window)
        owners = np.asarray(batch.column("row_key"))[texts[keep]]
        return _send(word_hashes(data, starts, ends), at[keep], block, owners, places[keep], buckets, np.uint32)

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = word_ranges(data, offsets)
        lists = batch.column("places")
        texts = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
        hits = np.asarray(lists.flatten()) + first[texts]
        # a window that holds the block starts up to period - 1 words before it
        near = np.zeros(len(starts) + 1, np.int32)
        np.add.at(near, np.maximum(hits - period + 1, first[texts]), 1)
        np.add.at(near, hits + 1, -1)
        at, texts = _in_text(first, window)
        keep = np.cumsum(near)[at] > 0
        at, texts = at[keep], texts[keep]
        owners = np.asarray(batch.column("row_key"))[texts]
        return _send(word_hashes(data, starts, ends), at, window, owners, at - first[texts], buckets, np.uint64)

    text = rows.select("row_key", "text")
    found = repeated_places(text.mapInArrow(over_chunks(anchors), PACKED), np.uint32, buckets)
    near = (rows.join(found.withColumnRenamed("owner", "row_key"), "row_key")
            .checkpoint())
    again = repeated_places(near.select("row_key", "text", "places")
                            .mapInArrow(over_chunks(windows), PACKED), np.uint64, buckets)
    return near.drop("places").join(again.select(F.col("owner").alias("row_key"), F.col("places").alias("starts")),
                                    "row_key")


def remove_repeated(text: str | None, starts: np.ndarray | None, window: int = 35) -> tuple[list[bytes], int]:
    """The words that no repeated window covers, and the number of all words."""
    words = (text or "").encode().split()
    if starts is None or not len(starts):
        return words, len(words)
    edges = np.zeros(len(words) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.asarray(starts) + window, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)], len(words)


def passage_digests(documents: DataFrame, window: int = 35) -> DataFrame:
    """Per row doc_id, n_words, n_removed and kept_sha256 of the words left, joined by one space."""
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("starts") if "starts" in batch.schema.names else [None] * batch.num_rows
        rows = []
        for key, doc_id, text, starts in zip(batch.column("row_key"), batch.column("doc_id"), batch.column("text"),
                                             lists, strict=True):
            kept, n = remove_repeated(text.as_py(), starts and np.asarray(starts.values), window)
            rows.append((key.as_py(), doc_id.as_py(), n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.string()), strict=True)],
            names=["row_key", "doc_id", "n_words", "n_removed", "kept_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"row_key long, doc_id {kind}, n_words long, n_removed long, kept_sha256 string"
    columns = ["row_key", "doc_id", "text"]
    whole = (documents.withColumn("row_key", row_key()).select(columns)
             .mapInArrow(over_chunks(digest), schema))
    cut = (repeated_windows(documents, window).dropDuplicates(["row_key"]).select(*columns, "starts")
           .mapInArrow(over_chunks(digest), schema)
           .select("row_key", F.struct("n_removed", "kept_sha256").alias("cut")))
    return whole.join(cut, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("cut.n_removed", "n_removed").alias("n_removed"),
        F.coalesce("cut.kept_sha256", "kept_sha256").alias("kept_sha256"))


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too."""
    return passage_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
