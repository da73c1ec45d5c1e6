"""Removal of byte strings that stand anywhere else in the corpus.

Every `window` bytes are represented by their smallest gram: the 40 bytes in
them with the lowest hash. Equal windows have equal grams, and neighbouring
windows mostly share one. So the corpus is searched for grams that occur
twice, and only the stretches of text around those are brought together, by
gram, and compared window by window. A gram with many different stretches
would fill one task. So the stretches of the whole corpus are counted in cells
of grams first, and the windows of a common cell are dealt out by their own
hashes instead. Nothing crosses the end of a text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicgrid.llm.arrays import mix, over_chunks, range_hashes, rolling_hashes, text_bytes
from topicgrid.llm.repeated_passages import row_key
from topicgrid.llm.shared_keys import PACKED, bucket_count, pack, repeated_places

GRAM = 40
#: Windows in one stretch at most; only very repetitive text reaches it.
_LONGEST = 1024
#: Groups that the stretches of one bucket are compared in; their windows' hashes take many times the stretches' own bytes.
_GROUPS = 4
#: Cells of grams in each bucket. A cell is common if it has more stretches than _COMMON, and than _TIMES the even share.
_CELLS, _COMMON, _TIMES = 64, 64, 4
_STRETCH = "bucket int, row_key long, start int, windows int, data binary"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every `width` consecutive values."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _grams(data: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the gram at every byte, lowest hash of every window, and which windows lie in one text."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    hashes = np.full(len(data), np.iinfo(np.uint64).max)
    rolled = mix(rolling_hashes(data.astype(np.uint64) + np.uint64(1), gram))
    hashes[:len(rolled)] = np.where(left[:len(rolled)] >= gram, rolled, hashes[:len(rolled)])
    lowest = _sliding(hashes, window - gram + 1, np.minimum)[:len(data) - window + 1]
    return hashes, lowest, left[:len(lowest)] >= window


def _runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return first, np.diff(np.append(first, len(values)))


def repeated_stretches(documents: DataFrame, window: int = 200) -> DataFrame:
    """row_key, doc_id and text of the rows that hold a repeated window, with `starts` and `counts`: runs of byte positions at which one begins.

    A window is repeated if its bytes also start anywhere else, in the same
    text or another, overlaps included. Rows that repeat both id and text are
    each other's copies. A null or short text has no window.
    """
    gram = min(GRAM, window)
    buckets = bucket_count(documents)
    rows = documents.select(row_key().alias("row_key"), "doc_id", "text")

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        data, offsets = text_bytes(batch.column("text"))
        if len(data) < window:
            return None
        hashes, lowest, whole = _grams(data, offsets, window, gram)
        width = window - gram + 1
        edge = np.zeros(width - 1, np.uint64)
        best = _sliding(np.concatenate((edge, np.where(whole, lowest, 0), edge)), width, np.maximum)
        at = np.flatnonzero(best == hashes[:len(best)])
        texts = np.searchsorted(offsets, at, side="right") - 1
        keys = hashes[at]
        return pack(keys.astype(np.uint32), mix(keys), np.asarray(batch.column("row_key"))[texts],
                    at - offsets[texts], buckets)

    def stretches(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Bytes and text offsets; start, windows, gram and text of every stretch; those that differ, and those with equals here.

        Where the batch has `places`, only stretches around the grams at those bytes count.
        """
        data, offsets = text_bytes(batch.column("text"))
        hashes, lowest, whole = _grams(data, offsets, window, gram)
        first, sizes = _runs_of(np.where(whole, lowest, 0))
        keep = whole[first]
        if "places" in batch.schema.names:
            lists = batch.column("places")
            texts = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
            keep &= np.isin(lowest[first], hashes[np.asarray(lists.flatten()) + offsets[texts]])
        first, sizes = first[keep], sizes[keep]
        pieces = -(-sizes // _LONGEST)
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(first, pieces) + part * _LONGEST
        counts = np.minimum(np.repeat(first + sizes, pieces) - starts, _LONGEST)
        content = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, starts + counts + window - 1)
        order = np.lexsort((counts, content))
        begin, copies = _runs_of(content[order]) if len(order) else (order, order)
        texts = np.searchsorted(offsets, starts, side="right") - 1
        return data, offsets, starts, counts, lowest[starts], texts, order[begin], order[np.repeat(copies > 1, copies)]

    def cells(grams: np.ndarray) -> np.ndarray:
        return (mix(grams) % np.uint64(_CELLS * buckets)).astype(np.int64)

    def tally(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        if len(text_bytes(batch.column("text"))[0]) < window:
            return None
        *_, grams, _, sent, _ = stretches(batch)
        return pa.RecordBatch.from_arrays([pa.array(cells(grams[sent]))], names=["cell"])

    def carry(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets, starts, counts, grams, texts, sent, again = stretches(batch)
        # equal stretches of this chunk are repeated as they are; one of them travels for all
        sent = sent[~np.isin(cells(grams[sent]), common)]
        owners = np.asarray(batch.column("row_key"))[texts]
        at = np.concatenate((sent, again))
        route = np.concatenate((mix(grams[sent]), owners[again].view(np.uint64))) % np.uint64(_GROUPS * buckets)
        carried = [data[starts[i]:starts[i] + counts[i] + window - 1].tobytes() for i in sent] + [None] * len(again)
        return pa.RecordBatch.from_arrays(
            [pa.array(route.astype(np.int32)), pa.array(owners[at]), pa.array((starts - offsets[texts])[at].astype(np.int32)),
             pa.array(counts[at].astype(np.int32)), pa.array(carried, pa.binary())],
            names=["bucket", "row_key", "start", "windows", "data"])

    def scatter(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets, starts, counts, grams, texts, sent, _ = stretches(batch)
        sent = sent[np.isin(cells(grams[sent]), common)]
        size = counts[sent]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts[sent], size)
        texts = np.repeat(texts[sent], size)
        values = data.astype(np.uint64) + np.uint64(1)
        second = range_hashes(values, at, at + window, base=1)
        return pack(mix(range_hashes(values, at, at + window)) ^ second, mix(second),
                    np.asarray(batch.column("row_key"))[texts], at - offsets[texts], buckets)

    def compare(table: pa.Table) -> pa.Table:
        owners, starts, counts = (table.column(c).to_numpy() for c in ("row_key", "start", "windows"))
        known = np.asarray(table.column("data").is_null())
        data, offsets = text_bytes(table.column("data").filter(pa.array(~known)).combine_chunks())
        size = counts[~known]
        stretch = np.repeat(np.arange(len(size)), size)
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = offsets[stretch] + inner
        values = data.astype(np.uint64) + np.uint64(1)
        hashes = mix(range_hashes(values, at, at + window)) ^ range_hashes(values, at, at + window, base=1)
        order = np.argsort(hashes)
        first, copies = _runs_of(hashes[order]) if len(order) else (order, order)
        again = np.zeros(len(order) + 1, bool)
        again[order[np.repeat(copies > 1, copies)]] = True
        # runs of repeated windows inside each stretch
        opens = np.flatnonzero(again[:-1] & ((inner == 0) | ~np.concatenate(([False], again[:-2]))[:len(inner)]))
        closes = np.flatnonzero(again[:-1] & (~again[1:] | np.append(inner[1:] == 0, True)[:len(inner)])) + 1
        return pa.table({"row_key": np.concatenate((owners[known], owners[~known][stretch[opens]])),
                         "start": np.concatenate((starts[known], starts[~known][stretch[opens]] + inner[opens].astype(np.int32))),
                         "windows": np.concatenate((counts[known], (closes - opens).astype(np.int32)))})

    texts = rows.select("row_key", "text")
    found = repeated_places(texts.mapInArrow(over_chunks(anchors), PACKED), np.uint32, buckets).checkpoint()
    tallies = texts.mapInArrow(over_chunks(tally), "cell long").groupBy("cell").agg(F.count("*").alias("n")).checkpoint()
    least = max(_COMMON, _TIMES * (tallies.agg(F.sum("n")).first()[0] or 0) / (_CELLS * buckets))
    # fewer than one cell in _TIMES can be common, and hardly any is without a passage that many texts share
    common = np.array([r.cell for r in tallies.where(F.col("n") > least).select("cell").collect()], np.int64)
    # every join below is by row_key, so the texts are shuffled once and that shuffle is read again
    texts = texts.join(found.withColumnRenamed("owner", "row_key"), "row_key")
    runs = (texts.mapInArrow(over_chunks(carry), _STRETCH)
            .groupBy("bucket").applyInArrow(compare, "row_key long, start int, windows int")
            .groupBy("row_key").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts")))
    if len(common):
        single = repeated_places(texts.mapInArrow(over_chunks(scatter), PACKED), np.uint64, buckets).select(
            F.col("owner").alias("row_key"), F.col("places").alias("starts"), F.expr("array_repeat(1, size(places))").alias("counts"))
        runs = runs.unionByName(single).groupBy("row_key").agg(
            F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("counts")).alias("counts"))
    return rows.join(runs, "row_key")


def cut_bytes(text: str | None, starts: np.ndarray, counts: np.ndarray, window: int) -> tuple[bytes, int, int]:
    """The bytes that no repeated window covers, the number of all bytes, and of maximal removed runs."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + counts + window - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    return data[~gone].tobytes(), len(data), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def stretch_digests(documents: DataFrame, window: int = 200) -> DataFrame:
    """Per row doc_id, n_bytes, n_removed, n_spans and kept_sha256 of the bytes left."""
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, n_bytes, n_spans = zip(*(cut_bytes(t.as_py(), np.asarray(s.values), np.asarray(c.values), window) for t, s, c in zip(
            batch.column("text"), batch.column("starts"), batch.column("counts"), strict=True)), strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column("row_key"), pa.array([n - len(k) for n, k in zip(n_bytes, kept, strict=True)], pa.int64()),
             pa.array(n_spans, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
            names=["row_key", "n_removed", "n_spans", "kept_sha256"])

    cut = (repeated_stretches(documents, window).dropDuplicates(["row_key"]).select("row_key", "text", "starts", "counts")
           .mapInArrow(over_chunks(digest), "row_key long, n_removed long, n_spans long, kept_sha256 string"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = documents.select(row_key().alias("row_key"), "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                             F.sha2(text, 256).alias("whole_sha256"))
    return whole.join(cut, "row_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def repeated_byte_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that stand elsewhere too."""
    return stretch_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
