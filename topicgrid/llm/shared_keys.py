"""Find which 64-bit keys occur more than once over a whole corpus.

Each task sends every distinct key once, packed with the other keys of its
bucket, so a key that a third of all rows hold costs one entry a chunk of
text. Occurrences that meet inside a chunk are reported by the task itself.
A bucket is one hash range of all keys; their number follows the size of the
texts, which is what bounds a bucket's memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "bucket int, met boolean, owners binary, counts binary, places binary, keys binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("met", pa.bool_()), *((c, pa.binary()) for c in (
    "owners", "counts", "places", "keys"))])


#: Bytes of text that send their keys to one bucket.
BUCKET_BYTES = 1 << 24


def bucket_count(texts: DataFrame) -> int:
    """Enough buckets for all tasks, and so many that none outgrows a task however much text there is."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def _runs(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every run of equal keys, or of keys equal in all the arrays."""
    n = len(sorted_keys[0])
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys]))))
    return first, np.diff(np.append(first, n))


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, where the high ones compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _rows(buckets: np.ndarray, met: bool, owners: np.ndarray, places: np.ndarray, keys: np.ndarray) -> list[tuple]:
    order = np.lexsort((places, owners, buckets))
    buckets, owners, places, keys = buckets[order], owners[order], places[order], keys[order]
    rows = []
    for start, size in zip(*_runs(buckets), strict=True):
        part = slice(start, start + size)
        first, counts = _runs(owners[part])
        rows.append((int(buckets[start]), met, owners[part][first].tobytes(), _planes(counts.astype(np.int32)),
                     _planes(places[part]), keys[part].tobytes()))
    return rows


def _by_owner(owners: np.ndarray, places: np.ndarray, buckets: int) -> list[tuple]:
    """Occurrences known to be repeated, which need no key any more."""
    return _rows((owners.view(np.uint64) % np.uint64(buckets)).astype(np.int32), True, owners, places, np.zeros(len(owners), np.uint8))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW.types, strict=True)]
        if rows else [pa.array([], t) for t in _ARROW.types], schema=_ARROW)


def pack(keys: np.ndarray, routes: np.ndarray, owners: np.ndarray, places: np.ndarray,
         buckets: int) -> pa.RecordBatch:
    """The occurrences of one chunk, ready to be dealt out by bucket.

    keys are uint64 or uint32, routes a second hash of the same content that
    picks the bucket, owners int64 row keys and places int32 positions.
    Different contents with equal keys are told apart by their routes.
    """
    order = np.lexsort((routes, keys))
    keys, routes, owners, places = keys[order], routes[order], owners[order], places[order].astype(np.int32)
    first, counts = _runs(keys, routes)
    rows = _rows((routes[first] % np.uint64(buckets)).astype(np.int32), False, owners[first], places[first], keys[first])
    if (counts > 1).any():
        repeated = np.repeat(counts > 1, counts)
        rows += _by_owner(owners[repeated], places[repeated], buckets)
    return _batch(rows)


def _meetings(table: pa.Table, kind: type, across_owners: bool) -> tuple[np.ndarray, np.ndarray]:
    """Owner and place of every occurrence whose key occurs again, or again with another owner."""
    parts: dict[bool, list] = {False: [], True: []}
    for row in table.to_pylist():
        owners = np.repeat(np.frombuffer(row["owners"], np.int64), _from_planes(row["counts"], np.int32))
        parts[row["met"]].append((owners, _from_planes(row["places"], np.int32),
                                  None if row["met"] else np.frombuffer(row["keys"], kind)))
    found = [part[:2] for part in parts[True]]
    if parts[False]:
        owners, places, keys = map(np.concatenate, zip(*parts[False], strict=True))
        order = np.argsort(keys)
        owners, places = owners[order], places[order]
        first, counts = _runs(keys[order])
        again = counts > 1
        if across_owners:
            again &= np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
        again = np.repeat(again, counts)
        found.append((owners[again], places[again]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def repeated_places(packed: DataFrame, kind: type, buckets: int, across_owners: bool = False) -> DataFrame:
    """(owner, places): for each owner all places whose key occurs anywhere else.

    With `across_owners` a key must occur with another owner; then a chunk may hold an owner once only.
    """
    # places found are far fewer bytes than the keys sent, so they gather in fewer buckets
    gathered = buckets // 3 + 1

    def meet(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch(_by_owner(*_meetings(table, kind, across_owners), gathered))])

    def gather(table: pa.Table) -> pa.Table:
        owners, places = _meetings(table, kind, across_owners)
        order = np.lexsort((places, owners))
        owners, places = owners[order], places[order]
        if across_owners:  # an owner with many copies reports each place once
            new = np.ones(len(owners), bool)
            new[1:] = (owners[1:] != owners[:-1]) | (places[1:] != places[:-1])
            owners, places = owners[new], places[new]
        first, _ = _runs(owners)
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(owners)).astype(np.int32)), pa.array(places))
        return pa.table({"owner": owners[first], "places": lists})

    # what a bucket finds travels packed too, dealt out by owner, so the rows follow the buckets and not what they share
    return (packed.groupBy("bucket").applyInArrow(meet, PACKED)
            .groupBy("bucket").applyInArrow(gather, "owner long, places array<int>"))
