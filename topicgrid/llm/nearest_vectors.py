"""Approximate nearest neighbours by cosine, with multi-index hashing.

A rotation learned from a sample makes the signs of a vector's components a
binary code that keeps angles. Codes are cut into substrings, and every block of
the corpus keeps an inverted list for each value of each substring. Two codes
that differ in few bits differ in fewer still in one of their substrings, so
probing the lists of all values near the query's finds every code within a
radius. What is found is ranked by the vectors themselves. The radius follows
from the sample: it holds nearly all true neighbours there. Queries that find
too few vectors look further, in the end at all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that the rotation and the radius are learned from at most, picked by a hash of their rows.
SAMPLE_VECTORS = 10_000
#: Share of the sample's true neighbours that lie within the radius.
WITHIN = 0.98
#: Numbers in one block of vectors; a task searches one block for one block of queries.
BLOCK_NUMBERS = 1 << 21
BITS, SUBSTRING = 64, 16


@dataclass(frozen=True)
class Coder:
    """Turns vectors of `size` numbers into codes of `bits` bits; `radius` is how far neighbours' codes lie apart."""

    size: int
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (unit(vectors) - self.mean) @ self.rotation > 0
        return signs.astype(np.uint64) @ (np.uint64(1) << np.arange(self.bits, dtype=np.uint64))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 50) -> np.ndarray:
    """Principal directions, turned so that the vectors lie close to the corners of a cube."""
    _, _, directions = np.linalg.svd(vectors.T @ vectors)
    projected = vectors @ directions[:bits].T
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return directions[:bits].T @ turn


def usable(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold `size` finite numbers that are not all zero, and their vectors as doubles."""
    fits = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), size), False)))
    numbers = column.take(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    vectors = numbers.reshape(-1, size)
    good = np.isfinite(vectors).all(1) & vectors.any(1)
    return fits[good], vectors[good]


def fit(embeddings: DataFrame, k: int = 5, sample: int = SAMPLE_VECTORS) -> Coder:
    """Learn codes on at most `sample` rows. The commonest length of a vector in them is the one searched."""
    rows = (embeddings.select("vec_id", "embedding").where("size(embedding) > 0")
            .orderBy(F.xxhash64("vec_id", "embedding")).limit(sample).toArrow().column("embedding").combine_chunks())
    lengths = Counter(pc.list_value_length(rows).to_pylist()).most_common(1)
    size = lengths[0][0] if lengths else 1
    vectors = unit(usable(rows, size)[1])
    if len(vectors) < 2:
        return Coder(size, np.zeros(size), np.eye(size, min(size, BITS)), min(size, BITS))
    mean = vectors.mean(0)
    coder = Coder(size, mean, learn_rotation(vectors - mean, min(size, BITS)), 0)
    codes, distances = coder.codes(vectors), []
    for i in range(min(len(vectors), 500)):
        near = vectors @ vectors[i]
        near[i] = -np.inf
        nearest = np.argpartition(-near, min(k, len(near) - 1) - 1)[:k]
        distances.append(np.bitwise_count(codes[nearest] ^ codes[i]))
    return Coder(size, mean, coder.rotation, int(np.quantile(np.concatenate(distances), WITHIN, method="higher")))


def encode(embeddings: DataFrame, coder: Coder) -> DataFrame:
    """row, vec_id, vector and code of every row that takes part; row numbers hold once this is checkpointed.

    Vectors that are null, zero, of another length, or hold a null or a number that is not finite take no part.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = usable(batch.column("embedding"), coder.size)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * coder.size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel())),
                 pa.array(coder.codes(vectors).view(np.int64))], ["vec_id", "vector", "code"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return (embeddings.select("vec_id", "embedding").mapInArrow(step, f"vec_id {kind}, vector array<double>, code long")
            .withColumn("row", F.monotonically_increasing_id()))


def near_values(width: int, reach: int) -> np.ndarray:
    """All values of `width` bits of which at most `reach` are set."""
    return np.array([sum(1 << b for b in bits) for n in range(min(reach, width) + 1) for bits in combinations(range(width), n)], np.int64)


class SubstringIndex:
    """The codes of one block, listed by the value of each of their substrings."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.codes, self.parts = codes, []
        for low in range(0, bits, SUBSTRING):
            width = min(SUBSTRING, bits - low)
            values = self._value(codes, low, width)
            order = np.argsort(values, kind="stable")
            self.parts.append((low, width, order, np.searchsorted(values[order], np.arange((1 << width) + 1))))

    @staticmethod
    def _value(code: np.ndarray, low: int, width: int) -> np.ndarray:
        return ((code >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)

    def plan(self, radius: int) -> list[np.ndarray]:
        """What to probe in each substring: were all of them further away than this, the codes would differ by more than `radius`."""
        reach, more = divmod(radius, len(self.parts))
        return [near_values(width, reach - (k > more)) for k, (_, width, _, _) in enumerate(self.parts)]

    def within(self, code: np.uint64, radius: int, plan: list[np.ndarray]) -> np.ndarray:
        """The places of all codes that differ from `code` in at most `radius` bits."""
        met = np.zeros(len(self.codes), bool)
        for (low, width, order, first), flips in zip(self.parts, plan, strict=True):
            values = self._value(code, low, width) ^ flips
            start, size = first[values], first[values + 1] - first[values]
            start, size = start[size > 0], size[size > 0]
            met[order[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]] = True
        found = np.flatnonzero(met)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _in_blocks(rows: DataFrame, size: int, mine: str, others: str, other_blocks: int) -> tuple[DataFrame, int]:
    blocks = max(math.ceil(rows.count() * size / BLOCK_NUMBERS), 1)
    return rows.withColumn(mine, F.expr(f"pmod(xxhash64(row), {blocks})")).withColumn(
        others, F.explode(F.expr(f"sequence(0L, {other_blocks} - 1L)"))), blocks


def search_radius(index: DataFrame, queries: DataFrame, coder: Coder, k: int, radius: int) -> DataFrame:
    """query_row, query_id, vec_id, row and score: the k nearest within the radius, of each query in each block."""
    n_query = max(math.ceil(queries.count() * coder.size / BLOCK_NUMBERS), 1)
    listed, n_index = _in_blocks(index, coder.size, "block", "part", n_query)
    asked, _ = _in_blocks(queries, coder.size, "part", "block", n_index)

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        vectors, wanted = _matrix(block), _matrix(part)
        rows, ids = np.asarray(block["row"]), np.asarray(block["vec_id"])
        lengths, found = np.linalg.norm(vectors, axis=1), []
        inside = SubstringIndex(np.asarray(block["code"]).view(np.uint64), coder.bits)
        plan = inside.plan(radius)
        for i, (code, own) in enumerate(zip(np.asarray(part["code"]).view(np.uint64), np.asarray(part["row"]), strict=True)):
            at = inside.within(code, radius, plan)
            at = at[rows[at] != own]
            # summed row by row, so equal vectors score the same wherever they stand
            score = np.einsum("ij,j->i", vectors[at], wanted[i]) / (lengths[at] * np.linalg.norm(wanted[i]))
            if len(at) > k:
                best = score >= np.partition(score, len(at) - k)[len(at) - k]
                at, score = at[best], score[best]
            best = np.lexsort((rows[at], ids[at], -score))[:k]
            found.append((np.full(len(best), i), at[best], score[best]))
        query, at, score = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
        return pa.table({"query_row": part["row"].take(query), "query_id": part["vec_id"].take(query),
                         "vec_id": block["vec_id"].take(at), "row": rows[at], "score": score.astype(float)})

    kind = index.schema["vec_id"].dataType.simpleString()
    return (listed.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
            .applyInArrow(search, f"query_row long, query_id {kind}, vec_id {kind}, row long, score double"))


def nearest(index: DataFrame, queries: DataFrame, coder: Coder, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k nearest other rows found, or all if there are fewer.

    `queries` are rows of the checkpointed `index`. Ties go to the smaller vec_id.
    """
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id", "row")
    radius, done = coder.radius, None
    while True:
        found = (search_radius(index, queries, coder, k, radius).withColumn("rank", F.row_number().over(order))
                 .where(F.col("rank") <= k).checkpoint())
        full = found.where(F.col("rank") == k).select(F.col("query_row").alias("row"))
        queries = queries.join(full, "row", "left_anti").checkpoint()
        last = radius >= coder.bits or queries.isEmpty()
        kept = found if last else found.join(full.withColumnRenamed("row", "query_row"), "query_row", "left_semi")
        done = kept if done is None else done.unionByName(kept)
        if last:
            return done.select("query_id", "rank", "vec_id", "score")
        radius = min(2 * radius + 1, coder.bits)


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every vector whose id is divisible by `every`."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    coder = fit(embeddings)
    index = encode(embeddings, coder).checkpoint()
    return nearest(index, index.where(F.col("vec_id") % every == 0), coder)
