"""Nearest vectors against brute force: exact within a radius, and recall with the learned one."""

import numpy as np
import pytest

from topicgrid.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, row long, code string"  # the last two clash with the operator's own names


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "c")
                                  for i, v in vectors], SCHEMA)


def brute_force(rows, every, k):
    good = [(i, np.asarray(v, np.float32).astype(float)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    result = {}
    for n, (i, q) in enumerate(good):
        if i % every == 0:
            scores = [(-(q @ v) / (np.linalg.norm(q) * np.linalg.norm(v)), j) for m, (j, v) in enumerate(good) if m != n]
            result[i] = sorted((round(s, 12), j) for s, j in scores)[:k]
    return result


def found(spark, rows, every, k=5):
    embeddings = table(spark, rows)
    coder = nv.fit(embeddings, k)
    index = nv.encode(embeddings, coder).checkpoint()
    made = {}
    for r in nv.nearest(index, index.where(f"vec_id % {every} = 0"), coder, k).orderBy("query_id", "rank", "vec_id").collect():
        made.setdefault(r.query_id, []).append((round(-r.score, 12), r.vec_id))
    return made


@pytest.mark.parametrize("radius", [0, 3, 10, 23, 64])
def test_probing_finds_every_code_within_the_radius(radius):
    random = np.random.default_rng(radius)
    codes = random.integers(0, 1 << 40, 3000, dtype=np.uint64)
    codes[1000:] = codes[0] ^ (random.integers(0, 1 << 40, 2000, dtype=np.uint64) & random.integers(0, 1 << 40, 2000, dtype=np.uint64))
    index = nv.SubstringIndex(codes, 40)
    for code in codes[::300]:
        expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
        assert index.within(code, radius, index.plan(radius)).tolist() == expected.tolist()


def test_recall_on_random_vectors_and_near_copies(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_NUMBERS", 32 * 500)  # several blocks
    random = np.random.default_rng(1)
    vectors = random.standard_normal((2000, 32))
    vectors[1200:] = vectors[0] + random.standard_normal((800, 32)) * 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    made, expected = found(spark, rows, 20), brute_force(rows, 20, 5)
    assert made.keys() == expected.keys() and all(len(v) == 5 for v in made.values())
    hits = sum(len({j for _, j in made[q]} & {j for _, j in expected[q]}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected)


def test_odd_vectors_repeats_ties_and_too_few_rows(spark):
    odd = [(10, None), (20, []), (30, [0, 0, 0]), (40, [1, None, 0]), (50, [1, float("nan"), 0]), (60, [1, float("inf"), 0]), (70, [1, 2])]
    rows = [(0, [1, 0, 0]), (0, [1, 0, 0]), (3, [2, 0, 0]), (1, [2, 0, 0]), (2, [-1, 0, 0]), (100, [0, 1, 1]), *odd]
    made = found(spark, rows, 100)
    assert made[100] == [(0, 0), (0, 0), (0, 1), (0, 2), (0, 3)]
    # both rows with id 0 ask, and each finds the other
    assert made[0] == [n for n in [(-1, 0), (-1, 1), (-1, 3), (0, 100), (1, 2)] for _ in range(2)]
    assert found(spark, rows[:1], 1) == {} and found(spark, odd, 10) == {} and found(spark, [], 1) == {}
