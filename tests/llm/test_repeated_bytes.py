import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicgrid.llm import repeated_bytes
from topicgrid.llm.repeated_bytes import stretch_digests


def brute_force(rows, window):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[k:k + window] for _, d in data for k in range(len(d) - window + 1))
    out = []
    for i, d in data:
        gone = {j for k in range(len(d) - window + 1) if seen[d[k:k + window]] > 1 for j in range(k, k + window)}
        kept = bytes(b for j, b in enumerate(d) if j not in gone)
        out.append((i, len(d), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("common", [0, 3, 64])
@pytest.mark.parametrize("window,longest", [(3, 1024), (20, 7), (50, 5), (200, 1024)])
def test_equals_brute_force(spark, documents, monkeypatch, window, longest, common):
    monkeypatch.setattr(repeated_bytes, "_COMMON", common)
    monkeypatch.setattr(repeated_bytes, "GRAM", min(repeated_bytes.GRAM, window * 2 // 3))
    monkeypatch.setattr(repeated_bytes, "_LONGEST", longest)
    rng = random.Random(window)
    draw = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage = draw(window * 3)
    texts = [None, "", "a", "a" * (window + 30), "xy" * window * 2, passage, passage[7:]]
    for _ in range(60):
        at = rng.randrange(len(passage))
        texts.append(draw(rng.randrange(2 * window)) + passage[at:at + rng.randrange(2 * window)] + draw(rng.randrange(window)))
    rows = [*enumerate(texts), *[(500, draw(2 * window))] * 2, (None, passage)]
    found = stretch_digests(documents(rows).repartition(3), window)
    assert Counter(map(tuple, found.collect())) == brute_force(rows, window)


def test_windows_around_a_common_passage_spread_over_all_buckets(spark, documents, monkeypatch):
    sent = []
    meet = repeated_bytes.repeated_places
    monkeypatch.setattr(repeated_bytes, "repeated_places", lambda packed, *rest: sent.append(packed) or meet(packed, *rest))
    rng = random.Random(1)
    draw = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = draw(210)
    rows = [(i, draw(300) + passage + draw(300)) for i in range(200)]
    assert min(r.n_removed for r in stretch_digests(documents(rows)).collect()) >= 210
    sizes = [r.size for r in sent[-1].groupBy("bucket").agg(F.sum(F.length("keys")).alias("size")).collect()]
    assert len(sent) == 2 and len(sizes) == repeated_bytes.bucket_count(documents(rows)) and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_empty_table_and_clashing_columns(spark, documents):
    assert stretch_digests(documents([])).count() == 0
    clash = documents(["ab" * 150]).selectExpr("*", *(f"'x' AS {name}" for name in ("places", "starts", "counts", "row_key")))
    assert stretch_digests(clash).first().n_removed == 300
