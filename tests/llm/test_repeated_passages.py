import hashlib
import random
from collections import Counter

import pytest

from topicgrid.llm.repeated_passages import COVERS, passage_digests, repeated_windows


def brute_force(rows, window):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[j:j + window]) for _, w in words for j in range(len(w) - window + 1))
    out = []
    for i, w in words:
        gone = {k for j in range(len(w) - window + 1) if seen[tuple(w[j:j + window])] > 1 for k in range(j, j + window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def test_every_difference_has_a_shift_onto_the_cover():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 5, 12, 35])
def test_equals_brute_force(spark, documents, window):
    rng = random.Random(window)
    vocabulary = ["a", "b", "é", "of x", "the"]  # made up; U+2028 is no separator here
    passage = [rng.choice(vocabulary) + str(rng.randrange(9)) for _ in range(60)]
    texts = [None, "", " \t\n", "one", " ".join(passage), "  ".join(passage[3:50]) + "\n"]
    for _ in range(60):
        own = [rng.choice(vocabulary) + str(rng.randrange(99)) for _ in range(rng.randrange(90))]
        at, cut = rng.randrange(len(own) + 1), rng.randrange(40)
        texts.append("\x0b".join(own[:at] + passage[cut:cut + rng.randrange(60)] + own[at:]))
    texts.append(" ".join(passage[:40] * 3))
    rows = [*enumerate(texts), (2, "one"), (4, texts[4]), (None, texts[5]), *[(7, " ".join(f"twin{i}" for i in range(40)))] * 2]
    found = passage_digests(documents(rows).repartition(3), window)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert Counter(map(tuple, found.collect())) == brute_force(rows, window)


def test_empty_table_and_clashing_columns(spark, documents):
    from pyspark.sql import functions as F
    assert passage_digests(documents([])).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    clash = documents([text, text]).withColumns(
        {name: F.lit("x") for name in ("owner", "bucket", "places", "starts", "row_key", "n_words")})
    assert [len(r.starts) for r in repeated_windows(clash).collect()] == [6, 6]
    assert [r.n_removed for r in passage_digests(clash).collect()] == [40, 40]
