import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from topicgrid.llm.block_names import equal_texts


def brute_force(rows):
    groups = defaultdict(list)
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows]
    for (i, t), b in zip(rows, bare):
        groups[b].append((-len(t or ""), i))
    best = {b: min(g) for b, g in groups.items()}
    return sorted((i, best[b][1], len(groups[b]), best[b] == (-len(t or ""), i), hashlib.sha256(b.encode()).hexdigest())
                  for (i, t), b in zip(rows, bare))


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda x: F.xxhash64(x) % 3])
def test_equals_brute_force(spark, documents, fingerprint):
    """The second fingerprint gives many different blocks one hash, so that numbering them is put to work."""
    rng = random.Random(3)
    texts = [None, "", " ", "a b", "ab", "a b", "a b", "\U0001f600 x" * 30]
    for _ in range(60):
        text = "".join(rng.choice("ab") for _ in range(rng.choice([1, 3, 4, 5, 8, 9, 16, 17, 40])))
        texts += [text, text[:3] + rng.choice([" ", "\t", "", "\x0b\n"]) + text[3:]]
    rows = list(enumerate(texts))
    found = equal_texts(documents(rows).repartition(3), fingerprint=fingerprint, block_chars=4)
    assert sorted(map(tuple, found.drop("row_key").collect())) == brute_force(rows)


def test_empty_table_and_repeated_rows(spark, documents):
    assert equal_texts(documents([])).count() == 0
    found = equal_texts(documents([(1, "x"), (1, "x"), (None, "x y"), (5, "xy")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [
        ("1", "1", 2, True), ("1", "1", 2, True), ("5", "None", 2, False), ("None", "None", 2, True)]
