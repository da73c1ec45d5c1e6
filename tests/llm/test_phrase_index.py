import hashlib
import random
import re

from topicgrid.llm import phrase_index
from topicgrid.llm.phrase_index import contamination, occurrences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, items, size):
    windows = [(i, w[k:k + size]) for i, t in items for w in [words(t)] for k in range(max(len(w) - size + 1, 1)) if w]
    out = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        out.append((doc_id, len(w), len(hit), len(found),
                    hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)))
    return sorted(out)


def test_equals_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(phrase_index, "PART_WORDS", 12)
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "École", "école", "a1", *(f"w{i}" for i in range(25))]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([3, 5, 9, 14])))) for i in range(12)]
    items += [(90, None), (91, "..."), (92, "zebra"), (93, items[0][1]), (100, "the the the the the the")]
    texts = [None, "", "...", "Zebra!", "the " * 9, "(" + items[3][1].upper() + ")", "École"]
    for _ in range(40):
        part = items[rng.randrange(12)][1].split()
        texts.append(rng.choice([" ", ", ", "-"]).join(draw(rng.randrange(20)) + part[rng.randrange(3):] + draw(rng.randrange(9))))
    rows = list(enumerate(texts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(documents(rows).repartition(3), benchmark, 5)
    assert sorted(map(tuple, found.drop("row_key").collect())) == brute_force(rows, items, 5)


def test_words_near_each_other_and_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    found = occurrences(documents(["blue red green", "red green", "red green blue"]), items, 3, proximity=True)
    assert len({r.row_key for r in found.collect()}) == 2
    assert contamination(documents([]), items).count() == 0
    assert [r.contaminated for r in contamination(documents(["red green blue"]), items.limit(0)).collect()] == [False]
