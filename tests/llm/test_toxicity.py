import random

import pytest

from topicgrid.llm.toxicity import fit, held_out, score, toxic_sentences

#: Made-up stand-ins for insults.
BAD = ["grobbel", "snarf"]


@pytest.fixture()
def labelled(spark, documents):
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(900):
        sentences = [" ".join(f"w{rng.randrange(80)}" for _ in range(rng.randrange(1, 8))) for _ in range(rng.randrange(1, 30))]
        toxic = rng.random() < 0.2
        if toxic:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(BAD)}"
        texts.append(". ".join(sentences))
        labels.append((i, int(toxic or rng.random() < 0.03)))  # a few labels are wrong
    return documents(texts), spark.createDataFrame(labels, "doc_id long, toxic int"), labels


def test_held_out_accuracy_and_sentences(spark, documents, labelled):
    rows, labels, _ = labelled
    model = fit(rows, labels)
    found = score(rows, model).where(held_out()).join(labels, "doc_id").collect()
    truth = [any(b in r.text for b in BAD) for r in found]
    assert len(found) > 200 and sum((r.toxicity >= 0.7) == t for r, t in zip(found, truth)) / len(found) > 0.98
    odd = documents([None, "", "...", "Fine day. A Grobbel!\nw1 w2", "w1 " * 20000])
    scores = {r.doc_id: r.toxicity for r in score(odd, model).collect()}
    assert scores[3] > 0.7 and max(scores[k] for k in (0, 1, 2, 4)) < 0.5
    assert [r.sentence for r in toxic_sentences(odd, model).collect()] == ["A Grobbel"]


def test_clean_sentences_add_nothing_however_many(spark, documents, labelled):
    model = fit(*labelled[:2])
    short, long = [r.toxicity for r in score(documents(["fine day", "fine day. " * 20000]), model).orderBy("doc_id").collect()]
    assert long == pytest.approx(short) and long < 0.5


def test_without_labels(spark, documents):
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit(documents(["a b"]), empty)
    assert score(documents(["a b", None]), model).count() == 2
    assert score(documents([]), model).count() == 0
