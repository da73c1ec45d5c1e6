"""Toxicity by multiple-instance learning: labels are on documents, scores on sentences.

A sentence's score is a logistic function of its words and word beginnings,
which catch the inflected forms of an insult. A document is toxic if any
sentence is, so sentence scores are combined by noisy-or, and the weights are
fitted through that combination to document labels alone. A leak probability
stands for labels that no sentence explains, such as wrong ones. The sentence
scores then show where the offence is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicgrid.llm.arrays import over_chunks, text_bytes, word_hashes, word_ranges

#: Labelled documents that the model is fitted on at most, picked by a hash of their id.
SAMPLE_DOCUMENTS = 10_000
THRESHOLD = 0.7
#: Features have a weight if so many different sampled texts hold them, and this share of those is toxic.
LEAST_DOCUMENTS, LEAST_SHARE = 5, 0.5
#: Bytes of a word's beginning; 0 is the whole word.
PREFIXES = (0, 3, 4, 5, 6)
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Model:
    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float
    leak: float

    def sentence_logits(self, features: np.ndarray, sentences: np.ndarray, n: int) -> np.ndarray:
        at, known = _known(features, self.words)
        return self.bias + np.bincount(sentences[known], self.weights[at[known]], minlength=n)


def _known(features: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each feature stands in `words`, and which of them do."""
    if not len(words):
        return np.zeros(len(features), np.int64), np.zeros(len(features), bool)
    at = np.minimum(np.searchsorted(words, features), len(words) - 1)
    return at, words[at] == features


def sentence_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features and their sentences, and the text, first byte and end of every sentence that has words.

    Sentences end with . ! ? or a line feed.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_ranges(data, offsets, _SEPARATORS)
    marks = _ENDS[data]
    marks[offsets[offsets < len(data)]] = True
    number = np.cumsum(marks)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = number[1:] != number[:-1]
    begin, sentence = np.flatnonzero(new), np.cumsum(new) - 1
    last = np.append(begin[1:], len(starts))[:len(begin)] - 1
    features, sentences = [], []
    for size in PREFIXES:
        longer = (ends - starts > size) if size else np.ones(len(starts), bool)
        stop = starts[longer] + size if size else ends
        features.append(word_hashes(_LOWER[data], starts[longer], stop) + np.uint64(size))
        sentences.append(sentence[longer])
    text_of = np.searchsorted(first, begin, side="right") - 1
    return (np.concatenate(features), np.concatenate(sentences), text_of,
            starts[begin] - offsets[text_of], ends[last] - offsets[text_of])


def _safe(logits: np.ndarray, bias: float, documents: np.ndarray, n: int) -> np.ndarray:
    """Log probability that none of a document's sentences is toxic, where one without evidence (a logit of `bias`) adds nothing."""
    return np.bincount(documents, np.logaddexp(0, bias) - np.logaddexp(0, logits), minlength=n)


def fit_weights(features: np.ndarray, sentences: np.ndarray, documents: np.ndarray, labels: np.ndarray, n: int,
                steps: int = 300, rate: float = 0.1, penalty: float = 0.5) -> tuple[np.ndarray, float, float]:
    """Weights of n features, bias and leak, by gradient descent (Adam) on the likelihood of the labels.

    Weights are not negative, and `penalty` is their cost in nats, so that few features explain many documents.
    """
    size = max(len(labels), 1)
    theta = np.concatenate((np.zeros(n), [-6.0, -3.0]))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logits = theta[n] + np.bincount(sentences, theta[features], minlength=len(documents))
        leak = 1 / (1 + np.exp(-theta[n + 1]))
        safe = np.exp(np.log1p(-leak) + _safe(logits, theta[n], documents, len(labels)))
        pull = np.where(labels > 0, -safe / np.maximum(1 - safe, 1e-6), 1.0) / size
        by_sentence = pull[documents] / (1 + np.exp(-logits))
        slope = np.concatenate((np.bincount(features, by_sentence[sentences], minlength=n) + penalty / size,
                                [(by_sentence - pull[documents] / (1 + np.exp(-theta[n]))).sum(), (pull * leak).sum()]))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        theta[:n] = np.maximum(theta[:n], 0)
        theta[n] = min(theta[n], -5.0)  # a sentence with weak evidence only stays harmless
    return theta[:n], float(theta[n]), float(1 / (1 + np.exp(-theta[n + 1])))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring: a third of all, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit on at most `sample` labelled documents that are not held out.

    The driver gets the numbers of their telling features only. Equal texts count once.
    """
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))
    # at most `sample` rows of two numbers
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("text").agg(F.max("toxic").cast("long").alias("toxic")).checkpoint())

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, sentences, text_of, _, _ = sentence_features(batch.column("text"))
        order = np.lexsort((features, owner := text_of[sentences]))
        features, owner = features[order], owner[order]
        new = np.ones(len(features), bool)
        new[1:] = (features[1:] != features[:-1]) | (owner[1:] != owner[:-1])
        return pa.RecordBatch.from_arrays([pa.array(features[new].view(np.int64)), batch.column("toxic").take(pa.array(owner[new]))],
                                          names=["feature", "toxic"])

    telling = (rows.mapInArrow(over_chunks(count), "feature long, toxic long").groupBy("feature")
               .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
               .where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * F.col("n"))).select("feature"))
    words = np.sort(np.array([r.feature for r in telling.collect()], np.int64).view(np.uint64))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, sentences, text_of, _, _ = sentence_features(batch.column("text"))
        at, known = _known(features, words)
        return pa.RecordBatch.from_arrays(
            [pa.array([np.asarray(x, np.int64).tobytes()], pa.binary()) for x in (
                at[known], sentences[known], text_of, batch.column("toxic"))],
            names=["features", "sentences", "documents", "labels"])

    parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
    n_sentences = n_documents = 0
    for row in sorted(rows.mapInArrow(over_chunks(read), "features binary, sentences binary, documents binary, labels binary")
                      .collect(), key=lambda r: bytes(r.documents)):
        features, sentences, inside, toxic = (np.frombuffer(x, np.int64) for x in row)
        for part, values in zip(parts, (features, sentences + n_sentences, inside + n_documents, toxic), strict=True):
            part.append(values)
        n_sentences, n_documents = n_sentences + len(inside), n_documents + len(toxic)
    weights, bias, leak = fit_weights(*map(np.concatenate, parts), len(words))
    return Model(words[weights > 0], weights[weights > 0], bias, leak)


def score(documents: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """The documents with a `column` from 0 to 1, in place of any of that name. A text without words scores the leak alone."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, sentences, text_of, _, _ = sentence_features(batch.column("text"))
        logits = model.sentence_logits(features, sentences, len(text_of))
        found = 1 - (1 - model.leak) * np.exp(_safe(logits, model.bias, text_of, batch.num_rows))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, column])

    rows = documents.drop(column)
    schema = T.StructType([*rows.schema, T.StructField(column, T.DoubleType())])
    return rows.mapInArrow(over_chunks(step), schema)


def toxic_sentences(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """doc_id, sentence and its score for every sentence that scores above the threshold."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, sentences, text_of, starts, ends = sentence_features(batch.column("text"))
        scores = 1 / (1 + np.exp(-model.sentence_logits(features, sentences, len(text_of))))
        at = np.flatnonzero(scores > threshold)
        made = [(batch.column("text")[int(text_of[i])].as_py() or "").encode()[starts[i]:ends[i]].decode() for i in at]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text_of[at])), pa.array(made, pa.string()),
                                           pa.array(scores[at])], names=["doc_id", "sentence", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(over_chunks(step), f"doc_id {kind}, sentence string, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the model."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                          (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
