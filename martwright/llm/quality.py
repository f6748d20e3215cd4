"""A text-quality classifier with supervised subword embeddings.

Words, pairs of adjacent words and character n-grams (over UTF-8 bytes, with
word boundaries) are hashed to buckets, each with a learned vector. A document
is the mean of its features' vectors; a softmax layer turns it into a quality
score. The vectors are trained with stochastic gradient descent in numpy, on a
bounded sample of labelled documents.

The layer is linear, so a trained model comes down to one number per bucket,
and scoring a document is a mean over its features, taken for whole batches of
text at once.

Defined cases: null and empty texts have no features and get the score of the
prior; documents without a label are scored like others and never learned from;
null labels are ignored; with labels of one kind only, or none, every score is
the prior; texts of any length count whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import filter_rows, map_texts, mix, release_kept, slices

BUCKET_BITS = 18
DIMENSIONS = 8
#: Most that one batch may change a vector's component.
LARGEST_STEP = 0.1
#: Batches to learn from at least.
LEAST_STEPS = 200

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, documents): one entry per feature occurrence of the texts."""
    release_kept()
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    lengths = np.array([len(t) + 1 for t in texts])
    space = _SPACE[data]
    owner = np.repeat(np.arange(len(texts)), lengths)
    owner = np.concatenate([[0], owner])
    data = np.where(space, 32, data).astype(np.uint64)
    buckets, documents = [], []
    for n in (3, 4):
        # Windows of n bytes whose inner bytes all belong to one word.
        inner = ~space[1 : len(space) - n + 2]
        for i in range(1, n - 2):
            inner = inner[:-1] & ~space[1 + i : 1 + i + len(inner) - 1]
        at = np.flatnonzero(inner[: max(0, len(data) - n + 1)])
        h = np.full(len(at), n, np.uint64)
        for i in range(n):
            h = h << np.uint64(8) | data[at + i]
        buckets.append(_bucket(h))
        documents.append(owner[at + 1])
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    if len(starts):
        word = np.cumsum(~space & np.concatenate([[True], space[:-1]])) - 1
        inside = np.flatnonzero(~space)
        terms = data[inside] * _POWERS[(inside - starts[word[inside]]) % 64]
        words = np.add.reduceat(terms, np.flatnonzero(np.diff(word[inside], prepend=-1)))
        owners = owner[starts]
        buckets.append(_bucket(words))
        documents.append(owners)
        # A word that follows itself is the same feature whatever the word is.
        pairs = np.where(words[1:] == words[:-1], np.uint64(1), mix(words[:-1]) * np.uint64(3) + words[1:])
        same = owners[1:] == owners[:-1]
        buckets.append(_bucket(pairs[same]))
        documents.append(owners[1:][same])
    return np.concatenate(buckets), np.concatenate(documents)


@dataclass
class QualityModel:
    """One weight per bucket, and the score's log-odds for a text without features."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        out = []
        for begin, end in slices(texts):
            buckets, documents = features(texts[begin:end])
            total = np.bincount(documents, self.weights[buckets], end - begin)
            count = np.bincount(documents, minlength=end - begin)
            out.append(self.bias + total / np.maximum(count, 1))
        return 1 / (1 + np.exp(-np.concatenate(out))) if out else np.empty(0)


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int, rate: float, seed: int) -> np.ndarray:
    """Bucket weights after gradient descent over (buckets, shares) of the documents."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    batches, step, size = -(-len(rows) // 64), 0, 1 << BUCKET_BITS
    epochs = max(epochs, LEAST_STEPS // batches)  # a small sample is gone over more often
    steps = epochs * batches
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, batches):
            buckets = np.concatenate([rows[i][0] for i in batch])
            shares = np.concatenate([rows[i][1] for i in batch])
            begins = np.cumsum([0, *(len(rows[i][0]) for i in batch[:-1])])
            hidden = np.add.reduceat(vectors[buckets] * shares[:, None], begins)
            logits = hidden @ output
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            speed = rate * (1 - step / steps)
            pull = np.repeat(error @ output.T, np.diff([*begins, len(buckets)]), axis=0) * shares[:, None]
            output -= 0.05 * speed / len(batch) * (hidden.T @ error)
            for d in range(DIMENSIONS):
                # Many copies of a text in one batch all pull alike; no step may overshoot.
                vectors[:, d] -= np.clip(speed * np.bincount(buckets, pull[:, d], size), -LARGEST_STEP, LARGEST_STEP)
            step += 1
    return vectors @ (output[:, 1] - output[:, 0])


def train(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 4000,
    epochs: int = 8,
    rate: float = 20.0,
    seed: int = 11,
) -> QualityModel:
    """Learn from at most `sample` labelled documents, half of each kind if there are enough.

    The prior is taken from all labels, so that scores are probabilities for the
    corpus and not for the balanced sample.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    bias = float(np.log((good + 1) / (bad + 1)))
    if not good or not bad:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), bias)
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(sample // 2) for k in (0, 1)]
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    picked = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")

    def count(text: bytes) -> list[tuple]:
        buckets, n = np.unique(features([text])[0], return_counts=True)
        shares = n / max(1, n.sum())
        return [(buckets.astype(np.int32).tobytes(), shares.astype(np.float32).tobytes())]

    found = map_texts(picked, ["id", "label"], "text", count, "buckets binary, shares binary").collect()
    found = sorted((r for r in found if r["buckets"]), key=lambda r: (r["id"], r["buckets"]))
    if len({r["label"] for r in found}) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), bias)
    rows = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in found]
    kinds = np.array([r["label"] for r in found])
    weights = _fit(rows, kinds, epochs, rate, seed)
    balance = np.log(kinds.sum() / (len(kinds) - kinds.sum()))
    return QualityModel(weights.astype(np.float32), bias - float(balance))


def score(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): the probability that a document is of good quality."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(id_col, F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("__text"))
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {kind}, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The documents that score at least `threshold`, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return filter_rows(documents, text_col, lambda texts: shared.value.scores(texts) >= threshold)
