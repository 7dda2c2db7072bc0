"""Quality classifier on supervised subword embeddings.

A document's features are its words and the character n-grams inside them, all
hashed into a table of vectors.  The mean of their vectors goes through a
softmax layer; both are learned together by stochastic gradient descent
(Joulin et al., 2017).  To score, vectors and layer are multiplied out into one
row of class weights for each table entry, so that a feature costs one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.llm.textblocks import BASE, SPACE_BYTES, blocks, mix, runs, span_hashes

BUCKETS = 1 << 17
SIZES = (3, 4)
BLOCK = 1 << 18
# The feature of a word said twice in a row.
AGAIN = np.uint64(1)
# Labelled documents that training takes at most, by the smallest hash of their ids.
TRAINING_ROWS = 6000
# Documents that training looks at in all, again and again in random order.
STEPS = 25_000
THRESHOLD = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table entries of all features, and the text number of each.

    Words are runs without white space.  An n-gram may have the white space
    next to its word at either end, but none inside.  Case and signs count.
    A word that repeats the one before it adds a feature that all words share.
    """
    starts, ends, owner = runs(data, offsets, ~SPACE_BYTES)
    words = span_hashes(data, starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    found, text = [words, np.full(len(again), AGAIN)], [owner, owner[again]]
    spaces = np.concatenate([[0], np.cumsum(SPACE_BYTES[data])])
    letters = np.where(SPACE_BYTES[data], 32, data).astype(np.uint64)
    holder = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for size in SIZES:
        n = len(data) - size + 1
        if n <= 0:
            continue
        key = np.full(n, size, np.uint64)
        for k in range(size):
            key = key * np.uint64(257) + letters[k:k + n]
        inside = np.flatnonzero((spaces[size - 1:size - 1 + n] == spaces[1:n + 1]) & (holder[:n] == holder[size - 1:]))
        found.append(mix(key[inside] * np.uint64(BASE)))
        text.append(holder[inside])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(text)


@dataclass
class Model:
    """Class weights of each table entry, and of a document without features."""

    weights: np.ndarray
    prior: np.ndarray

    def probabilities(self, entries: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Softmax output (texts, classes)."""
        count = np.maximum(np.bincount(owner, minlength=texts), 1)
        logits = np.stack([np.bincount(owner, self.weights[entries, k], texts) / count
                           for k in range(self.weights.shape[1])], 1) + self.prior
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)


def train(texts: pa.Array, labels: np.ndarray, classes: int = 2, size: int = 16, steps: int = STEPS,
          rate: float = 0.2, seed: int = 1) -> Model:
    """Learn vectors and softmax layer from texts with labels 0 .. classes - 1.

    The bias starts at the log share of each class, which also is what decides
    for a text without features.  The rate falls to zero in a straight line.
    """
    documents = []
    for first, last, data, offsets in blocks(texts, BLOCK):
        entries, owner = features(data, offsets)
        order = np.argsort(owner, kind="stable")
        for part in np.split(entries[order], np.searchsorted(owner[order], np.arange(1, last - first))):
            entry, count = np.unique(part, return_counts=True)
            documents.append((entry.astype(np.int32), (count / max(1, count.sum())).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, classes), np.float32)
    share = np.bincount(labels, minlength=classes) + 1.0
    bias = np.log(share / share.sum())
    done = 0
    while done < steps and documents:
        for i in random.permutation(len(documents)):
            entry, share_in = documents[i]
            if len(entry):
                hidden = share_in @ vectors[entry]
                logit = hidden @ layer + bias
                error = np.exp(logit - logit.max())
                error /= error.sum()
                error[labels[i]] -= 1
                error = (error * rate * max(0.0, 1 - done / steps)).astype(np.float32)
                back = layer @ error
                layer -= np.outer(hidden, error)
                # the step of a mean is spread over its features; scaled back up so that rare ones learn too
                vectors[entry] -= np.outer(share_in / share_in.max(), back)
            done += 1
    return Model((vectors @ layer).astype(np.float32), bias)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Train on documents that ``labels`` (doc_id, label) marks 0 or 1: on ``rows`` of them at most.

    They are sent to one task, which learns and hands back only the model.
    """
    chosen = (labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("long").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions("doc_id", "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        texts = pa.concat_arrays([batch["text"] for batch in found]) if found else pa.array([], pa.string())
        model = train(texts, np.concatenate([np.zeros(0, np.int64), *(batch["label"].to_numpy() for batch in found)]))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "prior": [model.prior.tobytes()]})

    row = marked.select("text", "label").mapInArrow(learn, "weights binary, prior binary").first()
    if row is None:  # without any row there may be no task
        return train(pa.array([], pa.string()), np.zeros(0, np.int64))
    prior = np.frombuffer(row.prior)
    return Model(np.frombuffer(row.weights, np.float32).reshape(BUCKETS, len(prior)), prior)


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Score whole texts; returns doc_id, score (the probability of label 1) and predicted.

    NULL and empty texts get the share of label 1 in training.  Every row of
    ``docs`` gives a row, also where a doc_id repeats or is NULL.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"], BLOCK):
                found = sent.value.probabilities(*features(data, offsets), last - first)[:, 1]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], pa.array(found)], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"], BLOCK):
                found = sent.value.probabilities(*features(data, offsets), last - first)[:, 1]
                yield batch.slice(first, last - first).filter(pa.array(found >= threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(modulus: int, remainder: int):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder
