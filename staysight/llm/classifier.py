"""Text quality classifier over averaged subword embeddings.

A text is a bag of words and of character n-grams within words, hashed into a fixed number of buckets. Each bucket has
a learned vector; their average over the text goes through a softmax. Training is plain stochastic gradient descent in
numpy on a bounded sample of labelled texts. For scoring, each bucket's vector is multiplied out with the output
layer beforehand, so a text's score is an average of one number per word or n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.blocks import SpanHashes, Texts, map_texts, mix64, word_spans

#: Texts are scored in blocks of this size; a task needs some 80 bytes for each byte of a block.
SCORED_BYTES = 1 << 19

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def features(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a block of texts, and the document of each.

    Features are the white-space words and the byte 3-grams and 4-grams that lie in one word, where the spaces around
    a word count as part of it. A text begins and ends like a line, whatever texts lie next to it.
    """
    shift = _U(64 - bits)
    starts, ends, first = word_spans(texts, ~_SPACE)
    found = [SpanHashes(texts.data)(starts, ends) >> shift]
    owners = [np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))]
    data = np.append(np.uint8(32), texts.data)
    space = _SPACE[data]
    data = np.where(space, np.uint8(32), data).astype(np.uint32)
    owner = np.append(np.int32(0), np.repeat(np.arange(len(texts), dtype=np.int32), texts.lengths + 1))
    grams = data
    for n in (2, 3, 4):
        grams = grams[:-1] | data[n - 1 :] << np.uint32(8 * n - 8)
        if n > 2:
            inner = space[1 : len(grams) + 1].copy()
            for j in range(2, n - 1):
                inner |= space[j : len(grams) + j]
            at = np.flatnonzero(~inner)
            found.append(mix64(grams[at].astype(_U) + _U(n << 32)) >> shift)
            owners.append(owner[at + 1])
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class Model:
    """``values`` holds each bucket's share in the log-odds of label 1."""

    values: np.ndarray
    bias: float
    bits: int

    def scores(self, texts: Texts) -> np.ndarray:
        at, owner = features(texts, self.bits)
        n = np.bincount(owner, minlength=len(texts))
        odds = np.bincount(owner, self.values[at], minlength=len(texts)) / np.maximum(n, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def train(texts: list[str | None], labels: list[int], bits: int = 18, size: int = 8, epochs: int = 8, rate: float = 2.0,
          seed: int = 0) -> Model:
    """Fit bucket vectors and the softmax layer on labelled texts (labels 0 and 1)."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << bits, size)).astype(np.float32)
    output, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        at, count = np.unique(features(Texts.of([(text or "").encode()]), bits)[0], return_counts=True)
        bags.append((at, (count / max(1, count.sum())).astype(np.float32)))
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            at, weight = bags[i]
            step = rate * (1 - done / steps)
            done += 1
            hidden = weight @ vectors[at]
            odds = output @ hidden + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= step * np.outer(error, hidden)
            bias -= 0.1 * step * error
            vectors[at] -= step * weight[:, None] * back
    return Model((vectors @ (output[1] - output[0])).astype(np.float64), float(bias[1] - bias[0]), bits)


def fit(docs: DataFrame, labels: DataFrame, limit: int = 4000, label: str = "quality", **settings) -> Model:
    """Train on at most ``limit`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``; rows whose label is neither 0 nor 1
    are left out. Without any labelled document every text scores one half.
    """
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "doc_id").collect()
    rows.sort(key=lambda r: (r[2], r[1]))
    if not rows:
        return Model(np.zeros(2), 0.0, 1)
    return train([r[0] for r in rows], [r[1] for r in rows], **settings)


def score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 from the ``text`` alone.

    A NULL or empty text has no features and gets the model's prior. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    make = lambda: lambda texts: (shared.value.scores(texts),)
    return map_texts(docs, make, [T.StructField("score", T.DoubleType())], keep=keep, block_bytes=SCORED_BYTES)
