"""A sequence tagger for entity spans, trained batch by batch.

Each token is described by its form, affixes, shape and neighbours, hashed into buckets with one weight per tag; a second
table holds a weight for each pair of neighbouring tags. The best tag sequence of a text is found over both, and an I- tag
only ever follows a B- or I- tag of its own label.

Training is a structured perceptron. Every step starts from the weights of the step before: its batches are tagged and
corrected in parallel, and the mean of their weights goes on to the next step. The weights in use are the mean over all
steps, which steadies them. A saved model holds all that the next step needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.functions.text import TOKEN

#: Hashed features: 2^16 buckets.
HASH_BITS = 16
FORBIDDEN = -1e9
EDGE = ""
SPANS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer").add("label", "string"))


@lru_cache(maxsize=1 << 18)
def token_features(token: str) -> tuple[int, ...]:
    """Hashes of what a token says about itself (four), about the token after it and about the one before it (two each)."""
    low = token.lower()
    shape = "".join("X" if c.isupper() else "x" if c.isalpha() else "d" if c.isdigit() else c for c in token)
    named = (f"word {low}", f"start {low[:3]}", f"end {low[-3:]}", f"shape {shape}",
             f"before {low}", f"shape before {shape}", f"after {low}", f"shape after {shape}")
    return tuple(crc32(x.encode()) for x in named)


@dataclass
class Tagger:
    """Weights by bucket and tag, weights by pair of tags (the first row stands for the start), and their sums over steps."""

    tags: list[str]
    weights: np.ndarray
    pairs: np.ndarray
    weight_sum: np.ndarray
    pair_sum: np.ndarray
    steps: int = 0

    @classmethod
    def new(cls, labels: Sequence[str], bits: int = HASH_BITS) -> Tagger:
        tags = ["O", *(f"{x}-{label}" for label in sorted(labels) for x in "BI")]
        n = len(tags)
        tables = [np.zeros(shape, np.float32) for shape in ((1 << bits, n), (n + 1, n)) * 2]
        return cls(tags, *tables)

    def allowed(self) -> np.ndarray:
        """0 where a tag may follow, a very low score where an I- tag has nothing to continue."""
        before = np.array(["", *self.tags])[:, None]
        after = np.array(self.tags)[None, :]
        inside = np.char.startswith(after, "I-")
        label = lambda x: np.array([[t[2:] for t in row] for row in x.tolist()])
        return np.where(inside & (label(before) != label(after)), np.float32(FORBIDDEN), np.float32(0))

    def mean(self) -> Tagger:
        """The tagger to use: weights averaged over the steps."""
        n = max(1, self.steps)
        return Tagger(self.tags, self.weight_sum / n, self.pair_sum / n, self.weight_sum, self.pair_sum, self.steps)

    def buckets(self, tokens: Sequence[str]) -> np.ndarray:
        """Eight buckets for each token: its own, those from the token before and those from the token after."""
        found = np.array([token_features(t) for t in (EDGE, *tokens, EDGE)], np.int64) % len(self.weights)
        return np.hstack([found[1:-1, :4], found[:-2, 4:6], found[2:, 6:]])


def best_tags(scores: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The highest-scoring tag sequence (Viterbi), given scores by token and tag and by pair of tags."""
    total, back = scores[0] + pairs[0], np.zeros(scores.shape, np.int64)
    inner = pairs[1:]
    for i in range(1, len(scores)):
        ways = total[:, None] + inner
        back[i] = ways.argmax(0)
        total = ways.max(0) + scores[i]
    out = np.zeros(len(scores), np.int64)
    out[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        out[i - 1] = back[i, out[i]]
    return out


def correct(model: Tagger, texts: Sequence[tuple[Sequence[str], Sequence[str]]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights after tagging the texts one by one and moving towards their true tags where the tagger errs."""
    weights, pairs, allowed = model.weights.copy(), model.pairs.copy(), model.allowed()
    number = {t: i for i, t in enumerate(model.tags)}
    for tokens, tags in texts:
        at, true = model.buckets(tokens), np.array([number[t] for t in tags])
        found = best_tags(weights[at].sum(1), pairs + allowed)
        wrong = np.flatnonzero(found != true)
        np.add.at(weights, (at[wrong], true[wrong, None]), 1)
        np.add.at(weights, (at[wrong], found[wrong, None]), -1)
        np.add.at(pairs, (np.append(0, true[:-1] + 1), true), 1)
        np.add.at(pairs, (np.append(0, found[:-1] + 1), found), -1)
    return weights, pairs


def train_step(model: Tagger, batches: DataFrame) -> Tagger:
    """One step on ``batches`` (``batch``, ``place``, ``tokens``, ``tags``), each corrected in a task of its own.

    Tasks return the buckets they changed, no more than a batch has tokens to touch.
    """
    shared = batches.sparkSession.sparkContext.broadcast(model)

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        old = shared.value
        rows = batch.sort_values("place")
        weights, pairs = correct(old, [(t, g) for t, g in zip(rows["tokens"], rows["tags"]) if len(t)])
        changed = np.flatnonzero((weights != old.weights).any(1))
        return pd.DataFrame({
            "buckets": [changed.astype("<i4").tobytes()], "change": [(weights - old.weights)[changed].tobytes()],
            "pairs": [(pairs - old.pairs).tobytes()]})

    changes = batches.groupBy("batch").applyInPandas(run, "buckets binary, change binary, pairs binary").collect()
    weights, pairs = model.weights.copy(), model.pairs.copy()
    for row in changes:
        weights[np.frombuffer(row.buckets, "<i4")] += np.frombuffer(row.change, np.float32).reshape(-1, len(model.tags)) / len(changes)
        pairs += np.frombuffer(row.pairs, np.float32).reshape(pairs.shape) / len(changes)
    shared.unpersist()
    return Tagger(model.tags, weights, pairs, model.weight_sum + weights, model.pair_sum + pairs, model.steps + 1)


_TABLES = ("weights", "pairs", "weight_sum", "pair_sum")


def save(spark: SparkSession, model: Tagger, path: str) -> None:
    """Write the model as a table of one row."""
    row = (model.tags, model.steps, *(bytearray(getattr(model, t).tobytes()) for t in _TABLES))
    schema = "tags array<string>, steps int, " + ", ".join(f"{t} binary" for t in _TABLES)
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> Tagger:
    row = spark.read.parquet(path).first()
    return Tagger(row.tags, *(np.frombuffer(row[t], np.float32).reshape(-1, len(row.tags)) for t in _TABLES), row.steps)


def merge_tags(tags: Sequence[str], starts: Sequence[int], ends: Sequence[int]) -> list[dict]:
    """Spans of consecutive tags of one label. A B- tag, or an I- tag that continues nothing, begins a span."""
    spans, before = [], ""
    for tag, start, end in zip(tags, starts, ends):
        label = tag[2:]
        if label and (tag[0] == "B" or label != before):
            spans.append({"start": start, "end": end, "label": label})
        elif label:
            spans[-1]["end"] = end
        before = label
    return spans


def tag_spans(model: Tagger, texts: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Entity spans of every text: ``keys``, ``start``, ``end`` and ``label``. Texts without tokens have none."""
    shared = texts.sparkSession.sparkContext.broadcast(model.mean())
    read = texts.select(*keys, F.regexp_extract_all("text", F.lit(TOKEN), 0).alias("tokens"), F.split("text", TOKEN, -1).alias("gaps"))
    read = read.where(F.size("tokens") > 0)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = shared.value
        pairs, names = tagger.pairs + tagger.allowed(), np.array(tagger.tags)
        for frame in frames:
            found = []
            for tokens, gaps in zip(frame["tokens"], frame["gaps"]):
                sizes = np.array([[len(g), len(t)] for g, t in zip(gaps, tokens)]).reshape(-1)
                edges = np.cumsum(sizes).reshape(-1, 2)
                tags = names[best_tags(tagger.weights[tagger.buckets(tokens)].sum(1), pairs)]
                found.append(merge_tags(tags.tolist(), *edges.T.tolist()))
            yield frame[[*keys]].assign(spans=found)

    schema = T.StructType([texts.schema[k] for k in keys]).add("spans", SPANS)
    return read.mapInPandas(run, schema).select(*keys, F.inline("spans"))
