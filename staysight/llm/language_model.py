"""Language-model scores from a subword lattice.

A word can be cut into pieces of a given vocabulary in many ways. Under a unigram model its probability is the sum over
all of them, which the forward recursion adds up in log space from left to right. No piece spans two words, so a text's
log probability is the sum of its words', and each distinct word of a block is worked out once.

The pieces come from an existing vocabulary; how likely each is gets counted on the training texts. Word counts of
the same texts give a second score, that of a smoothed word unigram model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.blocks import SpanHashes, Texts, text_blocks, word_spans
from staysight.sources import materialize

#: Words with at least this share of all training tokens are broadcast; there can't be more of them than its inverse.
FREQUENT = 1 / 500_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _hashes(words: list[bytes]) -> np.ndarray:
    texts = Texts.of(words)
    return SpanHashes(texts.data)(texts.starts, texts.starts + texts.lengths).view(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``hash``, ``word`` (UTF-8) and ``count`` of every distinct word: white-space separated, ASCII in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = list(seen)
            return pa.RecordBatch.from_arrays(
                [pa.array(_hashes(words)), pa.array(words, pa.binary()), pa.array(list(seen.values()), pa.int64())],
                names=["hash", "word", "count"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update((text.as_py() or b"").lower().split())
                if len(seen) > COUNTED_WORDS:
                    yield rows()
                    seen.clear()
        if seen:
            yield rows()

    counted = docs.select("text").mapInArrow(run, "hash long, word binary, count long")
    return counted.groupBy("hash", "word").agg(F.sum("count").alias("count"))


def pieces(model_file: str) -> list[bytes | None]:
    """The bytes of each piece of a SentencePiece vocabulary; a leading space marks the start of a word.

    Control pieces and those that reach beyond one word are None.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    out: list[bytes | None] = []
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            out.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or " " in text[1:]:
            out.append(None)
        else:
            out.append(text.encode())
    return out


def piece_counts(counts: DataFrame, model_file: str) -> dict[int, int]:
    """How often each piece occurs in the training texts as the vocabulary's own encoder cuts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            ids = model.encode([w.decode(errors="replace") for w in batch.column(0).to_pylist()], num_threads=1)
            flat = np.fromiter((i for x in ids for i in x), np.int64)
            np.add.at(total, flat, np.repeat(batch.column(1).to_numpy(), [len(x) for x in ids]))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["piece", "count"])

    rows = counts.select("word", "count").mapInArrow(run, "piece long, count long")
    return {r[0]: r[1] for r in rows.groupBy("piece").agg(F.sum("count")).collect()}


@dataclass
class Lattice:
    """Log probabilities of pieces, found by the hash of their bytes."""

    keys: np.ndarray
    logs: np.ndarray
    filter: np.ndarray
    longest: int
    end: float

    @classmethod
    def of(cls, surfaces: list[bytes | None], counts: dict[int, int], documents: int) -> Lattice:
        """Piece probabilities from counts with one added to each; ``documents`` counts the end of a text."""
        weight: Counter[bytes] = Counter({bytes([b]): 1 for b in range(256)})
        for i, surface in enumerate(surfaces):
            if surface:
                weight[surface] += counts.get(i, 0) + 1
        total = sum(weight.values()) + documents + 1
        keys = _hashes(list(weight)).view(np.uint64)
        order = np.argsort(keys)
        seen = np.zeros(1 << 20, bool)
        seen[keys >> np.uint64(44)] = True
        logs = np.log(np.array(list(weight.values())) / total)
        return cls(keys[order], logs[order], seen, max(map(len, weight)), float(np.log((documents + 1) / total)))

    def _edges(self, hashes: SpanHashes, at: np.ndarray, length: int) -> np.ndarray:
        keys = hashes(at, at + length).ravel()
        out = np.full(keys.shape, -np.inf)
        maybe = np.flatnonzero(self.filter[keys >> np.uint64(44)])
        near = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        hit = self.keys[near] == keys[maybe]
        out[maybe[hit]] = self.logs[near[hit]]
        return out.reshape(at.shape)

    def words(self, words: list[bytes]) -> np.ndarray:
        """Natural log of the summed probability of all ways to cut each word."""
        texts = Texts.of([b" " + w for w in words])
        hashes, out = SpanHashes(texts.data), np.zeros(len(words))
        order, i = np.argsort(texts.lengths, kind="stable"), 0
        while i < len(order):  # words of similar length go through the recursion side by side
            size = int(texts.lengths[order[i]])
            same = order[i : i + int(np.searchsorted(texts.lengths[order[i:]], size, side="right"))]
            for part in np.array_split(same, -(-len(same) * size // (1 << 20))):
                out[part] = self._forward(hashes, texts.starts[part], size)
            i += len(same)
        return out

    def _forward(self, hashes: SpanHashes, starts: np.ndarray, size: int) -> np.ndarray:
        """Forward recursion over words of one ``size``; the pieces of many ends are looked up at once."""
        longest = min(self.longest, size)
        back = np.arange(longest, 0, -1)
        # Column ``longest`` is the start of the word; those before it can't be reached.
        reach = np.full((len(starts), longest + size + 1), -np.inf)
        reach[:, longest] = 0
        step = max(1, (1 << 18) // (len(starts) * longest))
        for first in range(1, size + 1, step):
            ends = np.arange(first, min(first + step, size + 1))
            begins = np.maximum(ends[:, None] - back, 0)
            pieces = self._edges(hashes, starts[:, None, None] + begins, ends[:, None] - begins)
            for i, end in enumerate(ends.tolist()):
                ways = reach[:, end : end + longest] + pieces[:, i]
                top = ways.max(1)
                top = np.where(np.isfinite(top), top, 0)
                reach[:, longest + end] = top + np.log(np.exp(ways - top[:, None]).sum(1))
        return reach[:, -1]


@dataclass
class _Frequent:
    hashes: np.ndarray
    logs: np.ndarray  # log10(count + 1)
    scores: np.ndarray  # lattice log probability


def _score_blocks(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, frequent = shared.value
        for part, texts in text_blocks(batches, "text"):
            texts = Texts(texts.raw, _LOWER[texts.data], texts.starts, texts.lengths)
            starts, ends, first = word_spans(texts, _WORD)
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            keys, one, which = np.unique(SpanHashes(texts.data)(starts, ends), return_index=True, return_inverse=True)
            keys = keys.view(np.int64)
            near = np.minimum(np.searchsorted(frequent.hashes, keys), max(0, len(frequent.hashes) - 1))
            known = frequent.hashes[near] == keys if len(frequent.hashes) else np.zeros(len(keys), bool)
            logs, scores = np.zeros(len(keys)), np.zeros(len(keys))
            logs[known], scores[known] = frequent.logs[near[known]], frequent.scores[near[known]]
            data, new = texts.data.tobytes(), np.flatnonzero(~known)
            scores[new] = lattice.words([data[a:b] for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
            sums = [np.bincount(owner, x[which], minlength=len(texts)) for x in (known, logs, scores)]
            rare = np.flatnonzero(~known[which])
            doc = part.column("doc_id")
            totals = pa.StructArray.from_arrays(
                [pa.array(np.diff(first)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                names=["n_words", "n_known", "logs", "score"])
            names = ["doc_id", "word", "totals"]
            yield pa.RecordBatch.from_arrays([doc, pa.nulls(len(doc), pa.int64()), totals], names=names)
            yield pa.RecordBatch.from_arrays(
                [doc.take(pa.array(owner[rare])), pa.array(keys[which[rare]]), pa.nulls(len(rare), totals.type)], names=names)

    return run


def score(docs: DataFrame, training: Column, model_file: str, frequent: float = FREQUENT) -> DataFrame:
    """Log10 probabilities of every ``text`` under models learned from the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word unigrams, one added to every count) and ``score`` (subword lattice). ``model_file`` is a
    SentencePiece vocabulary. A NULL or empty text is its end alone; rows that repeat a ``doc_id`` are added up;
    without training rows all pieces are equally likely.

    Frequent words are looked up in a broadcast table, the others by a join, so no word gathers many rows.
    """
    spark = docs.sparkSession
    counts = materialize(word_counts(docs.where(training)))
    documents = docs.where(training).count()
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = words + documents, distinct + (documents > 0)
    lattice = Lattice.of(pieces(model_file), piece_counts(counts, model_file), documents)
    least = max(1, int(total * frequent))
    top = counts.where(F.col("count") >= least).toArrow()
    order = np.argsort(top["hash"].to_numpy())
    table = _Frequent(
        top["hash"].to_numpy()[order], np.log10(top["count"].to_numpy()[order] + 1.0),
        lattice.words(top["word"].to_pylist())[order])
    shared = spark.sparkContext.broadcast((lattice, table))
    totals = T.StructType().add("n_words", "long").add("n_known", "long").add("logs", "double").add("score", "double")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("word", T.LongType()), T.StructField("totals", totals)])
    parts = docs.select("doc_id", "text").mapInArrow(_score_blocks(shared), schema)
    rare = counts.where(F.col("count") < least).select("hash", "count")
    parts = parts.withColumn("key", F.coalesce("word", F.xxhash64("doc_id"))).join(
        rare, (F.col("key") == F.col("hash")) & F.col("word").isNotNull(), "left")
    known = F.coalesce("totals.n_known", F.when(F.col("count") > 0, 1).otherwise(0))
    logs = F.coalesce("totals.logs", F.log10(F.coalesce("count", F.lit(0)) + 1))
    sums = parts.groupBy("doc_id").agg(
        F.sum("totals.n_words").alias("n_words"), F.sum(known).alias("n_known"), F.sum(logs).alias("logs"),
        F.sum("totals.score").alias("score"), F.count("totals").alias("rows"))
    n_tokens, end = F.col("n_words") + F.col("rows"), float(np.log10(documents + 1))
    return sums.select(
        "doc_id", n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.col("rows") * int(documents > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rows") * end - n_tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        ((F.col("score") + F.col("rows") * lattice.end) / float(np.log(10))).alias("score"))
