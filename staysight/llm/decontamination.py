"""Benchmark decontamination by winnowing.

Of every ``window - k + 1`` neighbouring word k-grams only the one with the smallest hash is kept as a fingerprint.
Two texts that share ``window`` words in a row keep the same k-gram there, so looking up the few fingerprints of a
document among those of the benchmark misses no shared window. A fingerprint hit is then extended: the word windows
around it are looked up among the benchmark's windows, which settles the exact words and the items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.blocks import SpanHashes, Texts, map_texts, mix64, per_document, word_spans
from staysight.sources import materialize

#: Benchmark text that one broadcast may hold; a larger benchmark is searched block by block.
BLOCK_BENCHMARK_BYTES = 16 << 20

_U = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Digits, letters and every byte of a character beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


@dataclass
class _Words:
    hashes: np.ndarray
    first: np.ndarray  # first word of each document, then the word count
    left: np.ndarray  # words from each word to the end of its document


def _words(texts: Texts) -> _Words:
    texts = Texts(texts.raw, _LOWER[texts.data], texts.starts, texts.lengths)
    starts, ends, first = word_spans(texts, _WORD)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))
    return _Words(SpanHashes(texts.data)(starts, ends), first, left)


def _runs(words: _Words, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position; positions near a document's end hold noise."""
    out = np.zeros(len(words.hashes), _U)
    for j in range(min(n, len(out))):
        out[: len(out) - j] += words.hashes[j:] * _U(pow(0xD6E8FEB86659FD93, j + 1, 1 << 64))
    return mix64(out)


def _fingerprints(words: _Words, k: int, window: int) -> np.ndarray:
    """Positions of the k-grams that winnowing keeps."""
    grams, span = _runs(words, k), window - k + 1
    at = np.flatnonzero(words.left >= window)
    if not len(at):
        return at
    best = at.copy()
    for j in range(1, span):
        best = np.where(grams[at + j] <= grams[best], at + j, best)
    return np.unique(best)


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index in the sorted ``table`` of each value, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


@dataclass
class _Benchmark:
    """Fingerprints of a block of items, and its windows by length, each with the items that hold it."""

    fingerprints: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # hashes, first entry in items, items
    ids: list[str]


def _benchmark(rows: list, k: int, window: int) -> _Benchmark:
    words = _words(Texts.of([(r[1] or "").encode() for r in rows]))
    sizes = np.diff(words.first)
    item = np.repeat(np.arange(len(rows)), sizes)
    tables = {}
    for n in {min(int(s), window) for s in sizes if s}:
        whole = words.left >= n if n == window else (sizes == n)[item] & (words.left == n)
        pairs = np.unique(np.rec.fromarrays([_runs(words, n)[whole], item[whole]]))
        hashes, at = np.unique(pairs.f0, return_index=True)
        tables[n] = hashes, np.append(at, len(pairs)), np.ascontiguousarray(pairs.f1)
    return _Benchmark(np.unique(_runs(words, k)[_fingerprints(words, k, window)]), tables, [r[0] for r in rows])


def _hits(words: _Words, bench: _Benchmark, k: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each word lies in an occurrence of a benchmark window; document and item of each occurrence."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    docs, items = [], []
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for n, (hashes, begin, holders) in bench.windows.items():
        if n == window:
            kept = _fingerprints(words, k, window)
            kept = kept[_member(_runs(words, k)[kept], bench.fingerprints) >= 0]
            at = np.unique((kept[:, None] - np.arange(window - k + 1)).ravel())
            at = at[at >= 0]
        else:  # an item shorter than a window is one window; every run of its length is looked up
            at = np.arange(len(words.hashes))
        at = at[words.left[at] >= n]
        found = _member(_runs(words, n)[at], hashes)
        at, found = at[found >= 0], found[found >= 0]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + n, -1)
        pairs = np.unique(np.rec.fromarrays([document[at], found]))
        many = begin[pairs.f1 + 1] - begin[pairs.f1]
        docs.append(np.repeat(pairs.f0, many))
        items.append(holders[np.repeat(begin[pairs.f1] - np.cumsum(many) + many, many) + np.arange(many.sum())])
    none = np.zeros(0, np.int64)
    return np.cumsum(edges[:-1]) > 0, np.concatenate([none, *docs]), np.concatenate([none, *items])


def _search(shared, k: int, window: int):
    bench = shared.value

    def compute(texts: Texts) -> tuple:
        words = _words(texts)
        hit, docs, items = _hits(words, bench, k, window)
        ids: list[list[str]] = [[] for _ in texts.raw]
        for d, i in np.unique(np.stack([docs, items], 1), axis=0).tolist():
            ids[d].append(bench.ids[i])
        spans: list[list[dict]] = [[] for _ in texts.raw]
        turns = np.diff(hit.view(np.int8), prepend=np.int8(0), append=np.int8(0))
        cut = words.first[(words.first > 0) & (words.first < len(hit))]  # a span ends with its document
        both = np.unique(cut[hit[cut] & hit[cut - 1]])
        begins, ends = np.sort(np.append(np.flatnonzero(turns == 1), both)), np.sort(np.append(np.flatnonzero(turns == -1), both))
        owner = np.searchsorted(words.first, begins, side="right") - 1
        for d, a, b in zip(owner.tolist(), (begins - words.first[owner]).tolist(), (ends - words.first[owner]).tolist()):
            spans[d].append({"start": a, "end": b})
        return np.diff(words.first), spans, ids

    return compute


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 6, keep: list[str] | None = None,
    block_bytes: int = BLOCK_BENCHMARK_BYTES,
) -> DataFrame:
    """Words of each document (``text``) that lie in a run of ``window`` words found in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters (in either case), digits and
    characters beyond ASCII. An item with fewer words is searched as a whole. Adds ``n_words``, ``hit_spans`` (word
    positions, end exclusive) and ``items`` (sorted distinct ids of the items found) to the columns ``keep`` (all by
    default). NULL and empty texts have no words and no hits, a NULL item id reads as an empty string, repeated rows
    get equal results, and an empty benchmark hits nothing.

    The benchmark goes to the executors in blocks of ``block_bytes`` of text; with several blocks the documents are
    searched once for each and the hits united.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    items = items.toDF("item_id", "text").where("text != ''")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", span), T.StructField("items", T.ArrayType(T.StringType()))]
    out_columns = [c for c in (keep or docs.columns) if c.lower() not in {f.name for f in fields}]
    out = docs.select(*dict.fromkeys([*out_columns, "text"]))
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        shared = spark.sparkContext.broadcast(_benchmark(rows, k, window))
        last = b == blocks - 1
        if b:
            out = out.withColumnsRenamed({"hit_spans": "_spans", "items": "_items"})
        carried = [*out_columns, *([] if last else ["text"]), *(["_spans", "_items"] if b else [])]
        out = map_texts(out, lambda shared=shared: _search(shared, k, window), fields, keep=list(dict.fromkeys(carried)))
        if b:
            out = out.withColumn("hit_spans", _united(F.concat("_spans", "hit_spans")))
            out = out.withColumn("items", F.concat("_items", "items")).drop("_spans", "_items")
        if not last:
            out = materialize(out)
    return out.select(*out_columns, "n_words", "hit_spans", F.array_sort(F.array_distinct("items")).alias("items"))


def _united(spans: F.Column) -> F.Column:
    """Sorted spans without overlaps."""
    join = lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), join)


def hit_words(spans: str = "hit_spans") -> F.Column:
    """Number of words that the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
