"""Exact removal of long repeated strings, at any offset and within or across documents.

A string of ``length`` bytes repeats if it starts at two places anywhere in the table. Comparing the strings of all
starts would mean one row per byte. Instead each start is named by the smallest hash among the short strings in its
first half, as in winnowing: equal long strings have equal names, and neighbouring starts mostly share theirs, which
leaves about one run of starts per hundred bytes.

Runs whose name is found once hold no repeat. If the whole text of a run occurs twice, all its strings repeat. Only
where runs share a name but not their text, next to the edges of repeated passages, are strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.blocks import SpanHashes, Texts, explode_texts, text_blocks
from staysight.llm.spans import SPANS, cut, digest, document_spans
from staysight.sources import materialize

#: Text that a task compares at a time. Its work arrays are many times as large.
REPEAT_BYTES = 512 << 10

_U = np.uint64


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each position that has so many."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _runs(length: int):
    part = length // 2
    width = length - part + 1

    def compute(texts: Texts) -> tuple:
        none = np.zeros(0, np.int64)
        if len(texts.data) <= length:
            return none, (none, none, none, none, none)
        hashes = SpanHashes(texts.data)
        at = np.arange(len(texts.data) - part + 1)
        short = hashes(at, at + part)
        places = _U((1 << int(len(short)).bit_length()) - 1)
        left = _lowest(short & ~places | at.astype(_U), width) & places
        names = short[left]
        owner = np.repeat(np.arange(len(texts)), texts.lengths + 1)[: len(names)]
        valid = at[: len(names)] + length <= (texts.starts + texts.lengths)[owner]
        starts = np.flatnonzero(valid)
        if not len(starts):
            return none, (none, none, none, none, none)
        new = np.flatnonzero((np.diff(names[starts], prepend=~names[starts[:1]]) != 0) | (np.diff(starts, prepend=-2) != 1))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        inner = left[first] != left[last]  # equal strings of one run have their name at different places
        docs = owner[first]
        offset = texts.starts[docs]
        return docs, (names[first].view(np.int64), hashes(first, last + length).view(np.int64), first - offset,
                      last - offset, inner.astype(np.int64))

    return compute


def _strings(length: int):
    """The hash of every string that starts in one of a document's runs, with the run's number of copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text", REPEAT_BYTES):
            hashes = SpanHashes(texts.data)
            runs = part.column("runs")
            owner = np.repeat(np.arange(len(texts)), np.diff(runs.offsets.to_numpy()))
            flat = runs.flatten()
            first, last, copies = (np.asarray(flat.field(i)) for i in range(3))
            many = last - first + 1
            start = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            docs = np.repeat(owner, many)
            at = texts.starts[docs] + start
            keys = hashes(at, at + length).view(np.int64)
            for a in range(0, len(keys), 1 << 18):
                b = a + (1 << 18)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(docs[a:b])), pa.array(keys[a:b]), pa.array(start[a:b]),
                     pa.array(np.repeat(copies, many)[a:b])], names=["doc_id", "string", "start", "copies"])

    return run


def _with_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``found`` with the ``text`` of their document, a NULL ``doc_id`` included."""
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    return texts.join(found, F.col("_id").eqNullSafe(F.col("doc_id"))).drop("_id")


def repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes`` and the byte ``spans`` covered by strings of ``length`` bytes that start twice or more.

    Texts count as UTF-8 bytes, and no string spans two documents. ``doc_id`` names a document: it must not repeat, and
    one document at most may have a NULL there. NULL and empty texts have no spans.
    """
    names = ("name", "whole", "first", "last", "inner")
    runs = explode_texts(docs, lambda: _runs(length), [T.StructField(n, T.LongType()) for n in names], block_bytes=REPEAT_BYTES)
    common = runs.groupBy("name").agg(F.count("*").alias("n"), F.max("inner").alias("any")).where("n > 1 or any = 1")
    runs = materialize(runs.join(common.select("name"), "name"))
    texts = runs.groupBy("name", "whole").agg(
        F.count("*").alias("copies"), F.max("inner").alias("inner"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
    texts = materialize(texts)
    whole = runs.join(texts.where("copies > 1").select("name", "whole"), ["name", "whole"]).select(
        "doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    mixed = texts.groupBy("name").agg(F.min("copies").alias("least"), F.count("*").alias("kinds"), F.max("inner").alias("any"))
    mixed = mixed.where("least = 1 and (kinds > 1 or any = 1)").select("name")
    open_runs = texts.join(mixed, "name").select("one.*", "copies").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last", "copies")).alias("runs"))
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(n, T.LongType()) for n in ("string", "start", "copies")])
    strings = _with_texts(docs, open_runs).mapInArrow(_strings(length), schema)
    again = strings.groupBy("string").agg(F.sum("copies").alias("all")).where("`all` > 1")
    single = strings.where("copies = 1").join(again, "string").select("doc_id", "start", (F.col("start") + length).alias("end"))
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return document_spans(sizes, whole.union(single))


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans``, the ``kept`` bytes of each text and their ``kept_sha256``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text", REPEAT_BYTES):
            spans = [[(s["start"], s["end"]) for s in x or []] for x in part.column("spans").to_pylist()]
            kept = [cut(raw, s) for raw, s in zip(texts.raw, spans)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"), part.column("spans"), pa.array(kept, pa.binary()),
                 pa.array(map(digest, kept), pa.string())], names=["doc_id", "n_bytes", "spans", "kept", "kept_sha256"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("spans", SPANS),
                           T.StructField("kept", T.BinaryType()), T.StructField("kept_sha256", T.StringType())])
    return _with_texts(docs, spans).mapInArrow(run, schema)
