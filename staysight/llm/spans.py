"""Byte spans of documents: uniting them and cutting them out of the texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def unite(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the spans, touching ones joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1]) if len(starts) else np.zeros(0, bool)
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else reach


def document_spans(docs: DataFrame, pieces: DataFrame, least: int = 1) -> DataFrame:
    """``doc_id``, ``n_bytes`` and united ``spans`` of at least ``least`` bytes for every document.

    ``docs`` has ``doc_id`` and ``n_bytes``, ``pieces`` has ``doc_id``, ``start`` and ``end`` in any order.
    """
    none = F.lit(None).cast("long")
    both = docs.select("doc_id", "n_bytes", none.alias("start"), none.alias("end")).union(
        pieces.select("doc_id", none, "start", "end"))
    grouped = both.groupBy("doc_id").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.collect_list(F.when(F.col("start").isNotNull(), F.struct("start", "end"))).alias("pieces"))

    def run(batches):
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            out = []
            for x in batch.column("pieces"):
                a, b = unite(*(np.asarray(x.values.field(i), np.int64) for i in (0, 1)))
                out.append([{"start": s, "end": e} for s, e in zip(a.tolist(), b.tolist()) if e - s >= least])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(out, kind)], names=["doc_id", "n_bytes", "spans"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("spans", SPANS)])
    return grouped.mapInArrow(run, schema)


def span_bytes(spans: str = "spans") -> F.Column:
    """Bytes that the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def cut(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``raw`` without the bytes of the sorted spans."""
    edges = [0, *(x for span in spans for x in span), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def digest(raw: bytes) -> str:
    return hashlib.sha256(raw).hexdigest()
