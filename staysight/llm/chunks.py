"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where its top bits are zero. Whether a byte ends a chunk
depends on the few bytes before it alone, so an insertion moves no boundary but those next to it, and a passage that
two texts share is cut alike in both. Chunks are compared by digest; all but the first of equal ones are repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.blocks import BYTE_VALUES, SpanHashes, Texts, explode_texts
from staysight.llm.spans import document_spans
from staysight.sources import materialize

#: A digest with a larger share of all repeated chunks is not shuffled to one task.
HOT_SHARE = 0.001

_GEAR = (BYTE_VALUES & np.uint64(0xFFFF)).astype(np.uint16)


def boundaries(texts: Texts, bits: int, gap: int) -> np.ndarray:
    """Ends of all chunks, document ends included, as sorted positions in the joined bytes.

    A boundary needs ``bits`` zero bits of the hash of the last 16 bytes, no other such place in the ``gap`` bytes
    before it, and the first byte of a character after it. All these bytes are of one document, so equal documents are
    cut alike whatever texts lie next to them.
    """
    rolling = _GEAR[texts.data]
    for n in (1, 2, 4, 8):
        rolling[n:] += rolling[:-n].copy() << np.uint16(n)
    at = np.flatnonzero(rolling >> np.uint16(16 - bits) == 0) + 1
    ends = texts.starts + texts.lengths
    owner = np.searchsorted(texts.starts, at, side="right") - 1
    inside = (at >= texts.starts[owner] + 16) & (at < ends[owner])
    at, owner = at[inside], owner[inside]
    at = at[(np.diff(at, prepend=0) > gap) | (np.diff(owner, prepend=-1) > 0)]
    at = at[texts.data[at] & 0xC0 != 0x80]
    return np.sort(np.concatenate([at, ends[texts.lengths > 0]]))


def _chunks(bits: int, gap: int):
    def compute(texts: Texts) -> tuple:
        ends = boundaries(texts, bits, gap)
        owner = np.searchsorted(texts.starts, ends - 1, side="right") - 1
        starts = np.maximum(np.append(0, ends[:-1]), texts.starts[owner]) if len(ends) else ends
        first = texts.starts[owner]
        return owner, (SpanHashes(texts.data)(starts, ends).view(np.int64), starts - first, ends - first)

    return compute


def later_copies(chunks: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """All rows whose ``digest`` also stands at an earlier place.

    Rows of very common digests meet their original through a broadcast and then spread over all tasks. Each such
    digest has more than ``hot_share`` of the repeated rows, so there are fewer than ``1 / hot_share``.
    """
    place = F.struct("doc_id", "start")
    originals = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
    originals = materialize(originals.where("first != last").select("digest", "first", "n"))
    repeated = originals.agg(F.sum("n")).first()[0] or 0
    hot = originals.where(F.col("n") > hot_share * repeated).select("digest", F.col("first").alias("hot_first"))
    key = F.when(F.col("hot_first").isNull(), F.col("digest")).otherwise(F.xxhash64("doc_id", "start"))
    marked = chunks.join(F.broadcast(hot), "digest", "left").withColumn("key", key)
    found = marked.join(originals.select(F.col("digest").alias("key"), "first"), "key", "left")
    original = F.coalesce("hot_first", "first")
    return found.where(original.isNotNull() & ~place.eqNullSafe(original)).select("doc_id", "start", "end")


def repeated_chunks(docs: DataFrame, bits: int = 5, gap: int = 8, least: int = 48) -> DataFrame:
    """``doc_id``, ``n_bytes`` and the byte ``spans`` of each text that repeat earlier text of the table.

    The first of equal chunks, by ``doc_id`` and position, is the original. Chunks are about ``2 ** bits`` bytes long;
    a run of repeated chunks counts from ``least`` bytes on, so stock phrases stay. Copies of a whole row count as one
    document, NULL and empty texts have no spans, and a NULL ``doc_id`` sorts first.
    """
    fields = [T.StructField(n, T.LongType()) for n in ("digest", "start", "end")]
    chunks = explode_texts(docs, lambda: _chunks(bits, gap), fields)
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return document_spans(sizes, later_copies(chunks), least)
