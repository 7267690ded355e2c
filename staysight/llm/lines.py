"""Removal of lines that many documents share, such as menus, notices and licence texts.

Most lines of a corpus are unique, so moving all of them to count them is wasted work. Two Bloom filters sort them out
first: one holds the lines seen once, the other those seen again. Only lines found in the second filter may repeat; their
digests are shuffled, counted exactly and matched with their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.blocks import text_blocks
from staysight.sources import materialize

#: Bits of one section of the filters; sections are built in parallel.
SECTION = 1 << 20
#: Lines that a task turns into filter bits at a time.
LINES = 1 << 18


def keys(raw: bytes) -> list[bytes]:
    """What a text's lines are compared by: no white space around them, A-Z as a-z."""
    return [line.strip() for line in raw.lower().split(b"\n")]


def digests(raw: bytes, shortest: int) -> dict[bytes, bytes]:
    """The different keys of a text with ``shortest`` characters or more, by digest."""
    return {blake2b(k, digest_size=16).digest(): k for k in set(keys(raw)) if len(k.decode(errors="replace")) >= shortest}


def places(found: list[bytes], bits: int) -> np.ndarray:
    """The two filter bits of each digest."""
    return (np.frombuffer(b"".join(found), np.uint64) % np.uint64(bits)).astype(np.int64)


def _filter_bits(bits: int, shortest: int):
    """Per task: the filter bits that lines of its texts set, by section, and which of them several lines set."""

    def rows(found: list[bytes]) -> Iterator[pa.RecordBatch]:
        at, n = np.unique(places(found, bits), return_counts=True)
        sections, inside = np.divmod(at, min(SECTION, bits))
        cuts = np.flatnonzero(np.diff(sections, prepend=-1))
        ends = np.append(cuts[1:], len(at))
        once = [inside[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, ends)]
        again = [inside[a:b][n[a:b] > 1].astype(np.uint32).tobytes() for a, b in zip(cuts, ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(sections[cuts]), pa.array(once, pa.binary()), pa.array(again, pa.binary())], names=["section", "once", "again"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[bytes] = []
        for _, texts in text_blocks(batches, "text"):
            for raw in texts.raw:
                found += digests(raw, shortest)
            if len(found) >= LINES:
                yield from rows(found)
                found = []
        if found:
            yield from rows(found)

    return run


def _merge_sections(size: int):
    """Unite the tasks' bits: a bit that two tasks saw once was seen again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for section, *sets in zip(*(c.to_pylist() for c in batch.columns)):
                once, again = filters.setdefault(section, (np.zeros(size, bool), np.zeros(size, bool)))
                new, twice = (np.frombuffer(x, np.uint32) for x in sets)
                again[new[once[new]]] = True
                again[twice] = True
                once[new] = True
        for section, (_, again) in filters.items():
            yield pa.RecordBatch.from_arrays([pa.array([section]), pa.array([np.packbits(again).tobytes()])], names=["section", "again"])

    return run


def seen_again(docs: DataFrame, shortest: int = 1, largest: int = 1 << 30) -> np.ndarray:
    """The Bloom filter of lines that two documents or more share, as packed bits.

    It has 16 to 32 bits for each line of the corpus, and ``largest`` bits (a power of two) at most.
    """
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    bits = min(largest, max(SECTION, 1 << int(16 * lines).bit_length()))
    size = min(SECTION, bits)
    sets = docs.select("text").mapInArrow(_filter_bits(bits, shortest), "section long, once binary, again binary")
    merged = sets.repartition(bits // size, "section").mapInArrow(_merge_sections(size), "section long, again binary")
    out = np.zeros((bits // size, size // 8), np.uint8)
    for section, again in merged.collect():
        out[section] = np.frombuffer(again, np.uint8)
    return out.reshape(-1)


def _mark() -> Column:
    """Tells apart texts that share a ``doc_id``."""
    return F.xxhash64("text")


def suspects(docs: DataFrame, again: np.ndarray, shortest: int) -> DataFrame:
    """``doc_id``, ``mark`` and ``line`` (a digest) of every different line that the filter takes for a repeated one."""
    shared = docs.sparkSession.sparkContext.broadcast(again)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for part, texts in text_blocks(batches, "text"):
            found = [list(digests(raw, shortest)) for raw in texts.raw]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            flat = [x for one in found for x in one]
            at = places(flat, 8 * len(bits))
            hit = np.flatnonzero((bits[at >> 3] << (at & 7).astype(np.uint8) & 128).reshape(-1, 2).all(axis=1))
            rows = pa.array(owner[hit])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(rows), part.column("mark").take(rows), pa.array([flat[i] for i in hit.tolist()], pa.binary())],
                names=["doc_id", "mark", "line"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("mark", T.LongType()), T.StructField("line", T.BinaryType())])
    return docs.select("doc_id", _mark().alias("mark"), "text").mapInArrow(run, schema)


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches, "text"):
        kept, sizes = [], []
        for raw, lines in zip(texts.raw, part.column("lines").to_pylist()):
            gone = {x["line"]: x["first"] for x in lines or []}
            whole = raw.split(b"\n")
            sizes.append(len(whole))
            if gone:
                stays, left = [], set()
                for line, key in zip(whole, keys(raw)):
                    name = blake2b(key, digest_size=16).digest()
                    if name not in gone or gone[name] and name not in left:
                        stays.append(line)
                    left.add(name)
                whole = stays
            kept.append(whole)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([n - len(x) for n, x in zip(sizes, kept)], pa.int64()),
             pa.array([b"\n".join(x).decode() for x in kept], pa.string())], names=["doc_id", "n_lines", "n_dropped", "clean_text"])


def drop_shared_lines(
    docs: DataFrame, documents: int = 2, shortest: int = 1, keep_first: bool = True, largest_filter: int = 1 << 30,
) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the ``clean_text`` without lines that ``documents`` texts or more share.

    ``docs`` has ``doc_id`` and ``text``; every row counts as a document and gives one row, also where ids repeat or are
    NULL. Lines are compared without white space around them and with A-Z as a-z; those of fewer than ``shortest``
    characters always stay. With ``keep_first`` a shared line stays where it occurs first, in the text with the smallest
    ``doc_id``. A NULL or empty text is one empty line.

    ``largest_filter`` bounds the filter's bits, and with them the memory of each task. Over corpora of more lines than
    bits, more unique lines are shuffled; the result stays the same.
    """
    if documents < 2:
        raise ValueError("a shared line is in two documents at least")
    found = materialize(suspects(docs, seen_again(docs, shortest, largest_filter), shortest))
    shared = materialize(found.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "mark")).alias("origin")).where(
        F.col("n") >= documents))
    # No more than 10,000 lines can make up a ten-thousandth of the rows each: they are broadcast, the others are shuffled.
    common = F.col("n") > F.lit(found.count() / 10_000)
    often, rarely = F.broadcast(shared.where(common)), shared.where(~common)
    gone = found.join(often, "line").union(found.join(often, "line", "left_anti").join(rarely, "line"))
    first = F.lit(keep_first) & F.struct("doc_id", "mark").eqNullSafe(F.col("origin"))
    gone = gone.select("doc_id", "mark", F.struct("line", first.alias("first")).alias("line")).groupBy("doc_id", "mark").agg(
        F.collect_set("line").alias("lines")).withColumnRenamed("doc_id", "id")
    texts = docs.select("doc_id", _mark().alias("text_mark"), "text")
    both = texts.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_mark") == F.col("mark")), "left")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
                           T.StructField("clean_text", T.StringType())])
    return both.select("doc_id", "text", "lines").mapInArrow(_without_lines, schema)
