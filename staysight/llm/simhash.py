"""SimHash near-duplicates with covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint, the bitwise majority of its word shingles' hashes. Fingerprints that differ in
at most ``radius`` bits are linked. To find them, every bit position gets a vector of ``radius + 1`` bits, and every
non-zero vector ``v`` of that length gives one table that compares only the positions whose vector has an odd
product with ``v``. The vectors of ``radius`` differing positions never span the whole space, so some ``v`` is
orthogonal to all of them: each pair within the radius agrees in that table. None is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.blocks import Texts, map_texts
from staysight.llm.components import components
from staysight.sources import materialize

#: Fingerprints that agree in a table are compared inside one task up to this number, else through midpoints.
GROUP_LIMIT = 4096


def _fingerprint(raw: bytes, shingle: int) -> int:
    from xxhash import xxh64_intdigest

    words = raw.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Adds ``fingerprint`` (64 bits as a long) of each ``text``: white-space words, ASCII letters in lower case.

    A text with fewer words than ``shingle`` is one shingle; one without words, or NULL, has fingerprint zero.
    """

    def compute(texts: Texts) -> tuple:
        return ([_fingerprint(x, shingle) for x in texts.raw],)

    return map_texts(docs, lambda: compute, [T.StructField("fingerprint", T.LongType())], keep=keep)


def covering_masks(radius: int) -> list[int]:
    """Bit masks (as signed 64-bit integers) such that any ``radius`` positions are all left out by at least one."""
    size = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, size + 1):
        mask = sum(1 << i for i in range(64) if ((i % size + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect exactly what links within ``radius`` connect, at most one per value."""
    bits, todo, edges = values.view(np.uint64), np.arange(1, len(values)), []
    front = [0]
    while True:
        while front and len(todo):
            at = front.pop()
            near = np.bitwise_count(bits[todo] ^ bits[at]) <= radius
            edges += [(int(values[at]), int(values[x])) for x in todo[near]]
            front += todo[near].tolist()
            todo = todo[~near]
        if not len(todo):
            return edges
        front, todo = [int(todo[0])], todo[1:]


def _edges(radius: int):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            found = [e for x in batch.column(0) for e in _forest(np.array(x.values, np.int64), radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[i] for e in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return run


def _midpoint_edges(crowd: DataFrame, radius: int) -> DataFrame:
    """Links between any number of fingerprints without comparing pairs.

    Two fingerprints within an even ``radius`` have a value halfway, at most half the radius from either. All that
    share such a value are within the radius of each other and are linked to the smallest of them.
    """
    flips = [sum(1 << i for i in c) for n in range(radius // 2 + 1) for c in combinations(range(64), n)]
    flips = [x - (1 << 64) if x >> 63 else x for x in flips]
    near = crowd.select("fingerprint", F.explode(F.lit(np.array(flips, np.int64))).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("mid"))
    first = near.groupBy("mid").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    return near.join(first, "mid").where("a != fingerprint").select("a", F.col("fingerprint").alias("b"))


def near_links(prints: DataFrame, radius: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Edges (``a``, ``b``) whose connected components are those of all links within ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint``. A group of fingerprints that agree in a table yields a
    spanning forest, not its pairs.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)])
    tables = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
    keys = ["table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")]
    tables = tables.select("fingerprint", *keys)
    sizes = tables.groupBy("table", "key").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("n > 1")
    pairs = sizes.where("n = 2").where(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= radius)
    rest = tables.join(sizes.where("n > 2").select("table", "key", "n"), ["table", "key"])
    groups = rest.where(F.col("n") <= group_limit).groupBy("table", "key").agg(F.collect_list("fingerprint").alias("all"))
    crowd = rest.where(F.col("n") > group_limit).select("fingerprint").distinct()
    edges = pairs.select(F.col("low").alias("a"), F.col("high").alias("b"))
    edges = edges.union(groups.select("all").mapInArrow(_edges(radius), "a long, b long"))
    return edges.union(_midpoint_edges(crowd, radius)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links reach from the document.

    Documents with equal fingerprints are linked, texts without words among them. Repeated rows share a component, a
    NULL ``doc_id`` names one only where nothing else can, and an empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle, keep=["doc_id"]))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    links = components(near_links(prints.select("fingerprint"), radius, group_limit))
    named = links.join(prints.withColumnRenamed("fingerprint", "node"), "node")
    best = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    linked = links.join(best, "root").select(F.col("node").alias("fingerprint"), "component_id")
    names = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_doc").alias("component_id"))
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
