"""Token ids of a corpus as binary shards with keyed access.

A store is a Parquet dataset with one row per shard. ``ids`` holds the token ids of the shard's documents one after
another, as little-endian integers of two or four bytes, ``ends`` where each document's ids end, and ``keys`` the
document ids. A minimal perfect hash over the keys maps each to its document in constant time, and a stored 32-bit
fingerprint tells a key that is absent. Spark writes and reads the files, so a store can lie wherever Spark can write.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.blocks import mix64

SHARD_IDS = 4 << 20
#: Encoded words that a worker remembers; those not met again for that long are forgotten.
REMEMBERED_WORDS = 400_000
#: Pieces of words that a worker remembers.
REMEMBERED_PIECES = 200_000

_U = np.uint64
SHARD_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("shard", "low_key", "high_key", "n_docs", "n_ids")]
    + [T.StructField("id_bytes", T.IntegerType())]
    + [T.StructField(n, T.BinaryType()) for n in ("ids", "ends", "keys", "nulls", "levels", "marks", "slots", "fingerprints")])


class WordEncoder(dict):
    """Ids of white-space separated words as bytes, for tokenizers that lower-case text and drop white space.

    Such a tokenizer treats every word by itself, so each distinct word is encoded once. Words within Latin-1 are split
    by the tokenizer's own pattern, and its model gets each distinct piece once, so numbers and words next to changing
    punctuation are put together from known pieces. All other words take the library's full path.
    """

    def __init__(self, path: str) -> None:
        from regex import compile, escape
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.whole = Tokenizer.from_file(path)
        setup = json.loads(self.whole.to_str())
        self.split = compile(setup["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = compile("|".join(escape(t["content"]) for t in setup["added_tokens"]) or "(?!)").search
        self.tokenize = self.whole.model.tokenize
        self.code = "H" if self.whole.get_vocab_size() <= 1 << 16 else "I"
        self.type = np.dtype("<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4")
        # the byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in plain)
        self.alphabet = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = out = self.older.get(word) or self._encode(word)
        return out

    def _piece(self, piece: str) -> bytes:
        if len(self.pieces) >= REMEMBERED_PIECES:
            self.pieces.clear()
        plain = piece.isascii() and piece.isprintable()
        ids = [t.id for t in self.tokenize(piece if plain else piece.encode().decode("latin-1").translate(self.alphabet))]
        self.pieces[piece] = out = array(self.code, ids).tobytes()
        return out

    def _encode(self, word: str) -> bytes:
        known = self.pieces.get
        if word.isalpha() and word.isascii():
            low = word.lower()
            return known(low) or self._piece(low)
        stem = word.rstrip(punctuation)
        if not (word.isascii() or max(word) < "Ā") or self.special(word):
            return array(self.code, self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        if stem.isalpha():  # letters are one piece and the signs after them another
            low, signs = stem.lower(), word[len(stem):]
            out = known(low) or self._piece(low)
            return out + (known(signs) or self._piece(signs)) if signs else out
        return b"".join([known(p) or self._piece(p) for p in self.split(word.lower())])

    def encode(self, text: str) -> bytes:
        if not text.isprintable() and any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split() alone
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; later tasks of a worker find the words of earlier ones."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = _U(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
    return (mix64(keys + salt) % _U(size)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct keys: the sizes of its levels and their bits.

    Keys that share their bit with no other key of a level are placed there; the rest move on to the next level.
    """
    sizes, marks = [], []
    while len(keys):
        sizes.append(2 * len(keys))
        at = _slot(keys, len(sizes), sizes[-1])
        alone = np.bincount(at, minlength=sizes[-1]) == 1
        marks.append(alone)
        keys = keys[~alone[at]]
    return np.array(sizes, "<i8"), np.packbits(np.concatenate(marks)) if marks else np.zeros(0, np.uint8)


def find(keys: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The number from 0 to n - 1 of each key that ``build_index`` saw; any number, or -1, for other keys."""
    bits = np.unpackbits(marks, count=int(sizes.sum())).astype(bool)
    rank, begin = np.cumsum(bits) - 1, 0
    out, todo = np.full(len(keys), -1, np.int64), np.arange(len(keys))
    for level, size in enumerate(sizes.tolist(), 1):
        at = begin + _slot(keys[todo], level, size)
        hit = bits[at]
        out[todo[hit]] = rank[at[hit]]
        todo, begin = todo[~hit], begin + size
    return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys ^ _U(0xA0761D6478BD642F)) >> _U(32)).astype("<u4")


def _shard(number: int, keys: list[int | None], parts: list[bytes], width: int) -> dict:
    nulls = np.array([k is None for k in keys])
    plain = np.array([k or 0 for k in keys], np.int64)
    known, first = np.unique(plain[~nulls], return_index=True)
    first = np.flatnonzero(~nulls)[first]
    hashed = known.view(_U)
    levels, marks = build_index(hashed)
    at = find(hashed, levels, marks)
    slots, prints = np.zeros(len(known), "<i8"), np.zeros(len(known), "<u4")
    slots[at], prints[at] = first, _fingerprints(hashed)
    ends = np.cumsum([len(p) // width for p in parts], dtype="<i8")
    return {
        "shard": number, "low_key": int(known[0]) if len(known) else None, "high_key": int(known[-1]) if len(known) else None,
        "n_docs": len(keys), "n_ids": int(ends[-1]), "id_bytes": width, "ids": b"".join(parts), "ends": ends.tobytes(),
        "keys": plain.astype("<i8").tobytes(), "nulls": np.packbits(nulls).tobytes(), "levels": levels.tobytes(),
        "marks": marks.tobytes(), "slots": slots.tobytes(), "fingerprints": prints.tobytes()}


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, order: list[str] | None = None,
                shard_ids: int = SHARD_IDS) -> None:
    """Encode ``text`` and write a store to the new folder ``path``, in the order of the columns ``order``.

    The order is that of ``doc_id`` by default. Each document's ids end with ``end_id``; a NULL or empty text has that
    id only. Rows that repeat a ``doc_id`` are all stored, and a lookup finds the first; a NULL ``doc_id`` is stored
    but can't be looked up.
    """
    order = order or ["doc_id"]
    rows = docs.select("doc_id", "text", *[c for c in order if c not in ("doc_id", "text")])
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.col("doc_id").cast("long"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        encode, schema = encoder(tokenizer), to_arrow_schema(SHARD_SCHEMA)
        end, width = np.array([end_id], encode.type).tobytes(), encode.type.itemsize
        number = TaskContext.get().partitionId() << 32
        keys, parts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                parts.append(encode.encode(text.as_py() or "") + end)
                size += len(parts[-1])
                if size >= shard_ids * width:
                    yield pa.RecordBatch.from_pylist([_shard(number, keys, parts, width)], schema)
                    number, keys, parts, size = number + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(number, keys, parts, width)], schema)

    rows.mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def _array(row: dict, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(row[name], kind)


def _read(row: dict, keys: np.ndarray) -> np.ndarray:
    """Position in its shard of each key's document, or -1."""
    keys = keys.astype(np.int64).view(_U)
    prints = _array(row, "fingerprints", "<u4")
    if not len(prints):
        return np.full(len(keys), -1)
    at = find(keys, _array(row, "levels", "<i8"), _array(row, "marks", np.uint8))
    known = (at >= 0) & (prints[at] == _fingerprints(keys))
    return np.where(known, _array(row, "slots", "<i8")[at], -1)


def _places(row: dict) -> np.ndarray:
    """Position in its shard of every stored document, through the index where the document is the first with its key."""
    keys, own = _array(row, "keys", "<i8"), np.arange(row["n_docs"])
    nulls = np.unpackbits(_array(row, "nulls", np.uint8), count=len(own)).astype(bool)
    at = _read(row, keys)
    again = (at >= 0) & (at < own) & (keys[at] == keys)
    at = np.where(nulls | again, own, at)
    if (at != own).any():
        raise ValueError(f"the index of shard {row['shard']} does not lead to its documents")
    return at


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    Documents are found through each shard's index; one that doesn't lead to all of them is an error. The checksum is
    that of the ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = store.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ends, at = _array(row, "ends", "<i8"), _places(row)
            begins, ends = np.append(0, ends[:-1])[at], ends[at]
            ids = _array(row, "ids", f"<u{row['id_bytes']}").astype("<u4").data
            nulls = np.unpackbits(_array(row, "nulls", np.uint8), count=len(ends)).astype(bool)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), row["shard"])), pa.array(_array(row, "keys", "<i8"), mask=nulls),
                 pa.array(begins), pa.array(ends - begins), pa.array(sums, pa.int64())],
                names=["shard", "doc_id", "begin", "n_tokens", "ids_crc32"])

    rows = store.drop("low_key", "high_key", "n_ids").mapInArrow(
        run, "shard long, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "shard").select(
        "doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def lookup(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents with the given keys, through each shard's index.

    Shards whose key range holds none of the keys are skipped when the files are read.
    """
    wanted = np.unique(np.array(keys, np.int64))
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    if len(wanted):
        store = store.where((F.col("high_key") >= int(wanted[0])) & (F.col("low_key") <= int(wanted[-1])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            at = _read(row, wanted)
            ends, ids = _array(row, "ends", "<i8"), _array(row, "ids", f"<u{row['id_bytes']}")
            begins = np.append(0, ends[:-1])
            found = [(int(k), ids[begins[i] : ends[i]].tolist()) for k, i in zip(wanted, at) if i >= 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int64()), pa.array([x for _, x in found], pa.list_(pa.int64()))],
                names=["doc_id", "ids"])

    return store.mapInArrow(run, "doc_id long, ids array<long>")
