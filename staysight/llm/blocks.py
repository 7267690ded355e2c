"""Text work on blocks of documents inside Spark tasks.

``map_texts`` streams a DataFrame through Arrow, joins the UTF-8 bytes of about ``BLOCK_BYTES`` of text at a time
into one numpy array and lets a function compute one value per document from it. Spark partitions the documents;
memory per task follows the block size, or the longest single text where that is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


@dataclass
class Texts:
    """Documents joined into one byte array; each is followed by a line feed that belongs to none."""

    raw: list[bytes]
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.raw)

    @classmethod
    def of(cls, raw: list[bytes]) -> Texts:
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.zeros(len(raw), np.int64)
        np.cumsum(lengths[:-1] + 1, out=starts[1:])
        return cls(raw, np.frombuffer(b"\n".join(raw) + b"\n", np.uint8), starts, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


#: One random 64-bit value per byte value.
BYTE_VALUES = mix64(np.arange(1, 257, dtype=_U) * _U(_BASE))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + (1 << 16)), base, _U)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


class SpanHashes:
    """64-bit hashes of any spans of a byte array in constant time each, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal spans get equal values wherever they lie; the length is part of the hash."""
        return mix64((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(_U))


def word_spans(texts: Texts, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes, and the first word of each document (plus the word count)."""
    inside = is_word[texts.data].view(np.int8)
    steps = np.flatnonzero(np.diff(inside, prepend=np.int8(0), append=np.int8(0)))
    starts, ends = steps[::2], steps[1::2]
    return starts, ends, np.append(np.searchsorted(starts, texts.starts), len(starts))


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the slices that begin at ``first`` (one more entry than documents)."""
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def _blocks(batch: pa.RecordBatch, text: str, size: int) -> Iterator[pa.RecordBatch]:
    sizes = np.fromiter((len(x) if x else 0 for x in batch.column(text).cast(pa.binary()).to_pylist()), np.int64, batch.num_rows)
    block = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_blocks(
    batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Arrow batches cut into blocks of bounded text size, each with its joined bytes; a NULL text counts as empty."""
    for batch in batches:
        for part in _blocks(batch, text, size):
            yield part, Texts.of([x or b"" for x in part.column(text).cast(pa.binary()).to_pylist()])


def map_texts(
    df: DataFrame,
    make: Callable[[], Callable[[Texts], Sequence]],
    fields: list[T.StructField],
    text: str = "text",
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``df`` with the columns ``fields`` added, computed from the column ``text``.

    ``make`` runs once per task and returns the function that maps a block of texts to one sequence per field, each
    with one value per document. ``keep`` lists the columns to return (all by default); a column of ``df`` that has
    the name of a new field gives way to it.
    """
    names = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    read = df.select(*dict.fromkeys([*kept, text]))
    schema = T.StructType([f for f in read.schema.fields if f.name in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        kinds = [to_arrow_type(f.dataType) for f in fields]
        for part, texts in text_blocks(batches, text, block_bytes):
            new = [pa.array(v, kind) for v, kind in zip(compute(texts), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + new, names=schema.names)

    return read.mapInArrow(run, schema)


def explode_texts(
    df: DataFrame,
    make: Callable[[], Callable[[Texts], tuple[np.ndarray, Sequence]]],
    fields: list[T.StructField],
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Any number of rows per document: the columns ``keep`` of its document and the columns ``fields``.

    The function that ``make`` returns maps a block of texts to the position of each row's document in the block and
    one array per field.
    """
    read = df.select(*dict.fromkeys([*keep, text]))
    schema = T.StructType([read.schema[c] for c in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        kinds = [to_arrow_type(f.dataType) for f in fields]
        for part, texts in text_blocks(batches, text, block_bytes):
            owner, new = compute(texts)
            rows = pa.array(owner)
            new = [pa.array(v, kind) for v, kind in zip(new, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(c).take(rows) for c in keep] + new, names=schema.names)

    return read.mapInArrow(run, schema)
