"""Repeated strings and passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from staysight.llm import chunks, repeats
from staysight.llm.blocks import Texts
from staysight.llm.spans import cut
from tests.llm.conftest import prose


def left_over(raw: dict[int, bytes], length: int) -> dict[int, bytes]:
    seen = Counter(b[i : i + length] for b in raw.values() for i in range(len(b) - length + 1))
    out = {}
    for key, b in raw.items():
        gone = {j for i in range(len(b) - length + 1) if seen[b[i : i + length]] > 1 for j in range(i, i + length)}
        out[key] = bytes(x for j, x in enumerate(b) if j not in gone)
    return out


def test_repeated_strings_equal_brute_force(docs, odd_texts):
    rows = repeats.without_spans(docs, repeats.repeated_strings(docs)).collect()
    want = left_over({i: (t or "").encode() for i, t in enumerate(odd_texts)}, 400)
    assert {r.doc_id: bytes(r.kept) for r in rows} == want
    assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in rows)


def test_short_strings_and_periodic_texts(spark):
    texts = ["ab" * 40, "ab" * 12, "abc" * 9 + "x", prose(1, 30), "q" + prose(1, 30), "aaaaaaaaaaaaaaaaaaaaaaaa", "bcabca" * 5]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeats.without_spans(table, repeats.repeated_strings(table, length=20)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == left_over({i: t.encode() for i, t in enumerate(texts)}, 20)


def test_text_of_a_critical_period(spark):
    texts = ["ten bytes.\n" * 3, prose(7, 20)]  # each line has 20 - 20 // 2 + 1 bytes
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeats.without_spans(table, repeats.repeated_strings(table, length=20)).collect()
    want = left_over({i: t.encode() for i, t in enumerate(texts)}, 20)
    assert {r.doc_id: bytes(r.kept) for r in rows} == want and not want[0]


def test_a_document_without_id_is_kept(spark):
    texts = {None: prose(1, 30) + " " + prose(2, 9), 1: prose(3, 5) + prose(1, 30), 2: prose(4, 20)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repeats.without_spans(table, repeats.repeated_strings(table, length=20)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == left_over({i: t.encode() for i, t in texts.items()}, 20)


def test_passages_survive_insertions(spark):
    shared = prose(9, 60)
    texts = [prose(1, 80) + " " + shared, "ü " + prose(2, 33) + " " + shared + " " + prose(3, 20), prose(4, 100), None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in chunks.repeated_chunks(table).collect()}
    assert not rows[0].spans and not rows[2].spans and not rows[3].spans
    raw = texts[1].encode()
    gone = b"".join(raw[s.start : s.end] for s in rows[1].spans)
    assert len(gone) > len(shared.encode()) / 2 and gone in shared.encode()
    assert cut(raw, [(s.start, s.end) for s in rows[1].spans]).decode()


def test_empty_tables(empty):
    assert repeats.repeated_strings(empty).count() == 0
    assert chunks.repeated_chunks(empty).count() == 0


def test_copies_keep_the_first(docs):
    rows = {r.doc_id: r for r in chunks.repeated_chunks(docs).collect()}
    assert not rows[0].spans
    assert [(s.start, s.end) for s in rows[1].spans] == [(0, rows[1].n_bytes)]


@pytest.mark.parametrize("gap", [8, 40])
def test_neighbours_move_no_boundary(gap):
    text = prose(11, 80).encode()
    alone = chunks.boundaries(Texts.of([text]), 5, gap).tolist()
    for seed in range(200):
        texts = Texts.of([prose(seed, 7).encode(), b"", text])
        ends = chunks.boundaries(texts, 5, gap) - texts.starts[2]
        assert ends[ends > 0].tolist() == alone


def test_short_copies_behind_different_texts(spark):
    texts = [x for i in range(40) for x in (prose(100 + i, 6), "The same short notice stands behind every other text.")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r for r in chunks.repeated_chunks(table).collect()}
    assert not rows[1].spans
    assert all([(s.start, s.end) for s in rows[i].spans] == [(0, rows[i].n_bytes)] for i in range(3, 80, 2))


@pytest.mark.parametrize("hot_share", [0.001, 0.1, 1.0])
def test_common_and_rare_digests(spark, hot_share):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, *range(2, 30)]), i // 3 if i > 5 else None, 10 * i, 10 * i + 10) for i in range(90)]
    table = spark.createDataFrame([*rows, rows[7]], "digest long, doc_id long, start long, end long")
    order = sorted(set(rows), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    first = {r[0]: r for r in reversed(order)}
    found = {tuple(r) for r in chunks.later_copies(table, hot_share).collect()}
    assert found == {r[1:] for r in rows if r != first[r[0]]}


def test_strings_are_compared_in_bounded_memory():
    runs = pa.array([[{"first": 0, "last": 9, "copies": 1}]] * 400, pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "copies")])))
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array([prose(1, 1500)] * 400), runs], names=["doc_id", "text", "runs"])
    compare = repeats._strings(400)
    assert sum(b.num_rows for b in compare(iter([batch]))) == 4000
    tracemalloc.start()
    try:
        for _ in compare(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()
