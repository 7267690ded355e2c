"""Periodic runs against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest

from staysight.llm import periods


def simple_runs(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    found, n = set(), len(words)
    for period in range(1, n // repeats + 1):
        for start in range(n - period):
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            longer = start and words[start - 1] == words[start + period - 1]
            if length >= max(least, repeats * period) and not longer:
                run = words[start : start + length]
                if not any(run[:-p] == run[p:] for p in range(1, period)):
                    found.add((start, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least,repeats", [(6, 4), (4, 2), (3, 3)])
def test_runs_equal_brute_force(least, repeats):
    rng = random.Random(least)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 2, 3, 5])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = 1 + rng.randrange(max(1, (len(words) - a) // 3))
            words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
        found = periods.find_runs(np.array(words, np.int64), least, repeats).tolist()
        assert [tuple(r) for r in found] == simple_runs(words, least, repeats)


def test_texts_keep_one_period(spark, docs, odd_texts):
    more = ["so it goes " * 5 + "and ends", "a b\na\tb a b a  b", "x y " * 3, "no\x85break " * 7, "è " * 9]
    table = docs.select("doc_id", "text", "kept").union(spark.createDataFrame([(100 + i, t, "runs") for i, t in enumerate(more)], "a long, b string, c string"))
    rows = {r.doc_id: r for r in periods.periodic_runs(table.withColumnRenamed("kept", "runs")).collect()}
    for i, text in [*enumerate(odd_texts), *((100 + i, t) for i, t in enumerate(more))]:
        words = [w.decode() for w in (text or "").encode().split()]
        want = simple_runs(words, 6, 4) if len(words) < 1000 else []
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == want
        assert rows[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert rows[100].collapsed == "so it goes and ends" and rows[101].collapsed == "a b"
    assert len(rows) == len(odd_texts) + len(more)


def test_empty_table(empty):
    assert periods.periodic_runs(empty).count() == 0
