"""Greedy batch packing against a plain loop, with the chain cut at any border."""

from __future__ import annotations

import random

import numpy as np
import pytest

from staysight.operators import ordering


def packed(sizes: list[int], budget: int) -> list[int]:
    out, total, batch = [], None, -1
    for size in sizes:
        if total is None or total + size > budget:
            batch, total = batch + 1, 0
        total += size
        out.append(batch)
    return out


@pytest.mark.parametrize("seed", range(20))
def test_parts_continue_the_open_batch(seed):
    rng = random.Random(seed)
    budget = rng.randrange(1, 12)
    sizes = [rng.choice([0, 1, 2, 3, 5, 9, 14]) for _ in range(60)]
    cuts = sorted(rng.sample(range(1, 60), 6))
    used, batch, found = budget + 1, -1, []
    for a, b in zip([0, *cuts], [*cuts, 60]):
        part = np.array(sizes[a:b])
        found += ordering.pack(part, budget, used, batch).tolist()
        fill, opened = ordering.handed_on(part, budget)
        used, batch = fill[used], batch + opened[used]
    assert found == packed(sizes, budget)


def test_batches_of_several_groups(spark):
    rng = random.Random(4)
    rows = [(g, i, rng.choice([0, 1, 2, 3, 5, 9, 40])) for g in "abc" for i in range(400)]
    table = spark.createDataFrame(rows, "g string, i int, n int").repartition(5)
    out = ordering.greedy_batches(table, ["g"], ["i"], "n", 20).collect()
    assert len(out) == len(rows)
    for g in "abc":
        sizes = [n for h, _, n in rows if h == g]
        mine = sorted((r for r in out if r.g == g), key=lambda r: r.i)
        want = packed(sizes, 20)
        assert [r.batch_index for r in mine] == want and [r.position for r in mine] == list(range(400))
        assert all(r.batch_tokens == sum(n for n, b in zip(sizes, want) if b == r.batch_index) for r in mine)


def test_no_rows(spark):
    assert ordering.greedy_batches(spark.createDataFrame([], "i int, n int"), [], ["i"], "n", 5).count() == 0
