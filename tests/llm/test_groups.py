"""SimHash groups and benchmark overlap against brute-force versions."""

from __future__ import annotations

import random
import re
from itertools import combinations

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staysight.llm import decontamination, simhash
from tests.llm.conftest import prose


def simple_fingerprint(text: str | None, n: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_and_groups(docs, odd_texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simple_fingerprint(t) for i, t in enumerate(odd_texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == groups(prints, 4)


def test_masks_cover_every_choice_of_bits():
    masks = simhash.covering_masks(4)
    rng = random.Random(0)
    for _ in range(20_000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & bits for m in masks)


def test_links_of_crowded_groups(spark):
    rng = random.Random(1)
    prints = [0]
    for _ in range(60):  # chains of small steps, so groups reach further than one link
        prints.append(prints[rng.randrange(len(prints))] ^ sum(1 << b for b in rng.sample(range(64), rng.choice([3, 4, 5]))))
    prints = [p - (1 << 64) if p >> 63 else p for p in dict.fromkeys(prints)]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = groups({p: p % (1 << 64) for p in sorted(prints)}, 4)
    for limit in (4096, 2):  # compared in a task, and through midpoints
        links = simhash.components(simhash.near_links(table, 4, group_limit=limit))
        got = {r.node: r.root for r in links.collect()}
        assert {p: got.get(p, p) for p in prints} == want


def overlap(text: str | None, items: list[tuple[str, str | None]], window: int = 10) -> tuple[int, int, list[str]]:
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, ids = words(text), set(), set()
    for key, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == item[i : i + size]:
                    hit |= set(range(j, j + size))
                    ids.add(key)
    return len(doc), len(hit), sorted(ids)


def test_benchmark_overlap_in_one_block_and_many(spark, docs, odd_texts):
    long = odd_texts[0]
    items = [("7", long[100:260]), ("10", "Two-Words"), ("3", None), ("4", ""), ("5", prose(8, 40)), ("6", long[200:330].upper()),
             ("8", "a"), ("9", prose(4, 12)), ("9", prose(5, 3000)[700:900])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    want = {i: overlap(t, items) for i, t in enumerate(odd_texts)}
    assert any(len(x[2]) > 1 for x in want.values())
    for size in (1 << 20, 200):
        out = decontamination.benchmark_overlap(docs, bench, block_bytes=size)
        assert out.columns[:5] == docs.columns
        rows = out.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"), "items").collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want


def test_empty_tables(docs, empty):
    assert simhash.near_duplicates(empty).count() == 0
    none = docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)
    assert decontamination.benchmark_overlap(docs, none).where("size(items) > 0").count() == 0
    assert decontamination.benchmark_overlap(empty, none).count() == 0
