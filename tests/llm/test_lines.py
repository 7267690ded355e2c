"""Removal of shared lines against a brute-force version."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from staysight.llm import lines
from tests.llm.conftest import prose


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))


def cleaned(texts: list[str | None], documents: int, shortest: int, keep_first: bool) -> list[tuple[int, int, str]]:
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    done, out = set(), []
    for text in texts:
        whole = (text or "").split("\n")
        kept = []
        for line in whole:
            k = key(line)
            if len(k) < shortest or seen[k] < documents or keep_first and k not in done:
                kept.append(line)
            done.add(k)
        out.append((len(whole), len(whole) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def texts(odd_texts) -> list[str | None]:
    notice = "All rights reserved – Ünique Notice"
    more = [f"{prose(i, 5)}\n  {notice.upper() if i % 2 else notice}\t\n{'short' if i % 3 else 'é'}\r\n\n{prose(i % 4, 3)}" for i in range(60)]
    return [*odd_texts, *more, f"{notice}\n{notice}\nend", "x" * 900, "\n" * 50]


@pytest.mark.parametrize("documents,shortest,keep_first", [(2, 1, True), (10, 1, False), (3, 6, False), (2, 0, True)])
def test_shared_lines_equal_brute_force(spark, texts, documents, shortest, keep_first):
    rows = [(i, t, 1, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int, lines string").repartition(5)
    out = lines.drop_shared_lines(docs, documents, shortest, keep_first).collect()
    assert {r.doc_id: tuple(r)[1:] for r in out} == dict(enumerate(cleaned(texts, documents, shortest, keep_first)))


def test_a_full_filter_changes_nothing(spark):
    texts = [f"{prose(i, 4)}\n{prose(i % 30, 6)}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    again = lines.seen_again(docs, largest=64)
    assert len(again) == 8 and again.all()
    assert lines.suspects(docs, again, 1).count() == 600
    out = lines.drop_shared_lines(docs, 5, keep_first=False, largest_filter=64).collect()
    assert {r.doc_id: tuple(r)[1:] for r in out} == dict(enumerate(cleaned(texts, 5, 1, False)))


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a\nshared"), (None, "b\nshared"), (1, "c\nshared"), (1, "c\nshared"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.clean_text) for r in lines.drop_shared_lines(docs, 4, keep_first=False).collect())
    assert out == [(0, ""), (0, "a"), (0, "b"), (1, "c"), (1, "c")]


def test_empty_table(empty):
    assert lines.drop_shared_lines(empty).count() == 0
