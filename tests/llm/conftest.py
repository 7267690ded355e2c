"""Built document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "ko", "mi", "ré", "tu", "la") for b in ("n", "st", "lo", "dra", "f")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    long = prose(1, 400)
    return [long, long, long[:900] + " " + prose(2, 60), prose(3, 30) + long[400:1300], "x" * 900, None, "", " \n\t ", "a",
            prose(4, 12), "one\ntwo\n\none\ntwo words\ntwo words", "é" * 450, "x" * 399, prose(5, 3000)]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """Odd rows, with extra columns named like columns that the operators add."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 0.5, "mine") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, kept string").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
