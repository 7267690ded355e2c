"""Periodic runs of words in each document, such as a sentence that a broken export repeats over and over.

A run is a longest stretch in which each word equals the one ``period`` places before it. Runs follow from the common
prefixes of a document's suffixes: suffixes are united into classes in descending order of their common prefix, and each
class keeps its start positions in order. Two starts that become neighbours in a class at a distance of ``period``, with a
common prefix of ``prefix`` words, open a run of ``period + prefix`` words. The neighbours with the run's first word are
found exactly once, and always at its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staysight.llm.blocks import Texts, map_texts

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted suffixes of a sequence, and each position's rank by its first 1, 2, 4, ... words.

    Ranks come by doubling; positions whose rank is settled take no part in later passes.
    """
    open_ = np.argsort(words, kind="stable")
    key, old = words[open_], np.zeros(len(words), np.int64)
    rank, levels, size = np.zeros(len(words) + 1, np.int64), [], 1
    rank[-1] = -1
    while True:
        place = np.arange(len(open_))
        new = np.diff(key, prepend=-2) != 0
        group = np.diff(old, prepend=-1) != 0
        new |= group
        rank[open_] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        levels.append(rank[:-1].astype(np.int32))
        open_ = open_[~(new & np.append(new[1:], True))]
        if not len(open_):
            return np.argsort(rank[:-1]), levels
        old, key = rank[open_], rank[np.minimum(open_ + size, len(words))]
        order = np.lexsort((key, old))
        open_, old, key = open_[order], old[order], key[order]
        size *= 2


def common_prefixes(suffixes: np.ndarray, levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the suffix order whose common prefix with the place before has ``least`` words or more, and its length."""
    coarse = levels[min(len(levels), least.bit_length()) - 1][suffixes]
    at = np.flatnonzero(coarse[1:] == coarse[:-1]) + 1
    left, right, length = suffixes[at - 1], suffixes[at], np.zeros(len(at), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + length, right + length
        inside = np.maximum(a, b) < len(suffixes)
        same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
        length += same.astype(np.int64) << k
    return at[length >= least], length[length >= least]


def neighbours(suffixes: np.ndarray, at: np.ndarray, prefix: np.ndarray) -> list[tuple[int, int, int]]:
    """Start positions that become neighbours when suffixes are united by descending common prefix, and that prefix.

    Neighbours further apart than their common prefix open no run and are left out.
    """
    parent, found = {}, []
    members = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    order = np.argsort(-prefix, kind="stable")
    for place, common in zip(at[order].tolist(), prefix[order].tolist()):
        a, b = root(place - 1), root(place)
        few, many = members.pop(a, None) or [int(suffixes[a])], members.pop(b, None) or [int(suffixes[b])]
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        for x in few:
            insort(many, x)
        for i, x in enumerate(few):
            j = bisect_left(many, x)
            if j and x - many[j - 1] <= common and (not i or many[j - 1] != few[i - 1]):
                found.append((many[j - 1], x, common))
            if j + 1 < len(many) and many[j + 1] - x <= common and (i + 1 == len(few) or many[j + 1] != few[i + 1]):
                found.append((x, many[j + 1], common))
        parent[a], members[b] = b, many
    return found


def find_runs(words: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """``start``, ``length`` and ``period`` of all runs of ``least`` words and ``repeats`` (2 at least) periods or more."""
    none = np.zeros((0, 3), np.int64)
    if len(words) < max(least, repeats):
        return none
    suffixes, levels = suffix_order(words)
    shortest = min(max(least, repeats * q) - q for q in range(1, least + 1))
    seeds = np.array(neighbours(suffixes, *common_prefixes(suffixes, levels, shortest)), np.int64).reshape(-1, 3)
    start, period, length = seeds[:, 0], seeds[:, 1] - seeds[:, 0], seeds[:, 2] + seeds[:, 1] - seeds[:, 0]
    first = (start == 0) | (words[start - 1] != words[start + period - 1])
    runs = np.stack([start, length, period], 1)[first & (length >= np.maximum(least, repeats * period))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, without those that lie in a run behind its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


def _compute(least: int, repeats: int):
    def compute(texts: Texts) -> tuple[list, list]:
        split = [raw.split() for raw in texts.raw]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        first = np.append(0, np.cumsum(sizes))
        ids, words = count(), np.zeros(first[-1], np.int64)
        for a, b, tokens in zip(first, first[1:], split):  # documents share no word number, so no prefix crosses a border
            words[a:b] = np.fromiter(map(defaultdict(ids.__next__).__getitem__, tokens), np.int64, len(tokens))
        runs = find_runs(words, least, repeats)
        cuts = np.searchsorted(runs[:, 0], first)
        runs_of = [runs[a:b] - [x, 0, 0] for a, b, x in zip(cuts, cuts[1:], first)]
        listed = [[dict(zip(("start", "length", "period"), r)) for r in x.tolist()] for x in runs_of]
        return listed, [(collapse(w, x) if len(x) else b" ".join(w)).decode() for w, x in zip(split, runs_of)]

    return compute


def periodic_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """``doc_id``, the periodic ``runs`` of each text and its ``collapsed`` text, in which each run has one period left.

    ``docs`` has ``doc_id`` and ``text``; every row gives one row. Words are separated by ASCII white space, and ``start``
    counts words from 0. A run has ``least`` words and ``repeats`` periods or more, and its period is the smallest.
    NULL, empty and blank texts have no runs and an empty collapsed text.
    """
    fields = [T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    return map_texts(docs, lambda: _compute(least, repeats), fields, keep=["doc_id"])
