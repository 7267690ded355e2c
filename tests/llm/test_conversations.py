"""Conversation repair against a search over all edits. All conversations here are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np

from staysight.llm import conversations

LEGAL, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def cheapest(codes: list[int]) -> tuple[int, str]:
    """The first in the alphabet among the cheapest edits, by trying them in order of cost."""
    heap, seen, best = [(0, "", 0, "")], set(), None
    while heap:
        cost, audit, i, roles = state = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if state in seen:
            continue
        seen.add(state)
        if i == len(codes) and LEGAL.fullmatch(roles):
            best = min(best or (cost, audit), (cost, audit))
        ways = [(5, "I", i, roles + r) for r in "ua"]
        if i < len(codes):
            ways.append((2, "D", i + 1, roles))
            if codes[i] < conversations.BLANK:
                extra = 5 * (codes[i] // 4)
                ways += [(extra, "K", i + 1, roles + "suax"[codes[i] % 4])] + [(extra + 1, "R", i + 1, roles + r) for r in "ua"]
        for more, letter, at, new in ways:
            if BEGUN.fullmatch(new) and cost + more <= 2 * len(codes):
                heapq.heappush(heap, (cost + more, audit + letter, at, new))
    return best


def test_block_tables_find_the_cheapest_edits():
    rng, tables = random.Random(0), conversations.Blocks()
    for _ in range(600):
        codes = [rng.choice([0, 1, 2, 1, 2, 1, 2, 3, 5, 6, 8, 14]) for _ in range(rng.randrange(9))]
        assert tables.repair(np.array(codes, np.int64)) == cheapest(codes)


def repaired(turns):
    plans = conversations.plan_repairs(turns)
    done = conversations.repaired_turns(turns, plans)
    texts = {}
    for r in done.collect():
        texts.setdefault(r.conv_id, []).append((r.place, r.edit, r.role, r.text))
    return {r.conv_id: r for r in plans.collect()}, {k: sorted(v) for k, v in texts.items()}


def test_faults_and_repaired_turns(spark):
    rows = [
        ("fine", 0, "system", "Be brief."), ("fine", 1, "user", "Why?"), ("fine", 2, "assistant", "Because."),
        ("odd", None, None, None), ("odd", 1, "user", "Hello there."), ("odd", 1, "user", "Hello there."), ("odd", 4, "user", "I am here. "),
        ("odd", 5, "assistant", "It breaks off"), ("odd", 9, "user", "Hello there."), ("blank", 3, "user", " \t\n"),
        (None, 1, "tool", "42."), (None, 2, "assistant", "Is it?")]
    turns = spark.createDataFrame([(*r, "K") for r in rows], "conv_id string, turn int, role string, text string, audit string").repartition(4)
    plans, texts = repaired(turns)
    assert tuple(plans["fine"])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(plans["odd"])[1:] == (5, 1, 2, 1, 3, 9, "DKDRDD")
    assert tuple(plans["blank"])[1:] == (0, 1, 0, 0, 0, 2, "D") and "blank" not in texts
    assert texts["fine"] == [(0, "K", "system", "Be brief."), (1, "K", "user", "Why?"), (2, "K", "assistant", "Because.")]
    assert texts[None] == [(0, "R", "user", "42."), (1, "K", "assistant", "Is it?")]
    digests = conversations.repaired_digests(conversations.repaired_turns(turns, conversations.plan_repairs(turns)))
    assert {r.conv_id for r in digests.collect()} == set(texts)


def test_a_long_conversation_is_cut_into_segments(spark):
    rng = random.Random(3)
    rows = [("long", i, rng.choice(["user", "assistant"]), f"Turn {rng.randrange(900)}.") for i in range(1500)]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string").repartition(7)
    plans, texts = repaired(turns)
    seen, codes = set(), []
    for _, _, role, text in rows:
        codes.append((1 if role == "user" else 2) + (conversations.DUPLICATE if (role, text) in seen else 0))
        seen.add((role, text))
    assert (plans["long"].cost, plans["long"].audit) == conversations.Blocks().repair(np.array(codes))
    assert plans["long"].gaps == 0 and plans["long"].duplicate == len(rows) - len(seen)
    assert LEGAL.fullmatch("".join(role[0] for _, _, role, _ in texts["long"]))


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    plans = conversations.plan_repairs(none)
    assert plans.count() == 0 and conversations.repaired_turns(none, plans).count() == 0
