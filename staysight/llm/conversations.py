"""Structure repair of conversations: the cheapest edits that leave alternating user and assistant turns.

A repaired conversation may open with a system turn; after it, user and assistant take turns and the assistant has the last
word. Each turn can be kept, given the other role or deleted, and an empty turn can be inserted. Blank and repeated turns
must go, and a turn that breaks off mid-sentence costs extra if it stays.

The cheapest way from any turn to the end is one cost for each of four states. Only a few dozen such vectors exist once
their minimum is taken off, so ``Blocks`` works out beforehand how every block of ``SIZE`` turns changes each vector. A
conversation is then read block by block from its end; blocks are opened again only to trace the edits from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What the repaired turns before a place end with.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that fits next: a user turn, but an assistant turn after a user's.
FITTING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: Turns in a block.
SIZE = 3

#: A turn's code is its role (system, user, assistant, other) plus four times its fault.
TRUNCATED, BLANK, DUPLICATE = 4, 8, 12
#: Symbols: codes of turns that may stay, one for all turns that must go, one for the room before a short first block.
MUST_GO, NOTHING = 8, 9

Vector = tuple[int, int, int, int]


def _kept(role: int, state: int) -> int | None:
    """The state after a turn keeps its role, if it fits."""
    if role == 0 and state == START:
        return SYSTEM
    return FITTING[state] if role + 1 == FITTING[state] else None


def edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of everything that can be done with a turn, in order of the letters."""
    out = [("D", DELETE, state)]
    if symbol != MUST_GO:
        extra = BROKEN_OFF if symbol >= TRUNCATED else 0
        after = _kept(symbol % 4, state)
        if after is not None:
            out.append(("K", extra, after))
        out.append(("R", REROLE + extra, FITTING[state]))
    return out


def _with_inserts(costs: list[int]) -> Vector:
    for _ in range(2):
        costs = [min(c, INSERT + costs[FITTING[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: Costs at the end, where only the start and an assistant's turn need nothing more.
END = _with_inserts([0, 1000, 1000, 0])


def before(symbol: int, after: Vector) -> Vector:
    """Costs from a turn on, given those behind it."""
    if symbol == NOTHING:
        return after
    return _with_inserts([min(cost + after[to] for _, cost, to in edits(symbol, s)) for s in range(4)])


class Blocks:
    """Changes of every cost vector by every block of turns."""

    def __init__(self) -> None:
        number, steps = {END: 0}, {}
        self.vectors, self.change = [END], []
        for vector in self.vectors:
            row = []
            for block in product(range(NOTHING + 1), repeat=SIZE):
                costs, added = vector, 0
                for symbol in reversed(block):
                    if (symbol, costs) not in steps:
                        new = before(symbol, costs)
                        steps[symbol, costs] = tuple(c - min(new) for c in new), min(new)
                    costs, more = steps[symbol, costs]
                    added += more
                if costs not in number:
                    number[costs] = len(number)
                    self.vectors.append(costs)
                row.append((number[costs], added))
            self.change.append(row)
        self.traced: dict[tuple[int, int, int], tuple[str, int]] = {}

    def trace(self, behind: int, block: int, state: int) -> tuple[str, int]:
        """The edits of a block from ``state`` on, given the number of the vector behind it, and the state they lead to.

        Among the cheapest edits, the first letter in the alphabet is taken at every place.
        """
        known = self.traced.get((behind, block, state))
        if known is None:
            symbols = [block // 10**i % 10 for i in reversed(range(SIZE))]
            costs = [self.vectors[behind]]
            for symbol in reversed(symbols):
                costs.append(before(symbol, costs[-1]))
            letters, at = "", state
            for symbol, here, after in zip(symbols, costs[:0:-1], costs[-2::-1]):
                while symbol != NOTHING:
                    ways = [("I", INSERT, FITTING[at])] + edits(symbol, at)
                    letter, to = min((x, s) for x, cost, s in ways if cost + (here if x == "I" else after)[s] == here[at])
                    letters, at = letters + letter, to
                    if letter != "I":
                        break
            known = self.traced[behind, block, state] = letters, at
        return known

    def repair(self, codes: np.ndarray) -> tuple[int, str]:
        """Cost and letters of the cheapest edits, the first in the alphabet among equally cheap ones."""
        symbols = np.full(-(-len(codes) // SIZE) * SIZE, NOTHING)
        symbols[len(symbols) - len(codes) :] = np.minimum(codes, MUST_GO)
        blocks = (symbols.reshape(-1, SIZE) @ 10 ** np.arange(SIZE)[::-1]).tolist()
        behind, cost = [0], 0
        for block in reversed(blocks):
            vector, added = self.change[behind[-1]][block]
            behind.append(vector)
            cost += added
        cost += self.vectors[behind.pop()][START]
        letters, state = [], START
        for block in blocks:
            found, state = self.trace(behind.pop(), block, state)
            letters.append(found)
        while END[state]:
            letters.append("I")
            state = FITTING[state]
        return cost, "".join(letters)


def _digest() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def _code() -> Column:
    """Role and first fault of a turn, repeated turns left aside."""
    first = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    role = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    text = F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return role + F.when(last == "", BLANK).when(last.isin(".", "!", "?"), 0).otherwise(TRUNCATED)


ORDER = ("conv_id", "turn", "role", "digest")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a partition: the codes of its turns in order, and its turn numbers."""
    part, last, codes, turns = TaskContext.get().partitionId(), None, bytearray(), [None, None, 0]

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [last, pa.array([part], pa.int32()), pa.array([bytes(codes)], pa.binary()), *(pa.array([x], pa.int64()) for x in turns)],
            names=["conv_id", "part", "codes", "first", "last", "n_turns"])

    for batch in batches:
        ids, n = batch.column("conv_id"), batch.num_rows
        values = ids.to_pylist()
        for i, (turn, code, copies, repeated) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("turn", "code", "copies", "repeated")))):
            if last is None or values[i] != last[0].as_py():
                if last is not None:
                    yield row()
                last, codes, turns = ids.slice(i, 1), bytearray(), [None, None, 0]
            again = code if code >= BLANK else code % 4 + DUPLICATE
            codes.append(again if repeated else code)
            codes += bytes([again]) * (copies - 1)
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
    if last is not None:
        yield row()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = Blocks()
    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True
    for batch in batches:
        out = []
        for segments in batch.column("segments").to_pylist():
            codes = np.frombuffer(b"".join(s["codes"] for s in segments), np.uint8).astype(np.int64)
            seen = [s for s in segments if s["n_turns"]]
            shared = sum(a["last"] == b["first"] for a, b in zip(seen, seen[1:]))
            gaps = seen[-1]["last"] - seen[0]["first"] + 1 - sum(s["n_turns"] for s in seen) + shared if seen else 0
            fault, role = codes // 4, codes % 4
            illegal = np.count_nonzero(~legal[role[:-1], role[1:]])
            cost, audit = tables.repair(codes)
            out.append((gaps, *(np.count_nonzero(fault == x // 4) for x in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit))
        columns = [pa.array(x, pa.int64()) for x in list(zip(*out))[:-1]] + [pa.array([x[-1] for x in out], pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *COUNTS, "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``. The result has ``conv_id``; ``gaps``, the
    missing turn numbers; the number of ``blank``, ``duplicate`` and ``truncated`` turns, each counted under its first
    fault; ``illegal``, neighbouring turns whose roles don't fit; the ``cost`` of the edits, and ``audit``, their letters
    in order: Keep, Rerole, Delete, Insert.

    Turns are taken in order of ``turn``, NULL first, then by role and a digest of the text. A NULL role or text counts as
    empty, and turns with a NULL ``conv_id`` make up one conversation.

    Texts are not gathered, only one byte for each turn. A conversation of any size is spread over many tasks until
    then, and repeated rows are counted before they are moved.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), _digest().alias("digest"),
                        _code().alias("code"))
    rows = rows.groupBy(*ORDER, "code").agg(F.count("*").alias("copies"))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("origin"), F.count("*").alias("n"))
    first = first.where("n > 1").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "origin")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    rows = rows.join(first, same, "left").select(
        *ORDER, "code", "copies", (F.col("c").isNotNull() | F.col("r").isNotNull()).alias("found"), "origin")
    rows = rows.withColumn("repeated", F.col("found") & ~F.struct("turn").eqNullSafe(F.col("origin"))).drop("found", "origin")
    longs = [T.StructField(n, T.LongType()) for n in ("first", "last", "n_turns")]
    schema = T.StructType([turns.schema["conv_id"], T.StructField("part", T.IntegerType()), T.StructField("codes", T.BinaryType()), *longs])
    segments = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(_segments, schema)
    whole = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "codes", "first", "last", "n_turns"))).alias("segments"))
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in COUNTS), T.StructField("audit", T.StringType())])
    return whole.mapInArrow(_repairs, schema)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit, which comes before its turns."""
    audit, at, state, place, ids = "", 0, START, 0, None
    names = ["conv_id", "place", "edit", "role", "text"]

    def inserted() -> list[tuple]:
        nonlocal at, state, place
        rows = []
        while audit[at : at + 1] == "I":
            state = FITTING[state]
            rows.append((place, "I", ROLES[state], ""))
            at, place = at + 1, place + 1
        return rows

    def table(column: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([column, *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))], names=names)

    for batch in batches:
        owner, out = [], []
        column = batch.column("conv_id")
        for i, (new, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
            if new is not None:
                if rows := inserted():
                    if i:
                        owner += [i - 1] * len(rows)
                        out += rows
                    else:
                        yield table(pa.concat_arrays([ids] * len(rows)), rows)
                audit, at, state, place = new, 0, START, 0
                continue
            rows = inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                state = SYSTEM if edit == "K" and role[0] == "s" else FITTING[state]
                rows.append((place, edit, role if edit == "K" else ROLES[state], text or ""))
                place += 1
            owner += [i] * len(rows)
            out += rows
        if out:
            yield table(column.take(pa.array(owner)), out)
        if batch.num_rows:
            ids = column.slice(batch.num_rows - 1, 1)
    if rows := inserted():
        yield table(pa.concat_arrays([ids] * len(rows)), rows)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 0, the ``edit``, ``role`` and ``text``.

    ``plans`` comes from ``plan_repairs`` over the same ``turns``. Each conversation's turns follow one another in one
    partition, in order; they pass through their task and are never held in memory together.
    """
    none = F.lit(None).cast("string")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), _digest().alias("digest"),
                        none.alias("audit"), "text")
    rows = rows.union(plans.select("conv_id", F.lit(None).cast("long"), none, none, "audit", none))
    order = ["conv_id", F.isnull("audit"), "turn", "role", "digest"]
    schema = T.StructType([turns.schema["conv_id"], T.StructField("place", T.LongType())] + [
        T.StructField(n, T.StringType()) for n in ("edit", "role", "text")])
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text").mapInArrow(_apply, schema)


def _hash_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, running = None, sha256()
    row = lambda: pa.RecordBatch.from_arrays([ids, pa.array([running.hexdigest()])], names=["conv_id", "repaired_sha256"])
    for batch in batches:
        for i, (place, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("place", "role", "text")))):
            if not place:
                if ids is not None:
                    yield row()
                ids, running = batch.column("conv_id").slice(i, 1), sha256()
            running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if ids is not None:
        yield row()


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` over the ``role:text`` lines of each conversation that ``repaired_turns`` has left turns of."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_hash_turns, schema)
