"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of about equal text size. Block ``j`` of a source with weight ``w`` is released at slot
``floor(j / w)`` and due by slot ``ceil((j + 1) / w)``; in every slot the released block with the earliest deadline
goes out. At any slot each source then differs from its exact share by less than one block.

With whole-number shares the schedule repeats after as many slots as the shares add up to. That one period is worked
out once; the slot of any block follows from it by arithmetic, so the documents never gather in one place.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shares(weights: dict[str | None, float], period: int) -> dict[str | None, int]:
    """Whole-number shares of ``period`` slots in proportion to the weights (largest remainders), one at least.

    The shares may add up to more than ``period`` where very small weights are rounded up to one slot.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    total = sum(weights.values())
    exact = {s: w * period / total for s, w in weights.items()}
    out = {s: max(1, int(x)) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: int(exact[s]) - exact[s])[: max(0, period - sum(out.values()))]:
        out[s] += 1
    return out


def schedule(parts: dict[str | None, int]) -> list[tuple[str | None, int]]:
    """Source and block number for every slot of one period: earliest deadline first among released blocks."""
    period, order = sum(parts.values()), {s: i for i, s in enumerate(parts)}
    release = [(0, order[s], s, 0) for s in parts]
    heapq.heapify(release)
    ready, slots = [], []
    for slot in range(period):
        while release and release[0][0] <= slot:
            _, i, source, j = heapq.heappop(release)
            heapq.heappush(ready, (-(-(j + 1) * period // parts[source]), i, source, j))
        _, i, source, j = heapq.heappop(ready)
        slots.append((source, j))
        if j + 1 < parts[source]:
            heapq.heappush(release, ((j + 1) * period // parts[source], i, source, j + 1))
    return slots


def proportional_weights(docs: DataFrame, power: float = 1.0, source: str = "source") -> dict[str | None, float]:
    """Each source's text size to a power: 1 keeps the natural shares, less lifts small sources."""
    sizes = docs.groupBy(source).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    return {r[0]: float(r[1]) ** power for r in sizes.collect()}


def slots_for(weights: dict[str | None, float], least: int) -> int:
    """Slots of a period in which even the rarest source has ten, so that rounding moves no share by more than a twentieth."""
    return max([least, *(math.ceil(10 * sum(weights.values()) / w) for w in weights.values() if w > 0)])


def mix(
    docs: DataFrame, weights: dict[str | None, float], block_bytes: int = 1 << 20, period: int = 1000,
    seed: int = 0, repeat: bool = False, buckets: int | None = None,
) -> DataFrame:
    """The place of every document in the mixed stream, which sorting by ``mix_slot`` and ``mix_offset`` gives.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``weights`` names the sources to mix (NULL may be one);
    documents of other sources get no place. A source's documents come in an order shuffled by ``seed``, in blocks of
    ``block_bytes`` of text; a document belongs to the block in which it begins. Without ``repeat`` every document
    comes once, and a source that has run out leaves its slots to the others, whose proportions stay. With ``repeat``
    each source starts again (``mix_epoch`` counts) until all have been used up, so the weights hold to the end. A new
    pass goes on inside the block in which the last one ended, so blocks are full also where a source is smaller than one.

    Running sizes are summed in ``buckets`` independent parts per source (eight for each shuffle partition by
    default), so a source with most of the rows doesn't meet in one task. Rows that repeat a ``doc_id`` share one
    place, each text counts with a line end behind it, also a NULL one, and an empty table gives an empty result. The
    schedule is worked out on Spark's driver, with ten slots for the rarest source and more for the others.
    """
    spark = docs.sparkSession
    buckets = buckets or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = shares(weights, slots_for(weights, period)) if weights else {}
    slots = sum(parts.values())
    plan = [(s, j, slot, parts[s]) for slot, (s, j) in enumerate(schedule(parts))]
    turns = spark.createDataFrame(plan, "name string, turn long, slot long, share long")
    order = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.groupBy("doc_id").agg(
        F.min("source").alias("source"), F.max(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"))
    rows = rows.select("*", order.alias("order"), F.pmod(order, F.lit(buckets)).alias("bucket"))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    whole = Window.partitionBy("source")
    before = F.sum("size").over(whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(before, F.lit(0)).alias("before"),
        F.sum("size").over(whole).alias("total"))
    shared = spark.createDataFrame(list(parts.items()), "name string, share long")
    sums = sums.join(shared, F.col("s").eqNullSafe(F.col("name"))).drop("name")
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    rows = rows.withColumn("mix_offset", F.col("before") + F.col("inside"))
    end, epochs = F.lit(None).cast("long"), F.lit(1)
    if repeat and parts:
        blocks = F.ceil(F.col("total") / block_bytes)
        last = sums.agg(F.max(F.ceil(blocks * slots / F.col("share")))).first()[0] or 0
        end = F.lit(last)
        epochs = F.ceil((F.ceil(end * F.col("share") / slots) + 1) * block_bytes / F.col("total"))
    rows = rows.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), epochs.cast("long") - 1)))
    block = F.floor((F.col("mix_epoch") * F.col("total") + F.col("mix_offset")) / block_bytes)
    rows = rows.withColumns({"round": F.floor(block / F.col("share")), "at": block % F.col("share")})
    rows = rows.join(turns.select("name", "turn", "slot"), F.col("source").eqNullSafe(F.col("name")) & (F.col("at") == F.col("turn")))
    rows = rows.withColumn("mix_slot", F.col("round") * slots + F.col("slot"))
    return rows.where(F.coalesce(F.col("mix_slot") < end, F.lit(True))).select(
        "doc_id", "source", "mix_epoch", "mix_slot", "mix_offset")
