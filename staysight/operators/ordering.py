"""Global order positions, seeded shuffles and greedy batch packing, without a single-task step.

A rank over a whole table is usually written as ``row_number()`` over an
unpartitioned window, which sends every row to one task. Here the table is
range-partitioned on the order instead; each partition numbers its rows and
the small table of per-partition counts gives every partition its offset.

Greedy packing in a fixed order ("add the next fragment while the batch stays
within budget") is a chain: each batch start depends on the previous one. What a
partition inherits from those before it is only how full the open batch is. So
every partition states what it hands on for each possible fill, one chain over
these small tables gives every partition its start, and the partitions are then
packed side by side: a fixed number of passes, however many batches there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.sources import materialize


def ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str | None = None,
    part_col: str | None = None,
) -> DataFrame:
    """Add ``position``: the 0-based rank of each row in its group by ``order_cols``.

    With ``weight_col``, also add ``before``: the sum of the weights of the
    group's earlier rows. ``order_cols`` must order each group totally. With
    ``part_col``, add the number of the range of positions that the row lies in.
    """
    group, order = list(group_cols), list(order_cols)
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(parts, *group, *order).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged)
    w = Window.partitionBy("_pid", *group).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(w) - 1)
    weight = F.col(weight_col) if weight_col else F.lit(0)
    local = local.withColumn(
        "_lw", F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - weight
    )
    totals = ranged.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w")
    )
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *group,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_off_w"),
    )
    joined = local.join(offsets, ["_pid", *group])
    out = joined.withColumn("position", (F.col("_off_n") + F.col("_local")).cast("long"))
    if weight_col:
        out = out.withColumn("before", (F.col("_off_w") + F.col("_lw")).cast("long"))
    if part_col:
        out = out.withColumn(part_col, F.col("_pid"))
    return out.drop("_pid", "_local", "_lw", "_off_n", "_off_w")


def seeded_order(
    df: DataFrame, keys: Sequence[str], epochs: int, seed: int
) -> DataFrame:
    """Every row once per epoch (1..epochs), with its ``position`` in that epoch's seeded order.

    The order sorts on a 64-bit hash of (seed, epoch, keys), ties broken by the
    keys, so the same seed gives the same permutation on any cluster layout.
    """
    repeated = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    repeated = repeated.withColumn("epoch", F.col("epoch").cast("int"))
    keyed = repeated.withColumn("_shuffle", F.xxhash64(F.lit(seed), F.col("epoch"), *[F.col(k) for k in keys]))
    return ranked(keyed, ["epoch"], ["_shuffle", *keys]).drop("_shuffle")


def _next_starts(sums: np.ndarray, budget: int) -> np.ndarray:
    """For a batch starting at each row, the row at which the next one starts."""
    return np.maximum(np.searchsorted(sums, sums[:-1] + budget, "right") - 1, np.arange(1, len(sums)))


def _first_starts(sums: np.ndarray, budget: int, used: np.ndarray) -> np.ndarray:
    """The row that opens the first batch of its own when the open batch holds ``used``; more than the budget closes it."""
    return np.where(used > budget, 0, np.searchsorted(sums, np.maximum(budget - used, 0), "right") - 1)


def handed_on(sizes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """How full the open batch is behind these rows, and how many they open, for every fill it can have before them.

    Fills run from 0 to the budget; one more stands for a batch that takes no further row.
    """
    n, sums = len(sizes), np.append(0, np.cumsum(sizes))
    after = _next_starts(sums, budget).tolist()
    last, opened = list(range(n)), [1] * n
    for i in range(n - 1, -1, -1):
        if after[i] < n:
            last[i], opened[i] = last[after[i]], opened[after[i]] + 1
    used = np.arange(budget + 2)
    first = _first_starts(sums, budget, used)
    inside = np.minimum(first, n - 1)
    fill = np.where(first == n, used + sums[-1], sums[-1] - sums[np.array(last)[inside]])
    return np.minimum(fill, budget + 1), np.where(first == n, 0, np.array(opened)[inside])


def pack(sizes: np.ndarray, budget: int, used: int, batch: int) -> np.ndarray:
    """The batch of each row, when batch number ``batch`` is open before them and holds ``used``."""
    sums = np.append(0, np.cumsum(sizes))
    after, starts = _next_starts(sums, budget), np.zeros(len(sizes), np.int64)
    at = int(_first_starts(sums, budget, np.array(used)))
    while at < len(sizes):
        starts[at] = 1
        at = after[at]
    return batch + np.cumsum(starts)


def greedy_batches(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    size_col: str,
    budget: int,
) -> DataFrame:
    """Pack rows, in order within each group, greedily into batches of at most ``budget``.

    A row joins the current batch when the batch total stays within budget,
    else it starts a new batch; a row above the budget sits alone. Adds
    ``position``, ``batch_index`` (0-based per group) and ``batch_tokens``.
    """
    group = list(group_cols)
    rows = materialize(ranked(df, group, order_cols, size_col, part_col="_part").drop("before"))
    keys = [rows.schema[g] for g in group]
    thin = rows.select(*group, "_part", "position", F.col(size_col).cast("long").alias("size"))

    def tables(part: pd.DataFrame) -> pd.DataFrame:
        fill, opened = handed_on(part.sort_values("position")["size"].to_numpy(), budget)
        return part[[*group, "_part"]].head(1).assign(fill=[fill.astype("<i8").tobytes()], opened=[opened.astype("<i8").tobytes()])

    def chain(parts: pd.DataFrame) -> pd.DataFrame:
        parts, used, batch, starts = parts.sort_values("_part"), budget + 1, -1, []
        for fill, opened in zip(parts["fill"], parts["opened"]):
            starts.append((used, batch))
            used, batch = int(np.frombuffer(fill, "<i8")[used]), batch + int(np.frombuffer(opened, "<i8")[used])
        return parts[[*group, "_part"]].assign(used=[u for u, _ in starts], batch=[b for _, b in starts])

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("position")
        batches = pack(part["size"].to_numpy(), budget, int(part["used"].iloc[0]), int(part["batch"].iloc[0]))
        return part[[*group, "position"]].assign(batch_index=batches)

    part = T.StructField("_part", T.IntegerType())
    longs = lambda *names: [T.StructField(n, T.LongType()) for n in names]
    binary = [T.StructField(n, T.BinaryType()) for n in ("fill", "opened")]
    borders = thin.groupBy(*group, "_part").applyInPandas(tables, T.StructType([*keys, part, *binary]))
    starts = borders.groupBy(*group).applyInPandas(chain, T.StructType([*keys, part, *longs("used", "batch")]))
    placed = thin.join(starts, [*group, "_part"]).groupBy(*group, "_part").applyInPandas(
        place, T.StructType([*keys, *longs("position", "batch_index")]))
    out = rows.drop("_part").join(placed, [*group, "position"])
    total = F.sum(size_col).over(Window.partitionBy(*group, "batch_index"))
    return out.withColumns({"batch_tokens": total, "batch_index": F.col("batch_index").cast("int")})
