"""Token rows with offsets, for notes and corpus fragments.

Offsets come from a running sum over (gap, token) lengths in each text. The
window is partitioned by the text's key; callers pass frames already
hash-partitioned on that key (after de-duplication), so the window adds a
sort inside each partition and no further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.text import TOKEN


def token_rows(df: DataFrame, keys: Sequence[str], text_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``keys``, token_index, start, end, token, and the ``carry`` columns.

    Texts that are NULL or hold no token give no rows.
    """
    keys = [*keys]
    found = df.select(
        *keys,
        *carry,
        F.regexp_extract_all(F.col(text_col), F.lit(TOKEN), 0).alias("_tok"),
        F.split(F.col(text_col), TOKEN, -1).alias("_gap"),
    )
    pairs = found.select(
        *keys,
        *carry,
        F.posexplode(
            F.arrays_zip(F.slice("_gap", 1, F.size("_tok")).alias("g"), F.col("_tok").alias("t"))
        ).alias("token_index", "_p"),
    )
    step = F.length(F.col("_p.g")) + F.length(F.col("_p.t"))
    upto = Window.partitionBy(*keys).orderBy("token_index").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ends = pairs.withColumn("end", F.sum(step).over(upto).cast("int"))
    return ends.select(
        *keys,
        F.col("token_index").cast("int").alias("token_index"),
        (F.col("end") - F.length(F.col("_p.t"))).cast("int").alias("start"),
        "end",
        F.col("_p.t").alias("token"),
        *carry,
    )
