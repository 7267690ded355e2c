"""Secrets in texts, with credentials linked from their parts, by DataFrame functions only.

Assignments to names such as ``password``, cloud access ids and long hexadecimal strings are reported wherever they
stand. A random-looking string or an address means little alone; it is reported when a part that completes a credential
stands near it: a key string near an access id, an address near an access id or an assignment. An interval join
within each document finds such neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in report order, with their patterns. The first three are reported wherever they stand.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "key": r"(?<![A-Za-z0-9/+])(?=[A-Za-z0-9/+]{0,39}[A-Z])(?=[A-Za-z0-9/+]{0,39}[g-z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+])",
    "endpoint": r"""https?://[^\s"'<>]+""",
}
#: The parts that complete a credential with each weak kind.
COMPLETED_BY = {"key": ("access",), "endpoint": ("access", "assign")}
KINDS = list(PATTERNS)
_MARK, _OTHER = "\ue000", "\ue001"


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id`` and ``secrets`` (``start``, ``end``, ``kind``; by start, then in the order of ``KINDS``) per row.

    Positions count characters, ends are exclusive. An assigned value has six characters at least. Weak parts count
    within ``reach`` characters of the part that completes them. NULL and empty texts have none; repeated rows get
    equal results; other columns of ``docs`` are left out.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    strong = [k for k in KINDS if k not in COMPLETED_BY]
    holders = rows.where(F.col("text").rlike(f"(?=[pPsStTaA0-9a-f])(?:{'|'.join(PATTERNS[k] for k in reversed(strong))})"))
    holders = holders.dropDuplicates(["row"]).withColumn("text", F.translate("text", _MARK, _OTHER))  # marks must not occur
    cut = [F.struct(F.lit(i).alias("kind"), F.split(F.regexp_replace("text", PATTERNS[k], f"{_MARK}$0{_MARK}"), _MARK).alias("parts"))
           for i, k in enumerate(KINDS)]
    parts = holders.select("row", F.explode(F.array(*cut)).alias("cut")).where("size(cut.parts) > 1")
    parts = parts.select("row", "cut.kind", F.posexplode("cut.parts").alias("at", "part"))
    ends = F.sum(F.length("part")).over(Window.partitionBy("row", "kind").orderBy("at"))
    found = parts.withColumn("end", ends).where("at % 2 = 1")  # text and matches take turns
    value = F.length(F.regexp_extract("part", ASSIGNMENT, 2))
    found = found.where((F.col("kind") != KINDS.index("assign")) | (value >= 6))
    found = found.select("row", (F.col("end") - F.length("part")).alias("start"), "kind", "end")
    base = found.where(F.col("kind") < len(strong))
    scopes = base.select(
        F.col("row").alias("r"), F.col("kind").alias("by"), (F.col("start") - reach).alias("low"), (F.col("end") + reach).alias("high"))
    scopes = scopes.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / reach), F.floor(F.col("high") / reach))))
    completes = reduce(lambda a, b: a | b, [
        (F.col("kind") == KINDS.index(weak)) & F.col("by").isin([KINDS.index(x) for x in by]) for weak, by in COMPLETED_BY.items()])
    near = (F.col("row") == F.col("r")) & (F.floor(F.col("start") / reach) == F.col("cell"))
    near = near & (F.col("end") > F.col("low")) & (F.col("start") < F.col("high")) & completes
    linked = found.where(F.col("kind") >= len(strong)).join(scopes, near, "left_semi")
    spans = base.union(linked).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    named = F.transform(F.coalesce("spans", F.array()), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.array(*map(F.lit, KINDS))[x["kind"]].alias("kind")))
    return rows.select("doc_id", "row").join(spans, "row", "left").select("doc_id", named.alias("secrets"))


def listed(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
