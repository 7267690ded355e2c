"""The therapy drug lexicon and the concept patterns built from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight import lexicon
from staysight.functions.text import normalize_text, strip

# Matches nothing at all, not even the empty string.
NEVER = "(?!)"


def drug_names(drugs: DataFrame, col: str = "drug") -> DataFrame:
    """The lexicon's names, normalised like note text and trimmed; NULL and empty names dropped."""
    return drugs.select(strip(normalize_text(F.col(col))).alias("name")).filter(
        F.col("name").isNotNull() & (F.col("name") != "")
    )


def drug_alternation(drugs: DataFrame, col: str = "drug") -> DataFrame:
    """One row: the normalised, distinct drug names, their count and a literal-match pattern.

    Names are normalised like note text and trimmed; NULL and empty names are
    dropped. In the pattern every character other than a letter or digit is
    escaped, and longer names come first so the longest name wins at a
    position. An empty lexicon gives a pattern that matches nothing.
    """
    names = drug_names(drugs, col)
    grouped = names.agg(F.sort_array(F.collect_set("name")).alias("drugs"))
    escaped = F.transform("drugs", lambda d: F.regexp_replace(d, r"([^\p{L}\p{Nd}])", r"\\$1"))
    longest_first = F.array_sort(
        escaped,
        lambda a, b: F.when(F.length(a) > F.length(b), -1)
        .when(F.length(a) < F.length(b), 1)
        .when(a < b, -1)
        .when(a > b, 1)
        .otherwise(0),
    )
    pattern = F.when(F.size("drugs") == 0, F.lit(NEVER)).otherwise(
        F.concat(F.lit("(?:"), F.array_join(longest_first, "|"), F.lit(")"))
    )
    return grouped.select(
        "drugs", F.size("drugs").cast("int").alias("n_drugs"), pattern.alias("pattern")
    )


def names_pattern(names: Iterable[str]) -> str:
    """A pattern for the longest of the ``names`` that starts at a position.

    Names share the letters they begin with, so a position is given up at the
    first letter that continues no name, however many names there are.
    """
    tree: dict = {}
    for name in names:
        node = tree
        for letter in name:
            node = node.setdefault(letter, {})
        node[""] = {}

    def written(node: dict) -> str:
        ways = [(c if c.isalnum() else "\\" + c) + written(after) for c, after in sorted(node.items()) if c]
        if not ways:
            return ""
        joined = ways[0] if len(ways) == 1 and "" not in node else "(?:" + "|".join(ways) + ")"
        return joined + "?" if "" in node else joined

    return written(tree)


def drug_pattern(drugs: DataFrame, col: str = "drug") -> str | None:
    """The pattern that finds the lexicon's names in normalised text, or None for an empty lexicon.

    The lexicon is a configuration table: its names are brought to the driver so
    the pattern can be compiled once per task.
    """
    names = [r.name for r in drug_names(drugs, col).distinct().collect()]
    return names_pattern(names) if names else None


def patterns_from_drugs(drugs: DataFrame, col: str = "drug") -> dict[str, str]:
    """The seven concept patterns, with THERAPY built from the drug lexicon."""
    return lexicon.concept_patterns(drug_pattern(drugs, col))
