"""Line-first text cleaning with DataFrame functions only.

Every line of a text is judged by itself: too much punctuation for its words, a row of navigation links, or legal and
cookie boilerplate. Failing lines go, and a text that loses too large a part of its words is rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Phrases that mark a line of boilerplate rather than content.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "copyright (c)", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "use cookies", "uses cookies", "enable javascript", "lorem ipsum",
)
#: Characters between the entries of a navigation bar.
NAVIGATION = "|»›•·"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """White-space separated words; a split at one plain character needs no regular expression."""
    return F.array_remove(F.split(F.regexp_replace(text, "[\\t-\\r]", " "), " "), "")


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_words(tokens: Column, window: int = 8) -> Column:
    """Words that lie in a run of ``window`` words found twice or more in the same text, the first included."""
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))

    def covered(grams: Column) -> Column:
        order = lambda g: F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("gram"), i.alias("at"))))
        same = lambda x, other: F.coalesce(other["gram"] == x["gram"], F.lit(False))
        twice = lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
        starts = lambda s: F.sort_array(F.transform(twice(s), lambda x: x["at"]))
        steps = lambda at: F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        total = let(let(order(grams), starts), lambda at: F.aggregate(steps(at), F.lit(0), lambda n, x: n + x))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(total)

    grams = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(window)]))
    return F.when(F.size(tokens) < window, 0).otherwise(let(let(hashes, grams), covered)).cast("long")


def line_fails(line: Column, marks: Column, suspect: Column) -> Column:
    """Whether a line is clutter: over a tenth punctuation, a navigation bar, or boilerplate.

    ``marks`` are the line's characters other than letters, digits and spaces; vowel signs, accents and joiners belong
    to their letters. Only lines of a ``suspect`` text are searched for boilerplate.
    """
    size = F.length(line)
    bar = let(_count(marks, NAVIGATION), lambda links: (links > 1) & (25 * links > size))
    return (F.length(marks) > F.greatest(F.lit(4), 0.1 * size)) | ((F.length(marks) > 1) & bar) | (suspect & boilerplate(line))


def boilerplate(text: Column) -> Column:
    return let(F.lower(text), lambda x: reduce(lambda a, b: a | b, [F.contains(x, F.lit(p)) for p in BOILERPLATE]))


def clean(docs: DataFrame, max_loss: float = 0.5, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """``docs`` with counts, ``clean_text`` and the verdict ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words``, ``n_lost_words`` (words of failing lines), ``clean_text`` (the text without those lines),
    ``base_failed`` (fewer than ``min_words`` words, or over ``max_repeated`` percent of them in repeated runs) and
    ``kept`` (not ``base_failed``, and at most the part ``max_loss`` of the words lost). A NULL text counts as empty
    and is rejected; columns with the names of new ones are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    judged = lambda lines: let(boilerplate(text), lambda suspect: let(F.split("_marks", "\n"), lambda marks: F.transform(
        lines, lambda x, i: F.struct(x.alias("line"), line_fails(x, F.get(marks, i), suspect).alias("fails")))))
    lost = lambda rows: F.transform(F.filter(rows, lambda x: x["fails"]), lambda x: F.size(words(x["line"])))
    filled = lambda lines: F.filter(lines, lambda x: x.rlike("[^ \\t-\\r]"))
    counted = let(F.split(text, "\n"), lambda lines: F.struct(
        let(filled(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(judged(lines), lambda rows: F.struct(
            F.aggregate(lost(rows), F.lit(0).cast("long"), lambda n, x: n + x).alias("n_lost_words"),
            F.array_join(F.transform(F.filter(rows, lambda x: ~x["fails"]), lambda x: x["line"]), "\n").alias("clean_text"),
        )).alias("rest")))
    tokens = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    names = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words", "clean_text", "base_failed", "kept"}
    marked = docs.withColumn("_marks", F.regexp_replace(text, "[\\p{L}\\p{M}\\p{N}\\p{Cf} ]+", ""))
    out = marked.select(
        *[c for c in docs.columns if c.lower() not in names], tokens.alias("_tokens"), counted.alias("_lines"),
        _count(F.col("_marks"), SYMBOLS).cast("long").alias("n_symbols"))
    out = out.select("*", "_tokens.*", "_lines.n_dup_lines", "_lines.rest.*").drop("_tokens", "_lines")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_lost_words") <= max_loss * F.col("n_words")))
