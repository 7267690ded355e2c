"""Annotated corpus: standoff reading, paragraph fragments, tagging examples, windows.

A standoff corpus is a set of files: ``<folder>/<stem>.txt`` holds a text and
``<folder>/<stem>.ann`` its annotations, one per line, ``T<n>\\t<label> <start>
<end>[;<start> <end>...]\\t<text>`` with 0-based code-point offsets, end
exclusive. The files arrive as rows (path, content).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.text import count_tokens, slice_text, split_spans
from staysight.operators.tokens import token_rows

SPANS_TYPE = "array<struct<span_id:string,label:string,start:int,end:int>>"
WINDOW = 128
STRIDE = 96


@dataclass
class StandoffCorpus:
    """Documents with their gold spans, and what was set aside while reading them."""

    documents: DataFrame
    orphan_annotations: DataFrame
    rejected_spans: DataFrame


def _file_parts(files: DataFrame) -> DataFrame:
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select(
        "path",
        "content",
        F.regexp_replace("path", r"[^/]*$", "").alias("_dir"),
        F.regexp_extract("path", r"([^/]*)/[^/]*$", 1).alias("split"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("doc_id"),
        F.regexp_extract(name, r"\.([^.]*)$", 1).alias("_ext"),
    )


def annotation_spans(ann_files: DataFrame) -> DataFrame:
    """One row per text-bound annotation fragment of the ``.ann`` files.

    Lines are cut at ``\\n`` with a final ``\\r`` dropped; only lines starting
    with ``T`` are read, and a discontinuous annotation gives one span per
    fragment, all with its id and label.
    """
    lines = ann_files.select(
        "_dir", "doc_id", F.explode(F.split("content", "\n", -1)).alias("_line")
    ).withColumn("_line", F.regexp_replace("_line", "\r$", ""))
    bound = lines.filter(F.col("_line").startswith("T"))
    fields = F.split("_line", "\t", -1)
    typed = bound.select(
        "_dir",
        "doc_id",
        F.get(fields, 0).alias("span_id"),
        F.get(fields, 1).alias("_desc"),
    )
    parts = typed.select(
        "_dir",
        "doc_id",
        "span_id",
        F.substring_index("_desc", " ", 1).alias("label"),
        F.explode(
            F.split(
                F.when(F.instr("_desc", " ") > 0, F.expr("substr(_desc, instr(_desc, ' ') + 1)")).otherwise(""),
                ";",
                -1,
            )
        ).alias("_frag"),
    )
    bounds = F.split(F.trim("_frag"), " +", -1)
    return parts.select(
        "_dir",
        "doc_id",
        "span_id",
        "label",
        F.get(bounds, 0).try_cast("int").alias("start"),
        F.get(bounds, 1).try_cast("int").alias("end"),
    )


def read_standoff(files: DataFrame) -> StandoffCorpus:
    """Documents (doc_id, split, text, spans sorted by start, end, label) from standoff files.

    A span must satisfy 0 <= start < end <= length(text); others are set aside.
    A text without annotations has no spans; annotations without a text give no
    document and are reported.
    """
    parts = _file_parts(files)
    texts = parts.filter(F.col("_ext") == "txt").select("_dir", "doc_id", "split", F.col("content").alias("text"))
    anns = parts.filter(F.col("_ext") == "ann")
    spans = annotation_spans(anns)
    sized = spans.join(
        texts.select("_dir", "doc_id", F.length("text").alias("_len")), ["_dir", "doc_id"], "inner"
    )
    valid = (
        F.col("start").isNotNull()
        & F.col("end").isNotNull()
        & (F.col("start") >= 0)
        & (F.col("start") < F.col("end"))
        & (F.col("end") <= F.col("_len"))
    )
    kept = sized.filter(valid)
    rejected = sized.filter(~F.coalesce(valid, F.lit(False))).select(
        "doc_id", "span_id", "label", "start", "end", F.col("_len").alias("text_length")
    )
    grouped = kept.groupBy("_dir", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "label", "span_id"))).alias("_spans")
    )
    docs = texts.join(grouped, ["_dir", "doc_id"], "left").select(
        "doc_id",
        "split",
        "text",
        F.coalesce(
            F.transform(
                "_spans",
                lambda s: F.struct(
                    s["span_id"].alias("span_id"), s["label"].alias("label"),
                    s["start"].alias("start"), s["end"].alias("end"),
                ),
            ),
            F.array().cast(SPANS_TYPE),
        ).alias("spans"),
    )
    orphans = anns.join(texts, ["_dir", "doc_id"], "left_anti").select("path", "doc_id", "split")
    return StandoffCorpus(docs, orphans, rejected)


def standoff_lines(text: Column, mentions: Column) -> Column:
    """The ``.ann`` file of a text: one numbered line per mention (``start``, ``end``, ``label``), in order of start."""

    def line(m: Column, i: Column) -> Column:
        wording = F.regexp_replace(slice_text(text, m["start"], m["end"]), "[\r\n\t]", " ")
        return F.format_string("T%d\t%s %d %d\t%s\n", i + 1, m["label"], m["start"], m["end"], wording)

    return F.array_join(F.transform(F.array_sort(mentions), line), "")


def standoff_files(documents: DataFrame, id_col: str) -> DataFrame:
    """Two files per document, ``<id>.txt`` and ``<id>.ann``, in the folder of its ``split``."""
    kinds = F.array(
        F.struct(F.lit("txt").alias("kind"), F.col("text").alias("content")),
        F.struct(F.lit("ann").alias("kind"), F.col("annotation").alias("content")))
    files = documents.select(id_col, "split", F.inline(kinds))
    return files.select(F.col("split").alias("folder"), F.concat_ws(".", F.col(id_col).cast("string"), "kind").alias("name"), "content")


def split_paragraphs(documents: DataFrame, split: str = "train") -> DataFrame:
    """Fragments of the ``split`` documents, cut at each blank line (two ``\\n`` in a row).

    The cut characters belong to no fragment; empty pieces are dropped. A
    fragment keeps the spans lying wholly inside it, rebased to its start.
    """
    docs = documents.filter(F.col("split") == split)
    pieces = F.filter(split_spans(F.col("text"), "\n\n"), lambda p: p["end"] > p["start"])
    rows = docs.select("doc_id", "spans", F.posexplode_outer(pieces).alias("fragment_index", "_p")).filter(
        F.col("_p").isNotNull()
    )
    offset = F.col("_p.start")
    stop = F.col("_p.end")
    inside = F.filter("spans", lambda s: (s["start"] >= offset) & (s["end"] <= stop))
    rebased = F.transform(
        inside,
        lambda s: F.struct(
            s["span_id"].alias("span_id"),
            s["label"].alias("label"),
            (s["start"] - offset).alias("start"),
            (s["end"] - offset).alias("end"),
        ),
    )
    return rows.select(
        "doc_id",
        F.col("fragment_index").cast("int").alias("fragment_index"),
        offset.alias("offset"),
        F.col("_p.text").alias("text"),
        rebased.alias("spans"),
    )


def drop_unannotated(fragments: DataFrame) -> DataFrame:
    """Fragments that carry at least one gold span."""
    return fragments.filter(F.size("spans") > 0)


def label_vocabulary(fragments: DataFrame) -> DataFrame:
    """Per span label: spans, fragments and documents carrying it."""
    spans = fragments.select("doc_id", "fragment_index", F.explode("spans").alias("s"))
    return spans.groupBy(F.col("s.label").alias("label")).agg(
        F.count(F.lit(1)).alias("n_spans"),
        F.count_distinct("doc_id", "fragment_index").alias("n_fragments"),
        F.count_distinct("doc_id").alias("n_docs"),
    )


def _owner(spans: Column, start: Column, end: Column) -> Column:
    """The first span, by start then longest, overlapping [start, end)."""
    hits = F.filter(spans, lambda s: (s["start"] < end) & (start < s["end"]))
    keyed = F.transform(
        hits,
        lambda s: F.struct(
            s["start"].alias("k1"), (s["start"] - s["end"]).alias("k2"),
            s["label"].alias("label"), s["span_id"].alias("span_id"), s["end"].alias("end"),
        ),
    )
    return F.array_min(keyed)


def token_bio_labels(fragments: DataFrame, keys: tuple[str, ...] = ("doc_id", "fragment_index")) -> DataFrame:
    """Every token of every fragment with its B-, I- or O tag.

    A token belongs to the first span, by start then longest, that overlaps it
    by at least one character; the first of that span's tokens is tagged B-.
    """
    toks = token_rows(fragments, list(keys), "text", carry=("spans",))
    owned = toks.withColumn("_own", _owner(F.col("spans"), F.col("start"), F.col("end")))
    order = Window.partitionBy(*keys).orderBy("token_index")
    previous = F.lag("_own").over(order)
    same = F.coalesce(previous == F.col("_own"), F.lit(False))
    tag = (
        F.when(F.col("_own").isNull(), F.lit("O"))
        .when(same, F.concat(F.lit("I-"), F.col("_own.label")))
        .otherwise(F.concat(F.lit("B-"), F.col("_own.label")))
    )
    return owned.select(*keys, "token_index", "start", "end", "token", tag.alias("tag"))


def fragment_token_counts(fragments: DataFrame) -> DataFrame:
    """doc_id, fragment_index and the number of tokens of each fragment."""
    return fragments.select("doc_id", "fragment_index", count_tokens(F.col("text")).cast("int").alias("n_tokens"))


def token_windows(fragments: DataFrame, window: int = WINDOW, stride: int = STRIDE) -> DataFrame:
    """Overlapping token windows per fragment: starts 0, stride, ... until one reaches the end."""
    counted = fragment_token_counts(fragments).filter(F.col("n_tokens") > 0)
    last = F.greatest(F.lit(0), F.ceil((F.col("n_tokens") - window) / F.lit(stride)).cast("int"))
    rows = counted.select("doc_id", "fragment_index", "n_tokens", F.explode(F.sequence(F.lit(0), last)).alias("window_index"))
    first = F.col("window_index") * stride
    return rows.select(
        "doc_id",
        "fragment_index",
        F.col("window_index").cast("int"),
        first.cast("int").alias("first_token"),
        F.least(F.lit(window), F.col("n_tokens") - first).cast("int").alias("n_tokens"),
    )
