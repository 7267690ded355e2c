"""Exact-match scoring of predicted entity spans against gold spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_KEY = ["doc_id", "start", "end", "label"]


def gold_spans(documents: DataFrame, split: str = "test") -> DataFrame:
    """Distinct (doc_id, start, end, label) gold spans of the ``split`` documents, whole documents."""
    docs = documents.filter(F.col("split") == split)
    spans = docs.select("doc_id", F.explode("spans").alias("s"))
    return spans.select("doc_id", "s.start", "s.end", "s.label").distinct()


def span_exact_metrics(gold: DataFrame, predictions: DataFrame, step_col: str = "step") -> DataFrame:
    """Precision, recall and F1 per step and label, plus one all-labels row per step (label NULL).

    A prediction is a true positive when gold holds the same document, offsets
    and label. Rows cover every label of the gold set and of the step's
    predictions. Precision and recall are NULL when their divisor is 0.
    """
    preds = predictions.select(step_col, *SPAN_KEY).distinct()
    marked = preds.join(gold.withColumn("_gold", F.lit(True)), SPAN_KEY, "left")
    per_label = marked.groupBy(step_col, "label").agg(
        F.count(F.lit(1)).alias("n_pred"), F.count_if(F.col("_gold")).alias("tp")
    )
    gold_counts = gold.groupBy("label").agg(F.count(F.lit(1)).alias("n_gold"))
    gold_total = gold.agg(F.count(F.lit(1)).alias("n_gold"))
    steps = preds.select(step_col).distinct()
    grid = steps.crossJoin(gold_counts.select("label"))  # every step has a row for every gold label
    rows = grid.join(per_label, [step_col, "label"], "full").join(gold_counts, "label", "left")
    rows = rows.select(
        step_col,
        "label",
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        F.coalesce("n_pred", F.lit(0)).cast("long").alias("n_pred"),
        F.coalesce("n_gold", F.lit(0)).cast("long").alias("n_gold"),
    )
    overall = per_label.groupBy(step_col).agg(
        F.sum("tp").cast("long").alias("tp"), F.sum("n_pred").cast("long").alias("n_pred")
    ).crossJoin(gold_total).select(step_col, F.lit(None).cast("string").alias("label"), "tp", "n_pred", "n_gold")
    both = rows.unionByName(overall)
    tp = F.col("tp").cast("double")
    return both.select(
        F.col(step_col).cast("int").alias(step_col),
        "label",
        "tp",
        "n_pred",
        "n_gold",
        F.try_divide(tp, F.col("n_pred").cast("double")).alias("precision"),
        F.try_divide(tp, F.col("n_gold").cast("double")).alias("recall"),
        F.try_divide(2 * tp, (F.col("n_pred") + F.col("n_gold")).cast("double")).alias("f1"),
    )
