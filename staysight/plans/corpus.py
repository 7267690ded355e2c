"""Entity-tagging corpus jobs: read the standoff corpus, prepare training data, train, tag, score.

Training fragments are the train documents cut at blank lines, keeping those
with a gold span. Shuffled epochs and token-budgeted batches are computed as
distributed ranks and joins, so no step gathers the corpus into one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions.text import slice_text
from staysight.operators import corpus, evaluation, ordering, tagger
from staysight.sources import materialize, output_path, read_table, spread, write_table

BUDGET = 4096
EPOCHS = 2
SEED = 13
EVAL_STEPS = (5, 10, 20)
# Batches that one training step takes in parallel.
STEP_BATCHES = 4
# A tagger has two tags for each label; a label column with more values than this is taken for an error.
MAX_LABELS = 1000


def read_corpus(spark: SparkSession, root: str) -> corpus.StandoffCorpus:
    """The standoff corpus of the warehouse, with its set-aside files and spans."""
    return corpus.read_standoff(spread(read_table(spark, root, "brat_files")))


def read_standoff_corpus(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per document with text and gold spans; writes the two reading reports.

    The reports list annotation files without a text and spans whose offsets
    fall outside their text.
    """
    read = read_corpus(spark, root)
    write_table(read.orphan_annotations, output_path(spark, "standoff_orphan_annotations", out_dir))
    write_table(read.rejected_spans, output_path(spark, "standoff_rejected_spans", out_dir))
    return read.documents


def _fragments(spark: SparkSession, root: str) -> DataFrame:
    return corpus.split_paragraphs(read_corpus(spark, root).documents)


def training_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Train fragments that carry at least one gold span."""
    return corpus.drop_unannotated(_fragments(spark, root))


def split_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Train documents cut at blank lines, spans rebased."""
    return _fragments(spark, root)


def drop_unannotated(spark: SparkSession, root: str) -> DataFrame:
    """Train fragments with at least one gold span."""
    return training_fragments(spark, root)


def label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Span labels of the training fragments with span, fragment and document counts."""
    return corpus.label_vocabulary(training_fragments(spark, root))


def token_bio_labels(spark: SparkSession, root: str) -> DataFrame:
    """BIO-tagged tokens of the training fragments."""
    return corpus.token_bio_labels(training_fragments(spark, root))


def token_windows(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping 128-token windows, stride 96, over the training fragments."""
    return corpus.token_windows(training_fragments(spark, root))


def shuffled_epochs(spark: SparkSession, root: str, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Training fragments repeated over epochs, each epoch in its own seeded order."""
    keys = training_fragments(spark, root).select("doc_id", "fragment_index")
    ordered = ordering.seeded_order(keys, ["doc_id", "fragment_index"], epochs, seed)
    return ordered.select("epoch", F.col("position").cast("int").alias("position"), "doc_id", "fragment_index")


def token_batches(spark: SparkSession, root: str, budget: int = BUDGET) -> DataFrame:
    """Training fragments in (doc_id, fragment_index) order packed greedily into token batches."""
    counted = corpus.fragment_token_counts(training_fragments(spark, root))
    packed = ordering.greedy_batches(counted, [], ["doc_id", "fragment_index"], "n_tokens", budget)
    return packed.select(
        "doc_id", "fragment_index", "n_tokens", "batch_index", F.col("batch_tokens").cast("int")
    )


def ner_training_batches(
    spark: SparkSession, root: str, epochs: int = EPOCHS, seed: int = SEED, budget: int = BUDGET
) -> DataFrame:
    """Shuffled, token-budgeted training batches over several epochs."""
    fragments = training_fragments(spark, root)
    counted = corpus.fragment_token_counts(fragments)
    ordered = ordering.seeded_order(counted, ["doc_id", "fragment_index"], epochs, seed)
    packed = ordering.greedy_batches(
        ordered.withColumnRenamed("position", "_order"), ["epoch"], ["_order"], "n_tokens", budget
    )
    return packed.select("epoch", "batch_index", "doc_id", "fragment_index", "n_tokens")


def evaluate_ner_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Exact-match scores of the stored predictions against the test documents' gold spans."""
    gold = evaluation.gold_spans(read_corpus(spark, root).documents)
    return evaluation.span_exact_metrics(gold, read_table(spark, root, "ner_predictions"))


def training_steps(
    spark: SparkSession, root: str, steps: int, batches: int = STEP_BATCHES, seed: int = SEED, budget: int = BUDGET
) -> DataFrame:
    """The tokens and tags of the first ``steps`` training steps, each of so many token-budgeted batches.

    The batches of one epoch follow those of the one before, for as many epochs as the steps need.
    """
    examples = corpus.token_bio_labels(training_fragments(spark, root)).groupBy("doc_id", "fragment_index").agg(
        F.sort_array(F.collect_list(F.struct("token_index", "token", "tag"))).alias("t"))
    examples = materialize(examples.select("doc_id", "fragment_index", F.col("t.token").alias("tokens"), F.col("t.tag").alias("tags")))
    least = -(-(examples.agg(F.sum(F.size("tokens"))).first()[0] or budget) // budget)
    packed = ner_training_batches(spark, root, -(-steps * batches // least), seed, budget)
    counts = packed.groupBy("epoch").agg((F.max("batch_index") + 1).alias("n"))
    earlier = counts.select(F.col("epoch").alias("earlier"), F.col("n").alias("m"))
    starts = counts.join(F.broadcast(earlier), F.col("earlier") < F.col("epoch"), "left").groupBy("epoch").agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("first"))
    numbered = packed.join(F.broadcast(starts), "epoch").withColumn("batch", F.col("first") + F.col("batch_index"))
    numbered = numbered.withColumn("step", F.floor(F.col("batch") / batches) + 1).where(F.col("step") <= steps)
    place = F.xxhash64("epoch", "doc_id", "fragment_index").alias("place")
    return numbered.join(examples, ["doc_id", "fragment_index"]).select("step", "batch", place, "tokens", "tags")


def train_tagger(
    spark: SparkSession, root: str, out_dir: str | None = None, steps: Sequence[int] = EVAL_STEPS, start: str | None = None
) -> dict[int, str]:
    """Train the tagger on the training batches and save it after each of ``steps``; returns where each model lies.

    Every step continues from the one before. With ``start``, the path of a saved tagger, training goes on behind its
    last step.
    """
    folder = f"{output_path(spark, 'ner_tagger', out_dir)}/run-{uuid.uuid4().hex}"
    labels = [r.label for r in label_vocabulary(spark, root).select("label").take(MAX_LABELS + 1)]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"the corpus has more than {MAX_LABELS} labels")
    model = tagger.load(spark, start) if start else tagger.Tagger.new(labels)
    stored = f"{folder}/batches"
    training_steps(spark, root, max(steps)).repartitionByRange("step").sortWithinPartitions("step").write.parquet(stored)
    batches, paths = spark.read.parquet(stored), {}
    while model.steps < max(steps):
        model = tagger.train_step(model, batches.where(F.col("step") == model.steps + 1))
        if model.steps in steps:
            paths[model.steps] = f"{folder}/step={model.steps}"
            tagger.save(spark, model, paths[model.steps])
    return paths


def _tag_test_documents(docs: DataFrame, path: str) -> DataFrame:
    test_docs = docs.filter(F.col("split") == "test").select("doc_id", "text")
    return tagger.tag_spans(tagger.load(docs.sparkSession, path), test_docs)


def train_ner_tagger(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    steps: Sequence[int] = EVAL_STEPS,
) -> DataFrame:
    """Train and save the tagger; returns its exact-match scores on the test documents at every saved step."""
    docs = read_corpus(spark, root).documents
    paths = train_tagger(spark, root, out_dir, steps)
    tagged = [_tag_test_documents(docs, path).withColumn("step", F.lit(step)) for step, path in paths.items()]
    predictions = materialize(reduce(DataFrame.unionByName, tagged))
    metrics = evaluation.span_exact_metrics(evaluation.gold_spans(docs), predictions)
    return write_table(metrics, output_path(spark, "ner_tagger_scores", out_dir))


def _saved_tagger(spark: SparkSession, root: str, model: str | None) -> str:
    return model or train_tagger(spark, root, steps=EVAL_STEPS[-1:])[EVAL_STEPS[-1]]


def tag_spans(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Entity spans in the test documents by the tagger saved at ``model``; without one, it is trained first."""
    return _tag_test_documents(read_corpus(spark, root).documents, _saved_tagger(spark, root, model))


def tag_clinical_notes(
    spark: SparkSession, root: str, model: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Entity spans in all clinical notes by the tagger saved at ``model``, stored; without one, it is trained first."""
    notes = read_table(spark, root, "note").select("note_id", "person_id", "visit_occurrence_id", "note_text")
    notes = spread(notes.where("note_text != ''").dropDuplicates(["note_id"]))
    saved = tagger.load(spark, _saved_tagger(spark, root, model))
    spans = tagger.tag_spans(saved, notes.select("note_id", F.col("note_text").alias("text")), ["note_id"])
    wording = slice_text(F.col("note_text"), F.col("start"), F.col("end")).alias("lexical_variant")
    found = notes.join(spans, "note_id").select(
        "note_id", "person_id", "visit_occurrence_id", "start", "end", "label", wording
    )
    return write_table(found, output_path(spark, "tagged_notes", out_dir))
