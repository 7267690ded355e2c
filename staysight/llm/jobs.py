"""Corpus jobs: each applies one operator with production settings to the tables of a warehouse folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm import (
    chunks, classifier, cleaning, decontamination, language_model, lines, mixing, repeats, secrets, simhash, tokens)
from staysight.llm.spans import span_bytes
from staysight.sources import ensure_checkpoint_dir, table_path

#: A text is taken as good from this score on.
GOOD_SCORE = 0.7
#: The id that closes each document in the token store.
END_ID = 2


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _fold(folds: int) -> Column:
    """Whether a document is in the held-out one of ``folds`` parts, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 2


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that the corpus holds twice or more."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    kept = repeats.without_spans(docs, repeats.repeated_strings(docs))
    return kept.select(
        "doc_id", "n_bytes", span_bytes().alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it survives line-first cleaning."""
    out = cleaning.clean(read(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                      "n_lost_words", F.length("clean_text").cast("long").alias("clean_chars"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in a training stream that lifts small sources, each repeated until all are used up."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, mixing.proportional_weights(docs, 0.7), repeat=True)


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = classifier.fit(docs, read(spark, root, "labels").where(~_fold(4)))
    scored = classifier.score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", _fold(4).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under word and subword models of six sevenths of the corpus."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    out = language_model.score(docs, ~_fold(7), tokenizer_file("piece_bpe_32k.model"))
    return out.withColumn("held_out", _fold(7)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token ids in ascending order of ``doc_id``, and list each document as the files hold it."""
    path = new_folder(spark, "tokens")
    tokens.write_store(read(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return tokens.documents(spark, path)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    out = simhash.near_duplicates(read(spark, root, "documents"), shingle=4, radius=4)
    return out.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words or more in each document."""
    found = decontamination.benchmark_overlap(read(spark, root, "documents"), read(spark, root, "benchmark"), keep=["doc_id"])
    hits = decontamination.hit_words()
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document, with a digest of those that are reported wherever they stand."""
    found = secrets.find_secrets(read(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of each document that repeat earlier text of the corpus, by content-defined chunks."""
    found = chunks.repeated_chunks(read(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", span_bytes().alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "spans")


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that ten documents or more share."""
    out = lines.drop_shared_lines(read(spark, root, "documents"), documents=10, keep_first=False)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))
