"""From raw documents to a training-ready token store, in five stages.

Each stage takes the documents that the one before it kept and applies one corpus operator. ``run`` writes every
stage's result to the shared checkpoint folder and continues from the files, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm import classifier, decontamination, jobs, mixing, simhash, tokens


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``own``, which keeps all columns but the text out of the operators' way."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("own"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("own").getField(c).alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of the documents at hand.

    Without any label there is nothing to judge by, and all documents stay.
    """
    model = classifier.fit(docs, jobs.read(spark, sf_dir, "labels"))
    if not model.values.any():
        return docs
    return unpacked(classifier.score(packed(docs), model).where(F.col("score") >= jobs.GOOD_SCORE), docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; a NULL id comes last.

    An id may be missing or stand for several texts, so documents are told apart by id and text.
    """
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    keyed = packed(docs).withColumn("key", key)
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), shingle=4, radius=4)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("key"))
    return unpacked(keyed.dropDuplicates(["key"]).join(copies, "key", "left_anti"), docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words or more from a benchmark item."""
    found = decontamination.benchmark_overlap(packed(docs), jobs.read(spark, sf_dir, "benchmark"))
    return unpacked(found.where(F.size("items") == 0), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order in which small sources have more than their natural share from beginning to end.

    For that, documents of small sources come again until every source has been used up.
    """
    places = mixing.mix(docs, mixing.proportional_weights(docs, 0.7), repeat=True)
    places = places.select(F.col("doc_id").alias("id"), "mix_epoch", "mix_slot", "mix_offset")
    placed = packed(docs).join(places, F.col("doc_id").eqNullSafe(F.col("id")))
    return unpacked(placed.orderBy("mix_slot", "mix_epoch", "mix_offset", "doc_id"), docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in the order in which they are stored; returns each one's place in the token store."""
    path = jobs.new_folder(spark, "pipeline-tokens")
    stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    tokens.write_store(stored, path, jobs.tokenizer_file("word_bpe_49k.json"), jobs.END_ID, order=["file", "row"])
    return tokens.documents(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a warehouse folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = jobs.new_folder(spark, f"pipeline-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
