"""Stages of the corpus pipeline on built tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_mixed_sources_keep_their_weights_to_the_end(spark):
    rows = [(i, "large" if i < 24 else f"small {i % 4}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("text", F.repeat(F.lit("word "), 200_000))
    stream = [(r.doc_id, r.source) for r in corpus_pipeline.mix(spark, docs, "").drop("text").collect()]
    assert {i for i, _ in stream} == set(range(40))
    half = len(stream) // 2
    first, second = (Counter(s for _, s in part) for part in (stream[:half], stream[half:]))
    assert len(first) == len(second) == 5
    assert all(abs(first[s] - second[s]) <= 2 for s in first)


def test_one_document_of_each_group_stays(spark):
    a, b, c, d = (prose(i, 80) for i in range(4))
    rows = [(1, a), (1, a), (None, a), (2, a), (None, b), (None, b), (None, c), (3, d), (3, c + " " + b), (4, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (None, c), (3, d), (3, c + " " + b), (4, None)])


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["score", "items", "mix_slot", "mix_offset", "key", "own", "n_words", "fingerprint"]
    texts = [prose(i, 60 + i) for i in range(6)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "s", *range(8)) for i, t in enumerate(texts)],
                                 ["doc_id", "text", "source", *names]).repartition(2)
    spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", prose(2, 62)[:200])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, str(tmp_path)).collect()
        assert all(tuple(r) == (r.doc_id, texts[r.doc_id], "s", *range(8)) for r in rows), name
        if name == "benchmark decontamination":
            assert {r.doc_id for r in rows} == {0, 1, 3, 4, 5, 6, 7}


def test_without_labels_all_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 2
