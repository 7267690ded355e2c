"""Notes written as a standoff corpus read back as the same texts and mentions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staysight.operators.corpus import read_standoff, standoff_lines
from staysight.plans import notes
from staysight.sources import published_folder, read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_files_give_back_texts_and_mentions(spark, data_root, tmp_path, folder):
    root = os.path.join(data_root, folder)
    table = {r.note_id: r for r in notes.prepare_annotation_corpus(spark, root, str(tmp_path)).collect()}
    written = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        published_folder(spark, f"{tmp_path}/annotation_files"))
    read = read_standoff(written.select("path", F.decode("content", "UTF-8").alias("content")))
    documents = {int(r.doc_id): r for r in read.documents.collect()}
    assert read.orphan_annotations.count() == read.rejected_spans.count() == 0

    mentions = {}
    for r in notes.match_concepts(spark, root).collect():
        mentions.setdefault(r.note_id, set()).add((r.start, r.end, r.label))
    texts = {r.note_id: (r.person_id, r.note_text) for r in read_table(spark, root, "note").collect()}
    assert set(documents) == set(table) == set(mentions)
    splits = {}
    for note_id, document in documents.items():
        person, text = texts[note_id]
        assert document.text == table[note_id].text == text
        assert [(s.start, s.end, s.label) for s in document.spans] == sorted(mentions[note_id])
        assert document.split == table[note_id].split
        splits.setdefault(person, set()).add(document.split)
    assert all(len(s) == 1 for s in splits.values())
    if folder == "sf0.01":
        assert 0.1 < sum(s == {"test"} for s in splits.values()) / len(splits) < 0.3


def test_line_format(spark):
    text = "\U0001F600 axi\r\ncel, CAR\tT"  # made up: a character beyond the basic plane, then breaks inside mentions
    mentions = "array(struct(12 AS start, 17 AS end, 'b' AS label), struct(2 AS start, 10 AS end, 'a' AS label))"
    row = spark.createDataFrame([(text,)], "text string").withColumn("mentions", F.expr(mentions))
    line = row.select(standoff_lines(F.col("text"), F.col("mentions"))).first()[0]
    assert line == "T1\ta 2 10\taxi  cel\nT2\tb 12 17\tCAR T\n"
