"""Streaming jobs: results equal the batch jobs whatever the batch boundaries, across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from staysight.operators import concepts
from staysight.plans import notes as note_plans
from staysight.sources import read_table, schemas
from staysight.streaming import mention_stream, read_mention_table
from tests.compare import diff, rows_of_spark


def _drop(frame, folder, name):
    pq.write_table(frame.toArrow(), os.path.join(folder, name))


def _same(a, b) -> bool:
    return diff(rows_of_spark(a), rows_of_spark(b)) == ""


def test_mention_stream_equals_batch_extraction(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    notes = read_table(spark, root, "note")
    patterns = concepts.patterns_from_drugs(read_table(spark, root, "drugs"))
    base = tempfile.mkdtemp(prefix="mentions-", dir=scratch)
    source = os.path.join(base, "incoming")
    os.makedirs(source)
    first = notes.filter(F.col("note_id") % 2 == 0)
    second = notes.filter(F.col("note_id") % 3 == 0)
    for i, chunk in enumerate([first, second]):
        _drop(chunk, source, f"part-{i}.parquet")
        stream = spark.readStream.schema(schemas.TABLES["note"]).parquet(source)
        mention_stream(stream, patterns, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    received = first.unionByName(second)
    want = note_plans.qualified_mentions(received, patterns)
    got = read_mention_table(spark, f"{base}/table")
    assert got.count() == got.dropDuplicates(["note_id", "start", "end", "label"]).count()
    assert _same(got, want.select(*got.columns))
