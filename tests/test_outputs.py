"""Stored tables: reruns, stopped runs and the published version."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staysight.sources import read_published, write_table


def test_earlier_results_stay_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    first = write_table(spark.range(3), path)
    second = write_table(spark.range(5), path)
    assert (first.count(), second.count(), read_published(spark, path).count()) == (3, 5, 5)


def test_a_stopped_run_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert read_published(spark, path).count() == 3
