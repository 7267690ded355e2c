"""Top-1 row per key, built as aggregates.

``max_by`` / ``min_by`` over a struct ordering are partial aggregates: each map
task keeps one candidate per key before the shuffle, so a patient holding a
tenth of all rows costs one row in the exchange, not a tenth of the data in one
sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Study end: activity later than this instant is ignored.
STUDY_END = "2024-12-31 00:00:00"


def cutoff_literal(cutoff: str = STUDY_END) -> Column:
    """The cutoff as a timestamp without time zone."""
    return F.lit(cutoff).cast("timestamp_ntz")


def cutoff_filter(df: DataFrame, time_col: str, cutoff: str = STUDY_END) -> DataFrame:
    """Keep rows at or before the cutoff; NULL times are dropped.

    The cutoff is an instant, so with the default a time later on 2024-12-31
    is excluded.
    """
    return df.filter(F.col(time_col).isNotNull() & (F.col(time_col) <= cutoff_literal(cutoff)))


def _top_row(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    pick: str,
) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in df.columns])
    ordering = F.struct(*order)
    chooser = F.max_by if pick == "max" else F.min_by
    best = df.groupBy(key).agg(chooser(payload, ordering).alias("_row"))
    return best.select("_row.*")


def last_row(df: DataFrame, key: str, time_col: str, id_col: str) -> DataFrame:
    """Each key's whole row with the latest ``time_col``; ties go to the smallest id.

    Rows with a NULL time or key never win; identical repeated rows are one
    candidate, since any of them gives the same row.
    """
    kept = df.filter(F.col(time_col).isNotNull() & F.col(key).isNotNull())
    return _top_row(kept, key, [F.col(time_col), F.negative(F.col(id_col))], "max")


def first_row(df: DataFrame, key: str, time_col: str, id_col: str) -> DataFrame:
    """Each key's whole row with the earliest ``time_col``; ties go to the smallest id."""
    kept = df.filter(F.col(time_col).isNotNull() & F.col(key).isNotNull())
    return _top_row(kept, key, [F.col(time_col), F.col(id_col)], "min")


def last_visit_per_person(visits: DataFrame, cutoff: str = STUDY_END) -> DataFrame:
    """Latest stay by stay end, up to the cutoff, as a whole row per person."""
    kept = cutoff_filter(visits, "visit_end_datetime", cutoff)
    return last_row(kept, "person_id", "visit_end_datetime", "visit_occurrence_id").select(visits.columns)


def last_note_per_person(notes: DataFrame, cutoff: str = STUDY_END) -> DataFrame:
    """Latest note by note time, up to the cutoff, as a whole row per person."""
    kept = cutoff_filter(notes, "note_datetime", cutoff)
    return last_row(kept, "person_id", "note_datetime", "note_id").select(notes.columns)


def last_measurement_per_person(measurements: DataFrame, cutoff: str = STUDY_END) -> DataFrame:
    """Latest lab result up to the cutoff, as a whole row per person.

    Far-future typos fall out with the cutoff filter, before the choice.
    """
    kept = cutoff_filter(measurements, "measurement_datetime", cutoff)
    return last_row(kept, "person_id", "measurement_datetime", "measurement_id").select(
        measurements.columns
    )


def first_visit_per_person(visits: DataFrame, cutoff: str = STUDY_END) -> DataFrame:
    """Index stay (T0): earliest stay start up to the cutoff, with that stay's id."""
    kept = cutoff_filter(visits, "visit_start_datetime", cutoff)
    first = kept.groupBy("person_id").agg(
        F.min(F.struct("visit_start_datetime", "visit_occurrence_id")).alias("_first")
    )
    return first.select(
        "person_id",
        F.col("_first.visit_occurrence_id").alias("first_visit_occurrence_id"),
        F.col("_first.visit_start_datetime").alias("t0"),
    )
