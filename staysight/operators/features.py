"""Screening flags per note and per hospital stay.

A note's flags are ORs over its mention rows; the mention rows carry the
note's title, class and stay, so note and stay features are each one grouped
aggregate over the mentions (with map-side partial aggregation) and need no
join back to the notes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight import lexicon

TITLE_FLAGS = (("hospit_title", "hospit"), ("hemato_title", "hemato"), ("crh_title", "crh"))
INFUSION_CODE = "ZCRT001"
DISCHARGE_CLASSES = ("CRH-HOSPI", "CRH-HEMATO", "CRH-S", "CRH-J")
SECTION_FLAGS = (
    ("hospit_in_motif", "hospitalisation", "motif"),
    ("hospit_in_intro", "hospitalisation", "introduction"),
    ("hospit_in_ccl", "hospitalisation", "conclusion"),
    ("inject_in_j0", "injection", "J0 CART"),
    ("inject_in_evol", "injection", "evolution"),
    ("cancer_in_hist", "cancer", "histoire de la maladie"),
)
FEATURES = (
    list(lexicon.LABELS)
    + [name for name, _ in TITLE_FLAGS]
    + ["crh_class"]
    + [name for name, _, _ in SECTION_FLAGS]
    + ["injection_date"]
)


def title_flag(title: Column, word: str) -> Column:
    """The title contains ``word`` in any letter case; accents are not folded; NULL is false."""
    return F.coalesce(F.lower(title).contains(word), F.lit(False))


def class_flag(note_class: Column, classes: tuple[str, ...] = DISCHARGE_CLASSES) -> Column:
    """The class is exactly one of ``classes``; NULL is false."""
    return F.coalesce(note_class.isin(list(classes)), F.lit(False))


def title_flags(notes: DataFrame) -> DataFrame:
    """Title flags of every distinct note."""
    distinct = notes.select("note_id", "note_title").dropDuplicates(["note_id"])
    return distinct.select(
        "note_id", *[title_flag(F.col("note_title"), word).alias(name) for name, word in TITLE_FLAGS]
    )


def class_flags(notes: DataFrame) -> DataFrame:
    """Discharge-report class flag of every distinct note."""
    distinct = notes.select("note_id", "note_class_source_value").dropDuplicates(["note_id"])
    return distinct.select("note_id", class_flag(F.col("note_class_source_value")).alias("crh_class"))


def _any(cond: Column) -> Column:
    return F.coalesce(F.bool_or(cond), F.lit(False))


def label_aggregates() -> list[Column]:
    return [_any(F.col("label") == label).alias(label) for label in lexicon.LABELS]


def section_aggregates() -> list[Column]:
    return [
        _any((F.col("label") == label) & (F.col("ent_section") == section)).alias(name)
        for name, label, section in SECTION_FLAGS
    ]


def date_aggregate() -> Column:
    return _any((F.col("label") == "injection") & F.col("ent_date").isNotNull()).alias("injection_date")


def note_attribute_aggregates() -> list[Column]:
    title = F.col("note_title")
    return [_any(title_flag(title, word)).alias(name) for name, word in TITLE_FLAGS] + [
        _any(class_flag(F.col("note_class"))).alias("crh_class")
    ]


def note_features(screening: DataFrame) -> DataFrame:
    """The 18 flags of each note with a screening mention, with its stay id."""
    grouped = screening.groupBy("note_id").agg(
        F.first("visit_id").alias("visit_occurrence_id"),
        *label_aggregates(),
        *note_attribute_aggregates(),
        *section_aggregates(),
        date_aggregate(),
    )
    return grouped.select("note_id", "visit_occurrence_id", *FEATURES)


def stay_features(screening: DataFrame, leave_out_denied: bool = False) -> DataFrame:
    """The 18 flags of each stay: each true when true for one of its notes with a mention.

    Notes without a stay are left out; a stay none of whose notes has a
    mention has no row. With ``leave_out_denied``, mentions that the note
    denies don't count as mentions.
    """
    kept = screening.filter(F.col("visit_id").isNotNull())
    if leave_out_denied:
        kept = kept.filter(~F.col("negation"))
    grouped = kept.groupBy(F.col("visit_id").alias("visit_occurrence_id")).agg(
        *label_aggregates(),
        *note_attribute_aggregates(),
        *section_aggregates(),
        date_aggregate(),
    )
    return grouped.select("visit_occurrence_id", *FEATURES)


def affirmed() -> Column:
    """Whether a screening mention is neither denied, nor uncertain or planned, nor about a relative."""
    return ~(F.col("negation") | F.col("hypothesis") | F.col("family"))


def infusion_evidence(screening: DataFrame, procedures: DataFrame, code: str = INFUSION_CODE) -> DataFrame:
    """What the notes say of an injection and what the procedure codes say, for each patient with either."""
    told = screening.where("label = 'injection'").groupBy("person_id").agg(
        F.count("*").alias("n_mentions"),
        F.count_if(affirmed()).alias("n_affirmed"),
        F.min(F.when(affirmed(), F.col("ent_date"))).alias("text_date"),
    )
    coded = procedures.where(F.col("procedure_source_value") == code).groupBy("person_id").agg(
        F.lit(True).alias("coded"), F.min(F.to_date("procedure_datetime")).alias("coded_date")
    )
    return told.join(coded, "person_id", "full").select(
        "person_id",
        F.coalesce("n_mentions", F.lit(0)).alias("n_mentions"),
        F.coalesce("n_affirmed", F.lit(0)).alias("n_affirmed"),
        "text_date",
        F.coalesce("coded", F.lit(False)).alias("coded"),
        "coded_date",
    )
