"""Note jobs: normalisation, tokens, sentences, sections, dates, concepts and mentions.

The extraction jobs read the note table with its declared schema, annotate
each note with JVM-side expressions (no shuffle), explode the mentions and
drop the duplicates that repeated note rows produce, on the small mention
rows. The two mention tables and the stay features are written with fixed
schemas, replacing earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight import lexicon
from staysight.functions.text import FLAGS, slice_text
from staysight.operators import concepts, corpus, courses, features, notes as ann, tokens
from staysight.sources import bind_notes, output_path, read_table, spread, write_files, write_table

MENTION_KEY = ["note_id", "start", "end", "label"]

QUALIFIED_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("visit_occurrence_id", T.LongType()),
        T.StructField("note_id", T.LongType()),
        T.StructField("note_class_source_value", T.StringType()),
        T.StructField("note_title", T.StringType()),
        T.StructField("note_datetime", T.TimestampNTZType()),
        T.StructField("care_site_id", T.LongType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("lexical_variant", T.StringType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("negation", T.BooleanType()),
        T.StructField("history", T.BooleanType()),
        T.StructField("hypothesis", T.BooleanType()),
        T.StructField("family", T.BooleanType()),
    ]
)

SCREENING_SCHEMA = T.StructType(
    [
        T.StructField("note_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("visit_id", T.LongType()),
        T.StructField("care_site", T.StringType()),
        T.StructField("visit_start_date", T.DateType()),
        T.StructField("note_class", T.StringType()),
        T.StructField("note_title", T.StringType()),
        T.StructField("note_datetime", T.TimestampNTZType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("lexical_variant", T.StringType()),
        T.StructField("ent_date", T.DateType()),
        T.StructField("date_status", T.StringType()),
        T.StructField("ent_section", T.StringType()),
        T.StructField("negation", T.BooleanType()),
        T.StructField("hypothesis", T.BooleanType()),
        T.StructField("family", T.BooleanType()),
    ]
)

STAY_SCHEMA = T.StructType(
    [T.StructField("visit_occurrence_id", T.LongType())]
    + [T.StructField(name, T.BooleanType()) for name in features.FEATURES]
)


def _notes(spark: SparkSession, root: str, table: str = "note") -> DataFrame:
    return spread(read_table(spark, root, table))


def concept_patterns(spark: SparkSession, root: str) -> dict[str, str]:
    """The seven concept patterns, the therapy ones built from the drug lexicon."""
    return concepts.patterns_from_drugs(read_table(spark, root, "drugs"))


def _texted(notes: DataFrame) -> DataFrame:
    return notes.filter(F.col("note_text").isNotNull() & (F.length("note_text") > 0))


# Building blocks over DataFrames -------------------------------------------------


def mention_rows(notes: DataFrame, patterns: dict[str, str], overlap: str = "resolve", dates: bool = True) -> DataFrame:
    """Mentions of every note, one row each, with the note's columns and their context."""
    annotated = ann.annotate_notes(_texted(notes), patterns, overlap, dates=dates)
    return ann.explode_mentions(annotated)


def concept_matches(notes: DataFrame, patterns: dict[str, str], overlap: str = "resolve") -> DataFrame:
    """note_id, start, end, label, lexical_variant of each mention, duplicates removed."""
    annotated = ann.with_mentions(_texted(notes).select("note_id", "note_text"), patterns, overlap)
    return ann.explode_mentions(annotated).dropDuplicates(MENTION_KEY)


def qualified_mentions(notes: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """The qualified mention table: note metadata, span, wording, sentence, four qualifiers."""
    ctx = ann.with_qualifiers(mention_rows(notes, patterns, dates=False))
    out = ctx.select(
        "person_id",
        "visit_occurrence_id",
        "note_id",
        "note_class_source_value",
        "note_title",
        "note_datetime",
        "care_site_id",
        "start",
        "end",
        "label",
        "lexical_variant",
        F.col("sentence.text").alias("sentence"),
        "negation",
        "history",
        "hypothesis",
        "family",
    )
    return out.dropDuplicates(MENTION_KEY)


def screening_mentions(notes: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """The screening mention table: mention, nearest date, section, qualifiers, note and stay attributes."""
    ctx = ann.with_nearest_date(ann.with_candidate_dates(ann.with_qualifiers(mention_rows(notes, patterns))))
    out = ctx.select(
        "note_id",
        "person_id",
        F.col("visit_occurrence_id").alias("visit_id"),
        F.col("care_site_name").alias("care_site"),
        "visit_start_date",
        F.col("note_class_source_value").alias("note_class"),
        "note_title",
        "note_datetime",
        "start",
        "end",
        "label",
        "lexical_variant",
        "ent_date",
        "date_status",
        "ent_section",
        "negation",
        "hypothesis",
        "family",
    )
    return out.dropDuplicates(MENTION_KEY)


def own_mentions(
    spark: SparkSession,
    notes: DataFrame | pd.DataFrame,
    concepts: dict[str, str],
    sections: Sequence[tuple[str, str]],
) -> DataFrame:
    """Mentions of the caller's own concepts, placed in the caller's own sections.

    ``notes`` may be a Spark or a pandas frame. ``concepts`` maps labels to
    patterns and ``sections`` pairs header texts with section names, both as
    they read in normalised text; where mentions tie, the first label wins.
    """
    patterns = {label: FLAGS + pattern for label, pattern in concepts.items()}
    annotated = ann.annotate_notes(_texted(bind_notes(spark, notes)), patterns, sections=sections, dates=False)
    return ann.explode_mentions(annotated).select(
        "note_id", "person_id", "visit_occurrence_id", "start", "end", "label", "lexical_variant", "ent_section"
    ).dropDuplicates(MENTION_KEY)


def mention_dates(notes: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Mentions with their candidate dates, before the nearest one is chosen."""
    return ann.with_candidate_dates(mention_rows(notes, patterns))


def candidate_date_pairs(notes: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """One row per mention and date expression of its sentence, with their token distance."""
    ctx = mention_dates(notes, patterns)
    rows = ctx.select("note_id", "start", "end", "label", F.inline_outer("candidates")).filter(
        F.col("date_start").isNotNull()
    )
    out = rows.select("note_id", "start", "end", "label", "date_start", "date_end", "distance")
    return out.dropDuplicates(["note_id", "start", "end", "label", "date_start"])


def nearest_dates(notes: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Each mention with its nearest date expression in the sentence, its value and status."""
    ctx = ann.with_nearest_date(mention_dates(notes, patterns))
    out = ctx.select("note_id", "start", "end", "label", "date_start", "date_end", "ent_date", "date_status")
    return out.dropDuplicates(MENTION_KEY)


# Queries over a warehouse folder -------------------------------------------------


def _texts(notes: DataFrame, *cols: str) -> DataFrame:
    return notes.filter(F.col("note_text").isNotNull()).select("note_id", "note_text", *cols)


def normalized_notes(notes: DataFrame) -> DataFrame:
    """note_id and normalised text of each distinct note with a text."""
    return ann.with_norm_text(_texts(notes)).select("note_id", "norm_text").dropDuplicates(["note_id"])


def note_tokens(notes: DataFrame) -> DataFrame:
    """Tokens of each distinct note with position and offsets."""
    return tokens.token_rows(_texts(notes).dropDuplicates(["note_id"]), ["note_id"], "note_text")


def note_sentences(notes: DataFrame) -> DataFrame:
    """Sentences of each distinct note with offsets."""
    rows = ann.explode_spans(_texts(notes), ["note_id"], ann.sentence_spans(F.col("note_text")), "sentence_index")
    out = rows.select("note_id", F.col("sentence_index").cast("int"), "start", "end", "text")
    return out.dropDuplicates(["note_id", "sentence_index"])


def note_sections(notes: DataFrame) -> DataFrame:
    """Titled sections of each distinct note."""
    normed = ann.with_norm_text(_texts(notes))
    rows = ann.explode_spans(normed, ["note_id"], ann.section_spans(F.col("norm_text"), F.col("note_text")))
    return rows.select("note_id", "section", "start", "end", "header").dropDuplicates(["note_id", "start"])


def normalize_note_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalised text of each distinct note."""
    return normalized_notes(_notes(spark, root))


def tokenize_notes(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each distinct note with position and offsets."""
    return note_tokens(_notes(spark, root))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences of each distinct note with offsets."""
    return note_sentences(_notes(spark, root))


def detect_sections(spark: SparkSession, root: str) -> DataFrame:
    """Titled sections of each distinct note."""
    return note_sections(_notes(spark, root))


def note_dates(notes: DataFrame) -> DataFrame:
    """Date expressions of each distinct note, resolved against the note's date."""
    normed = ann.with_norm_text(_texts(notes, "note_date"))
    rows = ann.explode_spans(
        normed, ["note_id", "note_text"], ann.date_spans(F.col("norm_text"), F.col("note_date"))
    )
    out = rows.select(
        "note_id",
        "start",
        "end",
        slice_text(F.col("note_text"), F.col("start"), F.col("end")).alias("date_text"),
        F.col("value").alias("date_value"),
        F.col("status").alias("date_status"),
    )
    return out.dropDuplicates(["note_id", "start"])


def extract_note_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date expressions of each distinct note, resolved against the note's date."""
    return note_dates(_notes(spark, root))


def drug_alternation(spark: SparkSession, root: str) -> DataFrame:
    """Normalised drug names and their literal-match pattern."""
    return concepts.drug_alternation(read_table(spark, root, "drugs"))


def match_concepts(spark: SparkSession, root: str) -> DataFrame:
    """The seven concepts in each note, overlaps between labels resolved."""
    return concept_matches(_notes(spark, root), concept_patterns(spark, root), "resolve")


def match_concepts_all_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """The seven concepts in each note, every label's matches kept."""
    return concept_matches(_notes(spark, root), concept_patterns(spark, root), "keep")


def candidate_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each mention paired with every date expression of its sentence, with token distance."""
    return candidate_date_pairs(_notes(spark, root), concept_patterns(spark, root))


def nearest_mention_date(spark: SparkSession, root: str) -> DataFrame:
    """Each mention with the nearest date expression of its sentence, if any."""
    return nearest_dates(_notes(spark, root), concept_patterns(spark, root))


def _qualifier(spark: SparkSession, root: str, name: str) -> DataFrame:
    q = qualified_mentions(_notes(spark, root), concept_patterns(spark, root))
    return q.select("note_id", "start", "end", "label", "lexical_variant", "sentence", name)


def qualify_negation(spark: SparkSession, root: str) -> DataFrame:
    """Each mention with whether the note denies it."""
    return _qualifier(spark, root, "negation")


def qualify_history(spark: SparkSession, root: str) -> DataFrame:
    """Each mention with whether it belongs to past medical history."""
    return _qualifier(spark, root, "history")


def qualify_hypothesis(spark: SparkSession, root: str) -> DataFrame:
    """Each mention with whether it is stated as uncertain or planned."""
    return _qualifier(spark, root, "hypothesis")


def qualify_family(spark: SparkSession, root: str) -> DataFrame:
    """Each mention with whether it concerns a relative."""
    return _qualifier(spark, root, "family")


def extract_qualified_mentions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Extract the qualified mention table from all notes and store it."""
    table = qualified_mentions(_notes(spark, root), concept_patterns(spark, root))
    return write_table(table, output_path(spark, "qualified_mentions", out_dir), QUALIFIED_SCHEMA)


def extract_screening_mentions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Extract the screening mention table from all notes and store it."""
    table = screening_mentions(_notes(spark, root), concept_patterns(spark, root))
    return write_table(table, output_path(spark, "screening_mentions", out_dir), SCREENING_SCHEMA)


def _screening(spark: SparkSession, root: str, table: str = "note") -> DataFrame:
    return screening_mentions(_notes(spark, root, table), concept_patterns(spark, root))


def toxicity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of toxicities after the infusion, each with the part of the report that holds it."""
    return own_mentions(spark, _notes(spark, root), lexicon.TOXICITIES, lexicon.TOXICITY_SECTIONS)


def patient_infusion_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, injection mentions that the notes affirm beside the procedure codes."""
    return features.infusion_evidence(_screening(spark, root), read_table(spark, root, "procedure_occurrence"))


def treatment_courses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each CAR-T patient's course from apheresis to infusion, stored beside a summary per hospital site."""
    tables = (read_table(spark, root, t) for t in ("procedure_occurrence", "visit_occurrence", "person"))
    found = write_table(courses.treatment_courses(_screening(spark, root), *tables), output_path(spark, "treatment_courses", out_dir))
    write_table(courses.describe_courses(found), output_path(spark, "treatment_courses_by_site", out_dir))
    return found


def annotation_corpus(notes: DataFrame, patterns: dict[str, str], test_share: float = 0.2) -> DataFrame:
    """Each note with a mention as a standoff document: ``note_id``, ``split``, ``text`` and ``annotation``.

    A patient's notes are all ``train`` or all ``test``, by a hash of the patient;
    ``test_share`` of the patients are for testing.
    """
    texts = _texted(notes).select("note_id", "person_id", "note_text")
    found = ann.with_mentions(texts, patterns)
    part = F.pmod(F.xxhash64("person_id"), F.lit(10_000)) < round(test_share * 10_000)
    documents = found.select(
        "note_id", F.when(part, "test").otherwise("train").alias("split"), F.col("note_text").alias("text"),
        corpus.standoff_lines(F.col("note_text"), F.col("mentions")).alias("annotation"),
    )
    # A filter before this aggregation would search each note twice.
    return documents.dropDuplicates(["note_id"]).where("annotation != ''")


def prepare_annotation_corpus(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Notes with their concept mentions as a standoff corpus, for annotators to correct.

    Stores the table and writes a ``.txt`` and an ``.ann`` file per note, in folders
    ``train`` and ``test``. The corrected files are what the entity tagger learns from.
    """
    documents = write_table(
        annotation_corpus(_notes(spark, root), concept_patterns(spark, root)), output_path(spark, "annotation_corpus", out_dir))
    write_files(corpus.standoff_files(documents, "note_id"), output_path(spark, "annotation_files", out_dir))
    return documents


def notes_with_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Whole distinct note rows that have at least one concept mention."""
    notes = _notes(spark, root)
    with_any = concept_matches(notes, concept_patterns(spark, root)).select("note_id").distinct()
    kept = notes.join(with_any, "note_id", "left_semi")
    return kept.dropDuplicates(["note_id"]).select(*notes.columns)


def note_label_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One presence flag per concept label for every note with a mention."""
    matches = concept_matches(_notes(spark, root), concept_patterns(spark, root))
    return matches.groupBy("note_id").agg(*features.label_aggregates())


def title_flags(spark: SparkSession, root: str) -> DataFrame:
    """Title flags of every distinct note."""
    return features.title_flags(_notes(spark, root))


def class_flag(spark: SparkSession, root: str) -> DataFrame:
    """Discharge-report class flag of every distinct note."""
    return features.class_flags(_notes(spark, root))


def section_flags(spark: SparkSession, root: str) -> DataFrame:
    """The six concept-in-section flags of every note with a screening mention."""
    return _screening(spark, root).groupBy("note_id").agg(*features.section_aggregates())


def dated_injection_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether a note's injection mention is linked to a resolved date."""
    return _screening(spark, root).groupBy("note_id").agg(features.date_aggregate())


def note_features(spark: SparkSession, root: str) -> DataFrame:
    """The 18 screening flags of each note with a mention."""
    return features.note_features(_screening(spark, root))


def stay_feature_frame(
    spark: SparkSession, root: str, table: str = "note", leave_out_denied: bool = False
) -> DataFrame:
    """The 18-flag stay representation from the notes of ``table``, computed but not stored."""
    return features.stay_features(_screening(spark, root, table), leave_out_denied)


def screen_stay_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The 18-flag representation of each stay, stored as the stay feature table."""
    return write_table(
        stay_feature_frame(spark, root), output_path(spark, "stay_features", out_dir), STAY_SCHEMA
    )
