"""Mention-to-date linking and the screening flags, against plain-Python versions.

A mention's candidates are the date expressions starting in the sentence that
holds the mention's start; their distance is the token gap between the two
spans. The nearest candidate (smallest distance, then earliest start) gives
the mention's date. A note's flags are ORs over its mentions: labels present,
labels inside given sections, an injection with a resolved date, and the
title and class of the note.
"""

from __future__ import annotations

import bisect
import datetime as dt
import os

import pytest

from staysight.operators import concepts, features
from staysight.plans import notes as plans
from staysight.sources import read_table
from tests.test_concepts import python_matches, python_patterns
from tests.test_dates import python_dates
from tests.test_text import normalize, sections, sentences, tokens

# Made-up notes: dates on both sides of a mention, ties, a date in another
# sentence, an impossible date, a mention under a section header.
BUILT = [
    (40, "Le 02/03/2021 injection de CAR-T cells puis bilan le 05/03/2021.", "2021-03-10", "CRH hospit", "CRH-J"),
    (41, "Lymphome. Bridge le 31/02/2021. Aphérèse 3 mars, puis hier conditionnement.", "2021-04-01", None, None),
    (42, "J0 CART\nInjection de CAR-T cells le 4 mai.\nEvolution\nRAS, injection de CAR T cells il y a 2 jours",
     "2022-05-20", "Hémato", "CRH-HEMATO"),
    (43, "Motif :\nHospitalisation pour injection de CAR-T cells\nHistoire de la maladie\nLymphome en mars 2019.",
     "2022-01-05", "hospitalisation", "LT"),
]


def python_links(text: str, ref: dt.date, patterns: dict[str, str]) -> dict[tuple, list[tuple]]:
    """Candidates (distance, date start, date end, value, status) of each mention (start, end, label)."""
    starts = [t[0] for t in tokens(normalize(text))]

    def first(offset):
        return bisect.bisect_left(starts, offset)

    sents = sentences(text)
    found = sorted(python_dates(text, ref))
    out = {}
    for start, end, label, _ in python_matches(text, patterns):
        sent = next(((a, b) for a, b, _ in sents if a <= start < b), None)
        cands = []
        if sent is not None:
            for d_start, d_end, _, value, status in found:
                if sent[0] <= d_start < sent[1]:
                    distance = min(abs(first(d_start) - first(end)), abs(first(start) - first(d_end)))
                    cands.append((distance, d_start, d_end, value, status))
        out[(start, end, label)] = cands
    return out


def python_nearest(cands: list[tuple]) -> tuple:
    if not cands:
        return None, None, None, "none"
    distance, d_start, d_end, value, _ = min(cands, key=lambda c: (c[0], c[1]))
    return d_start, d_end, value, "ok" if value else "error"


@pytest.fixture(scope="module")
def drug_rows(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "drugs")


def _frames(spark, data_root):
    schema = read_table(spark, os.path.join(data_root, "sf0.001"), "note").schema
    built = spark.createDataFrame(
        [
            (i, i, i + 1000, t, title, cls, dt.date.fromisoformat(d), None, None, None, None)
            for i, t, d, title, cls in BUILT
        ],
        schema,
    )
    return {
        "built": built,
        "sf0.01": read_table(spark, os.path.join(data_root, "sf0.01"), "note"),
        "odd": read_table(spark, os.path.join(data_root, "odd"), "note"),
    }


def _distinct_notes(df):
    return {
        r.note_id: r
        for r in df.dropDuplicates(["note_id"]).collect()
        if r.note_text
    }


@pytest.mark.parametrize("folder", ["built", "sf0.01", "odd"])
def test_candidates_and_nearest_follow_the_rule(spark, data_root, drug_rows, folder):
    df = _frames(spark, data_root)[folder]
    patterns = concepts.patterns_from_drugs(drug_rows)
    want_patterns = python_patterns([r.drug for r in drug_rows.collect()])
    pairs, nearest = {}, {}
    for r in plans.candidate_date_pairs(df, patterns).collect():
        pairs.setdefault(r.note_id, set()).add((r.start, r.end, r.label, r.date_start, r.date_end, r.distance))
    for r in plans.nearest_dates(df, patterns).collect():
        nearest.setdefault(r.note_id, set()).add(
            (r.start, r.end, r.label, r.date_start, r.date_end, r.ent_date, r.date_status)
        )
    for note_id, note in _distinct_notes(df).items():
        links = python_links(note.note_text, note.note_date, want_patterns)
        want_pairs = {m + (c[1], c[2], c[0]) for m, cands in links.items() for c in cands}
        want_nearest = {m + python_nearest(cands) for m, cands in links.items()}
        assert pairs.get(note_id, set()) == want_pairs, note_id
        assert nearest.get(note_id, set()) == want_nearest, note_id


def python_note_flags(note, patterns: dict[str, str]) -> dict[str, bool]:
    text = note.note_text
    secs = sections(text)
    links = python_links(text, note.note_date, patterns)
    flags = {name: False for name in features.FEATURES}
    title = (note.note_title or "").lower()
    for (start, _, label), cands in links.items():
        flags[label] = True
        section = None
        for name, s0, _, _ in secs:
            if s0 <= start:
                section = name
        for name, want_label, want_section in features.SECTION_FLAGS:
            if label == want_label and section == want_section:
                flags[name] = True
        if label == "injection" and python_nearest(cands)[2] is not None:
            flags["injection_date"] = True
    for name, word in features.TITLE_FLAGS:
        flags[name] = word in title
    flags["crh_class"] = note.note_class_source_value in features.DISCHARGE_CLASSES
    return flags


@pytest.mark.parametrize("folder", ["built", "sf0.01"])
def test_note_and_stay_flags_follow_the_rule(spark, data_root, drug_rows, folder):
    df = _frames(spark, data_root)[folder]
    patterns = concepts.patterns_from_drugs(drug_rows)
    want_patterns = python_patterns([r.drug for r in drug_rows.collect()])
    screening = plans.screening_mentions(df, patterns)
    got_notes = {r.note_id: r.asDict() for r in features.note_features(screening).collect()}
    got_stays = {r.visit_occurrence_id: r.asDict() for r in features.stay_features(screening).collect()}
    want_notes, want_stays = {}, {}
    for note_id, note in _distinct_notes(df).items():
        if not python_matches(note.note_text, want_patterns):
            continue
        flags = python_note_flags(note, want_patterns)
        want_notes[note_id] = dict(note_id=note_id, visit_occurrence_id=note.visit_occurrence_id, **flags)
        if note.visit_occurrence_id is not None:
            stay = want_stays.setdefault(
                note.visit_occurrence_id,
                dict(visit_occurrence_id=note.visit_occurrence_id, **{n: False for n in features.FEATURES}),
            )
            for name in features.FEATURES:
                stay[name] = stay[name] or flags[name]
    assert got_notes == want_notes
    assert got_stays == want_stays
    if folder == "built":
        assert got_notes[42]["inject_in_j0"] and got_notes[42]["inject_in_evol"]
        assert got_notes[43]["hospit_in_motif"] and got_notes[43]["cancer_in_hist"]
        assert got_notes[40]["injection_date"] and not got_notes[41]["injection_date"]
